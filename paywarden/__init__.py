"""Batch and streaming payment fraud detection on Spark: intake, rules, alerts, archiving and model scoring."""

from paywarden.limits import RuleLimits
from paywarden.session import build_session

__all__ = ["RuleLimits", "build_session"]
