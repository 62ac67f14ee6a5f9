"""Thresholds for the detection rules."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal


@dataclass(frozen=True)
class RuleLimits:
    """Rule thresholds. A rule fires when its metric is strictly greater than its threshold."""

    amount: Decimal = Decimal(5000)
    window_total: Decimal = Decimal(10000)
    window_count: int = 5
    window: timedelta = timedelta(minutes=1)

    def __post_init__(self) -> None:
        if self.window <= timedelta(0):
            raise ValueError(
                f"the window must have a positive length, not {self.window}"
            )


DEFAULT_LIMITS = RuleLimits()
