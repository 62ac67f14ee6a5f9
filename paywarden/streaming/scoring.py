"""Streaming fraud scoring, using either a fixed model alongside the rules or the latest registered model."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.model.classifier import FraudModel
from paywarden.model.registry import ModelRegistry
from paywarden.operators.codec import (
    filter_accepted,
    decode_transactions,
    filter_rejected,
    drop_accepted_payloads,
)
from paywarden.operators.rules import max_rule_score
from paywarden.schemas import MESSAGE_POSITION
from paywarden.session import run_concurrently
from paywarden.sources.batches import AppendTable
from paywarden.sources.cache import cached
from paywarden.streaming.runner import StreamJob
from paywarden.streaming.trailing import TrailingWindowState


@dataclass(frozen=True)
class RuleAndModelScorer(StreamJob):
    """Computes the maximum rule score and the `model`'s fraud probability for each scorable transaction."""

    model: FraudModel
    limits: RuleLimits = DEFAULT_LIMITS

    @property
    def output(self) -> AppendTable:
        """Table of scored transactions."""
        return AppendTable(f"{self.folder}/scores")

    def process(self, transactions: DataFrame, batch_id: int) -> None:
        window_state = TrailingWindowState(f"{self.folder}/windows", self.limits.window)
        totals_df, save_state = window_state.advance(transactions, batch_id)
        rule_scores_df = totals_df.withColumn("rule_score", max_rule_score(self.limits))
        scored_df = self.model.predict(rule_scores_df).select(
            "seq", "txn_id", "user_id", "rule_score", "probability"
        )
        run_concurrently(
            transactions.sparkSession,
            lambda: self.output.append(scored_df, batch_id),
            save_state,
        )


@dataclass(frozen=True)
class LatestModelScorer(StreamJob):
    """Scores each micro-batch of messages with the latest model in `registry`, reloading without a restart."""

    registry: ModelRegistry
    _loaded: dict[int, FraudModel] = field(default_factory=dict, init=False, repr=False)

    @property
    def output(self) -> AppendTable:
        """Table of scored transactions, each with the `model_version` that scored it."""
        return AppendTable(f"{self.folder}/scores")

    @property
    def quarantine(self) -> AppendTable:
        """Table of messages that could not be scored, each with its rejection reason."""
        return AppendTable(f"{self.folder}/quarantine")

    def process(self, messages: DataFrame, batch_id: int) -> None:
        version, model = self._newest()
        with cached(
            drop_accepted_payloads(decode_transactions(messages))
        ) as decoded_df:
            scored_df = model.predict(filter_accepted(decoded_df)).withColumn(
                "model_version", F.lit(version)
            )
            scored_df = scored_df.select(
                *MESSAGE_POSITION,
                "arrived_at",
                "txn_id",
                "user_id",
                "model_version",
                "probability",
                "prediction",
            )
            run_concurrently(
                messages.sparkSession,
                lambda: self.output.append(scored_df, batch_id),
                lambda: self.quarantine.append(filter_rejected(decoded_df), batch_id),
            )

    def _newest(self) -> tuple[int, FraudModel]:
        version = self.registry.latest()
        if version is None:
            raise LookupError(f"no model has been published in {self.registry.path}")
        if version not in self._loaded:
            self._loaded.clear()
            self._loaded[version] = self.registry.load(version)
        return version, self._loaded[version]
