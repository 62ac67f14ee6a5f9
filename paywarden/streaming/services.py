"""Orchestration of the four services: intake, detector, archiver and alert collector."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.sources.topics import Topic
from paywarden.streaming.alerts import AlertCollector
from paywarden.streaming.archiver import start_archiver
from paywarden.streaming.detector import Detector
from paywarden.streaming.intake import Intake
from paywarden.streaming.runner import await_queries


@dataclass(frozen=True)
class Services:
    """Services that share only two topics. Each has its own checkpoint and consumes independently."""

    folder: str
    transactions: Topic
    alerts: Topic
    limits: RuleLimits = DEFAULT_LIMITS
    grace: timedelta = timedelta(minutes=1)

    @property
    def intake(self) -> Intake:
        """The job that publishes submissions to the transaction topic."""
        return Intake(f"{self.folder}/intake", self.transactions)

    @property
    def detector(self) -> Detector:
        """The job that consumes the transaction topic and publishes to the alert topic."""
        return Detector(f"{self.folder}/detector", self.alerts, self.limits, self.grace)

    @property
    def collector(self) -> AlertCollector:
        """The job that consumes the alert topic and writes to the alert store."""
        return AlertCollector(f"{self.folder}/collector")

    @property
    def archive_path(self) -> str:
        """Output path of the archiver, the second consumer of the transaction topic."""
        return f"{self.folder}/archive"

    def start(self, submissions: DataFrame, every: timedelta) -> list[StreamingQuery]:
        """Start all four services, which run concurrently until stopped."""
        spark = submissions.sparkSession
        return [
            self.intake.start(submissions, every),
            self.detector.start(self.transactions.stream(spark), every),
            start_archiver(self.transactions.stream(spark), self.archive_path, every),
            self.collector.start(self.alerts.stream(spark), every),
        ]

    def catch_up(self, submissions: DataFrame) -> None:
        """Run the services in dependency order, each stopping once it has processed its backlog."""
        spark = submissions.sparkSession
        await_queries(self.intake.start(submissions))
        await_queries(
            self.detector.start(self.transactions.stream(spark)),
            start_archiver(
                self.transactions.stream(spark), self.archive_path, every=None
            ),
        )
        await_queries(self.collector.start(self.alerts.stream(spark)))
