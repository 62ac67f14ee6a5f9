"""The intake job, which converts submissions into messages, receipts and rejected records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from paywarden.operators.codec import (
    filter_accepted,
    encode_transactions,
    filter_rejected,
    drop_accepted_payloads,
)
from paywarden.operators.intake import complete_submissions, receipts
from paywarden.session import run_concurrently
from paywarden.sources.batches import AppendTable
from paywarden.sources.cache import cached
from paywarden.sources.topics import Topic
from paywarden.streaming.runner import StreamJob


@dataclass(frozen=True)
class Intake(StreamJob):
    """Publishes every parseable submission to `topic` and writes receipts and rejects under `folder`.

    Intake validates only the format; the detector checks that a transaction has a user and an amount.
    Start it on a stream of submissions, or call `process` to handle a whole table as one batch.
    """

    topic: Topic

    @property
    def receipts(self) -> AppendTable:
        """Table with one receipt per published message."""
        return AppendTable(f"{self.folder}/receipts")

    @property
    def rejects(self) -> AppendTable:
        """Table of malformed submissions."""
        return AppendTable(f"{self.folder}/rejects")

    def process(self, submissions: DataFrame, batch_id: int) -> None:
        with cached(
            drop_accepted_payloads(complete_submissions(submissions))
        ) as completed_df:
            # Publish first so that a receipt is never issued for a lost message.
            self.topic.publish(
                encode_transactions(filter_accepted(completed_df)), batch_id
            )
            run_concurrently(
                submissions.sparkSession,
                lambda: self.receipts.append(
                    receipts(filter_accepted(completed_df)), batch_id
                ),
                lambda: self.rejects.append(filter_rejected(completed_df), batch_id),
            )
