"""Streaming job that scores topic messages and upserts sentiment documents."""

from pyspark.sql import DataFrame

from postlens import schemas
from postlens.models.sentiment import SentimentModel
from postlens.operators.messages import (
    extract_scoring_fields,
    clear_valid_message_bytes,
)
from postlens.runtime import cached, run_concurrently
from postlens.sources.delivery import BATCH_SIZE, Sink, deliver
from postlens.sources.table import Load
from postlens.streaming.job import StreamJob
from postlens.warehouse.collections import SentimentCollection
from postlens.warehouse.quarantine import Quarantine


class LiveScorer(StreamJob):
    """Upserts one sentiment document per post and quarantines messages that cannot be scored.

    Each document takes its version from its message, so late messages and full topic replays never
    overwrite a newer version. If a ``sink`` is given, the current documents for each micro-batch's
    posts are also sent to an external index in batches of ``batch_size``.
    """

    def __init__(
        self,
        model: SentimentModel,
        collection: SentimentCollection,
        quarantine: Quarantine,
        checkpoint: str,
        sink: Sink | None = None,
        batch_size: int = BATCH_SIZE,
    ):
        super().__init__(collection.log.spark, checkpoint)
        self.model = model
        self.collection = collection
        self.quarantine = quarantine
        self.receiver = sink
        self.batch_size = batch_size

    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        with cached(
            clear_valid_message_bytes(extract_scoring_fields(batch_df))
        ) as messages_df:
            run_concurrently(
                self.spark,
                lambda: self.quarantine.reject_messages(messages_df, load_id),
                lambda: self.collection.upsert(
                    self.model.score_messages(messages_df), load_id
                ),
            )
            if self.receiver:
                docs_df = self.collection.lookup(
                    messages_df.selectExpr("string(id) AS id").distinct()
                )
                deliver(
                    docs_df.select(*schemas.SENTIMENT_DOCUMENT),
                    self.receiver,
                    self.batch_size,
                )
