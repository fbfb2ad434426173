"""Streaming jobs that write landing files and log their ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.messages import extract_payloads, clear_valid_message_bytes
from postlens.runtime import cached, run_concurrently
from postlens.schemas import MESSAGE_ORDER
from postlens.sources.landing import MAX_LINES_PER_FILE, LandingFolder
from postlens.sources.table import Load, Table
from postlens.streaming.job import LiveTable, StreamJob
from postlens.warehouse.quarantine import Quarantine

_INGESTED_FILE_SCHEMA = {
    "file_name": "STRING",
    "line_count": "BIGINT",
    "char_count": "BIGINT",
    "batch_no": "BIGINT",
}


class Lander(StreamJob):
    """Writes topic messages to landing files, one payload per line, in message order.

    Files roll over at ``max_lines`` lines or at the end of a batch, regardless of size in bytes.
    Messages without a payload are quarantined.
    """

    interval = "300 seconds"

    def __init__(
        self,
        landing: LandingFolder,
        quarantine: Quarantine,
        checkpoint: str,
        max_lines: int = MAX_LINES_PER_FILE,
    ):
        super().__init__(landing.spark, checkpoint)
        self.landing = landing
        self.quarantine = quarantine
        self.max_lines = max_lines

    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        line = F.regexp_replace("payload", r"[\r\n]", " ")
        with cached(
            clear_valid_message_bytes(extract_payloads(batch_df))
        ) as messages_df:
            lines_df = messages_df.filter("status = 'ok'").withColumn("line", line)
            run_concurrently(
                self.spark,
                lambda: self.landing.land(
                    lines_df, list(MESSAGE_ORDER), load_id, self.max_lines
                ),
                lambda: self.quarantine.reject_messages(messages_df, load_id),
            )


class FileIngestionLog(LiveTable):
    """Records the line count, character count and batch number of each ingested landing file."""

    interval = "10 minutes"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.files = Table(spark, f"{path}/files", _INGESTED_FILE_SCHEMA)

    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        file_stats_df = batch_df.groupBy("file_name").agg(
            F.expr("count(*) AS line_count"), F.expr("sum(length(line)) AS char_count")
        )
        self.files.append(
            file_stats_df.withColumn("batch_no", F.lit(load_id.number)), load_id
        )

    def read(self) -> DataFrame:
        return self.files.read()
