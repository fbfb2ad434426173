"""The collector, which publishes posts from the live feed to the message topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import json_text, tracking
from postlens.operators.messages import encode_posts
from postlens.operators.posts import filter_posts, filter_raw_posts, with_lineage
from postlens.sources.table import Load
from postlens.sources.topic import Topic
from postlens.streaming.job import StreamJob, start_writer
from postlens.warehouse.quarantine import Quarantine


def start_collector(
    feed_df: DataFrame,
    topic: Topic,
    checkpoint: str,
    keywords: Sequence[str] = tracking.KEYWORDS,
    area: tracking.Box = tracking.TRACKED_AREA,
    live: bool = True,
) -> StreamingQuery:
    """Publish each staged post that matches the tracking filter as one line of JSON.

    Progress is saved in ``checkpoint``, so no data is lost on restart. If ``live`` is False, the
    query stops after processing all available input.
    """
    writer = topic.writer(encode_posts(filter_posts(feed_df, keywords, area)))
    return start_writer(writer, checkpoint, StreamJob.interval if live else None)


def start_raw_collector(
    feed_df: DataFrame,
    topic: Topic,
    quarantine: Quarantine,
    checkpoint: str,
    keywords: Sequence[str] = tracking.KEYWORDS,
    area: tracking.Box = tracking.TRACKED_AREA,
    live: bool = True,
) -> list[StreamingQuery]:
    """Like ``start_collector``, but publish each matching raw JSON ``line`` in full.

    The only change is that line breaks inside strings become spaces. A second query quarantines
    lines that are not a single JSON object. A raw feed has no offsets, so a row hash is used instead.
    """
    lines_df = feed_df.select(
        "line", F.shiftrightunsigned(F.xxhash64("*"), 1).alias("arrival_no")
    )
    matched_df = filter_raw_posts(
        lines_df.filter(json_text.is_single_object(F.col("line"))), keywords, area
    )
    message = json_text.scrub_line_breaks(F.col("line"), numeric_escapes=True).cast(
        "binary"
    )
    encoded_df = matched_df.withColumns(
        {"partition_key": F.col("arrival_no"), "msg_value": message}
    )
    writer = topic.writer(encoded_df)
    return [
        start_writer(
            writer, f"{checkpoint}/publish", StreamJob.interval if live else None
        ),
        _MalformedLineHandler(quarantine, f"{checkpoint}/quarantine").start(
            lines_df, live
        ),
    ]


class _MalformedLineHandler(StreamJob):
    def __init__(self, quarantine: Quarantine, checkpoint: str):
        super().__init__(quarantine.log.spark, checkpoint)
        self.quarantine = quarantine

    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        line = F.col("line")
        reason = F.when(~json_text.is_single_object(line), "malformed")
        self.quarantine.reject(
            with_lineage(batch_df, "feed", "arrival_no"), reason, line, load_id
        )
