"""Streaming aggregations on the feed: sliding-window hashtag counts and per-author sessions.

Both deduplicate their input, so a redelivered post is counted once. Neither uses a watermark,
because posts can arrive days late and must still be counted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators.posts import add_creation_instant, distinct_tags
from postlens.operators.relational import any_of
from postlens.sources.keyed import AggregateTable, compute_covering_ranges
from postlens.sources.table import Load
from postlens.streaming.job import DeduplicatingTable

_WINDOW_KEY_SCHEMA = {"window_start": "TIMESTAMP", "tag": "STRING"}
_SESSION_KEY_SCHEMA = {
    "screen_name": "STRING",
    "first_at": "TIMESTAMP",
    "last_at": "TIMESTAMP",
}


class HashtagWindows(DeduplicatingTable):
    """Counts the uses of each hashtag in staged posts over sliding windows of creation time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "60 minutes",
        step: str = "15 minutes",
    ):
        super().__init__(spark, path)
        self.counts = AggregateTable(
            spark,
            f"{path}/counts",
            _WINDOW_KEY_SCHEMA | {"uses": "BIGINT"},
            _WINDOW_KEY_SCHEMA,
        )
        self.length = length
        self.step = step

    def rows(self, stream_df: DataFrame) -> DataFrame:
        tag = F.explode(distinct_tags()).alias("tag")
        return (
            add_creation_instant(stream_df)
            .select("id", "created_instant", tag)
            .dropna()
        )

    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        df = batch_df.select(F.window("created_instant", self.length, self.step), "tag")
        self.counts.add(
            df.selectExpr("window.start AS window_start", "tag", "1L AS uses"), load_id
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class AuthorSessions(DeduplicatingTable):
    """Sessionizes staged posts by author, ending a session at a gap longer than ``gap_seconds``.

    Each batch retracts the stored sessions that it affects and writes the merged sessions, so a
    late post can merge two sessions into one.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 30 * 60):
        super().__init__(spark, path)
        key_cols = ["last_at", "first_at", "screen_name"]
        self.bursts = AggregateTable(
            spark, f"{path}/bursts", _SESSION_KEY_SCHEMA | {"posts": "BIGINT"}, key_cols
        )
        self.gap_seconds = gap_seconds

    def rows(self, stream_df: DataFrame) -> DataFrame:
        posts_df = add_creation_instant(stream_df)
        return posts_df.select("user.screen_name", "id", "created_instant").dropna()

    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        # Posts in the same gap-sized time bucket always share a session. Pre-aggregating by bucket
        # reduces even a high-volume author to a few rows per day.
        bucket = F.floor(F.unix_seconds("created_instant") / self.gap_seconds).alias(
            "slot"
        )
        incoming_df = batch_df.groupBy("screen_name", bucket).agg(
            F.expr("min(created_instant) AS first_at"),
            F.expr("max(created_instant) AS last_at"),
            F.expr("count(*) AS posts"),
        )
        affected_df = self._within_reach(batch_df)
        retractions_df = affected_df.withColumn("posts", -F.col("posts"))
        merged_df = self._join_spans(incoming_df.drop("slot").unionByName(affected_df))
        self.bursts.add(merged_df.unionByName(retractions_df), load_id)

    def read(self) -> DataFrame:
        return self.bursts.read()

    def _within_reach(self, posts_df: DataFrame) -> DataFrame:
        """Return these authors' stored sessions that are close enough in time to be extended."""
        gap = self.gap_seconds
        buckets_df = posts_df.selectExpr(
            f"floor(unix_seconds(created_instant) / {gap:d})"
        ).distinct()
        overlaps_range = any_of(
            (F.col("last_at") >= F.timestamp_seconds(F.lit((first_bucket - 1) * gap)))
            & (F.col("first_at") <= F.timestamp_seconds(F.lit((last_bucket + 2) * gap)))
            for first_bucket, last_bucket in compute_covering_ranges(buckets_df)
        )
        authors_df = posts_df.select("screen_name").distinct()
        return (
            self.bursts.read()
            .filter(overlaps_range)
            .join(authors_df, "screen_name", "left_semi")
        )

    def _join_spans(self, intervals_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("screen_name").orderBy("first_at")
        prev_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            F.unix_seconds("first_at") - F.unix_seconds(prev_end) > self.gap_seconds
        )
        return (
            intervals_df.withColumn("opens_burst", is_new_session)
            .withColumn("burst", F.count_if("opens_burst").over(window))
            .groupBy("screen_name", "burst")
            .agg(
                F.expr("min(first_at) AS first_at"),
                F.expr("max(last_at) AS last_at"),
                F.expr("sum(posts) AS posts"),
            )
            .drop("burst")
        )
