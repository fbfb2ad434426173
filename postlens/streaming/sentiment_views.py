"""Live tables derived from scored messages: hourly counts and posts enriched with metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.models.sentiment import SentimentModel
from postlens.operators import documents
from postlens.operators.messages import extract_scoring_fields, get_latest_per_post
from postlens.operators.posts import prepare_file_posts
from postlens.runtime import cached, run_concurrently
from postlens.sources.keyed import KeyedTable, AggregateTable
from postlens.sources.table import Load
from postlens.streaming.job import LiveTable

_HOUR_KEY_SCHEMA = {"date_id": "BIGINT", "hour_id": "BIGINT"}
_SCORED_POST_SCHEMA = (
    {"id": "STRING"} | schemas.MESSAGE_ORDER | _HOUR_KEY_SCHEMA | {"sentiment": "INT"}
)
_HOURLY_COUNT_SCHEMA = _HOUR_KEY_SCHEMA | {"positives": "BIGINT", "negatives": "BIGINT"}

_POST_DATE_KEY_SCHEMA = {"id": "STRING", "date_id": "BIGINT"}
_POST_METADATA_SCHEMA = {
    "user_screen_name": "STRING",
    "source": "STRING",
    "hashtags": "STRING",
}
_ENRICHED_POST_SCHEMA = (
    _POST_DATE_KEY_SCHEMA | {"sentiment": "INT"} | _POST_METADATA_SCHEMA
)


def _get_scored_posts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, _SCORED_POST_SCHEMA, key=["id"], version=schemas.MESSAGE_ORDER
    )


def _score_messages(messages: DataFrame, model: SentimentModel) -> DataFrame:
    return model.score_messages(extract_scoring_fields(messages)).select(
        *_SCORED_POST_SCHEMA
    )


class HourlySentiment(LiveTable):
    """Counts positive and negative posts per local hour, from topic messages.

    Each post is counted once, using its latest message. A redelivery retracts the earlier count.
    """

    def __init__(self, spark: SparkSession, path: str, model: SentimentModel):
        super().__init__(spark, path)
        self.model = model
        self.counted = _get_scored_posts_table(spark, f"{path}/counted")
        self.hours = AggregateTable(
            spark, f"{path}/hours", _HOURLY_COUNT_SCHEMA, _HOUR_KEY_SCHEMA
        )

    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        with cached(
            get_latest_per_post(_score_messages(batch_df, self.model))
        ) as incoming:
            # Structs compare field by field, so put the message order first to compare by recency.
            post = F.struct(*schemas.MESSAGE_ORDER, *_HOUR_KEY_SCHEMA, "sentiment")
            existing = self.counted.lookup(incoming).select("id", post.alias("old"))
            deltas = (
                incoming.select("id", post.alias("new"))
                .join(existing, "id", "left")
                .filter("old IS NULL OR new > old")
                .selectExpr("stack(2, new, 1, old, -1) AS (post, sign)")
                .filter("post IS NOT NULL")
                .selectExpr(
                    "post.date_id",
                    "post.hour_id",
                    "sign * post.sentiment AS positives",
                    "sign * (1 - post.sentiment) AS negatives",
                )
            )
            # Update the counts first, so a retry still sees the pre-batch state of the posts.
            self.hours.add(deltas, load_id)
            self.counted.upsert(incoming, load_id)

    def read(self) -> DataFrame:
        """Return the current hourly counts with each hour's ``positive_share``."""
        return self.hours.read().selectExpr(
            "*", "positives / (positives + negatives) AS positive_share"
        )


class SentimentEnricher(LiveTable):
    """Enriches each scored post with the author, client and hashtags from its search document.

    Either side may arrive first, be arbitrarily late, or be updated later, which a stream-stream
    join does not support. Instead, both sides are stored and each batch recomputes the join for
    the affected posts only.
    """

    def __init__(self, spark: SparkSession, path: str, model: SentimentModel):
        super().__init__(spark, path)
        self.model = model
        self.scored = _get_scored_posts_table(spark, f"{path}/scored")
        self.contexts = KeyedTable(
            spark,
            f"{path}/contexts",
            _POST_DATE_KEY_SCHEMA | schemas.LINEAGE | _POST_METADATA_SCHEMA,
            key=_POST_DATE_KEY_SCHEMA,
            version=schemas.LINEAGE,
        )
        self.enriched = KeyedTable(
            spark,
            f"{path}/enriched",
            _ENRICHED_POST_SCHEMA | {"revision": "BIGINT"},
            key=["id"],
            version=["revision"],
        )

    @staticmethod
    def both(messages: DataFrame, file_lines: DataFrame) -> DataFrame:
        """Union the two streams into the job's input, so they share a single checkpoint."""
        lines = file_lines.select(*schemas.FILE_LINE)
        return messages.unionByName(lines, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        with (
            cached(
                _score_messages(batch_df.filter("line IS NULL"), self.model)
            ) as scored,
            cached(self._contexts_of(batch_df.filter("line IS NOT NULL"))) as metadata,
        ):
            run_concurrently(
                self.spark,
                lambda: self.scored.upsert(scored, load_id),
                lambda: self.contexts.upsert(metadata, load_id),
            )
            self._join_again(
                scored.select("id").union(metadata.select("id")).distinct(), load_id
            )

    def _join_again(self, ids: DataFrame, load_id: Load) -> None:
        scored, metadata = run_concurrently(
            self.spark,
            lambda: self.scored.lookup(ids),
            lambda: self.contexts.lookup(ids),
        )
        joined = scored.join(metadata, list(_POST_DATE_KEY_SCHEMA), "left")
        revision = F.lit(self.enriched.log.version())
        self.enriched.upsert(joined.withColumn("revision", revision), load_id)

    def read(self) -> DataFrame:
        """Return all scored posts. A post's metadata is null until its search document arrives."""
        return self.enriched.read().select(*_ENRICHED_POST_SCHEMA)

    @staticmethod
    def _contexts_of(file_lines: DataFrame) -> DataFrame:
        posts = prepare_file_posts(file_lines).selectExpr("*", "string(id) AS post_id")
        docs = documents.build_search_docs(posts, keep=["post_id", *schemas.LINEAGE])
        return documents.filter_valid_docs(docs).selectExpr(
            "post_id AS id", "date_id", *schemas.LINEAGE, *_POST_METADATA_SCHEMA
        )
