"""Persisted sentiment predictions that can be rescored when the lexicons or the forest change."""

from pyspark.sql import DataFrame, SparkSession

from postlens.models.sentiment import SentimentModel
from postlens.sources.keyed import KeyedTable

_SCORE_COLUMN_TYPES = {
    "id": "BIGINT",
    "text": "STRING",
    "old_sentiment": "INT",
    "sentiment": "INT",
    "revision": "INT",
}


class ScoreStore(KeyedTable):
    """Stores each post's original and current prediction; ``revision`` increments on change."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, _SCORE_COLUMN_TYPES, key=["id"], version=["revision"]
        )

    def add(self, posts: DataFrame, model: SentimentModel) -> None:
        """Score and upsert new posts, which must have ``id`` and ``text`` columns."""
        scored_df = model.score(posts.select("id", "text"))
        self.upsert(
            scored_df.selectExpr("*", "sentiment AS old_sentiment", "1 AS revision")
        )

    def rescore(self, model: SentimentModel) -> None:
        """Rescore the stored posts and upsert only those whose prediction changed."""
        changed_df = model.score(self.read(), output="new").filter("new != sentiment")
        self.upsert(
            changed_df.selectExpr(
                "id",
                "text",
                "old_sentiment",
                "new AS sentiment",
                "revision + 1 AS revision",
            )
        )
