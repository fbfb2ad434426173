"""Build and validate documents for the search and sentiment collections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.text import strip_non_ascii, strip_markup
from postlens.operators.relational import latest_per_key

REQUIRED_FIELDS = ("id", "user_mentions_name", "text", "user_screen_name", "user_name")

# A search document is keyed by the post id and the post's local date.
SEARCH_ID_EXPR = "concat(id, '-', date_id)"
POST_ID_EXPR = "try_cast(regexp_extract(id, '^(-?[0-9]+)-') AS BIGINT)"


def build_search_docs(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project posts with local time keys onto the ``keep`` columns and the 15 search fields."""
    derived_cols = {
        "id": F.expr(SEARCH_ID_EXPR),
        "source": strip_markup(F.col("source")),
        "retweet_count": F.zeroifnull("retweet_count"),
        "hashtags": F.concat_ws(",", "entities.hashtags.text"),
        "user_mentions_screen_name": F.concat_ws(
            ",", "entities.user_mentions.screen_name"
        ),
        "user_mentions_name": F.concat_ws(",", "entities.user_mentions.name"),
        "user_screen_name": F.col("user.screen_name"),
        "user_name": F.col("user.name"),
        "user_location": F.col("user.location"),
    }
    return posts.withColumns(derived_cols).selectExpr(
        *keep, *schemas.to_cast_exprs(schemas.SEARCH_DOCUMENT)
    )


def build_sentiment_docs(
    scored_posts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Project scored posts onto the ``keep`` columns and the six sentiment document fields."""
    return scored_posts.withColumn("created_at", F.col("created_instant")).selectExpr(
        *keep, *schemas.to_cast_exprs(schemas.SENTIMENT_DOCUMENT)
    )


def validate_docs(
    docs: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Add ``missing_field``, the name of the first required field that is null, if any."""
    cases = " ".join(f"WHEN {field} IS NULL THEN '{field}'" for field in required)
    return docs.withColumn("missing_field", F.expr(f"CASE {cases} END"))


def filter_valid_docs(
    docs: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return documents whose required fields are all non-null. Empty strings are valid."""
    return docs.filter(" AND ".join(f"{field} IS NOT NULL" for field in required))


def get_latest_valid_docs(updates: DataFrame) -> DataFrame:
    """Deduplicate a log of document updates, keeping the latest valid version of each id."""
    return latest_per_key(filter_valid_docs(updates), ["id"], ["doc_version"])


def reconcile(search_docs: DataFrame, sentiment_docs: DataFrame) -> DataFrame:
    """Return daily counts of posts in both collections, in only one, and with mismatched text."""
    search_df = search_docs.select(
        "id", "date_id", strip_non_ascii(F.col("text")).alias("search_text")
    )
    sentiment_df = sentiment_docs.selectExpr(
        f"{SEARCH_ID_EXPR} AS id", "date_id", "text AS scored_text"
    )
    return (
        search_df.join(sentiment_df, ["id", "date_id"], "full")
        .groupBy("date_id")
        .agg(
            F.expr(
                "count_if(search_text IS NOT NULL AND scored_text IS NOT NULL) AS paired"
            ),
            F.expr("count_if(scored_text IS NULL) AS search_only"),
            F.expr("count_if(search_text IS NULL) AS sentiment_only"),
            F.expr("count_if(search_text != scored_text) AS text_differs"),
        )
    )
