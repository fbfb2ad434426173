"""Dashboard results for each search of the sentiment collection."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.facets import facet_counts
from postlens.operators.relational import top_k_per_group
from postlens.operators.search import get_top_hits
from postlens.runtime import materialize

FACETS = ("sentiment", "date_id", "hour_id")
PAGE_SIZE = 10

_COLUMNS = [
    "search_id",
    "section",
    "rank_no",
    "item",
    "documents",
    "score",
    "text",
    "sentiment",
]


def build_sentiment_dashboard(
    hits: DataFrame, start: datetime, end: datetime, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build the ranked items of each dashboard ``section``.

    ``hits`` holds sentiment documents with a ``search_id`` and ``score``. Facet sections count the
    ``documents`` per value, ``relevant`` lists the top hits with their scores, and ``latest`` lists
    the most recent hits created in ``[start, end)``.
    """
    hits = materialize(hits, "hits")
    facets_df = facet_counts(hits, FACETS, per=["search_id"]).withColumnsRenamed(
        {"field_name": "section", "facet_value": "item"}
    )
    in_range_df = hits.filter(
        (F.col("created_at") >= start) & (F.col("created_at") < end)
    )
    latest_df = top_k_per_group(
        in_range_df, ["search_id"], [F.desc("created_at"), "id"], page_size
    )
    hit_cols = ["search_id", "rank_no", "id AS item", "text", "sentiment"]
    relevant_df = get_top_hits(hits, page_size).selectExpr(
        "'relevant' AS section", "score", *hit_cols
    )
    return (
        relevant_df.union(latest_df.selectExpr("'latest'", "NULL", *hit_cols))
        .unionByName(facets_df, allowMissingColumns=True)
        .select(*_COLUMNS)
    )
