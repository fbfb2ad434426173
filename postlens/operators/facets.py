"""Facet aggregations: document counts by field value."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.analyzers import ANALYZERS, tokenize_field, whole_value
from postlens.operators.relational import join_with_skew_handling, top_k_per_group
from postlens.runtime import materialize

_FACET_KEY = ["field_name", "facet_value"]


def _distinct_values(field: str) -> Column:
    if field in ANALYZERS:
        return F.array_distinct(tokenize_field(field))
    return whole_value(F.col(field).cast("string"))


def _count_facet_values(docs: DataFrame, facets: Sequence[str], *per: str) -> DataFrame:
    facet_structs = [
        F.struct(
            F.lit(facet).alias("field_name"),
            _distinct_values(facet).alias("facet_values"),
        )
        for facet in facets
    ]
    return (
        docs.select(*per, F.inline(F.array(*facet_structs)))
        .selectExpr(*per, "field_name", "explode(facet_values) AS facet_value")
        .groupBy(*per, *_FACET_KEY)
        .agg(F.expr("count(*) AS documents"))
    )


def facet_counts(
    docs: DataFrame,
    facets: Sequence[str],
    k: int = sys.maxsize,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each facet's top ``k`` values by document count, optionally grouped by ``per``.

    Ties are broken by ascending facet value.
    """
    order_by = [F.desc("documents"), "facet_value"]
    top_df = top_k_per_group(
        _count_facet_values(docs, facets, *per), [*per, "field_name"], order_by, k
    )
    return top_df.select(*per, "field_name", "rank_no", "facet_value", "documents")


def count_facet_hits(hits: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Count hits per search and facet value, with their ``share`` of the search's total hits.

    ``hits`` has one row per match, containing the ``search_id`` and the document's fields.
    """
    hits = materialize(hits.select("search_id", *facets), "hits")
    counts_df = _count_facet_values(hits, facets, "search_id")
    return join_with_skew_handling(
        counts_df, hits.groupBy("search_id").count(), "search_id"
    ).selectExpr("search_id", *_FACET_KEY, "documents", "documents / count AS share")
