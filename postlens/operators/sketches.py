"""Bounded-size sketches for aggregations that would need a large shuffle to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^15 registers give a standard error of 0.6% in 32 KiB.
_HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Per-task item sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def build_daily_author_sketches(posts: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of ``author`` per ``month_id`` and ``date_id``."""
    return (
        posts.filter("author IS NOT NULL AND created_instant IS NOT NULL").groupBy(
            "month_id", "date_id"
        )
        # Hash first because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("author"), _HLL_PRECISION).alias("sketch"))
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct ``authors`` per day, per month and overall."""
    return (
        sketches.selectExpr(
            "stack(3, 'day', date_id, 'month', month_id, 'all', 0) AS (grain, period_id)",
            "sketch",
        )
        .groupBy("grain", "period_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"))
    )


def find_frequent_items(
    df: DataFrame, item_col: str, support: float, error: float
) -> DataFrame:
    """Find items with relative frequency at least ``support``, with ``occurrences`` and ``total``.

    There are no false negatives, no item below ``support - error`` is reported, and counts are
    accurate to within ``error * total``. The input is scanned once and only sketches are shuffled.
    """
    # A sketch tracking k items has an error of at most 3.5 / k of its row count. Half of the error
    # budget goes to the sketch, and half to the margin below the support threshold.
    sketch_size = math.ceil(7 / error)
    threshold = support - error / 2
    merged = (
        df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count(item_col),
            F.expr(f"approx_top_k_accumulate({item_col}, {sketch_size})"),
        )
        .toDF("merge_group", "seen", "sketch")
        # Without a grouping key, Spark would try to combine zero sketches on empty input and fail.
        .groupBy(F.lit("all"))
        .agg(F.sum("seen"), F.expr(f"approx_top_k_combine(sketch, {sketch_size})"))
        .toDF("all", "total", "sketch")
    )
    top_k_sql = f"approx_top_k_estimate(sketch, {math.ceil(1 / (support - error))})"
    return merged.selectExpr(
        f"inline({top_k_sql}) AS ({item_col}, occurrences)", "total"
    ).filter(f"occurrences >= {threshold!r}D * total")


def compute_arrival_lag(
    posts: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute max and approximate percentile lag to ``landed_at``, in seconds, by creation date."""
    # Creation times are whole seconds, so flooring the landing time floors the difference.
    lag = F.unix_seconds("landed_at") - F.unix_seconds("created_instant")
    quantiles = F.percentile_approx(
        lag, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        posts.filter("created_instant IS NOT NULL")
        .groupBy("date_id")
        .agg(
            F.count("*").alias("arrivals"),
            F.max(lag).alias("max_lag"),
            *(quantiles[i].alias(f"lag_p{p}") for i, p in enumerate(percentiles)),
        )
    )
