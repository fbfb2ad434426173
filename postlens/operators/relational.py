"""General-purpose relational operators that are robust to data skew."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.runtime import shuffle_partitions

MAX_BROADCAST_ROWS = 100_000


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Catalyst inlines a column's expression into every filter that uses it, so parsing or random
    forest inference may run many times per row. Passing the values through a one-row generator
    prevents that, while still allowing predicate pushdown on the other columns.
    """
    other_cols = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.withColumns(columns).selectExpr(
        *other_cols, f"inline(array(struct({', '.join(columns)})))"
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def top_k_per_group(
    rows: DataFrame, group_cols: Iterable[str], order_by: Iterable[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_no``.

    For ``k`` up to 1,000 Spark also applies the limit before the shuffle, so even a skewed group
    shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(f"rank_no <= {k:d}")


def latest_per_key(
    rows: DataFrame, key: Iterable[str], version_cols: Iterable[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version_cols``."""
    return top_k_per_group(rows, key, map(F.desc, version_cols), 1).drop("rank_no")


def join_with_skew_handling(
    rows: DataFrame, aggregated: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate that has one row per join key.

    Spark splits a skewed join only when both sides come directly from a shuffle, but it would reuse
    the aggregate's existing partitioning. Rebalancing forces a shuffle and exposes the aggregate's
    actual size, in case it is small enough to broadcast.
    """
    return rows.join(aggregated.hint("rebalance"), key, how)


def salted_join(
    rows: DataFrame, other: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``rows`` to spread them across tasks.

    Keys are counted eagerly, so ``rows`` should be materialised or cheap to compute. A key is hot
    if it has more rows than an average shuffle partition, so there are fewer hot keys than
    partitions. The salt comes from the input partition ID, so even identical rows can be split up.
    Matching rows of ``other`` are replicated for each salt value.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    join_keys = [key] if isinstance(key, str) else key
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in join_keys)
    )
    num_salts = _salt_count(rows, key_hash)
    salt_col = "salt"
    while salt_col in map(str.lower, rows.columns + other.columns):
        salt_col += "_"
    salted = rows.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated = other.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, salt_col], how).drop(salt_col)


def _salt_count(rows: DataFrame, key_hash: Column) -> Column:
    """Return each key's salt count: the average shuffle partitions it would fill, at least 1."""
    counts = rows.groupBy(key_hash.alias("key_hash")).count()
    row_fraction = F.col("count") / counts.select(F.sum("count")).scalar()
    num_salts = F.ceil(row_fraction * shuffle_partitions(rows.sparkSession)).alias(
        "salts"
    )
    # Map lookups are linear scans, so put the hottest keys first and look up only hot keys.
    hot_keys = sorted(
        counts.select(num_salts, "key_hash").filter("salts > 1").collect(), reverse=True
    )
    if not hot_keys:
        return F.lit(1)
    salts_by_key = F.expr(
        f"map({', '.join(f'{hashed}L, {count}' for count, hashed in hot_keys)})"
    )
    return F.when(
        key_hash.isin([hashed for _, hashed in hot_keys]), salts_by_key[key_hash]
    ).otherwise(1)


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``limit`` rows. Runs eagerly and assumes narrow rows.

    Spark would otherwise learn the size only after it has started shuffling the other join side.
    Larger inputs are rebalanced as in ``join_with_skew_handling``.
    """
    head = df.limit(limit + 1).toArrow()
    if head.num_rows > limit:
        return df.hint("rebalance")
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def explode_with_positions(
    rows: DataFrame, array_col: str, value_col: str
) -> DataFrame:
    """Explode a null-free array into one row per distinct value, with its ``positions``.

    Equal values are grouped by sorting within the row, which avoids a shuffle and takes
    ``O(n log n)`` time for an array of any length.
    """
    other_cols = [f"`{name}`" for name in rows.columns if name != array_col]
    return (
        rows.selectExpr(
            *other_cols,
            f"sort_array(transform({array_col}, (item, at) -> struct(item, at))) AS ordered",
        )
        .selectExpr(
            *other_cols,
            "ordered",
            """filter(
                 sequence(0, size(ordered)),
                 i -> NOT get(ordered, i).item <=> get(ordered, i - 1).item) AS edges""",
        )
        .selectExpr(
            *other_cols,
            f"""inline(transform(
                  slice(edges, 2, size(edges)),
                  (stop, run) -> struct(
                    ordered[stop - 1].item AS {value_col},
                    transform(sequence(edges[run], stop - 1), i -> ordered[i].at)
                      AS positions)))""",
        )
    )
