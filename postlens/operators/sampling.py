"""Deterministic random splits, samples and orderings.

Randomness comes from hashing a seed with a row's ID columns, which must be unique and non-null.
Results are therefore stable across repartitioning and task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_SEED = 1234

_HASH_BITS = 60
# Hashes are counted in 4,096 buckets per level.
_BUCKET_BITS = 12
_TOP_SHIFT = _HASH_BITS - _BUCKET_BITS
# A bucket up to this size is searched with one top-k pass; a larger one is subdivided first.
_MAX_SEARCHED_ROWS = 100_000


def sampling_hash(ids: Sequence[str], seed: int) -> Column:
    """Return a uniformly distributed 60-bit hash for each row."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *ids), 64 - _HASH_BITS
    )


def split_random(
    rows: DataFrame,
    ids: Sequence[str],
    train_share: float = 0.7,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``split``: ``train`` with independent probability ``train_share``, otherwise ``test``."""
    is_train = sampling_hash(ids, seed) < int(train_share * 2**_HASH_BITS)
    return rows.withColumn("split", F.when(is_train, "train").otherwise("test"))


def assign_folds(
    rows: DataFrame, ids: Sequence[str], num_folds: int, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``fold``, uniformly distributed from 0 to ``num_folds - 1``."""
    return rows.withColumn("fold", (sampling_hash(ids, seed) % num_folds).cast("int"))


class RandomOrder:
    """A random ordering that selects its first ``k`` rows without a full sort or shuffle.

    The ``k``-th row is found by radix selection: count hashes per bucket, then descend into the
    bucket containing it. Two levels are enough for a trillion rows, and only ID columns are read.
    """

    def __init__(
        self,
        rows: DataFrame,
        ids: Sequence[str],
        seed: int,
        max_searched_rows: int = _MAX_SEARCHED_ROWS,
    ):
        self._key = F.struct(sampling_hash(ids, seed).alias("draw"), *ids)
        self._keys = rows.select(self._key.alias("key"))
        self._max_searched_rows = max_searched_rows
        self._top_counts = self._bucket_counts(self._keys, _TOP_SHIFT)
        self.size = sum(count for _, count in self._top_counts)

    def among_first(self, k: int) -> Column:
        """Return a predicate that is true for the first ``k`` rows."""
        if k <= 0 or k >= self.size:
            return F.lit(k > 0)
        keys = self._keys
        shift = _TOP_SHIFT
        counts = self._top_counts
        while True:
            for bucket, count in counts:
                if k <= count:
                    break
                k -= count
            keys = keys.filter(f"shiftright(key.draw, {shift}) = {bucket}")
            if count <= self._max_searched_rows or shift == 0:
                break
            shift -= _BUCKET_BITS
            counts = self._bucket_counts(keys, shift)
        cutoff_key = keys.orderBy("key").offset(k - 1).first().key
        return self._key <= F.struct(*map(F.lit, cutoff_key)).cast(
            keys.schema["key"].dataType
        )

    @staticmethod
    def _bucket_counts(keys: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(keys.groupBy(F.shiftright("key.draw", shift)).count().collect())


def split_exact(
    rows: DataFrame, ids: Sequence[str], train_percent: int = 80, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``split``: ``train`` for exactly ``train_percent`` of rows (floored), else ``test``."""
    order = RandomOrder(rows, ids, seed)
    is_train = order.among_first(order.size * train_percent // 100)
    return rows.withColumn("split", F.when(is_train, "train").otherwise("test"))


def assign_disjoint_samples(
    candidates: DataFrame, ids: Sequence[str], sizes: Mapping[str, int], seed: int
) -> Column:
    """Return the name of each candidate's sample, or null if it is not sampled.

    The samples have exactly the given sizes. If there are too few candidates, all are assigned and
    the sizes are scaled down proportionally.
    """
    order = RandomOrder(candidates, ids, seed)
    requested = sum(sizes.values())
    available = min(order.size, requested)
    assignments, cumulative_size = [], 0
    for name, size in sizes.items():
        cumulative_size += size
        assignments.append(
            F.when(order.among_first(cumulative_size * available // requested), name)
        )
    return F.coalesce(*assignments)


def add_random_ranks(
    rows: DataFrame, ids: Sequence[str], group_col: str, seed: int
) -> DataFrame:
    """Add a uniformly random, 1-based ``rank`` per group of the low-cardinality ``group_col``.

    Rows are numbered within hash buckets and offset by the sizes of the preceding buckets, so no
    single task has to process a whole group. At most 4,096 rows per group are broadcast.
    """
    bucket_keys = [group_col, "bucket"]
    hashed = rows.withColumn("draw", sampling_hash([group_col, *ids], seed))
    hashed = hashed.withColumn("bucket", F.shiftright("draw", _TOP_SHIFT))
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("bucket")
    ) - F.col("count")
    offsets = (
        hashed.groupBy(*bucket_keys).count().select(*bucket_keys, offset.alias("shift"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw", *ids)
    )
    return (
        hashed.join(F.broadcast(offsets), bucket_keys)
        .withColumn("rank", F.col("shift") + rank_in_bucket)
        .select(*rows.columns, "rank")
    )
