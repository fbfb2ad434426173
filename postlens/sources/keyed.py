"""Merge-on-read tables with one row per key.

Updates are append-only, so their cost does not grow with the table. Rows with the same key are
merged at read time, and merged permanently when small writes are compacted.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from os.path import commonprefix
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.relational import any_of, latest_per_key
from postlens.runtime import collect_at_most
from postlens.schemas import Schema
from postlens.sources.table import Load, Table

MAX_KEY_RANGES = 16
MAX_INSPECTED_KEYS = 20_000
# Maximum total size of delta writes to merge with a much larger base without shuffling the base.
MAX_OVERLAY_BYTES = 8 << 20

Key = TypeVar("Key", int, str)


def compute_covering_ranges(keys_df: DataFrame) -> list[tuple[Key, Key]]:
    """Return a few inclusive ranges covering a numeric or string column, split at its widest gaps.

    Filtering on these ranges enables data skipping with Parquet statistics, e.g. between one old
    id and recent ids. Inputs with more than ``MAX_INSPECTED_KEYS`` values get a single range.
    """
    keys_df = keys_df.toDF("value").dropna()
    key_rows = collect_at_most(keys_df, MAX_INSPECTED_KEYS)
    if key_rows is None:
        return [tuple(keys_df.selectExpr("min(value)", "max(value)").first())]
    keys = sorted({row.value for row in key_rows})

    def score_proximity(index: int) -> int:
        prev_key, key = keys[index - 1], keys[index]
        return (
            len(commonprefix([prev_key, key]))
            if isinstance(key, str)
            else prev_key - key
        )

    splits = sorted(
        sorted(range(1, len(keys)), key=score_proximity)[: MAX_KEY_RANGES - 1]
    )
    return [
        (keys[a], keys[b - 1])
        for a, b in zip([0, *splits], [*splits, len(keys)])
        if a < b
    ]


class _MergeOnReadTable(ABC):
    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, key: Iterable[str]
    ):
        self.log = Table(spark, path, schema)
        self.key = list(key)

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Reduce rows to one per key. Must be commutative and associative."""

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        folders = sorted(self.log.folders(), key=lambda folder: folder.size)
        if len(folders) <= 1:
            return self.log.read(folders)
        *deltas, base = folders
        if sum(folder.size for folder in deltas) > min(
            MAX_OVERLAY_BYTES, base.size // 4
        ):
            return self._combine(self.log.read(folders))
        base_df = self.log.read([base])
        delta_df = self.log.read(deltas)
        changed_keys = F.broadcast(
            delta_df.selectExpr(*(f"{c} AS changed_{c}" for c in self.key))
        )
        join_expr = F.expr(" AND ".join(f"{c} <=> changed_{c}" for c in self.key))
        merged_df = self._combine(
            base_df.join(changed_keys, join_expr, "left_semi").union(delta_df)
        )
        return base_df.join(changed_keys, join_expr, "left_anti").union(merged_df)

    def compact(self) -> None:
        """Compact all writes into one so that subsequent reads need no shuffle."""
        folders = self.log.folders()
        if len(folders) > 1:
            self.log.replace(folders, self.as_one_write(self.log.read(folders)))

    def as_one_write(self, df: DataFrame) -> DataFrame:
        """Merge rows from several writes, clustered so files and pages have narrow key ranges."""
        return (
            self._combine(df)
            .repartitionByRange(*self.key)
            .sortWithinPartitions(*self.key)
        )

    def _update(self, df: DataFrame, load_id: Load | None) -> None:
        if self.log.append(self._combine(df).sortWithinPartitions(*self.key), load_id):
            self.log.merge_similar_writes(self.as_one_write)


class KeyedTable(_MergeOnReadTable):
    """Keeps the latest row for each key, ordered by the ``version`` columns.

    Upserts are idempotent and order-independent: an older version never overwrites a newer one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Iterable[str],
        version: Iterable[str],
    ):
        super().__init__(spark, path, schema, key)
        self.version = list(version)

    def _combine(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.version)

    def upsert(self, df: DataFrame, load_id: Load | None = None) -> None:
        """Upsert rows, fully replacing any older version with the same key."""
        self._update(df, load_id)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose first key column matches a value in ``lookup_df``.

        Only matching rows are merged, and only pages that overlap their key ranges are read.
        """
        key_col, folders = self.key[0], self.log.folders()
        stored_df = self.log.read(folders)
        keys_df = lookup_df.select(key_col)
        if not folders:
            return stored_df
        in_range = any_of(
            F.col(key_col).between(*bounds)
            for bounds in compute_covering_ranges(keys_df)
        )
        matched_df = (
            stored_df.filter(in_range)
            .join(keys_df, key_col, "left_semi")
            .select(*self.log.schema)
        )
        return self._combine(matched_df) if len(folders) > 1 else matched_df


class AggregateTable(_MergeOnReadTable):
    """Keeps running totals per key. Negative deltas retract earlier additions.

    All non-key columns are summed, except those that ``extremes`` maps to ``min`` or
    ``max``. Keys whose sums are all zero are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Iterable[str],
        extremes: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema, key)
        self._functions = {name: "sum" for name in schema if name not in self.key}
        self._functions.update(extremes or {})

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.expr(f"{func}({name}) AS {name}")
            for name, func in self._functions.items()
        ]
        non_zero_checks = [
            f"{name} != 0" for name, func in self._functions.items() if func == "sum"
        ]
        totals_df = df.groupBy(*self.key).agg(*agg_exprs)
        return totals_df.filter(" OR ".join(non_zero_checks)).select(*self.log.schema)

    def add(self, delta_df: DataFrame, load_id: Load) -> None:
        """Add deltas to the totals, unless this load has already been applied."""
        self._update(delta_df, load_id)
