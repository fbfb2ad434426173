"""Parquet tables with atomic, idempotent writes.

Plain Parquet cannot safely retry an append or replace a partition: a job that fails midway leaves
duplicate or missing rows. Each write here is therefore an ordinary Spark write to a new folder,
which becomes visible only when a numbered commit file lists it::

    <table>/month_id=201603/date_id=20160301/write_id=<id>/part-....snappy.parquet
    <table>/_commits/000000000007.json

Data is never modified or deleted in place, so rewrites do not affect concurrent readers. Commits
rely on a rename that fails if the destination exists. On file systems without that guarantee, such
as object stores, only one application should write to a table at a time.
"""

import json
import math
import uuid
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas
from postlens.runtime import create_local_df
from postlens.sources.files import Folder

WRITE_ID = "write_id"
# Size-tiered compaction merges this many similarly sized writes into one. Each row is rewritten
# only a few times, and readers scan a few dozen writes per partition however long a stream has run.
WRITES_PER_MERGE = 12

# Spark's folder name for a partition whose value is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROW_LOCATION_SCHEMA = {"file_path": "STRING", "row_index": "BIGINT"}


class Load(NamedTuple):
    """The idempotency key of a load: a writer ID and a sequence number increasing per writer."""

    writer: str
    number: int = 0

    @property
    def name(self) -> str:
        """The ID formatted as ``<writer>-<number>``."""
        return f"{self.writer}-{self.number}"


class DataFolder(NamedTuple):
    """The files added to one partition by a single write."""

    path: str
    files: int
    size: int

    @property
    def partition(self) -> str:
        """The partition path, or an empty string for an unpartitioned table."""
        return self.path.rpartition("/")[0]


class RewriteConflict(RuntimeError):
    """Raised when another job has already replaced some of the folders that this job rewrote."""


class _Commit(NamedTuple):
    number: int
    folders: list[DataFolder]
    loads: dict[str, int]

    def includes(self, load_id: Load | None) -> bool:
        return (
            load_id is not None and self.loads.get(load_id.writer, -1) >= load_id.number
        )


def parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse partition column values from a path of the form ``a=1/b=2``."""
    pairs = (part.split("=", 1) for part in path.split("/"))
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }


class Table:
    """A Snappy-compressed Parquet table with a declared schema, created on first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._commits = Folder(spark, f"{self.path}/_commits")
        self._last_seen = _Commit(0, [], {})

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._latest().number

    def folders(self) -> list[DataFolder]:
        """Return the data folders in the current snapshot."""
        return list(self._latest().folders)

    def has(self, load_id: Load | None) -> bool:
        """Return whether the load has already been committed."""
        return self._latest().includes(load_id)

    def last_loads(self) -> list[Load]:
        """Return the latest committed load ID for each writer."""
        return [Load(*item) for item in self._latest().loads.items()]

    def read(
        self, folders: Sequence[DataFolder] | None = None, with_location: bool = False
    ) -> DataFrame:
        """Read the current snapshot, or only ``folders``. Partition pruning works as usual.

        ``with_location`` adds each row's ``file_path`` and its ``row_index`` in that file.
        """
        folders = self.folders() if folders is None else folders
        location_schema = _ROW_LOCATION_SCHEMA if with_location else {}
        if not folders:
            return create_local_df(self.spark, [], self.schema | location_schema)
        return (
            self.spark.read.schema(schemas.to_ddl(self.schema | {WRITE_ID: "STRING"}))
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/{folder.path}" for folder in sorted(folders)))
            .selectExpr(
                *self.schema, *(f"_metadata.{name}" for name in location_schema)
            )
        )

    def append(self, df: DataFrame, load_id: Load | None = None) -> bool:
        """Append rows. If ``load_id`` is already committed, change nothing and return False."""
        return not self.has(load_id) and self._commit(self._write(df), [], load_id)

    def replace(self, folders: Sequence[DataFolder], df: DataFrame) -> None:
        """Atomically replace ``folders`` with ``df``, preserving concurrent appends."""
        self._commit(self._write(df), folders, None)

    def merge_similar_writes(
        self, transform: Callable[[DataFrame], DataFrame], max_bytes: float = math.inf
    ) -> None:
        """Compact each partition's full size tiers, applying ``transform`` to their rows."""
        tiers = defaultdict(list)
        for folder in self.folders():
            if folder.size <= max_bytes:
                size_tier = int(math.log(folder.size + 1, WRITES_PER_MERGE))
                tiers[folder.partition, size_tier].append(folder)
        to_compact = [
            f for tier in tiers.values() if len(tier) >= WRITES_PER_MERGE for f in tier
        ]
        if to_compact:
            # A conflict means that a concurrent compaction has already done this work.
            with suppress(RewriteConflict):
                self.replace(to_compact, transform(self.read(to_compact)))

    def remove(
        self,
        delete_filter: Callable[[DataFrame], DataFrame],
        keep_filter: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only folders with ``delete_filter`` matches, applying ``keep_filter`` to them."""
        folders = self.folders()
        depth = len(self.partition_by) + 1
        path_expr = f"substring_index(substring_index(file_path, '/', -{depth + 1}), '/', {depth})"
        df = (
            delete_filter(self.read(folders, with_location=True))
            .selectExpr(path_expr)
            .distinct()
        )
        paths = {path for (path,) in df.collect()}
        if affected_folders := [folder for folder in folders if folder.path in paths]:
            self.replace(affected_folders, keep_filter(self.read(affected_folders)))

    def obsolete_folders(self) -> list[str]:
        """List replaced or uncommitted folders for a retention job to delete.

        In-progress writes are also listed, so only delete folders older than a safe threshold.
        """
        paths = self._root.find(
            "/".join(f"{name}=*" for name in [*self.partition_by, WRITE_ID])
        )
        paths += self._root.find("_workspace-*")
        active_paths = {folder.path for folder in self.folders()}
        return [f"{self.path}/{path}" for path in paths if path not in active_paths]

    def _write(self, df: DataFrame) -> list[DataFolder]:
        write_dir = f"{WRITE_ID}=w{uuid.uuid4().hex}"
        writer = df.selectExpr(*schemas.to_cast_exprs(self.schema)).write.option(
            "compression", "snappy"
        )
        if self.partition_by:
            # Spark writers cannot share an output folder, so stage the partitions, then move them.
            with self._root.workspace() as temp_dir:
                writer.partitionBy(*self.partition_by).parquet(
                    f"{self.path}/{temp_dir}/rows"
                )
                paths = self._move_partitions(f"{temp_dir}/rows", write_dir)
        else:
            writer.parquet(f"{self.path}/{write_dir}")
            paths = [write_dir]
        return [DataFolder(path, *self._root.usage(path)) for path in paths]

    def _move_partitions(self, src_dir: str, write_dir: str) -> list[str]:
        paths = []
        for folder in self._root.find(
            "/".join([src_dir, *(f"{c}=*" for c in self.partition_by)])
        ):
            partition = folder.removeprefix(f"{src_dir}/")
            self._root.make(partition)
            paths.append(f"{partition}/{write_dir}")
            self._root.rename(folder, paths[-1])
        return paths

    def _latest(self) -> _Commit:
        """Find the latest commit by binary search. Numbering has no gaps, so listing is avoided."""

        def is_missing(version: int) -> bool:
            return not self._commits.exists(_commit_name(version))

        base, step = self._last_seen.number, 1
        while not is_missing(base + step):
            step *= 2
        if step > 1:
            latest_version = base + bisect(
                range(base + 1, base + step), False, key=is_missing
            )
            commit = _Commit(
                **json.loads(self._commits.read(_commit_name(latest_version)))
            )
            self._last_seen = commit._replace(
                folders=[DataFolder(*f) for f in commit.folders]
            )
        return self._last_seen

    def _commit(
        self,
        added: list[DataFolder],
        removed: Sequence[DataFolder],
        load_id: Load | None,
    ) -> bool:
        removed_set = set(removed)
        while True:
            current = self._latest()
            if current.includes(load_id):
                return False
            if not removed_set <= set(current.folders):
                raise RewriteConflict(self.path)
            commit = _Commit(
                current.number + 1,
                [folder for folder in current.folders if folder not in removed_set]
                + added,
                current.loads | ({load_id.writer: load_id.number} if load_id else {}),
            )
            if self._commits.create(
                _commit_name(commit.number), json.dumps(commit._asdict())
            ):
                self._last_seen = commit
                return True


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"
