"""Job runtime helpers: scratch space, lineage truncation, caching and concurrent actions."""

import tempfile
import uuid
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from itertools import cycle
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import Schema, to_ddl

T = TypeVar("T")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in the shared scratch space."""
    return f"{scratch_root(spark)}/postlens/{unique_name(prefix)}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch space and return the stored copy.

    The copy survives executor loss and gives the planner accurate sizes for join selection.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared scratch space. Cheaper than ``materialize`` in loops."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly. Otherwise concurrent actions would each compute the rows on
    different executors.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def for_each_with_prefetch(
    spark: SparkSession,
    contexts: Iterable[AbstractContextManager[T]],
    func: Callable[[T], None],
) -> None:
    """Call ``func`` on each context manager's value in order, entering the next concurrently.

    At most two contexts are open at a time. On failure, both are closed and the rest are skipped.
    """
    with ExitStack() as even_stack, ExitStack() as odd_stack:
        pending = []
        for stack, context in zip(cycle([even_stack, odd_stack]), contexts):
            stack.close()
            *_, value = run_concurrently(
                spark, *pending, partial(stack.enter_context, context)
            )
            pending = [partial(func, value)]
        for action in pending:
            action()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that Spark must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_at_most(rows: DataFrame, limit: int) -> list[NamedTuple] | None:
    """Collect all rows as named tuples, or return None if there are more than ``limit``."""
    arrow_table = rows.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        return None
    record_type = namedtuple("Record", arrow_table.column_names)
    return list(map(record_type, *arrow_table.to_pydict().values()))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    columns = dict(zip(schema, zip(*rows)))
    if not columns:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
        ]
        return spark.range(0).selectExpr(*null_exprs)
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
