"""Helpers for building small inputs and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens import schemas
from postlens.sources.inputs import INPUT_SCHEMAS

BASE_TIME = datetime(2016, 3, 1, 12, tzinfo=timezone.utc)
# Spark config that writes a small table as many files, to simulate a large table.
MANY_SMALL_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 32,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def minutes_after_base(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``BASE_TIME`` (2016-03-01 12:00 UTC)."""
    return BASE_TIME + timedelta(minutes=minutes)


def format_created_at(timestamp: datetime) -> str:
    """Format a timestamp as the feed's ``created_at`` string."""
    return timestamp.strftime("%a %b %d %H:%M:%S +0000 %Y")


def post(
    id, text="malaysia", at=BASE_TIME, author="ana", tags=(), mentions=(), **fields
) -> dict:
    """Build a synthetic post."""
    return {
        "id": id,
        "created_at": format_created_at(at),
        "text": text,
        "user": {"screen_name": author, "name": author},
        "entities": {
            "hashtags": [{"text": tag} for tag in tags],
            "user_mentions": [{"screen_name": name, "name": name} for name in mentions],
        },
    } | fields


def make_staged_rows(posts: Iterable[dict], first_arrival: int = 0) -> list[dict]:
    """Convert posts to staging table rows with sequential arrival numbers."""
    return [
        {"arrival_no": n, "landed_at": BASE_TIME} | p
        for n, p in enumerate(posts, first_arrival)
    ]


def message(
    value: dict | bytes | None, offset: int, at: datetime = BASE_TIME, partition=0
) -> dict:
    """Build a topic message whose payload is a JSON-encoded post or raw bytes."""
    return {
        "received_at": at,
        "topic_partition": partition,
        "msg_offset": offset,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def document(version: int, id: str | None, text: str | None, **fields) -> dict:
    """Build a submitted search document with all required fields."""
    required = {"user_mentions_name": "", "user_screen_name": "ana", "user_name": "Ana"}
    return (
        {"doc_version": version, "id": id, "text": text, "date_id": 20160301}
        | required
        | fields
    )


def make_arrow_table(rows: Iterable[dict | tuple], schema: schemas.Schema) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: schemas.Schema
) -> DataFrame:
    """Build a DataFrame from rows with the given schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def add_parquet_file(
    directory: Path, rows: Iterable[dict | tuple], schema: schemas.Schema
) -> None:
    """Write rows to a new Parquet file in a directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def write_tables(directory: Path, tables: Mapping[str, list]) -> None:
    """Write a full set of input tables, each as two files."""
    for name, schema in INPUT_SCHEMAS.items():
        for part in (0, 1):
            add_parquet_file(
                directory / f"{name}.parquet", tables[name][part::2], schema
            )


@contextmanager
def settings(spark: SparkSession, changed: Mapping) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows its Parquet scans read after data skipping."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the result of ``run_sql`` as sorted tuples."""
    return _to_sorted_rows(run_sql(data_dir, sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the query, ignoring row order."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    actual_rows = rows_of(df)
    expected_rows = _to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(map(_to_utc, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _to_utc(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(timezone.utc) if is_tz_aware else value


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return 1, float(f"{value:.8g}")
    return 1, repr(value) if isinstance(value, list | dict) else value
