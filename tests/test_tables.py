from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from postlens.runtime import scratch_root
from postlens.sources.keyed import KeyedTable, AggregateTable
from postlens.sources.table import WRITES_PER_MERGE, Load, RewriteConflict, Table
from tests.support import (
    MANY_SMALL_FILES_CONF,
    make_df,
    get_physical_plan,
    rows_of,
    count_scanned_rows,
    settings,
)

KEY_VALUE_SCHEMA = {"name": "STRING", "amount": "BIGINT"}
VERSIONED_SCHEMA = KEY_VALUE_SCHEMA | {"version": "INT"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table", KEY_VALUE_SCHEMA, partition_by=["name"])


def test_new_table_has_schema_and_stays_empty_after_empty_append(spark, table):
    assert table.read().dtypes == [("name", "string"), ("amount", "bigint")]
    table.append(table.read())
    assert rows_of(table.read()) == []


def test_retried_load_is_idempotent_across_table_instances(spark, table):
    df = make_df(spark, [("a", 1), (None, 2)], KEY_VALUE_SCHEMA)
    assert table.append(df, Load("job", 0))
    assert table.append(df, Load("job", 1))
    reopened_table = Table(spark, table.path, KEY_VALUE_SCHEMA, ["name"])
    assert not reopened_table.append(df, Load("job", 0))
    assert not reopened_table.append(df, Load("job", 1))
    assert reopened_table.append(df, Load("other job", 0))
    assert rows_of(table.read()) == [(None, 2)] * 3 + [("a", 1)] * 3


def test_failed_rewrite_leaves_table_unchanged(spark, table):
    table.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            table.folders(), table.read().filter("raise_error('stop') IS NULL")
        )
    assert rows_of(table.read()) == [("a", 1)]


def test_rewrite_preserves_other_partitions_concurrent_appends_and_snapshots(
    spark, table
):
    table.append(make_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    target_folders = [
        folder for folder in table.folders() if folder.partition == "name=a"
    ]
    Table(spark, table.path, KEY_VALUE_SCHEMA, ["name"]).append(
        make_df(spark, [("a", 3)], KEY_VALUE_SCHEMA)
    )
    table.replace(target_folders, make_df(spark, [("a", 10)], KEY_VALUE_SCHEMA))

    assert rows_of(table.read()) == [("a", 3), ("a", 10), ("b", 2)]
    assert rows_of(snapshot_df) == [("a", 1), ("b", 2)]
    assert table.obsolete_folders() == [f"{table.path}/{target_folders[0].path}"]
    assert Path(urlparse(table.obsolete_folders()[0]).path).is_dir()
    with pytest.raises(RewriteConflict):
        table.replace(target_folders, make_df(spark, [("a", 20)], KEY_VALUE_SCHEMA))


def test_upsert_keeps_entire_highest_version_row_regardless_of_order(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, tmp_path, VERSIONED_SCHEMA, key=["name"], version=["version"]
    )
    keyed_table.upsert(
        make_df(
            spark,
            [("a", None, 2), ("b", 1, 1), ("b", 2, 2), ("c", 1, 1)],
            VERSIONED_SCHEMA,
        )
    )
    keyed_table.upsert(make_df(spark, [("a", 1, 1), ("c", 3, 3)], VERSIONED_SCHEMA))
    expected = [("a", None, 2), ("b", 2, 2), ("c", 3, 3)]
    assert rows_of(keyed_table.read()) == expected
    assert (
        rows_of(
            keyed_table.lookup(
                make_df(spark, [("a",), ("c",), ("z",)], KEY_VALUE_SCHEMA)
            )
        )
        == expected[::2]
    )
    assert rows_of(keyed_table.lookup(make_df(spark, [], KEY_VALUE_SCHEMA))) == []
    keyed_table.compact()
    assert rows_of(keyed_table.log.read()) == expected


def make_numbered_table(spark, path):
    keyed_table = KeyedTable(
        spark, path, VERSIONED_SCHEMA, key=["name"], version=["version"]
    )
    df = spark.range(100_000, 140_000).selectExpr(
        "string(id) name", "id amount", "1 version"
    )
    for parity in (0, 1):
        keyed_table.upsert(df.filter(f"amount % 2 = {parity}"))
    with settings(spark, MANY_SMALL_FILES_CONF):
        keyed_table.compact()
    return keyed_table


def test_lookup_of_distant_keys_skips_most_of_compacted_table(spark, tmp_path):
    keyed_table = make_numbered_table(spark, tmp_path)
    matched_df = keyed_table.lookup(
        make_df(spark, [("100001",), ("139998",)], KEY_VALUE_SCHEMA)
    )
    assert rows_of(matched_df, "amount") == [(100_001,), (139_998,)]
    assert 2 <= count_scanned_rows(matched_df) < 40_000 / 8


def test_small_upsert_is_merged_on_read_without_shuffling_base_data(spark, tmp_path):
    keyed_table = make_numbered_table(spark, tmp_path)
    keyed_table.upsert(
        make_df(
            spark,
            [("100001", -1, 2), ("100002", -2, 0), (None, -3, 1)],
            VERSIONED_SCHEMA,
        )
    )
    assert "LeftAnti BuildRight" in get_physical_plan(keyed_table.read())
    assert keyed_table.read().count() == 40_001
    assert rows_of(keyed_table.read().filter("amount < 0"), "name") == [
        (None,),
        ("100001",),
    ]


def test_aggregate_table_preserves_totals_across_compaction(spark, tmp_path):
    aggregate_table = AggregateTable(
        spark, tmp_path, VERSIONED_SCHEMA, ["name"], extremes={"version": "min"}
    )
    num_writes = WRITES_PER_MERGE + 2
    for n in [*range(num_writes), 3]:
        deltas = [("rising", 1, n), ("cancelled", (-1) ** n, n)]
        aggregate_table.add(make_df(spark, deltas, VERSIONED_SCHEMA), Load("job", n))
    assert rows_of(aggregate_table.read()) == [("rising", num_writes, 0)]
    assert len(aggregate_table.log.folders()) == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        scratch_root(make_fake_session("yarn", "hdfs:///scratch/")) == "hdfs:///scratch"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_root(make_fake_session(master, None))
