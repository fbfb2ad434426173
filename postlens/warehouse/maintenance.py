"""Maintenance and repair jobs for the fact table.

Each job writes its new files first and publishes them in one atomic commit, so an interrupted job
loses no data and can be rerun.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators import posts
from postlens.operators.messages import extract_payloads
from postlens.operators.relational import latest_per_key
from postlens.runtime import create_local_df, materialize
from postlens.sources.table import Table
from postlens.warehouse.archive import Archive, to_archive_lines
from postlens.warehouse.fact import (
    SMALL_FILE_BYTES,
    STORED_FACT_SCHEMA,
    FactTable,
    fact_rows,
)

TARGET_FILE_BYTES = 512 << 20


class FactQuarantine(Table):
    """Rows removed from the fact table, each with its original file path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_FACT_SCHEMA | {"file_path": "STRING"})


def compact_partitions(
    fact: FactTable,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[int | None]:
    """Compact multi-file partitions with a small average file size and return their date ids."""
    plan, folders, num_tasks = [], [], 0
    for date_id, partition_folders in fact.days().items():
        num_files = sum(f.files for f in partition_folders)
        total_bytes = sum(f.size for f in partition_folders)
        if num_files > 1 and total_bytes < num_files * small_file_bytes:
            num_output_files = min(
                num_files, math.ceil(total_bytes / target_file_bytes)
            )
            plan.append((date_id, num_tasks, num_output_files))
            folders += partition_folders
            num_tasks += num_output_files
    if plan:
        # Use one task per output file. Hashing on file path and row index avoids skew regardless
        # of the data. The broadcast plan has only one row per calendar day.
        plan_df = create_local_df(
            fact.spark, plan, {"day": "INT", "first_task": "INT", "tasks": "INT"}
        )
        fact_df = fact.read(folders, with_location=True)
        task_id = F.expr(
            "first_task + int(pmod(xxhash64(file_path, row_index), tasks))"
        )
        joined = fact_df.join(F.broadcast(plan_df), F.expr("date_id <=> day"))
        fact.replace(folders, joined.repartitionById(num_tasks, task_id))
    return [date_id for date_id, _, _ in plan]


def deduplicate_posts(fact: FactTable, quarantine: FactQuarantine) -> list[int | None]:
    """Keep only the latest delivery of each post, and move rows with a null id to ``quarantine``.

    Only partitions containing duplicates or null ids are rewritten. Returns their date ids.
    """
    folders_by_date = fact.days()
    affected_dates_df = (
        fact.read(
            [folder for folders in folders_by_date.values() for folder in folders]
        )
        .groupBy("id")
        .agg(
            F.expr("count(*) AS copies"), F.expr("collect_set(struct(date_id)) AS days")
        )
        .filter("copies > 1 OR id IS NULL")
        .selectExpr("inline(days)")
        .distinct()
    )
    affected_dates = [row.date_id for row in affected_dates_df.collect()]
    if folders := [
        folder for date_id in affected_dates for folder in folders_by_date[date_id]
    ]:
        fact_df = fact.read(folders, with_location=True)
        # A previous attempt may have failed after writing to the quarantine.
        quarantined_files = quarantine.read().select("file_path").distinct()
        quarantine.append(
            fact_df.filter("id IS NULL").join(
                quarantined_files, "file_path", "left_anti"
            )
        )
        fact.rewrite(
            folders,
            latest_per_key(fact_df.filter("id IS NOT NULL"), ["id"], schemas.LINEAGE),
        )
    return affected_dates


def backfill(fact: FactTable, archive: Archive, messages: DataFrame) -> None:
    """Insert missing posts from a replayed topic, using the latest message for each post.

    The posts are archived first, so a later rebuild of their partitions preserves them.
    """
    replayed = posts.parse_posts(extract_payloads(messages), "payload").filter(
        "id IS NOT NULL"
    )
    latest = latest_per_key(
        replayed.select(*schemas.MESSAGE_ORDER, *schemas.POST),
        ["id"],
        schemas.MESSAGE_ORDER,
    )
    missing = latest.join(fact.read().select("id").distinct(), "id", "left_anti")
    restored = materialize(
        posts.with_lineage(missing, posts.RESTORED_ORIGIN, "msg_offset"), "backfill"
    )
    # A previous attempt may have failed after writing to the archive.
    archived = archive.read().filter(F.col("file_name") == posts.RESTORED_ORIGIN)
    archive.add_lines(
        to_archive_lines(restored).join(archived, list(schemas.FILE_LINE), "left_anti")
    )
    fact.load(fact_rows(posts.add_local_time_keys(restored)))


def rebuild_days(
    fact: FactTable, archive: Archive, start_date_id: int, end_date_id: int
) -> None:
    """Rebuild an inclusive range of date partitions from the archive.

    The entire archive is scanned, because posts can arrive arbitrarily late.
    """
    folders = [
        folder
        for date_id, partition_folders in fact.days().items()
        if date_id is not None and start_date_id <= date_id <= end_date_id
        for folder in partition_folders
    ]
    archived = posts.prepare_file_posts(archive.read())
    fact.rewrite(
        folders,
        fact_rows(
            archived.filter(F.col("date_id").between(start_date_id, end_date_id))
        ),
    )
