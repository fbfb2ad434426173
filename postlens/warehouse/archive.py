"""The archive of ingested raw files, from which any part of the warehouse can be rebuilt."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.times import date_key, to_local_time
from postlens.operators.relational import broadcast_if_small
from postlens.sources.table import Load, Table


def archive_date(processed_at: Column) -> Column:
    """Convert a processing timestamp to the local date key of its archive partition."""
    return date_key(to_local_time(processed_at))


def to_archive_lines(posts_df: DataFrame) -> DataFrame:
    """Serialize posts that have no source file as archive lines, preserving their lineage."""
    return posts_df.select(
        F.col("origin").alias("file_name"),
        F.col("position").alias("line_no"),
        F.to_json(F.struct(*schemas.POST)).alias("line"),
    )


class Archive(Table):
    """Unmodified raw lines with their file name and line number, partitioned by processing date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schemas.FILE_LINE | {"archive_date": "INT"}, ["archive_date"]
        )

    def add_lines(self, file_lines: DataFrame, load_id: Load | None = None) -> None:
        """Append numbered lines to today's partition."""
        today = archive_date(F.current_timestamp())
        self.append(file_lines.withColumn("archive_date", today), load_id)

    def add_new_files(self, file_lines: DataFrame, processed_at: str) -> None:
        """Append files not yet archived, each under the date of its latest ``processed_at``."""
        new_files = (
            file_lines.groupBy("file_name")
            .agg(archive_date(F.max(processed_at)).alias("archive_date"))
            .join(self.read().select("file_name").distinct(), "file_name", "left_anti")
        )
        self.append(file_lines.join(broadcast_if_small(new_files), "file_name"))
