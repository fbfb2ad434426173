"""Read text files as numbered lines without loading whole files into memory."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators.relational import broadcast_if_small
from postlens.runtime import materialize


def tag_with_file(text_df: DataFrame, name_parts: int = 1) -> DataFrame:
    """Select ``file_name``, ``split_start`` and ``line`` from a Spark text source.

    ``file_name`` consists of the last ``name_parts`` components of the file path.
    """
    name_expr = f"substring_index(_metadata.file_path, '/', -{name_parts:d})"
    return text_df.selectExpr(
        # Spark reports paths as URIs, where "+" is literal and must not be decoded as a space.
        f"url_decode(replace({name_expr}, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def with_row_numbers(tagged: DataFrame) -> DataFrame:
    """Add a ``row_no``, consecutive within each split, to unshuffled ``tag_with_file`` output."""
    return tagged.withColumn("row_no", F.monotonically_increasing_id())


def number_lines(df: DataFrame) -> DataFrame:
    """Convert ``with_row_numbers`` output to ``file_name``, ``line_no`` and ``line``.

    A line's number is its position in its split plus the line count of earlier splits, which avoids
    shuffling the lines. The input is read twice and must be materialized or cached: Spark sizes
    splits by the cores available at the time, so a second scan could use different boundaries.
    """
    split_keys = ["file_name", "split_start"]
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("row_no").alias("last_row_no"))
        .select(*split_keys, (running_total - F.col("last_row_no")).alias("shift"))
    )
    return df.join(broadcast_if_small(offsets_df), split_keys).selectExpr(
        "file_name", "row_no + shift AS line_no", "line"
    )


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read numbered lines, naming files by the fewest trailing path components that are unique."""
    df = spark.read.text(list(paths))
    files = {tuple(path.split("/")) for path in df.inputFiles()}
    name_parts = next(
        n for n in count(1) if len({file[-n:] for file in files}) == len(files)
    )
    return number_lines(
        materialize(with_row_numbers(tag_with_file(df, name_parts)), "lines")
    )
