"""Read and write labelled feature rows as CSV and LibSVM, for use with other modelling tools."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas

_CSV_HEADER = ",".join(schemas.TRAINING_ROW)


def write_feature_csv(df: DataFrame, path: str) -> None:
    """Write ``sentiment`` and the 15 features as CSV with a header."""
    df.select(*schemas.TRAINING_ROW).write.csv(path, header=True)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read feature CSV. Header lines are skipped at any position, so files may be concatenated."""
    parsed_row = F.from_csv(
        "value", schemas.to_ddl(schemas.TRAINING_ROW), {"mode": "FAILFAST"}
    )
    lines = spark.read.text(path).filter(~F.col("value").isin(_CSV_HEADER, ""))
    return lines.select(F.inline(F.array(parsed_row)))


def to_labelled_vectors(
    df: DataFrame, feature_cols: Iterable[str] = schemas.FEATURES
) -> DataFrame:
    """Convert feature rows to the ``label`` and ``features`` columns that Spark ML expects."""
    values = F.array(*feature_cols).cast("array<double>")
    return df.select(
        F.col("sentiment").cast("double").alias("label"),
        array_to_vector(values).alias("features"),
    )


def write_libsvm(df: DataFrame, path: str) -> None:
    """Write one ``label index:value ...`` line per feature row, with 1-based indexes."""
    to_labelled_vectors(df).write.format("libsvm").save(path)


def read_libsvm(spark: SparkSession, path: str) -> DataFrame:
    """Read ``label`` and 15-element ``features``, even if trailing features are always zero."""
    return (
        spark.read.format("libsvm")
        .option("numFeatures", len(schemas.FEATURES))
        .load(path)
    )
