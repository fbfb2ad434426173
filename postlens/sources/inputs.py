"""Read input tables, stored as ``<name>.parquet`` in a data folder, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas

INPUT_SCHEMAS = {
    "staged_posts": schemas.STAGED_POST,
    "topic_messages": schemas.MESSAGE,
    "landing_lines": schemas.LANDING_LINE,
    "index_updates": schemas.INDEX_UPDATE,
    "corpus_lines": schemas.CORPUS_LINE,
    "labelled_texts": schemas.LABELLED_TEXT,
    "lexicon_lines": schemas.LEXICON_LINE,
    "model_nodes": schemas.FOREST_NODE,
    "saved_searches": schemas.SAVED_SEARCH,
}

# By default a file stream silently skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Approximate micro-batch input limit per core, so a backlog is processed incrementally.
_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return read_parquet(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Stream Parquet files from a folder or glob in micro-batches of bounded size."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return (
        spark.readStream.schema(schemas.to_ddl(schema))
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table from the beginning."""
    # A file stream rejects a single-file path but accepts a glob that matches a file or folder.
    return stream_parquet(
        spark, table_path(data_dir, f"{{{name}}}"), INPUT_SCHEMAS[name]
    )
