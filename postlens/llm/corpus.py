"""Selecting, sampling and filtering documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.relational import broadcast_if_small
from postlens.runtime import materialize, shuffle_partitions

# Composite key that distinguishes documents even when different texts share an id.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_SAMPLE_HASH_RANGE = 1 << 53


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop documents with a null ``doc_id``."""
    return docs.filter("doc_id IS NOT NULL")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select non-null ``doc_id``, sanitized ``text`` and any ``extra_cols``."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the ``DOCUMENT_KEY`` columns."""
    return select_texts(docs).withColumn("text_hash", F.hash("text"))


def exclude_docs(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is not in ``excluded_ids``, preserving all columns."""
    return _filter_by_id(docs, excluded_ids, "left_anti")


def only(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``included_ids``, preserving all columns."""
    return _filter_by_id(docs, included_ids, "left_semi")


def _filter_by_id(docs: DataFrame, filter_ids: DataFrame, join_type: str) -> DataFrame:
    ids = broadcast_if_small(materialize(filter_ids.select("doc_id"), "listed_ids"))
    return drop_null_ids(docs).join(ids, docs["doc_id"] == ids["doc_id"], join_type)


def sample_by_hash(df: DataFrame, key: str, target_rows: int, seed: int) -> DataFrame:
    """Sample about ``target_rows`` rows by hashing ``key``, independently of partitioning."""
    return df.filter(
        _sample_hash(key, seed) < target_rows / max(df.count(), 1) * _SAMPLE_HASH_RANGE
    )


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` rows using ``sample_by_hash``.

    Downsample first, so the final limit does not fetch ``limit`` rows from every partition.
    """
    return (
        sample_by_hash(df, key, 2 * limit + 50, seed)
        .orderBy(_sample_hash(key, seed), key)
        .limit(limit)
    )


def _sample_hash(key: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_SAMPLE_HASH_RANGE))


def assign_shards(
    df: DataFrame, key: Column | str, total_rows: int, rows_per_shard: int
) -> DataFrame:
    """Add a ``shard`` column by hashing ``key``, targeting about ``rows_per_shard`` rows each."""
    num_shards = max(
        -(-total_rows // rows_per_shard), shuffle_partitions(df.sparkSession)
    )
    return df.withColumn("shard", F.pmod(F.xxhash64(key), F.lit(num_shards)))
