"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes full Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    decontamination,
    licenses,
    neighbours,
    packing,
    personal_data,
    secret_scan,
    simhash,
    spans,
    substring_dedup,
    token_counts,
    toxicity,
)
from postlens.llm.randomness import RandomnessModel, build_labelled_samples
from postlens.sources.inputs import table_path

TOKEN_LIMIT = 512
QUERY_ID_MODULUS = 100
# Hold out 25% of documents for evaluation; their labels are never used for training.
HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 4 = 2"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {HOLDOUT_PREDICATE}"
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(read_corpus_table(spark, data_dir))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def dedupe_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate word 20-grams; return each document's word counts and remaining-text digest."""
    return substring_dedup.deduplicate_substrings(
        read_corpus_table(spark, data_dir)
    ).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest for the core kinds."""
    detections = personal_data.find_personal_data(read_corpus_table(spark, data_dir))
    return _build_span_report(
        detections, [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS]
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    docs = read_corpus_table(spark, data_dir)
    labels = training_labels(spark, data_dir)
    return toxicity.classify_toxicity(docs, labels).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {toxicity.DEFAULT_THRESHOLD}D) AS predicted",
        "threshold",
        "rejected",
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's canonical digest and the licenses matched by full text or notice."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "digest",
        "text_license",
        "bigint(size(licenses)) AS n_licenses",
        "array_join(licenses, ',') AS licenses",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest for the known patterns."""
    docs = read_corpus_table(spark, data_dir)
    detections = secret_scan.find_secrets(
        docs, RandomnessModel.fit(build_labelled_samples(docs))
    )
    return _build_span_report(detections, list(secret_scan.SECRET_PATTERNS))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over 512 tokens."""
    counts = token_counts.count_tokens(read_corpus_table(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each id divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(vectors, queries).withColumnRenamed(
        "distance", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir)
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    sorted_id_strings = "sort_array(CAST(item_ids AS ARRAY<STRING>))"
    return decontamination.find_overlap(docs, benchmark_items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2(array_join({sorted_id_strings}, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component (min id, Hamming distance <= 4)."""
    return simhash.near_duplicate_groups(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _build_span_report(found: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(spans.format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
