"""The insults and credentials in this file are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlens.runtime import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import add_parquet_file, rows_of

BENCHMARK_TEXT = generate_text(77, 25)
LONG_TEXT = generate_text(78, 3_000)
LABELLED_ROWS = [
    (n, f"{generate_text(n, 40)} {'pal' if n % 4 else 'nitwit'}")
    for n in range(100, 300)
]
INJECTED_ROWS = [
    (20, f"{LONG_TEXT} nitwit"),
    (21, LONG_TEXT),
    (22, f"{LONG_TEXT} indeed"),
    (23, f"{generate_text(79, 50)} {BENCHMARK_TEXT.upper()}"),
    (24, "log in with password: hunter2hunter2 today"),
]


def write_corpus(spark, corpus_dir, rows):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in LABELLED_ROWS]
    add_parquet_file(
        corpus_dir / "labels.parquet", labels, {"doc_id": "BIGINT", "toxic": "INT"}
    )
    add_parquet_file(
        corpus_dir / "benchmark.parquet",
        [(1, BENCHMARK_TEXT)],
        {"item_id": "BIGINT", "text": "STRING"},
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline and return the input DataFrame followed by each stage's output."""
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        EDGE_CASE_ROWS + LABELLED_ROWS + INJECTED_ROWS,
    )
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir), name))
    return results


def test_each_stage_drops_only_expected_documents(outputs):
    ids_by_stage = [
        {doc_id for (doc_id,) in rows_of(output_df, "doc_id")} for output_df in outputs
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        {None, 20, *range(100, 300, 4)},
        {2, 3, 6, 22},
        {23},
        set(),
        set(),
    ]
    assert all(output_df.dtypes == outputs[0].dtypes for output_df in outputs[:-1])


def test_packing_uses_redacted_text(outputs, encode):
    redacted_text = "log in with [REDACTED] today"
    assert rows_of(outputs[-2].filter("doc_id = 24"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    token_bytes = np.array(encode(redacted_text) + [0], "<u4").tobytes()
    assert rows_of(outputs[-1].filter("doc_id = 24"), "ids") == [(token_bytes,)]


def test_cli_handles_empty_corpus(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [])
    corpus_pipeline.main([f"--data={corpus_dir}", f"--output={tmp_path}/out"])
    sequences_df = spark.read.parquet(f"{tmp_path}/out")
    assert sequences_df.isEmpty() and "input_ids" in sequences_df.columns
