"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import random
import re
import string

import pyspark
import pytest
from pyspark.sql import functions as F

from postlens.llm import plans
from postlens.llm.randomness import RandomnessModel, build_labelled_samples
from postlens.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows
from tests.support import get_physical_plan, rows_of

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def randomness(spark, sample_dir):
    return RandomnessModel.fit(
        build_labelled_samples(plans.read_corpus_table(spark, sample_dir))
    )


def collect_secret_spans(docs_df, model):
    detections = rows_of(find_secrets(docs_df, model))
    return [
        (doc_id, [(s["kind"], s["start"], s["end"]) for s in spans])
        for doc_id, spans in detections
    ]


def test_known_secret_patterns_match_reference_on_fuzzed_text(spark, randomness):
    rng = random.Random(0)
    fragments = [*"==:  \"'🙂\x01x", "Token", "API_KEY", "passwd", "ſecret"]
    fragments += ["AKIA", "QZ345678", "0a1b" * 4]
    rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(1_500)]
    detections = collect_secret_spans(documents(spark, rows), randomness)
    pattern_matches = [
        (doc_id, [span for span in spans if span[0] != "random"])
        for doc_id, spans in detections
    ]
    assert pattern_matches == [
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    ]


def test_distinguishes_unseen_keys_from_identifiers(spark, randomness):
    rng = random.Random(1)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(200)]
    base36_alphabet = string.ascii_lowercase + string.digits
    keys += ["".join(rng.choices(base36_alphabet, k=32)) for _ in range(200)]
    namespaces = (
        F,
        pyspark.sql.DataFrame,
        pyspark.RDD,
        pyspark.SparkContext,
        pyspark.errors,
        pytest,
    )
    identifiers = sorted(
        {name for namespace in namespaces for name in dir(namespace) if len(name) >= 20}
    )
    flagged = [
        bool(spans)
        for _, spans in collect_secret_spans(
            documents(spark, enumerate(keys + identifiers)), randomness
        )
    ]
    assert len(identifiers) > 50
    assert sum(flagged[: len(keys)]) >= 0.98 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.02 * len(identifiers)


def test_model_scores_reflect_training_labels(spark):
    rows = [("ababab", True), ("aabbaa", False), (None, True), ("ab", None)] * 50
    model = RandomnessModel.fit(
        spark.createDataFrame(rows, "sample STRING, is_random BOOLEAN")
    )
    log_ratios_df = spark.range(1).select(
        *(model.log_ratio(F.lit(s)) for s in ("abababab", "aaaabbbb"))
    )
    alternating_score, repeated_score = log_ratios_df.first()
    assert alternating_score > 0 > repeated_score


def test_redacts_pattern_and_random_secrets_exactly_once(spark, randomness):
    key = "q7Zk2VxP9mWf4TbR8yLc3HsJ"
    rows = [(1, f"🙂 password={key} and {key}."), (2, None), (3, "token = short")]
    docs_df = documents(spark, rows)
    assert collect_secret_spans(docs_df, randomness)[0] == (
        1,
        [("assign", 2, 35), ("random", 40, 64)],
    )
    redacted_df = redact_secrets(docs_df, randomness, "_")
    assert redacted_df.columns == docs_df.columns
    assert rows_of(redacted_df, "doc_id", "text") == [(1, "🙂 _ and _."), *rows[1:]]


def test_finds_no_secrets_in_edge_case_documents(odd_docs):
    model = RandomnessModel.fit(build_labelled_samples(odd_docs))
    assert collect_secret_spans(odd_docs, model) == sorted(
        (doc_id, []) for doc_id, _ in normalize_rows(EDGE_CASE_ROWS)
    )


def test_scans_sample_data_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_rows
):
    report_df = plans.scan_secrets(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
    for (doc_id, text), row in zip(
        sorted(sample_rows), rows_of(report_df), strict=True
    ):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert row == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_handles_empty_input(no_docs):
    assert (
        collect_secret_spans(
            no_docs, RandomnessModel.fit(build_labelled_samples(no_docs))
        )
        == []
    )
