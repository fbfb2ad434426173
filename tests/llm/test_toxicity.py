"""Toxicity classifier tests. The insults in this file are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import plans, text_cnn, toxicity
from postlens.llm.text_cnn import HashedTexts, TextCNN, TrainingConfig
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, normalize_rows
from tests.support import make_df, rows_of

LABEL_SCHEMA = {"doc_id": "BIGINT", "toxic": "INT", "text": "STRING", "score": "STRING"}
SCORE_SCHEMA = {"doc_id": "BIGINT", "lang": "STRING", "score": "DOUBLE"}


def hash_texts(texts):
    return HashedTexts.of(pa.array(texts, pa.string()))


def generate_text_with_phrase(seed, phrase):
    words = generate_text(seed, 30, vocabulary=200).split()
    words.insert(random.Random(seed).randrange(31), phrase)
    return " ".join(words)


def test_wide_filters_learn_word_order():
    texts = [
        generate_text_with_phrase(n, "dim wit" if n % 2 else "wit dim")
        for n in range(700)
    ]
    labels = np.arange(700) % 2 == 1
    network = text_cnn.fit([hash_texts(texts[:500])], labels[:500], TrainingConfig())
    scores = TextCNN.from_bytes(network.to_bytes()).predict(hash_texts(texts[500:]))
    assert ((scores > 0.5) == labels[500:]).mean() > 0.95


def test_gradients_equal_finite_differences():
    texts = hash_texts([generate_text(n, 9, 20) for n in range(6)])
    labels = np.arange(6) % 2 == 1
    network = text_cnn.fit([texts], labels, TrainingConfig(steps=3))
    param_names = ("kernels", "kernel_bias", "weights", "bias", "embeddings")
    for name in param_names:
        setattr(network, name, getattr(network, name).astype(np.float64))
    embedding_rows = network.rows_of(texts.buckets)[texts.words]
    grads, row_indices, row_grads = text_cnn.compute_gradients(
        network, embedding_rows, texts.offsets, labels
    )
    grads.append(np.zeros_like(network.embeddings))
    np.add.at(grads[-1], row_indices, row_grads)

    def compute_loss():
        return -np.log(np.abs(network.predict(texts) - ~labels)).mean()

    for param, grad in zip((getattr(network, name) for name in param_names), grads):
        # Weights beyond a filter's width are fixed at zero, so do not perturb them.
        perturbation = (
            1e-7 * np.random.default_rng(0).normal(size=param.shape) * (param != 0)
        )
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (grad * perturbation).sum(), rel=1e-3
        )


def test_scores_full_text_despite_invalid_labels_and_extra_columns(spark):
    rows = [
        (n, generate_text_with_phrase(n, "nitwit" if n % 4 == 0 else "friend"))
        for n in range(100, 300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(100, 300)]
    labels += [(100, 0), (101, 7), (102, None), (None, 1)]
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *rows, (50, generate_text(5, 50_000) + " «NITWIT»")]
    )
    filtered = toxicity.drop_toxic(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert filtered.dtypes == docs.dtypes
    non_toxic_ids = [doc_id for doc_id, _ in normalize_rows(EDGE_CASE_ROWS)] + [
        n for n, _ in rows if n % 4
    ]
    assert rows_of(filtered, "doc_id") == [(n,) for n in sorted(non_toxic_ids)]


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [(n, "x" * 100) for n in range(500)])
    labels = make_df(spark, [(n, n % 2) for n in range(500)], LABEL_SCHEMA)
    assert (
        toxicity.sample_training_examples(docs, labels, max_examples=40).count() == 40
    )
    assert (
        toxicity.sample_training_examples(docs, labels, max_bytes=1_050).count() == 10
    )


def test_thresholds_are_calibrated_per_language(spark):
    class_scores = {
        "shy": (0.02, 0.125),
        "bold": (0.555, 0.9),
        "plain": (0.1, 0.8),
        "rare": (0.01, 0.05),
    }
    rows = [
        (lang, score, toxic)
        for lang, scores in class_scores.items()
        for toxic, score in enumerate(scores)
        for _ in range(3 if lang == "rare" else 20)
    ]
    scores = make_df(
        spark,
        [(n, lang, score) for n, (lang, score, _) in enumerate(rows)],
        SCORE_SCHEMA,
    )
    labels = make_df(
        spark, [(n, toxic) for n, (_, _, toxic) in enumerate(rows)], LABEL_SCHEMA
    )
    thresholds = rows_of(toxicity.calibrate_thresholds(scores, labels))
    assert thresholds == [("bold", 0.56), ("plain", 0.3), ("shy", 0.12)]


def test_held_out_f1_score(spark, large_dir):
    labels = dict(
        rows_of(plans.read_corpus_table(spark, large_dir, "labels"), "doc_id", "toxic")
    )
    scored = rows_of(plans.score_toxicity(spark, large_dir))
    assert len(scored) == plans.read_corpus_table(spark, large_dir).count()
    for doc_id, held_out, score, predicted, threshold, rejected in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert (
            0 <= score <= 1
            and predicted == (score >= 0.3)
            and rejected == (score >= threshold)
        )
    pairs = [(labels[row[0]], row[3]) for row in scored if row[1] and row[0] in labels]
    tp, fn, fp = (pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert 2 * tp / (2 * tp + fn + fp) > 0.9


def test_no_documents_are_rejected_without_labels(spark, odd_docs, no_docs):
    assert toxicity.drop_toxic(
        odd_docs, make_df(spark, [], LABEL_SCHEMA)
    ).count() == len(normalize_rows(EDGE_CASE_ROWS))
    assert (
        toxicity.classify_toxicity(
            no_docs, make_df(spark, [(1, 1)], LABEL_SCHEMA)
        ).count()
        == 0
    )
