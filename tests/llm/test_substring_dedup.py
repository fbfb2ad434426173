import hashlib
import random
import re

import numpy as np
import pytest

from postlens.llm import plans
from postlens.llm.fm_index import FMIndex, WaveletTree
from postlens.llm.substring_dedup import deduplicate_substrings
from postlens.llm.words import lengths_to_offsets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, normalize_rows
from tests.support import get_physical_plan, rows_of, settings


def brute_force_dedup(rows, window=20):
    """Return ``(doc_id, n_words, n_removed, kept_text)`` rows, tracking seen windows in a set."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(normalize_rows(rows))):
        words, removed_positions = re.findall(r"[^\x20\x09-\x0D]+", text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id] = (doc_id, len(words), len(removed_positions), kept_text)
    return sorted(results[doc_id] for doc_id, _ in normalize_rows(rows))


def collect_deduplicated_rows(docs, **options):
    return rows_of(
        deduplicate_substrings(docs, **options),
        "doc_id",
        "n_words",
        "n_removed",
        "kept_text",
    )


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    _, sequence, counts = np.unique(
        rng.zipf(1.3, 20_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 500)
    positions = rng.integers(0, 20_001, 500)
    expected = [
        (sequence[:end] == symbol).sum() for symbol, end in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions).tolist() == expected
    assert tree.bits < -(counts * np.log2(counts / 20_000)).sum() + 20_000


@pytest.mark.parametrize("alphabet", [1, 2, 3, 9])
def test_matching_statistics_are_the_longest_earlier_matches(alphabet):
    rng = np.random.default_rng(alphabet)
    offsets = lengths_to_offsets(rng.integers(1, 25, 20))
    symbols = np.unique(rng.integers(0, alphabet, offsets[-1]), return_inverse=True)[1]
    positions = np.arange(len(symbols))
    suffixes = [
        symbols[i:stop]
        for i, stop in enumerate(np.repeat(offsets[1:], np.diff(offsets)))
    ]

    def common_prefix_length(a, b):
        return int(np.cumprod(a[: len(b)] == b[: len(a)]).sum())

    expected = [
        max((common_prefix_length(s, t) for t in suffixes[:i]), default=0)
        for i, s in enumerate(suffixes)
    ]
    index = FMIndex(symbols, offsets, positions)
    assert index.matching_statistics(symbols, offsets, positions).tolist() == expected
    for threshold in (1, 3, 6):
        lengths = index.matching_statistics(symbols, offsets, positions, threshold)
        assert lengths.clip(threshold - 1).tolist() == [
            max(n, threshold - 1) for n in expected
        ]


def test_edge_case_dedup_matches_brute_force(odd_docs):
    assert collect_deduplicated_rows(odd_docs) == brute_force_dedup(EDGE_CASE_ROWS)


@pytest.mark.parametrize("window, vocabulary", [(1, 900), (7, 3), (20, 2)])
def test_finds_all_duplicates_with_skewed_anchors_and_small_shards(
    spark, window, vocabulary
):
    rng = random.Random(window)
    shared_words = generate_text(0, 26).split()
    rows = [
        (
            n,
            f"{generate_text(n, 30, vocabulary)} {' '.join(shared_words[rng.randrange(12) :])} {generate_text(n, 9)}",
        )
        for n in rng.sample(range(1_000), 120)
    ]
    rows += [
        (2_000 + period, f"{generate_text(period, period)} " * 9)
        for period in range(1, 25)
    ]
    options = {"window": window, "passages_per_shard": 60, "max_passages_per_anchor": 3}
    assert collect_deduplicated_rows(
        documents(spark, rows), **options
    ) == brute_force_dedup(rows, window)


def test_duplicate_span_must_reach_window_size_and_is_reported_as_one_range(spark):
    shared_words = generate_text(1, 30).split()
    rows = enumerate(
        map(
            "\t".join, [shared_words, shared_words[:19], ["a", "b", *shared_words, "c"]]
        ),
        1,
    )
    assert rows_of(
        deduplicate_substrings(documents(spark, rows)), "doc_id", "removed"
    ) == [
        (1, []),
        (2, []),
        (3, [{"start": 2, "end": 32}]),
    ]


def test_sample_dedup_matches_brute_force(spark, sample_dir, sample_rows):
    assert rows_of(plans.dedupe_substrings(spark, sample_dir)) == [
        (*counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in brute_force_dedup(sample_rows)
    ]


def test_text_shuffle_is_reused(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = plans.dedupe_substrings(spark, sample_dir)
        result.collect()
        assert "ReusedExchange" in get_physical_plan(result)


def test_preserves_session_shuffle_cleanup_config(spark, no_docs):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with settings(spark, {conf_key: False}):
        deduplicate_substrings(no_docs)
        assert spark.conf.get(conf_key) == "false"


def test_empty_input_returns_no_rows(no_docs):
    assert collect_deduplicated_rows(no_docs) == []
