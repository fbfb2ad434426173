import hashlib
import re

import pytest

from postlens.llm import plans
from postlens.llm.decontamination import drop_contaminated, find_overlap
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, normalize_rows
from tests.support import make_df, rows_of

BENCHMARK_ITEM_SCHEMA = {"item_id": "BIGINT", "text": "STRING"}


def tokenize(text):
    return tuple(re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower()))


def build_ngram_index(items, ngram_size):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text or "")
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    return ngram_index


def brute_force_overlap(rows, ngram_index, match_fn=None):
    """Compute ``(doc_id, n_words, n_hit, item_ids)`` by checking every n-gram of every document."""
    results = []
    for doc_id, text in normalize_rows(rows):
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if matched_ids := (match_fn or ngram_index.get)(
                    words[start : start + ngram_size]
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= matched_ids
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(item_ids - {None}))
        )
    return sorted(results)


def collect_overlap(spark, rows, items, **options):
    overlap_df = find_overlap(
        documents(spark, rows), make_df(spark, items, BENCHMARK_ITEM_SCHEMA), **options
    )
    return rows_of(overlap_df, "doc_id", "n_words", "n_hit", "item_ids")


def test_overlap_matches_brute_force_on_edge_cases(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE!"),
        (4, "ha " * 12),
        (5, "ha-ha, ha"),
        (6, "ÜNÏCÖDÉ"),
        (7, "it's endoftext"),
        (8, generate_text(1, 14)),
        (8, generate_text(1, 14)),
        (9, generate_text(1, 6)),
        (10, generate_text(2, 9) + " other"),
        (None, generate_text(3, 30)),
    ]
    assert collect_overlap(spark, EDGE_CASE_ROWS, items) == brute_force_overlap(
        EDGE_CASE_ROWS, build_ngram_index(items, 10)
    )


@pytest.mark.parametrize("min_containment", [1.0, 0.7, 0.5])
def test_prefix_filter_has_no_false_negatives(spark, min_containment):
    rows = [(n, generate_text(n, n % 40, vocabulary=4)) for n in range(120)]
    items = [(n, generate_text(500 + n, 3 + n % 9, vocabulary=4)) for n in range(12)]
    ngram_index = build_ngram_index(items, 8)

    def meets_containment(ngram, window):
        shingle_matches = [
            ngram[i : i + 2] == window[i : i + 2] for i in range(len(window) - 1)
        ]
        return len(ngram) == len(window) and sum(
            shingle_matches
        ) >= min_containment * len(shingle_matches)

    def find_matching_items(ngram):
        return set().union(
            *(
                ids
                for window, ids in ngram_index.items()
                if meets_containment(ngram, window)
            )
        )

    options = {"window": 8, "shingle_words": 2, "min_containment": min_containment}
    assert collect_overlap(spark, rows, items, **options) == brute_force_overlap(
        rows, ngram_index, find_matching_items
    )


def test_handles_passage_shared_by_many_documents_and_items(spark):
    shared_text = generate_text(0, 10)
    rows = [
        (n, f"{generate_text(n, 5)} {shared_text if n % 4 else ''}")
        for n in range(1, 200)
    ]
    items = [(n, f"{shared_text} {generate_text(900 + n, 3)}") for n in range(40)]
    assert collect_overlap(spark, rows, items) == brute_force_overlap(
        rows, build_ngram_index(items, 10)
    )


def test_overlap_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    ngram_index = build_ngram_index(
        rows_of(plans.read_corpus_table(spark, sample_dir, "benchmark")), 10
    )

    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    assert rows_of(plans.benchmark_overlap(spark, sample_dir)) == [
        (doc_id, n_words, n_hit, len(item_ids), hash_item_ids(item_ids), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in brute_force_overlap(
            sample_rows, ngram_index
        )
    ]


def test_handles_empty_corpus_or_benchmark(spark, odd_docs):
    assert collect_overlap(spark, [], [(1, "one")]) == []
    decontaminated_df = drop_contaminated(
        odd_docs, make_df(spark, [], BENCHMARK_ITEM_SCHEMA)
    )
    assert rows_of(decontaminated_df) == rows_of(odd_docs.filter("doc_id IS NOT NULL"))
