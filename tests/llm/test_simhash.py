import numpy as np
import pytest
import xxhash

from postlens.llm import hamming_join, plans
from postlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, normalize_rows
from tests.support import make_df, rows_of


def compute_reference_fingerprint(text):
    words = text.encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(ids, edges):
    parent = {n: n for n in ids}

    def find(n):
        while parent[n] != n:
            parent[n] = n = parent[parent[n]]
        return n

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in ids}


def find_pairs_within_distance(fingerprints, distance):
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    return ids[
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= distance)
    ].tolist()


def brute_force_clusters(rows):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text)
        for doc_id, text in normalize_rows(rows)
    }
    return sorted(
        (n, fingerprints[n], c)
        for n, c in find_connected_components(
            fingerprints, find_pairs_within_distance(fingerprints, 4)
        ).items()
    )


def generate_clustered_fingerprints(seed):
    """Generate random walks that flip a few bits per step, plus a dense cluster sharing most bits."""
    rng = np.random.default_rng(seed)
    values = set()
    for _ in range(40):
        value = int(rng.integers(0, 2**64, dtype=np.uint64))
        for _ in range(8):
            value ^= sum(1 << int(bit) for bit in set(rng.choice(64, rng.integers(7))))
            values.add(value)
    for _ in range(120):
        values.add(sum(1 << int(bit) for bit in set(rng.choice(range(30, 64), 5))))
    return dict(enumerate(rng.permutation(np.array(list(values), np.uint64)).tolist()))


@pytest.mark.parametrize(
    "distance, max_pair_size", [(0, 1_000), (4, 1_000), (7, 1_000), (4, 40)]
)
def test_trie_join_components_match_brute_force(spark, distance, max_pair_size):
    fingerprints = generate_clustered_fingerprints(distance)
    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in fingerprints.items()
    ]
    fingerprints_df = make_df(
        spark, signed_rows, {"id": "BIGINT", "fingerprint": "BIGINT"}
    )
    edges = rows_of(
        hamming_join.find_spanning_edges(fingerprints_df, distance, max_pair_size)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("count", [1, 10**7, 10**9, 10**11])
def test_some_prefix_mask_excludes_all_differing_bits_at_any_scale(count):
    masks = hamming_join._build_prefix_masks(count, 4)
    rng = np.random.default_rng(0)
    for _ in range(500):
        differing_bits = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_edge_case_groups_match_brute_force(odd_docs):
    actual = rows_of(
        near_duplicate_groups(odd_docs), "doc_id", "fingerprint", "component_id"
    )
    assert [
        (n, value % 2**64, component_id) for n, value, component_id in actual
    ] == brute_force_clusters(EDGE_CASE_ROWS)


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(9, 3_000)
    rows = [
        *EDGE_CASE_ROWS,
        (21, text + " more"),
        (20, text),
        (22, text.upper()),
        (4, "other text"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert rows_of(deduplicated, "doc_id") == [
        (n,) for n in (-7, 1, 4, 5, 8, 9, 10, 20, 2**62)
    ]


def test_sample_groups_match_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (n, f"{value:016x}", component_id)
        for n, value, component_id in brute_force_clusters(sample_rows)
    ]
    assert rows_of(plans.simhash_groups(spark, sample_dir)) == expected


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
