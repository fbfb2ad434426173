"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.corpus import only, select_texts, exclude_docs
from postlens.llm.hamming_join import MAX_PAIR_SIZE, find_spanning_edges
from postlens.llm.words import WHITESPACE, Words, split_text_batches
from postlens.operators.graph import find_connected_components
from postlens.operators.relational import salted_join
from postlens.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_STEP = 1 << 16
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a signed 64-bit SimHash ``fingerprint`` for each row.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than
    ``shingle_words`` is a single shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.split(batch["text"], WHITESPACE, lower_ascii=True)
            fingerprints = _majority_bits(
                *_hash_shingles(words, shingle_words), batch.num_rows
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id LONG, fingerprint LONG"
    )


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and the index of its source text."""
    starts = np.flatnonzero((words.remaining >= width) | (words.position == 0))
    hashes = np.empty(len(starts), "<u8")
    for offset in range(0, len(starts), _SHINGLES_PER_STEP):
        chunk = starts[offset : offset + _SHINGLES_PER_STEP]
        shingles = words.phrases(chunk, np.minimum(words.remaining[chunk], width))
        encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED))
        hashes[offset : offset + len(chunk)] = np.fromiter(
            digests, np.uint64, len(chunk)
        )
    return hashes, words.text_no[starts]


def _majority_bits(
    hashes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=num_texts * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=num_texts)[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_pair_size: int = MAX_PAIR_SIZE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id`` (its group's lowest id).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before the join, so many copies cost no more than one document.

    Null and blank texts have fingerprint 0 and are matched like any other. Rows that share an id
    are treated as one document with their minimum fingerprint; ``copies`` is the row count. Rows
    with a null id are dropped. Other columns are ignored.
    """
    doc_fingerprints = materialize(
        compute_fingerprints(docs, shingle_words)
        .groupBy("doc_id")
        .agg(F.expr("min(fingerprint) AS fingerprint"), F.expr("count(*) AS copies")),
        "fingerprints",
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.expr("min(doc_id) AS id")),
        "distinct_fingerprints",
    )
    components = find_connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, max_pair_size)
    )
    component_lookup = distinct_fingerprints.join(
        components, F.expr("id = account"), "left"
    ).selectExpr("fingerprint", "coalesce(community, id) AS component_id")
    return salted_join(doc_fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "copies"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``: the first by id, then by text."""
    groups = near_duplicate_groups(docs, **options)
    duplicates = materialize(
        groups.filter("doc_id != component_id OR copies > 1"), "duplicates"
    )
    row = F.struct(*(docs[f"`{name}`"] for name in docs.columns))
    deduplicated = (
        only(docs, duplicates.filter("doc_id = component_id"))
        .groupBy("doc_id")
        .agg(F.min_by(row, F.coalesce("text", F.lit(""))).alias("row"))
    )
    return exclude_docs(docs, duplicates).union(deduplicated.select("row.*"))
