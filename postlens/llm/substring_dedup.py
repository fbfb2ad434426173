"""Remove word sequences that occur earlier in the corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so data is sharded by content.
The *anchor* of a window of words is its minimum shingle hash, and a *passage* is a run of windows
with the same anchor. Identical windows have the same anchor, so partitioning passages by anchor
co-locates them. A passage with a unique anchor cannot match anything and is not shuffled.

Hashes are used only for partitioning. Matching compares the actual words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.corpus import DOCUMENT_KEY, select_keyed_texts, assign_shards
from postlens.llm.fm_index import FMIndex
from postlens.llm.words import (
    WHITESPACE,
    Words,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from postlens.operators.relational import join_with_skew_handling
from postlens.runtime import materialize

WINDOW_WORDS = 20
PASSAGES_PER_SHARD = 20_000
MAX_PASSAGES_PER_ANCHOR = 256

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SEARCH_RESULT_SCHEMA = "doc_id LONG, text_hash INT, start INT, end INT, text STRING"
_PASSAGE_SCHEMA = f"{_SEARCH_RESULT_SCHEMA}, route LONG, provisional BOOLEAN"
_RESULT_SCHEMA = (
    "doc_id LONG, n_words LONG, n_removed LONG,"
    " removed ARRAY<STRUCT<start: LONG, end: LONG>>, kept_text STRING"
)


def deduplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    passages_per_shard: int = PASSAGES_PER_SHARD,
    max_passages_per_anchor: int = MAX_PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts at an earlier position.

    Words are split on ASCII whitespace. Input positions are ordered by ``doc_id``, then by offset
    within the document. Each output row has ``doc_id``, ``n_words``, ``n_removed``, the ``removed``
    word index ranges, and ``kept_text``: the remaining words joined by spaces.

    To limit skew, an anchor with n > ``max_passages_per_anchor`` passages is salted across sqrt(n)
    shards. Each shard's first occurrences are then compared in a second pass, partitioned by text.

    Null or empty texts have no words, and rows with a null id are dropped. Duplicate rows do not
    match each other and are reported separately; different texts with the same id are ordered by
    hash. Other columns are ignored.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")

    def find_duplicates(df: DataFrame, estimated_rows: int) -> DataFrame:
        sharded = assign_shards(df, "route", estimated_rows, passages_per_shard).drop(
            "route"
        )
        return sharded.groupBy("shard").applyInArrow(
            lambda shard: _find_shard_duplicates(shard, window), _SEARCH_RESULT_SCHEMA
        )

    texts = select_keyed_texts(docs)
    shared_anchors = _materialize_anchors(
        _find_shared_anchors(texts, window, max_passages_per_anchor)
    )
    num_passages, num_salted = (
        shared_anchors.selectExpr("inline(anchors)")
        .selectExpr("count(*)", "count_if(shards > 1)")
        .first()
    )
    # The rest is a single query in which both joins reuse one shuffle of the texts. Ranges resolved
    # in the first pass are carried through the second so that the first pass runs only once.
    first_pass = find_duplicates(
        _extract_passages(texts.join(shared_anchors, "doc_id"), window), num_passages
    ).selectExpr(
        "*",
        "nvl2(text, xxhash64(text), xxhash64(doc_id, start)) AS route",
        "false AS provisional",
    )
    duplicate_ranges = (
        find_duplicates(first_pass, num_passages // 4 + num_salted * window // 4)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("text_hash", "start", "end")).alias("repeats"))
    )
    return (
        texts.join(duplicate_ranges, "doc_id", "left")
        .withColumn(
            "repeats", F.expr("filter(repeats, repeat -> repeat.text_hash = text_hash)")
        )
        .mapInArrow(_remove_duplicate_ranges, _RESULT_SCHEMA)
    )


class _Passages(NamedTuple):
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    may_repeat_itself: np.ndarray


def _split_into_passages(words: Words, window: int) -> _Passages:
    """Group consecutive windows by anchor. Each window belongs to exactly one passage."""
    shingle_words = -(-2 * window // 5)
    shingles_per_window = window - shingle_words + 1
    hashes = words.shingle_hashes(shingle_words)
    min_hashes = hashes.copy()
    is_repeated = np.zeros(len(hashes), bool)
    for shift in range(1, shingles_per_window):
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
        is_repeated[:-shift] |= hashes[:-shift] == hashes[shift:]

    starts = np.flatnonzero(words.remaining >= window)
    anchors = min_hashes[starts]
    is_run_start = (words.position[starts] == 0) | (anchors != np.roll(anchors, 1))
    # Repetitive text can have the same anchor throughout, so cap the passage length.
    offset_in_run = starts - np.maximum.accumulate(np.where(is_run_start, starts, 0))
    bounds = np.append(
        np.flatnonzero(offset_in_run % shingles_per_window == 0), len(starts)
    )
    has_repeats = np.diff(lengths_to_offsets(is_repeated[starts])[bounds]) > 0
    return _Passages(
        starts[bounds[:-1]], np.diff(bounds), anchors[bounds[:-1]], has_repeats
    )


def _find_shared_anchors(texts: DataFrame, window: int, max_passages: int) -> DataFrame:
    """Return each document's candidate duplicate ``anchors`` and the shard count for each."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.split(batch["text"], WHITESPACE)
            passages = _split_into_passages(words, window)
            num_copies = 1 + passages.may_repeat_itself
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        np.repeat(words.text_no[passages.start], num_copies)
                    ),
                    "anchor": np.repeat(passages.anchor, num_copies),
                }
            )

    anchors = texts.mapInArrow(extract_anchors, "doc_id LONG, anchor LONG")
    shared_anchors = (
        anchors.groupBy("anchor")
        .count()
        .filter("count > 1")
        .selectExpr(
            "anchor", f"if(count > {max_passages:d}, ceil(sqrt(count)), 1) AS shards"
        )
    )
    return (
        join_with_skew_handling(anchors, shared_anchors, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "shards")).alias("anchors"))
    )


def _materialize_anchors(anchors: DataFrame) -> DataFrame:
    """Materialize the anchors with shuffle file cleanup enabled, freeing disk space for the texts.

    By default, Spark keeps shuffle files until garbage collection triggers their cleanup.
    """
    conf = anchors.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(anchors, "anchors")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _extract_passages(texts: DataFrame, window: int) -> DataFrame:
    """Extract the passages matching a document's ``anchors``, with ``route`` as the shard key."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.split(batch["text"], WHITESPACE)
            passages = _split_into_passages(words, window)
            anchors = batch["anchors"].flatten()
            shard_counts = anchors.field("shards").take(
                pc.index_in(passages.anchor, anchors.field("anchor"))
            )
            candidate_idx = np.flatnonzero(shard_counts.is_valid())
            shard_counts = shard_counts.drop_null().to_numpy()
            start = passages.start[candidate_idx]
            keys = batch.select(DOCUMENT_KEY).take(words.text_no[start])
            position = words.position[start]
            length = passages.windows[candidate_idx] + window - 1
            salt = (
                (keys["doc_id"].to_numpy() + (position << 20)) * 0x5851F42D4C957F2D
            ) >> 32
            yield pa.record_batch(
                {
                    **dict(zip(DOCUMENT_KEY, keys.columns)),
                    "start": position.astype(np.int32),
                    "end": (position + length).astype(np.int32),
                    "text": words.phrases(start, length),
                    "route": passages.anchor[candidate_idx] + salt % shard_counts,
                    "provisional": shard_counts > 1,
                }
            )

    return texts.mapInArrow(extract_from_batches, _PASSAGE_SCHEMA)


def _find_shard_duplicates(shard: pa.Table, window: int) -> pa.Table:
    """Return the word ranges in a shard that match an earlier position, with null ``text``.

    Unmatched windows of provisional passages are also returned, with ``text`` populated.
    """
    resolved = shard.filter(shard["text"].is_null()).drop_columns(
        ["provisional", "shard"]
    )
    passages = shard.filter(shard["text"].is_valid())
    if not passages.num_rows:
        return resolved
    passages = passages.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    )
    keys = passages.select(DOCUMENT_KEY)
    start = passages["start"].to_numpy()
    is_new_document = np.any(
        [key.to_numpy()[1:] != key.to_numpy()[:-1] for key in keys], axis=0
    )
    positions = lengths_to_offsets(is_new_document) << 32 | start
    words, match_lengths = _matching_statistics(
        passages["text"].combine_chunks(), positions, window
    )

    def build_result(first: np.ndarray, last: np.ndarray, text: pa.Array) -> pa.Table:
        passage_idx = np.searchsorted(words.offsets, first, side="right") - 1
        shift = start[passage_idx] - words.offsets[passage_idx]
        return (
            keys.take(passage_idx)
            .append_column("start", pa.array(first + shift, pa.int32()))
            .append_column("end", pa.array(last + shift + window, pa.int32()))
            .append_column("text", text)
        )

    first, last = _find_marked_runs(words, match_lengths >= window)
    is_provisional = np.repeat(passages["provisional"].to_numpy(), words.counts)
    unmatched = np.flatnonzero(
        is_provisional & (match_lengths < window) & (words.remaining >= window)
    )
    duplicate_ranges = build_result(first, last, pa.nulls(len(first), pa.string()))
    window_texts = words.phrases(unmatched, np.full_like(unmatched, window))
    return pa.concat_tables(
        [resolved, duplicate_ranges, build_result(unmatched, unmatched, window_texts)]
    )


def _matching_statistics(
    texts: pa.Array, positions: np.ndarray, threshold: int
) -> tuple[Words, np.ndarray]:
    """Return the words of position-sorted passages and the longest earlier match length at each.

    Only the first occurrence of each passage is indexed. The index is queried with that occurrence
    and one later copy, since all later copies have the same statistics. Lengths of at least
    ``threshold`` are exact.
    """
    encoded = texts.dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    unique = Words.split(encoded.dictionary, WHITESPACE)

    def gather_words(
        passage_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = unique.counts[text_ids[passage_idx]]
        ids = unique.ids[concat_ranges(unique.offsets[text_ids[passage_idx]], counts)]
        return (
            ids,
            lengths_to_offsets(counts),
            concat_ranges(positions[passage_idx], counts),
        )

    first_idx = np.unique(text_ids, return_index=True)[1]
    query_keys = 2 * text_ids + (positions > positions[first_idx][text_ids])
    _, query_idx, passage_to_query = np.unique(
        query_keys, return_index=True, return_inverse=True
    )
    ids, offsets, query_positions = gather_words(query_idx)
    index = FMIndex(*gather_words(first_idx))
    match_lengths = index.matching_statistics(ids, offsets, query_positions, threshold)
    counts = unique.counts[text_ids]
    word_idx = concat_ranges(offsets[passage_to_query], counts)
    return (
        Words(unique.vocabulary, ids[word_idx], lengths_to_offsets(counts)),
        match_lengths[word_idx],
    )


def _find_marked_runs(words: Words, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values, split at text boundaries."""
    is_first = mask & ((words.position == 0) | ~np.roll(mask, 1))
    is_last = mask & ((words.remaining == 1) | ~np.roll(mask, -1))
    return np.flatnonzero(is_first), np.flatnonzero(is_last)


def _remove_duplicate_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = Words.split(batch["text"], WHITESPACE)
        duplicate_ranges = batch["repeats"].flatten()
        doc_offsets = np.repeat(
            words.offsets[:-1], batch["repeats"].value_lengths().fill_null(0)
        )
        start_counts, end_counts = (
            np.bincount(
                doc_offsets + duplicate_ranges.field(bound).to_numpy(),
                minlength=len(words.ids) + 1,
            )
            for bound in ("start", "end")
        )
        is_duplicate = np.cumsum(start_counts - end_counts)[:-1] > 0
        n_removed = np.diff(lengths_to_offsets(is_duplicate)[words.offsets])
        first, last = _find_marked_runs(words, is_duplicate)
        removed = pa.ListArray.from_arrays(
            np.searchsorted(first, words.offsets).astype(np.int32),
            pa.StructArray.from_arrays(
                [words.position[first], words.position[last] + 1], ["start", "end"]
            ),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": removed,
                "kept_text": words.joined(
                    words.ids[~is_duplicate], words.counts - n_removed
                ),
            }
        )
