"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, each with its offset in the window. A document
that contains a fraction t of the n shingles must contain one of the n - ceil(t * n) + 1 rarest, so
only those are joined with the documents. Each join match gives a candidate window position, which
is then verified by exact word comparison. See Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008).

Full texts are never shuffled. A fixed-size bitmap filter selects the candidate positions to join.
Its false positive rate grows with the benchmark size, but this does not affect the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sanitized_text,
    exclude_docs,
)
from postlens.llm.spans import merge_spans
from postlens.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    concat_ranges,
    split_text_batches,
)
from postlens.operators.relational import (
    evaluate_once,
    join_with_skew_handling,
    salted_join,
)
from postlens.runtime import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

_FILTER_BITS = 25


def find_overlap(
    docs: DataFrame,
    benchmark_items: DataFrame,
    window: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find where windows of ``benchmark_items`` (``item_id``, ``text``) occur in each document.

    ASCII letters are lower-cased, and words are split on non-alphanumeric ASCII. A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter. It matches where a
    document contains at least ``min_containment`` of its shingles at the same relative offsets; a
    value of 1 requires all its words in order.

    Returns one row per document with ``doc_id``, ``n_words``, ``hits`` (matched word index ranges),
    ``n_hit`` (the number of words in those ranges) and the sorted matching ``item_ids``.

    A null or empty text has zero words. Duplicate documents are each reported, while duplicate
    items count once. Documents with a null ID are dropped. Items with a null ID still produce hits
    but are omitted from ``item_ids``. Other columns are ignored.
    """
    if not 0 < min_containment <= 1 or min(window, shingle_words) < 1:
        raise ValueError(
            "min_containment must lie in (0, 1], and both lengths be at least 1"
        )
    texts = select_keyed_texts(docs)
    windows = materialize(
        _build_item_windows(benchmark_items, window, shingle_words), "windows"
    )
    prefixes = materialize(
        _select_prefix_shingles(windows, texts, min_containment), "prefixes"
    )
    probes = materialize(
        _find_candidates(texts, _ShingleFilter(prefixes), window, shingle_words),
        "probes",
    )

    candidates = salted_join(
        probes.filter("shingle IS NOT NULL"), prefixes, ["shingle", "width"]
    )
    matches = (
        _verify_candidates(candidates)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set(F.struct("start", "end")).alias("hits"),
            F.expr("array_distinct(flatten(collect_set(item_ids))) AS ids"),
        )
    )
    all_docs = probes.filter("shingle IS NULL").join(matches, DOCUMENT_KEY, "left")
    merged = evaluate_once(all_docs, hits=merge_spans(F.coalesce("hits", F.array())))
    return merged.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(hits, 0L, (total, hit) -> total + hit.end - hit.start) AS n_hit",
        "hits",
        "sort_array(coalesce(ids, array())) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark_items: DataFrame, **options
) -> DataFrame:
    """Drop documents flagged by ``find_overlap``, including all rows that share a flagged ID."""
    return exclude_docs(
        docs, find_overlap(docs, benchmark_items, **options).filter("n_hit > 0")
    )


class _ShingleFilter:
    """A 4 MiB bitmap filter over ``shingle`` hashes, indexed by the top bits of each hash."""

    def __init__(self, shingles: DataFrame):
        slot_expr = f"shiftrightunsigned(shingle, {64 - _FILTER_BITS})"
        bitmap_words = (
            shingles.groupBy(F.expr(f"{slot_expr} DIV 64 AS word"))
            .agg(
                F.expr(f"bit_or(shiftleft(1L, int({slot_expr} % 64))) AS bits"),
                F.expr("collect_set(width) AS widths"),
            )
            .toArrow()
        )
        bits = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
        bits[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        self._bits = shingles.sparkSession.sparkContext.broadcast(bits.view(np.uint64))
        self._widths = (
            bitmap_words["widths"].combine_chunks().flatten().unique().to_pylist()
        )

    def passing(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(width, positions, hashes)`` of possible matches for each shingle width."""
        for width in self._widths:
            hashes = words.shingle_hashes(width)
            slots = hashes.view(np.uint64) >> (64 - _FILTER_BITS)
            positions = np.flatnonzero(self._bits.value[slots >> 6] >> (slots & 63) & 1)
            positions = positions[words.remaining[positions] >= width]
            yield width, positions, hashes[positions]


def _words(batch: pa.RecordBatch) -> Words:
    return Words.split(batch["text"], NON_ALPHANUMERIC, lower_ascii=True)


def _build_item_windows(
    benchmark_items: DataFrame, window: int, shingle_words: int
) -> DataFrame:
    """Return one row per item window, with its ``phrase`` and ``shingles`` of ``width`` words."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = _words(batch)
            window_sizes = np.minimum(words.counts, window)[words.text_no]
            for size in np.unique(window_sizes).tolist():
                width = min(size, shingle_words)
                starts = np.flatnonzero(
                    (window_sizes == size) & (words.remaining >= size)
                )
                shingle_counts = np.full_like(starts, size - width + 1)
                hashes = words.shingle_hashes(width)[
                    concat_ranges(starts, shingle_counts)
                ]
                shingles = pa.FixedSizeListArray.from_arrays(hashes, size - width + 1)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(words.text_no[starts]),
                        "phrase": words.phrases(starts, np.full_like(starts, size)),
                        "width": np.full(len(starts), width, np.int32),
                        "shingles": shingles.cast(pa.list_(pa.int64())),
                    }
                )

    texts = benchmark_items.select("item_id", sanitized_text().alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        extract_windows,
        f"item_id {id_type}, phrase STRING, width INT, shingles ARRAY<LONG>",
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, min_containment: float
) -> DataFrame:
    """Select each distinct window's prefix: its shingles with the lowest corpus frequency.

    ``min_containment`` sets the prefix length. Each row lists the ``item_ids`` sharing its window.
    """
    shingles = (
        windows.groupBy("phrase", "width", "shingles")
        .agg(F.expr("sort_array(collect_set(item_id)) AS item_ids"))
        .selectExpr(
            "phrase",
            "item_ids",
            "width",
            "size(shingles) + width - 1 AS size",
            f"int(greatest(ceil({min_containment!r}D * size(shingles) - 1e-9), 1)) AS needed",
            "posexplode(shingles) AS (offset, shingle)",
        )
    )
    shingle_filter = _ShingleFilter(
        windows.selectExpr("width", "explode(shingles) AS shingle")
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for _, _, hashes in shingle_filter.passing(_words(batch)):
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
                )

    frequencies = (
        texts.select("text")
        .mapInArrow(count_shingles, "shingle LONG, n LONG")
        .groupBy("shingle")
        .agg(F.expr("sum(n) AS frequency"))
    )
    rarity_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    return (
        join_with_skew_handling(shingles, frequencies, "shingle", "left")
        .withColumn("rarity", F.row_number().over(rarity_window))
        .filter("rarity <= (size - width + 1) - needed + 1 AND frequency > 0")
        .drop("rarity", "frequency")
    )


def _find_candidates(
    texts: DataFrame, shingle_filter: _ShingleFilter, window: int, shingle_words: int
) -> DataFrame:
    """Return positions that may match a prefix ``shingle``, with the context needed to verify them.

    Also emits one row per document with a null ``shingle`` to record its word count.
    """

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = _words(batch)
            documents = batch.select(DOCUMENT_KEY).append_column(
                "n_words", pa.array(words.counts)
            )
            null_columns = [
                pa.nulls(len(documents), field.type) for field in candidate_schema
            ]
            yield pa.record_batch(documents.columns + null_columns, column_names)
            for width, word_idx, hashes in shingle_filter.passing(words):
                context_radius = window - width if width == shingle_words else 0
                words_before = np.minimum(words.position[word_idx], context_radius)
                context_length = words_before + np.minimum(
                    words.remaining[word_idx], width + context_radius
                )
                candidate_columns = [
                    hashes,
                    np.full(len(word_idx), width, np.int32),
                    words.position[word_idx].astype(np.int32),
                    words_before.astype(np.int32),
                    words.phrases(word_idx - words_before, context_length),
                ]
                yield pa.record_batch(
                    documents.take(words.text_no[word_idx]).columns + candidate_columns,
                    column_names,
                )

    candidate_schema = pa.schema(
        {
            "shingle": pa.int64(),
            "width": pa.int32(),
            "position": pa.int32(),
            "words_before": pa.int32(),
            "context": pa.string(),
        }
    )
    column_names = [*DOCUMENT_KEY, "n_words", *candidate_schema.names]
    return texts.mapInArrow(
        probe_batches,
        "doc_id LONG, text_hash INT, n_words LONG,"
        " shingle LONG, width INT, position INT, words_before INT, context STRING",
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window fits in the document and meets the containment threshold."""
    match_count_expr = """size(filter(
        sequence(1, size - width + 1),
        at -> slice(expected, at, width) = slice(actual, at, width)))"""
    return (
        candidates.withColumn("start", F.expr("position - offset"))
        .withColumn("end", F.expr("start + size"))
        .filter("size <= n_words AND start >= 0 AND end <= n_words")
        .transform(
            evaluate_once,
            expected=F.expr("split(phrase, ' ')"),
            actual=F.expr(
                "slice(split(context, ' '), words_before - offset + 1, size)"
            ),
        )
        .filter(f"expected = actual OR {match_count_expr} >= needed")
    )
