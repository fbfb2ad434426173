"""Column expressions to find, format and redact text spans.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
All expressions are evaluated per row in the JVM and scale to texts with very many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40

# Matches are delimited with _FENCE. Existing occurrences are first replaced with _STAND_IN.
_FENCE, _STAND_IN = "\x01", "\x02"
_PREFIX_SUM_BLOCK_SIZE = 128
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str, prefilter: str | None = None) -> Column:
    """Find the leftmost non-overlapping matches. ``pattern`` must not match control characters.

    Each match is a span with its ``value`` and the context ``before`` and ``after`` it, truncated
    at ``CONTEXT_CHARACTERS`` or the adjacent match. ``prefilter`` is a cheaper pattern that must
    match every text that ``pattern`` matches.
    """
    sanitized = F.replace(text, F.lit(_FENCE), F.lit(_STAND_IN))
    delimited = F.regexp_replace(sanitized, pattern, f"{_FENCE}$0{_FENCE}")
    matches = bind(F.split(delimited, _FENCE), _parts_to_match_spans)
    return F.when(text.rlike(prefilter or pattern), matches).otherwise(F.array())


def _parts_to_match_spans(parts: Column) -> Column:
    def build_spans(starts: Column) -> Column:
        return F.transform(
            F.filter(_index_range(F.lit(0), F.size(parts)), lambda i: i % 2 == 1),
            lambda i: F.struct(
                starts[i].alias("start"),
                starts[i + 1].alias("end"),
                parts[i].alias("value"),
                F.right(parts[i - 1], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(parts[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return bind(
        bind(F.transform(parts, lambda part: F.length(part)), _exclusive_prefix_sums),
        build_spans,
    )


def _index_range(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def _range_sum(values: Column, start: Column, stop: Column) -> Column:
    return F.aggregate(
        _index_range(start, stop), F.lit(0), lambda acc, i: acc + values[i]
    )


def _exclusive_prefix_sums(values: Column) -> Column:
    """Return the exclusive prefix sums of an array, reusing the sums of complete blocks."""

    def compute_block_offsets(sums: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.size(sums))
        return F.transform(blocks, lambda block: _range_sum(sums, F.lit(0), block))

    def add_partial_sums(block_offsets: Column) -> Column:
        return F.transform(
            values,
            lambda _, i: (
                block_offsets[(i / _PREFIX_SUM_BLOCK_SIZE).cast("int")]
                + _range_sum(values, i - i % _PREFIX_SUM_BLOCK_SIZE, i)
            ),
        )

    block_sums = F.transform(
        _index_range(F.lit(0), (F.size(values) / _PREFIX_SUM_BLOCK_SIZE).cast("int")),
        lambda block: _range_sum(
            values, block * _PREFIX_SUM_BLOCK_SIZE, (block + 1) * _PREFIX_SUM_BLOCK_SIZE
        ),
    )
    return bind(bind(block_sums, compute_block_offsets), add_partial_sums)


def scored_span(kind: Column | str, match: Column, score: Column) -> Column:
    """Convert a match to a span with ``kind``, ``start``, ``end`` and ``score`` fields."""
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        score.cast("double").alias("score"),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans.

    Starts and ends are sorted independently. A gap occurs where a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        def follows_gap(i: Column) -> Column:
            return F.coalesce(F.get(starts, i) > F.get(ends, i - 1), F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda _, i: follows_gap(i)),
            F.filter(ends, lambda _, i: follows_gap(i + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def sort_bounds(span_array: Column) -> Column:
        return F.array(
            F.sort_array(span_array["start"]), F.sort_array(span_array["end"])
        )

    return bind(bind(spans, sort_bounds), lambda bounds: merge(bounds[0], bounds[1]))


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each merged span with ``placeholder``. Return null if there are no spans."""

    def extract_gaps(merged: Column, utf32_bytes: Column) -> Column:
        def extract_gap_before(i: Column) -> Column:
            start = F.coalesce(F.get(merged, i - 1)["end"] * 4, F.lit(0))
            stop = F.coalesce(F.get(merged, i)["start"] * 4, F.length(utf32_bytes))
            segment = F.substring(utf32_bytes, start + 1, stop - start)
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

        return F.transform(F.sequence(F.lit(0), F.size(merged)), extract_gap_before)

    def replace_spans(merged: Column) -> Column:
        # UTF-32 is fixed-width, so a segment can be sliced without scanning from the start.
        gaps = bind(
            F.encode(text, "UTF-32"),
            lambda utf32_bytes: extract_gaps(merged, utf32_bytes),
        )
        return F.when(F.size(merged) > 0, F.array_join(gaps, placeholder))

    return bind(merge_spans(spans), replace_spans)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
