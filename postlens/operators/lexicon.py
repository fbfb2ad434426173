"""Sentiment lexicon parsing and term score lookups."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.constants import constant_array
from postlens.operators.relational import join_with_skew_handling, salted_join
from postlens.runtime import collect_at_most

LANGUAGES = ("en", "ms")

# Lexicons up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_TERMS = 50_000

_ENTRY_PATTERN = r"^([^,]*), *([+-]?\d{1,9}) *(?:,|\z)"
_ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def parse_lexicon(lines: DataFrame) -> DataFrame:
    """Parse ``term,score`` lines into one ``score`` per ``(lang, term)``.

    Lines without an integer score are ignored. Duplicate terms take the score of their last valid
    line, and ``definitions`` counts the valid lines per term. Terms are not normalised.
    """
    line = F.btrim("line", F.lit(_ASCII_WHITE_SPACE))
    score = F.regexp_extract(line, _ENTRY_PATTERN, 2).try_cast("int")
    return (
        lines.filter(line.rlike(_ENTRY_PATTERN))
        .groupBy("lang", F.regexp_extract(line, _ENTRY_PATTERN, 1).alias("term"))
        .agg(
            F.max_by(score, "line_no").alias("score"), F.count("*").alias("definitions")
        )
    )


@dataclass(frozen=True)
class Lexicon:
    """A sentiment lexicon for one or more languages.

    ``entries`` has the columns ``lang``, ``term`` and ``score``. ``inline`` holds the same rows if
    they are few enough to inline in the query plan, in which case lookups need no join or shuffle.
    """

    entries: DataFrame
    inline: Sequence[NamedTuple] | None

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        languages: Sequence[str] = LANGUAGES,
        max_inline_terms: int = MAX_INLINE_TERMS,
    ) -> "Lexicon":
        """Load the lexicon for ``languages`` from numbered lines."""
        entries = parse_lexicon(lines.filter(F.col("lang").isin(*languages))).drop(
            "definitions"
        )
        inline = collect_at_most(entries, max_inline_terms)
        return cls(entries, inline and sorted(inline))

    def only(self, lang: str) -> "Lexicon":
        """Return this lexicon filtered to one language."""
        inline = (
            None
            if self.inline is None
            else [row for row in self.inline if row.lang == lang]
        )
        return Lexicon(self.entries.filter(F.col("lang") == lang), inline)

    def to_lines(self) -> DataFrame:
        """Serialise this lexicon to lines that round-trip through ``from_lines``."""
        return self.entries.selectExpr(
            "lang", "1L AS line_no", "concat(term, ',', score) AS line"
        )

    def add_scores(self, df: DataFrame, words_col: str, scores_col: str) -> DataFrame:
        """Add ``scores_col``, an array of the non-zero scores of ``words_col`` in each language."""
        if self.inline is None:
            return self._join_scores(df, words_col, scores_col)
        return df.withColumn(
            scores_col, F.flatten(F.transform(words_col, self._inline_scores))
        )

    def _inline_scores(self, word: Column) -> Column:
        # Spark map lookups are linear scans, so hash the terms into buckets of about one key each.
        buckets: list[dict[str, list[int]]] = [{} for _ in range(len(self.inline) + 1)]
        for _, term, score in self.inline:
            if score:
                buckets[zlib.crc32(term.encode()) % len(buckets)].setdefault(
                    term, []
                ).append(score)
        hash_table = constant_array(buckets, "MAP<STRING, ARRAY<INT>>")
        bucket = (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
        return F.coalesce(hash_table[bucket][word], F.array())

    def _join_scores(self, df: DataFrame, words_col: str, scores_col: str) -> DataFrame:
        # Use a hash of the words as the join key, so rows with the same words share one lookup.
        keyed = df.withColumn("words_key", F.sha2(F.to_json(words_col), 256))
        scores_by_key = (
            keyed.select("words_key", F.explode(words_col).alias("term"))
            .transform(salted_join, self.entries.filter("score != 0"), "term")
            .distinct()
            .groupBy("words_key")
            .agg(F.collect_list("score").alias(scores_col))
        )
        return (
            join_with_skew_handling(keyed, scores_by_key, "words_key", "left")
            .withColumn(
                scores_col,
                F.when(F.isnotnull(words_col), F.coalesce(scores_col, F.array())),
            )
            .drop("words_key")
        )
