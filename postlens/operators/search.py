"""Term, phrase, ranked and range search over document tables.

Searches are rows of a table (``schemas.SAVED_SEARCH``), so any number of them can be evaluated with
a single join between query terms and document tokens.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.analyzers import ANALYZERS, tokenize_field, tokenize_query
from postlens.operators.relational import (
    explode_with_positions,
    join_with_skew_handling,
    top_k_per_group,
)
from postlens.runtime import collect_at_most, create_local_df

MAX_COLLECTED_TERMS = 100_000

# ``slot`` is a term's position in the query, which matches once ``needed`` slots are found.
_QUERY_TERM_SCHEMA = {
    "search_id": "BIGINT",
    "field_name": "STRING",
    "match_mode": "STRING",
    "from_date": "BIGINT",
    "until_date": "BIGINT",
    "needed": "INT",
    "slot": "INT",
    "term": "STRING",
    "is_repeat": "BOOLEAN",
}
_DATE_RANGE_FILTER = """(from_date IS NULL OR date_id >= from_date)
                   AND (until_date IS NULL OR date_id <= until_date)"""


def _tokenize_fields(
    docs: DataFrame, fields: Iterable[str], keep: Sequence[str]
) -> DataFrame:
    field_tokens = [
        F.struct(
            F.lit(field).alias("field_name"), tokenize_field(field).alias("tokens")
        )
        for field in fields
    ]
    return (
        docs.select("id", "date_id", *keep, F.inline(F.array(*field_tokens)))
        .withColumn("field_length", F.array_size("tokens"))
        .filter("field_length > 0")
    )


def tokenize(
    docs: DataFrame, fields: Iterable[str] = ANALYZERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per token, with ``field_name``, ``field_length``, ``position``, ``term``."""
    return _tokenize_fields(docs, fields, keep).selectExpr(
        "* EXCEPT (tokens)", "posexplode(tokens) AS (position, term)"
    )


def build_postings(
    docs: DataFrame, fields: Iterable[str] = ANALYZERS, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one posting per document, ``field_name`` and ``term``, with ascending ``positions``."""
    return explode_with_positions(
        _tokenize_fields(docs, fields, keep), "tokens", "term"
    )


class Searches:
    """A batch of tokenised ``schemas.SAVED_SEARCH`` rows that are matched together.

    ``terms`` has one row per term of each search. If there are few enough, they are broadcast and
    also collected to the driver as ``known_terms``; otherwise a regular join is used.
    """

    def __init__(self, searches: DataFrame, max_known_terms: int = MAX_COLLECTED_TERMS):
        self.terms = _extract_query_terms(searches)
        self.fields: list[str] = list(ANALYZERS)
        self.known_terms: list[str] | None = None
        term_rows = collect_at_most(self.terms, max_known_terms)
        if term_rows is not None:
            self.terms = F.broadcast(
                create_local_df(searches.sparkSession, term_rows, _QUERY_TERM_SCHEMA)
            )
            self.fields = sorted({row.field_name for row in term_rows}) or ["id"]
            self.known_terms = sorted({row.term for row in term_rows})

    def tokenize(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Tokenise documents, reading only the searched fields."""
        return tokenize(
            docs, [f for f in self.fields if f in docs.columns] or ["id"], keep
        )

    def asked_for(self, df: DataFrame) -> DataFrame:
        """Keep the tokens or postings whose ``field_name`` and ``term`` appear in any search."""
        return df.join(self.terms, ["field_name", "term"], "left_semi")

    def match_docs(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Tokenise documents and apply ``match_tokens``."""
        return self.match_tokens(self.tokenize(docs, keep), keep)

    def match_tokens(self, tokens: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per search and matching document, given the output of ``tokenize``.

        ``matched_terms`` counts the query terms found. For a phrase, ``occurrences`` counts its
        start positions and ``first_position`` is the earliest.
        """
        hit_keys = ["search_id", "id", "date_id", *keep]
        # A phrase matches when all of its terms imply the same start position.
        start = F.expr("if(match_mode = 'phrase', position - slot, 0) AS start")
        return (
            tokens.join(self.terms, ["field_name", "term"])
            .filter(_DATE_RANGE_FILTER)
            .groupBy(*hit_keys, "needed", start)
            .agg(F.expr("int(count(DISTINCT slot)) AS found"))
            .filter("found >= needed")
            .groupBy(*hit_keys)
            .agg(
                F.expr("max(found) AS matched_terms"),
                F.expr("int(count(*)) AS occurrences"),
                F.expr("min(start) AS first_position"),
            )
        )

    def score_tokens(self, tokens: DataFrame, num_docs: int) -> DataFrame:
        """Return ``search_id``, ``id`` and ``score`` per match. ``tokens`` should be materialised.

        The score is classic TF-IDF: the sum of ``sqrt(tf / length) * (1 + ln(N / (df + 1)))^2``
        over the distinct terms found. ``N`` is ``num_docs``. Both it and ``df`` ignore date bounds.
        """
        term_keys = ["field_name", "term"]
        frequencies = tokens.groupBy(*term_keys, "id", "field_length").agg(
            F.expr("count(*) AS tf")
        )
        idf_weights = frequencies.groupBy(*term_keys).agg(
            F.expr(f"pow(1 + ln({num_docs:d} / (count(*) + 1)), 2) AS rarity")
        )
        scores = (
            join_with_skew_handling(frequencies, idf_weights, term_keys)
            .join(self.terms.filter("NOT is_repeat"), term_keys)
            .groupBy("search_id", "id")
            .agg(F.expr("sum(sqrt(tf / field_length) * rarity) AS score"))
        )
        return scores.join(self.match_tokens(tokens), ["search_id", "id"], "left_semi")


def get_top_hits(scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per search with ``rank_no``, breaking ties by ascending id."""
    # Round to six decimals so floating-point summation order does not break ties.
    return top_k_per_group(scores, ["search_id"], [F.round("score", 6).desc(), "id"], k)


def _extract_query_terms(searches: DataFrame) -> DataFrame:
    return (
        searches.filter("match_mode IN ('any', 'all', 'phrase')")
        .withColumn("tokens", tokenize_query(F.col("field_name"), F.col("query_text")))
        .withColumn(
            "tokens",
            F.expr("if(match_mode = 'phrase', tokens, array_distinct(tokens))"),
        )
        .selectExpr(
            "*",
            "if(match_mode = 'any', 1, size(tokens)) AS needed",
            "posexplode(tokens) AS (slot, term)",
        )
        .withColumn("is_repeat", F.expr("array_position(tokens, term) <= slot"))
        .select(*_QUERY_TERM_SCHEMA)
    )


def filter_by_ranges(docs: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Keep documents within every inclusive ``(low, high)`` range. ``None`` means unbounded."""
    for field, (low, high) in ranges.items():
        if low is not None:
            docs = docs.filter(F.col(field) >= low)
        if high is not None:
            docs = docs.filter(F.col(field) <= high)
    return docs


def get_first_pages(
    docs: DataFrame, sort_orders: Mapping[str, Column], page_size: int
) -> DataFrame:
    """Return the first page per ``sort_name`` with ``rank_no``, breaking ties by id."""
    pages = [
        docs.orderBy(order, "id")
        .limit(page_size)
        .withColumn("sort_name", F.lit(name))
        .withColumn("rank_no", F.row_number().over(Window.orderBy(order, "id")))
        for name, order in sort_orders.items()
    ]
    return reduce(DataFrame.unionByName, pages)
