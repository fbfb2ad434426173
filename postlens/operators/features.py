"""Text features for the sentiment models.

These transformations are shared by training and scoring. They all ignore non-ASCII characters and
return nulls for null text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions import text as T
from postlens.operators.lexicon import LANGUAGES, Lexicon
from postlens.operators.relational import evaluate_once, explode_with_positions

# Saved models were trained without counting "https://" links.
LINK_MARKERS = ("http://",)

_POLARITY = (
    "aggregate(scores, 0L, (total, score) -> total + greatest(score, 0)) AS positive_score",
    "aggregate(scores, 0L, (total, score) -> total + least(score, 0)) AS negative_score",
)


def add_char_counts(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``char_length`` and the six character class counts that sum to it."""
    return _add_char_counts(_add_ascii_text(rows, text)).drop("ascii_text")


def add_language_features(
    rows: DataFrame, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Add ``number_of_words`` and the ``positive_score`` and ``negative_score`` of those words.

    Words are deduplicated. A word found in two languages is scored in both, even if the scores have
    opposite signs.
    """
    return _add_language_features(_add_ascii_text(rows, text), lexicon).drop(
        "ascii_text"
    )


def add_social_counts(
    rows: DataFrame, text: str = "text", link_markers: Sequence[str] = LINK_MARKERS
) -> DataFrame:
    """Add counts of the ``hashtags``, ``name_mentions`` and ``urls`` in the text."""
    return (
        _add_ascii_text(rows, text)
        .withColumns(_social_count_columns(link_markers))
        .drop("ascii_text")
    )


def add_emoticon_counts(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the ASCII emoticon counts ``emoji_positive`` and ``emoji_negative``."""
    return (
        _add_ascii_text(rows, text)
        .withColumns(_emoticon_count_columns())
        .drop("ascii_text")
    )


def featurize(rows: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add the 15 model features, in feature vector order."""
    features_df = _add_language_features(
        _add_char_counts(_add_ascii_text(rows, text)), lexicon
    )
    return features_df.withColumns(
        _social_count_columns(LINK_MARKERS) | _emoticon_count_columns()
    ).selectExpr(
        *(f"`{name}`" for name in rows.columns if name not in schemas.FEATURES),
        *schemas.to_cast_exprs(schemas.FEATURES),
    )


def add_distinct_words(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``words``, the distinct tokens of the text used for lexicon lookups."""
    return evaluate_once(_add_ascii_text(rows, text), words=_distinct_words()).drop(
        "ascii_text"
    )


def score_lexicon_polarity(
    rows: DataFrame,
    lexicon: Lexicon,
    languages: Sequence[str] = LANGUAGES,
    text: str = "text",
) -> DataFrame:
    """Return the positive and negative score sums per input row and ``lexicon`` language."""
    return _score_per_language(rows, lexicon, languages, text).selectExpr(
        "* EXCEPT (scores)", *_POLARITY
    )


def lexicon_mean(
    rows: DataFrame,
    lexicon: Lexicon,
    languages: Sequence[str] = LANGUAGES,
    text: str = "text",
) -> DataFrame:
    """Return the ``matched`` word count and ``mean_score`` per row and ``lexicon`` language."""
    return _score_per_language(rows, lexicon, languages, text).selectExpr(
        "* EXCEPT (scores)",
        "array_size(scores) AS matched",
        """try_divide(aggregate(scores, 0L, (total, score) -> total + score), array_size(scores))
           AS mean_score""",
    )


def extract_ngrams(
    rows: DataFrame, sizes: Sequence[int], text: str = "text"
) -> DataFrame:
    """Explode the text into one row per size ``n``, with its ordered word n-grams in ``grams``."""
    tokenized_df = evaluate_once(
        _add_ascii_text(rows, text), words=T.tokenize_words(F.col("ascii_text"))
    )
    structs = [
        F.struct(F.lit(n).alias("n"), T.ngrams(F.col("words"), n).alias("grams"))
        for n in sizes
    ]
    return tokenized_df.select("*", F.inline(F.array(*structs))).drop(
        text, "ascii_text", "words"
    )


def count_ngrams(
    rows: DataFrame, sizes: Sequence[int] = (1, 2), text: str = "text"
) -> DataFrame:
    """Explode the text into one row per ``n`` and distinct ``gram``, with its ``occurrences``."""
    ngrams_df = explode_with_positions(
        extract_ngrams(rows, sizes, text), "grams", "gram"
    )
    return ngrams_df.selectExpr(
        "* EXCEPT (positions)", "bigint(size(positions)) AS occurrences"
    )


def _add_ascii_text(rows: DataFrame, text: str) -> DataFrame:
    return rows.withColumn("ascii_text", T.strip_non_ascii(F.col(text)))


def _add_char_counts(rows: DataFrame) -> DataFrame:
    # Strip each character class in turn and count it by the length difference. Letters are removed
    # first, which leaves little text for the later passes to scan.
    return (
        rows.withColumn(
            "non_letters", T.remove_chars(F.col("ascii_text"), r"\p{Alpha}")
        )
        .withColumn("non_digits", T.remove_chars(F.col("non_letters"), r"\d"))
        .withColumn("signs", T.remove_chars(F.col("non_digits"), r"\s"))
        .selectExpr(
            "* EXCEPT (non_letters, non_digits, signs)",
            "octet_length(ascii_text) AS char_length",
            "octet_length(ascii_text) - octet_length(non_letters) AS letters",
            "octet_length(non_letters) - octet_length(non_digits) AS numbers",
            "octet_length(non_digits) - octet_length(signs) AS spaces",
            "octet_length(signs) - octet_length(replace(signs, '?')) AS questions",
            "octet_length(signs) - octet_length(replace(signs, '!')) AS exclamations",
            "octet_length(replace(replace(signs, '?'), '!')) AS others",
        )
    )


def _distinct_words() -> Column:
    return F.array_distinct(T.tokenize_words(F.col("ascii_text")))


def _add_language_features(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    scored_df = lexicon.add_scores(
        rows.withColumn("words", _distinct_words()), "words", "scores"
    )
    return scored_df.selectExpr(
        "* EXCEPT (words, scores)", "array_size(words) AS number_of_words", *_POLARITY
    )


def _social_count_columns(link_markers: Sequence[str]) -> dict[str, Column]:
    text = F.col("ascii_text")
    prefix_map = {"hashtags": ["#"], "name_mentions": ["@"], "urls": link_markers}
    return {
        name: T.count_prefixed_words(text, prefixes)
        for name, prefixes in prefix_map.items()
    }


def _emoticon_count_columns() -> dict[str, Column]:
    text = F.col("ascii_text")
    return {
        "emoji_positive": T.count_emoticons(text, T.POSITIVE_EMOTICONS.values()),
        "emoji_negative": T.count_emoticons(text, T.NEGATIVE_EMOTICONS.values()),
    }


def _score_per_language(
    rows: DataFrame, lexicon: Lexicon, languages: Sequence[str], text: str
) -> DataFrame:
    scored_df = add_distinct_words(rows, text)
    structs = []
    for i, lang in enumerate(languages):
        scores_col = f"scores_{i}"
        scored_df = lexicon.only(lang).add_scores(scored_df, "words", scores_col)
        structs.append(
            F.struct(F.lit(lang).alias("lexicon"), F.col(scores_col).alias("scores"))
        )
    return scored_df.select(*rows.columns, F.inline(F.array(*structs)))
