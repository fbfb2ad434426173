"""Tokenizers for each searchable field. Documents and queries use the same analyzers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PART = r"[\p{L}\p{Nd}_]++"
_WORD = rf"{_WORD_PART}(?:['.]{_WORD_PART})*+"


def whole_value(value: Column) -> Column:
    """Return the value as a single token, or null if it is empty."""
    return F.when(value != "", F.array(value))


def whole_value_lowered(value: Column) -> Column:
    """Return the lowercased value as a single token, or null if it is empty."""
    return F.when(value != "", F.array(F.lower(value)))


def comma_list(value: Column) -> Column:
    """Split on commas and drop empty tokens, without trimming whitespace."""
    return F.array_remove(F.split(value, ","), "")


def comma_list_lowered(value: Column) -> Column:
    """Lowercase, split on commas and drop empty tokens, without trimming whitespace."""
    return comma_list(F.lower(value))


def words_lowered(value: Column) -> Column:
    """Extract lowercased words of letters, digits and underscores, keeping inner ``'`` or ``.``."""
    return F.transform(
        F.regexp_extract_all(value, F.lit(_WORD), 0), lambda word: F.lower(word)
    )


# An analyzer may return null instead of an empty array when a field has no tokens.
ANALYZERS: dict[str, Callable[[Column], Column]] = {
    "id": whole_value,
    "created_at": whole_value,
    "source": whole_value,
    "hashtags": comma_list,
    "user_mentions_screen_name": comma_list,
    "user_mentions_name": comma_list_lowered,
    "text": words_lowered,
    "user_screen_name": whole_value,
    "user_name": whole_value_lowered,
    "user_location": whole_value_lowered,
}


def tokenize_field(field: str) -> Column:
    """Tokenize a document field with its analyzer."""
    return ANALYZERS[field](F.col(field))


def tokenize_query(field_name: Column, query_text: Column) -> Column:
    """Tokenize a query with its target field's analyzer; return null for unknown fields."""
    fields_by_analyzer: dict[Callable[[Column], Column], list[str]] = {}
    for field, analyzer in ANALYZERS.items():
        fields_by_analyzer.setdefault(analyzer, []).append(field)
    return F.coalesce(
        *(
            F.when(field_name.isin(fields), tokenize(query_text))
            for tokenize, fields in fields_by_analyzer.items()
        )
    )
