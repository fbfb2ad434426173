"""Text normalisation, tokenization and count features for posts."""

import operator
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII emoticon patterns by category. Saved models depend on these exact patterns, including false
# positives such as "83".
POSITIVE_EMOTICONS = {
    "happy": r"[:;8xX=]'?.?[)D}\]3]|\^.?\^|#.?\)",
}
NEGATIVE_EMOTICONS = {
    "sad": r"[:;]'?.?[(D{\[<Cc#]",
    "angry": r":.?[|@]|>:.?\(",
    "horror": r"D'?:?[<8;:X]|v.?v",
    "embarrassed": r":'?.?\$",
}

# An apostrophe is treated as part of a word when followed by one of these suffixes.
CONTRACTION_ENDINGS = ("s", "t", "d", "m", "ve", "re")


def strip_non_ascii(text: Column) -> Column:
    """Remove every character above U+007F. ASCII-only text skips the regex."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, text).otherwise(F.regexp_replace(text, r"\P{ASCII}+", ""))


def clean_text(text: Column) -> Column:
    """Normalise text to single-spaced words of ASCII letters, digits and contractions.

    Backticks count as apostrophes. Other punctuation is removed, which merges the adjacent words:
    ``well-known`` becomes ``wellknown``. Underscores and stray apostrophes separate words. A word's
    leading digits are dropped, so ``3rd`` becomes ``rd`` while ``b4`` stays. Case is preserved.
    """
    stripped = F.regexp_replace(
        F.replace(text, F.lit("`"), F.lit("'")), r"[^\w' ]+", ""
    )
    stray_apostrophe = f"'(?!{'|'.join(CONTRACTION_ENDINGS)})"
    separated = F.regexp_replace(
        F.replace(stripped, F.lit("_"), F.lit(" ")), stray_apostrophe, " "
    )
    # Prepend a space so the first word needs no special case.
    return F.trim(F.regexp_replace(F.concat(F.lit(" "), separated), r" [ \d]+", " "))


def tokenize_words(ascii_text: Column) -> Column:
    """Split ASCII text into lowercase words, in order. Text with no words gives one empty token."""
    return F.split(clean_text(F.lower(ascii_text)), " ")


def ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams, or an empty array if there are fewer than ``n`` words."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    if n == 1:
        return words
    starts = F.sequence(F.lit(0), F.size(words) - n)
    grams = F.transform(
        starts, lambda pos: F.concat_ws(" ", *(words[pos + i] for i in range(n)))
    )
    return F.when(F.size(words) >= n, grams).otherwise(F.array())


def remove_chars(text: Column, character_class: str) -> Column:
    """Remove the characters that match a regex character class."""
    return F.regexp_replace(text, f"{character_class}+", "")


def count_prefixed_words(ascii_text: Column, prefixes: Sequence[str]) -> Column:
    """Count the words that directly follow one of ``prefixes``, such as ``#`` or ``http://``."""
    return F.regexp_count(
        ascii_text, F.lit("|".join(rf"{re.escape(p)}\w+" for p in prefixes))
    )


def count_emoticons(ascii_text: Column, patterns: Iterable[str]) -> Column:
    """Count emoticons. Patterns are matched independently, so an emoticon may count repeatedly."""
    # (?d) makes the line feed the only character that a dot does not match.
    counts = (
        F.regexp_count(ascii_text, F.lit(f"(?d){pattern}")) for pattern in patterns
    )
    return reduce(operator.add, counts)


def strip_markup(html: Column) -> Column:
    """Remove markup tags, defined as any span from a ``<`` through the next ``>``."""
    return F.regexp_replace(html, "<[^>]*+>", "")
