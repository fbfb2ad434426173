"""Finding and redacting personal data, in one projection of built-in functions.

A regular expression proposes spans, a validator confirms them, and the words around a span raise or
lower its score.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import checksums, spans
from postlens.llm.corpus import drop_null_ids, sanitized_text, select_texts
from postlens.operators.relational import evaluate_once

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2

# Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_PHONE_WORDS = (
    "phone tel telephone mobile cell call fax telefon handy téléphone teléfono móvil"
)
_SERIAL_WORDS = "order invoice serial tracking isbn sku part"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    A match of ``pattern`` that passes ``confirm`` starts at ``score``. ``supporting`` and
    ``doubting`` are context words, separated by spaces. Texts without ``trigger`` are skipped.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: str = ""
    doubting: str = ""
    trigger: str | None = None


# Possessive repeats and look-behinds keep these patterns linear, and off the stack, on long runs.
# No context brings one of these four kinds under ``MIN_SCORE``.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        supporting="email e-mail mail contact write courriel correo",
        doubting="example sample placeholder",
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        confirm=checksums.is_ipv4_address,
        supporting="ip address host client server login adresse dirección",
        doubting="version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.8,
        confirm=lambda value: checksums.has_digit_count(value, 13, 19)
        & checksums.passes_luhn(value),
        supporting="card credit debit visa mastercard amex cvv kreditkarte carte tarjeta",
        doubting=_SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        confirm=lambda value: checksums.has_digit_count(value, 9, 15),
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
    ),
)
# A kind that starts under ``MIN_SCORE`` is reported only next to a supporting word.
RECOGNIZERS = CORE_RECOGNIZERS + (
    Recognizer(
        "iban",
        rf"\b(?:{_IBAN_PATTERN})\b",
        score=0.9,
        confirm=checksums.passes_mod_97,
        supporting="iban account bank transfer konto compte cuenta",
        trigger="[A-Z][A-Z][0-9][0-9]",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.5,
        confirm=checksums.is_issued_ssn,
        supporting="ssn social security taxpayer",
        doubting=_SERIAL_WORDS,
        trigger="-[0-9][0-9]-",
    ),
    Recognizer(
        "dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        score=0.55,
        confirm=checksums.passes_mod_23,
        supporting="dni nif documento identidad",
        doubting=_SERIAL_WORDS,
        trigger="[0-9]-?[A-Z]",
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        score=0.3,
        confirm=checksums.passes_routing_check,
        supporting="routing aba rtn bank",
        doubting=_SERIAL_WORDS,
        trigger="[0-9][0-9]{8}",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        score=0.3,
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
        trigger="[0-9][ .-][0-9]{4}",
    ),
)


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The spans of a text that reach ``min_score``, by recognizer and then by start."""
    found = F.concat(
        *(_apply_recognizer(text, recognizer) for recognizer in recognizers)
    )
    return F.filter(found, lambda span: span["score"] >= min_score)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``doc_id`` and ``spans`` of ``kind``, ``start``, ``end`` and ``score``, for each document.

    Matches of one kind are leftmost and do not overlap; one that its validator rejects is not tried
    again in part. A null or empty text has no spans, a repeated row is reported again, and a row
    without an id is left out. Other columns are ignored.
    """
    found = personal_data_spans(F.col("text"), recognizers, min_score)
    return evaluate_once(select_texts(docs), spans=found).select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """The documents with personal data replaced. Other texts, null ones too, stay as they are."""
    redacted = spans.bind(
        sanitized_text(),
        lambda text: spans.redact(
            text, personal_data_spans(text, recognizers, min_score), placeholder
        ),
    )
    return drop_null_ids(docs).withColumn("text", F.coalesce(redacted, "text"))


def _apply_recognizer(text: Column, recognizer: Recognizer) -> Column:
    def score(match: Column) -> Column:
        context = F.concat_ws(" ", match["before"], match["after"])
        adjusted = (
            recognizer.score
            + CONTEXT_BONUS * _context_word_indicator(context, recognizer.supporting)
            - CONTEXT_PENALTY * _context_word_indicator(context, recognizer.doubting)
        )
        return spans.scored_span(
            recognizer.kind, match, F.least(F.round(adjusted, 2), F.lit(1))
        )

    matches = spans.find_matches(text, recognizer.pattern, recognizer.trigger)
    if recognizer.confirm:
        matches = F.filter(matches, lambda match: recognizer.confirm(match["value"]))
    return F.transform(matches, score)


def _context_word_indicator(context: Column, words: str) -> Column:
    """1 if the context has one of the words, in any case, and otherwise 0."""
    if not words:
        return F.lit(0)
    return context.rlike(
        rf"(?iU)\b(?:{'|'.join(map(re.escape, words.split()))})\b"
    ).cast("int")
