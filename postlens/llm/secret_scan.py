"""Finding and redacting credentials, in one projection of built-in functions.

Known shapes are always reported. Any other long token is reported as ``random`` if a
``RandomnessModel`` finds it likelier to be a generated key than an identifier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import spans
from postlens.llm.corpus import drop_null_ids, sanitized_text, select_texts
from postlens.llm.randomness import RandomnessModel
from postlens.operators.relational import evaluate_once

# A value assigned to a telling name, a cloud access key id, and a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
    r"([A-Za-z0-9+/_.=-]++)",
    "access": "AKIA[A-Z0-9]{12,}+",
    "hex": "[0-9a-f]{32,}+",
}
MIN_ASSIGNED_CHARACTERS = 8
LONG_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
# Placeholders such as a row of x's look like no identifier, but have too few different characters.
MIN_DISTINCT_CHARACTERS = 8
MIN_LOG_RATIO = 0.5

_KINDS = [*SECRET_PATTERNS, "random"]


def secret_spans(
    text: Column, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """The secrets of a text, by start and then by kind. ``score`` is the model's ratio."""

    def candidates(kind: str, pattern: str) -> Column:
        return F.transform(
            spans.find_matches(text, pattern),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(_KINDS.index(kind)).alias("precedence"),
                F.lit(kind).alias("kind"),
                match["end"].alias("end"),
                F.regexp_extract(match["value"], pattern, int(kind == "assign")).alias(
                    "secret"
                ),
            ),
        )

    def is_substantial(match: Column) -> Column:
        distinct = F.size(F.array_distinct(F.split(match["secret"], "")))
        return F.when(
            match["kind"] == "random", distinct >= MIN_DISTINCT_CHARACTERS
        ).otherwise(F.length(match["secret"]) >= MIN_ASSIGNED_CHARACTERS)

    patterns = SECRET_PATTERNS | {"random": LONG_TOKEN_PATTERN}
    proposed = F.filter(
        F.concat(*(candidates(*item) for item in patterns.items())), is_substantial
    )
    scored = F.transform(
        F.sort_array(proposed),
        lambda match: spans.scored_span(
            match["kind"], match, model.log_ratio(match["secret"])
        ),
    )

    def worth_reporting(found: Column) -> Column:
        def is_known(span: Column, at: Column) -> Column:
            before = F.get(found, at - 1)
            return F.coalesce(before["end"] >= span["end"], F.lit(False))

        return F.filter(
            found,
            lambda span, at: (
                (span["kind"] != "random")
                | (span["score"] >= min_log_ratio) & ~is_known(span, at)
            ),
        )

    return spans.bind(scored, worth_reporting)


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """``doc_id`` and ``spans`` of ``kind``, ``start``, ``end`` and ``score``, for each document.

    An ``assign`` span includes the name. A random token inside the span before it is not reported
    again. A null or empty text has no spans, a repeated row is reported again, and a row without an
    id is left out. Other columns are ignored.
    """
    found = secret_spans(F.col("text"), model, min_log_ratio)
    return evaluate_once(select_texts(docs), spans=found).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    placeholder: str = "[REDACTED]",
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """The documents with their secrets replaced. Other texts, null ones too, stay as they are."""
    redacted = spans.bind(
        sanitized_text(),
        lambda text: spans.redact(
            text, secret_spans(text, model, min_log_ratio), placeholder
        ),
    )
    return drop_null_ids(docs).withColumn("text", F.coalesce(redacted, "text"))
