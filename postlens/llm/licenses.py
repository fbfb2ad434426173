"""License detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization removes differences that do not affect a license's meaning: case, copyright lines,
list numbering, whitespace, punctuation and spelling variants.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.corpus import DOCUMENT_KEY, select_keyed_texts, sanitized_text
from postlens.llm.known_licenses import default_catalog, full_text_digests
from postlens.operators.relational import MAX_BROADCAST_ROWS, evaluate_once
from postlens.runtime import materialize

# Applied before stripping whitespace and punctuation, so "under a GPL" does not match "under AGPL".
EQUIVALENT_PHRASES = {"&": "and", "under a ": "under the "}
# Spelling variants, normalized after stripping whitespace and punctuation.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Both patterns may follow comment markers. Wrapped lines starting with "copyright notice" are kept.
_COPYRIGHT_LINE = r"(?:copyright:? *+(?:\(c\)|[©<\[{]|[0-9]{4})|©|\(c\) *+[0-9]{4}).*+"
_LIST_NUMBER = r"(?:[0-9]{1,2}|[a-h])[.)][ \t]"
_IGNORED_LINE_PREFIX = (
    rf"(?m)^[^\p{{L}}\p{{N}}(©\r\n]*+(?:{_COPYRIGHT_LINE}|\(?{_LIST_NUMBER})"
)
_PUNCTUATION = r"[^\p{L}\p{N}\r\n]++"


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from a folder with one file per license, such as ``Apache-2.0.txt``."""
    name = F.regexp_replace("_metadata.file_name", r"\.(?:txt|md)$", "")
    return (
        spark.read.text(folder, wholetext=True)
        .select(name, "value")
        .toDF("license", "text")
    )


def license_digests(catalog: DataFrame) -> DataFrame:
    """Return one ``license`` per ``digest`` in the catalog, breaking ties by the smallest name."""
    canonical = F.array_join(_canonicalize_lines(sanitized_text()), "")
    return (
        evaluate_once(catalog.filter("license IS NOT NULL"), canonical=canonical)
        .filter("canonical != ''")
        .groupBy(_compute_digest(F.col("canonical")).alias("digest"))
        .agg(F.min("license").alias("license"))
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document against a ``catalog`` of ``license`` and ``text`` rows, of any size.

    The catalog defaults to the texts, notices and digests in ``known_licenses``.

    ``digest`` is the hash of the full canonical text and ``text_license`` is the matching license,
    or null. Individual lines are also matched to detect embedded notices; ``licenses`` is the
    sorted list of all matches. A license with a changed or added word is not detected.

    Null or empty texts match no license, duplicate rows are preserved, and rows with a null id are
    dropped. Other columns are ignored, as are catalog rows with a null or an empty canonical text.
    """
    digests = (
        _built_in_digests(docs.sparkSession)
        if catalog is None
        else license_digests(catalog)
    )
    digest_lookup = materialize(digests, "license_digests")
    if digest_lookup.count() <= MAX_BROADCAST_ROWS:
        digest_lookup = F.broadcast(digest_lookup)
    units = evaluate_once(
        select_keyed_texts(docs), lines=_canonicalize_lines(F.col("text"))
    ).selectExpr(
        *DOCUMENT_KEY,
        "posexplode(array_prepend(lines, array_join(lines, ''))) AS (line_no, unit)",
    )
    return (
        evaluate_once(units, digest=_compute_digest(F.col("unit")))
        .join(digest_lookup, "digest", "left")
        .filter("line_no = 0 OR license IS NOT NULL")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("max(digest) FILTER (WHERE line_no = 0) AS digest"),
            F.expr("max(license) FILTER (WHERE line_no = 0) AS text_license"),
            F.expr("sort_array(collect_set(license)) AS licenses"),
            F.expr("count_if(line_no = 0) AS copies"),
        )
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .select("doc_id", "digest", "text_license", "licenses")
    )


def _built_in_digests(spark: SparkSession) -> DataFrame:
    return license_digests(default_catalog(spark)).unionByName(full_text_digests(spark))


def _canonicalize_lines(text: Column) -> Column:
    """Return non-empty lowercase alphanumeric lines, without copyright lines or list numbering."""
    stripped = F.regexp_replace(F.lower(text), _IGNORED_LINE_PREFIX, "")
    normalized = F.regexp_replace(
        _replace_equivalents(stripped, EQUIVALENT_PHRASES), _PUNCTUATION, ""
    )
    return F.array_remove(
        F.split(F.replace(normalized, F.lit("\r"), F.lit("\n")), "\n"), ""
    )


def _compute_digest(canonical: Column) -> Column:
    return F.sha2(_replace_equivalents(canonical, EQUIVALENT_SPELLINGS), 256)


def _replace_equivalents(text: Column, equivalents: dict[str, str]) -> Column:
    for variant, replacement in equivalents.items():
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    return text
