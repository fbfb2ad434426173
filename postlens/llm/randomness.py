"""Distinguish random strings from identifiers using two character-level Markov chains.

Training and scoring use only built-in Spark functions. The model stores one value per character
bigram, so its size does not depend on the data.
"""

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.corpus import bounded_sample, select_texts
from postlens.llm.spans import bind

# Characters used in keys and identifiers. State 0 is the start of a string, or any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
NUM_STATES = len(ALPHABET) + 1

# The alphabets that generated keys are commonly drawn from.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
)
# Words that are common in source code identifiers but may be missing from a prose corpus.
PROGRAM_WORDS = """
    abstract access account adapter add address application array async attribute authentication
    background batch block buffer build button cache callback change check class client column
    command component config connection context controller convert count create current database
    default delete description dialog directory display document download element encoding engine
    environment error event exception execute export factory field file filter find format function
    generate get global group handler header helper http image implementation import index
    initialize input instance interface item java job json key layout length library list listener
    load local logger manager map maximum message method model module name network node notification
    number object offset option output package page parameter parse path permission platform policy
    process project property provider proxy public query queue read record remove render repository
    request resource response result schema search security select server service session set size
    source start state status storage stream string system table task template test text thread
    timeout transaction type update user util validate value version view window worker write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> "RandomnessModel":
        """Fit the model by counting the transitions in ``sample`` per ``is_random`` label.

        Rows containing a null are ignored. With no samples, every string gets a log ratio of 0.
        """
        transition_counts = (
            samples.filter("is_random IS NOT NULL")
            .select(
                "is_random",
                F.explode(_transitions(F.col("sample"))).alias("transition"),
            )
            .groupBy("is_random", "transition")
            .count()
        )
        counts = {label: [smoothing] * NUM_STATES**2 for label in (True, False)}
        for is_random, transition, count in transition_counts.collect():
            counts[is_random][transition] += count
        random_ll = _log_likelihoods(counts[True])
        identifier_ll = _log_likelihoods(counts[False])
        return cls(tuple(round(a - b, 3) for a, b in zip(random_ll, identifier_ll)))

    def log_ratio(self, value: Column) -> Column:
        """Return the mean log-likelihood ratio per character. Positive means more likely random."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "ARRAY<DOUBLE>")
        total = F.aggregate(
            _transitions(value), F.lit(0.0), lambda acc, i: acc + lookup[i]
        )
        return total / F.greatest(F.length(value), F.lit(1))


def _transitions(value: Column) -> Column:
    def encode_bigrams(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * NUM_STATES
            + state,
        )

    return bind(
        F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c)),
        encode_bigrams,
    )


def _log_likelihoods(counts: list[float]) -> list[float]:
    totals = [
        sum(counts[state * NUM_STATES : (state + 1) * NUM_STATES])
        for state in range(NUM_STATES)
    ]
    return [math.log(count / totals[i // NUM_STATES]) for i, count in enumerate(counts)]


def build_labelled_samples(
    docs: DataFrame, per_source: int = 10_000, max_documents: int = 1_000, seed: int = 0
) -> DataFrame:
    """Build synthetic training rows (``sample``, ``is_random``) for users without labelled data.

    Three sources contribute up to ``per_source`` rows each: generated keys, identifiers built from
    programming words, and identifiers built from the words of up to ``max_documents`` documents.
    The last source covers the spelling patterns of the languages in the corpus.
    """
    spark = docs.sparkSession
    phrases = _generate_program_phrases(spark, per_source, seed).union(
        _sample_corpus_phrases(docs, per_source, max_documents, seed)
    )
    identifiers = phrases.select(
        _format_as_identifier(F.col("phrase"), seed), F.lit(False)
    )
    keys = _generate_random_keys(spark, per_source, seed).withColumn(
        "is_random", F.lit(True)
    )
    return keys.union(identifiers)


def _hash_to_index(num_choices: Column | int, *keys: Column | str | int) -> Column:
    """Hash the keys to a deterministic index from 0 to ``num_choices - 1``."""
    return F.pmod(F.xxhash64(*map(F.lit, keys)), F.lit(num_choices)).cast("int")


def _generate_random_keys(spark: SparkSession, count: int, seed: int) -> DataFrame:
    row_id = F.col("id")
    alphabet = F.array(*map(F.lit, KEY_ALPHABETS))[
        _hash_to_index(len(KEY_ALPHABETS), seed, row_id)
    ]
    characters = F.transform(
        F.sequence(F.lit(1), F.lit(32)),
        lambda i: F.substring(
            alphabet, _hash_to_index(F.length(alphabet), seed, row_id, i) + 1, 1
        ),
    )
    return spark.range(count).select(F.array_join(characters, "").alias("sample"))


def _generate_program_phrases(spark: SparkSession, count: int, seed: int) -> DataFrame:
    words = F.split(F.lit(" ".join(PROGRAM_WORDS)), " ")
    sampled = [
        words[_hash_to_index(len(PROGRAM_WORDS), seed, F.col("id"), i)]
        for i in range(3)
    ]
    return spark.range(count).select(F.concat_ws(" ", *sampled).alias("phrase"))


def _sample_corpus_phrases(
    docs: DataFrame, count: int, max_documents: int, seed: int
) -> DataFrame:
    trigram_pattern = F.lit(
        r"(?<![A-Za-z0-9])[a-z]{1,30} [a-z]{1,30} [a-z]{1,30}(?![A-Za-z0-9])"
    )
    return (
        bounded_sample(select_texts(docs), "doc_id", max_documents, seed)
        .select(
            F.explode(F.regexp_extract_all("text", trigram_pattern, 0)).alias("phrase")
        )
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "phrase"))
        .limit(count)
    )


def _format_as_identifier(phrase: Column, seed: int) -> Column:
    """Format a phrase in a common naming convention, sometimes with a numeric suffix."""

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    with_suffix = F.concat_ws(
        " ", phrase, _hash_to_index(10_000, seed, "number", phrase)
    )
    words = F.when(
        _hash_to_index(5, seed, "numbered", phrase) == 0, with_suffix
    ).otherwise(phrase)
    pascal_case = join_words(F.initcap(words), "")
    styles = [
        *(join_words(words, separator) for separator in ("", "_", "-", "/")),
        *(join_words(F.upper(words), separator) for separator in ("", "_")),
        pascal_case,
        F.overlay(pascal_case, F.left(words, F.lit(1)), 1),
    ]
    return F.array(*styles)[_hash_to_index(len(styles), seed, "style", phrase)]
