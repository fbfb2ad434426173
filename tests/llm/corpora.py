"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = """
    anchors copies count digest end fingerprint group hits id ids length lines n_words offset
    pre_token rejected row score shard spans start text_hash threshold toxic with.dot
""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(syllables[n % 70] + syllables[n // 70 % 70] for n in word_ids)


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, generate_text(1, 60)),
    (5, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (
        -7,
        "Ünïcödé\xa0 ΣΊΣΥΦΟΣ \u2003 x\u3000  漢字 🙂🙂, it's <|endoftext|>. \x00\x01 end \n",
    ),
    (8, generate_text(2, 40_000)),
    (9, "ha " * 3_000),
    (10, "x" * 30_000),
    (2**62, generate_text(3, 30) + "\n\n" + generate_text(1, 60).upper()),
    (None, generate_text(4, 30)),
]


def documents(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with a null ``lang`` and extra columns with conflicting names."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
        }
        | {
            name: pa.array(["clash"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        }
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def normalize_rows(rows: Iterable[Row]) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
