import random
import string

import pytest
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.text import clean_text
from postlens.operators import features
from postlens.operators.lexicon import Lexicon
from postlens.plans import text, text_sql
from postlens.sources.corpus import read_lexicon_lines
from postlens.sources.inputs import read_table
from tests import awkward
from tests.support import (
    assert_matches_sql,
    make_df,
    rows_of,
    make_staged_rows,
    write_tables,
)

TEXT_SCHEMA = {"text": "STRING"}

EXPECTED_VECTORS = {
    "Hello!! bad day :(": (18, 11, 0, 3, 0, 2, 2, 3, 0, -3, 0, 0, 0, 0, 1),
    "@a@b :) :@ ?? #haha 111 hina": (28, 10, 3, 6, 2, 0, 7, 3, 6, -3, 1, 2, 0, 1, 1),
    "": (0, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0),
    "good good good": (14, 12, 0, 2, 0, 0, 0, 1, 3, 0, 0, 0, 0, 0, 0),
    "tidak suka baik": (15, 13, 0, 2, 0, 0, 0, 3, 5, -1, 0, 0, 0, 0, 0),
    "gila": (4, 4, 0, 0, 0, 0, 0, 1, 2, -1, 0, 0, 0, 0, 0),
    "can't stand": (11, 9, 0, 1, 0, 0, 1, 2, 0, 0, 0, 0, 0, 0, 0),
    ":D": (2, 1, 0, 0, 0, 0, 1, 1, 0, 0, 0, 0, 0, 1, 1),
    "viva 83": (7, 4, 2, 1, 0, 0, 0, 1, 0, 0, 0, 0, 0, 1, 1),
    "note:[ ]ok": (10, 6, 0, 1, 0, 0, 3, 2, 0, 0, 0, 0, 0, 0, 1),
    "http://a.b https://c.d": (22, 13, 0, 1, 0, 0, 8, 2, 0, 0, 0, 0, 1, 0, 0),
    None: (None,) * 15,
}

EXPECTED_CLEANED_TEXTS = {
    "it`s rock'n'roll": "it's rock n roll",
    "2nd b4 100": "nd b4",
    "a_b": "a b",
    "a\tb\nc": "abc",
    "'stop' now": "'stop now",
    "well-known": "wellknown",
    "?!": "",
    None: None,
}


def test_featurize_matches_hand_computed_vectors(spark, model):
    result = features.featurize(
        make_df(spark, zip(EXPECTED_VECTORS), TEXT_SCHEMA), model.lexicon
    )
    assert result.columns == ["text", *schemas.FEATURES]
    assert {row[0]: row[1:] for row in rows_of(result)} == EXPECTED_VECTORS


def test_clean_text_matches_expected_output(spark):
    result = make_df(spark, zip(EXPECTED_CLEANED_TEXTS), TEXT_SCHEMA).withColumn(
        "cleaned", clean_text(F.col("text"))
    )
    assert dict(rows_of(result)) == EXPECTED_CLEANED_TEXTS


def test_cleaning_and_features_match_sql_on_random_punctuation(spark, tmp_path):
    rng = random.Random(7)
    tokens = [
        *string.punctuation,
        *"  ''`::8Dvx3s\n\té",
        "ve",
        "re",
        "good",
        "gila",
        "http://",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(5_000)]
    write_tables(
        tmp_path,
        awkward.TABLES | {"staged_posts": make_staged_rows({"text": t} for t in texts)},
    )
    assert_matches_sql(
        text.clean_text(spark, tmp_path), tmp_path, text_sql.CLEANED_TEXTS
    )
    assert_matches_sql(text.featurize(spark, tmp_path), tmp_path, text_sql.ALL_FEATURES)


def test_counts_https_links_when_configured(spark):
    links_df = make_df(spark, [("http://a.b https://c.d",)], TEXT_SCHEMA)
    counts_df = features.add_social_counts(
        links_df, link_markers=["http://", "https://"]
    )
    assert rows_of(counts_df, "urls") == [(2,)]


def test_count_ngrams_includes_overlaps_and_skips_short_texts(spark):
    counts_df = features.count_ngrams(
        make_df(spark, zip(["a b a b a", "c d", None]), TEXT_SCHEMA), sizes=[3]
    )
    assert rows_of(counts_df) == [(3, "a b a", 2), (3, "b a b", 1)]
    with pytest.raises(ValueError):
        features.count_ngrams(make_df(spark, zip(["a"]), TEXT_SCHEMA), sizes=[0])


def test_joined_and_inline_lexicons_produce_same_features(spark, awkward_dir, model):
    joined_lexicon = Lexicon.from_lines(
        read_table(spark, awkward_dir, "lexicon_lines"), max_inline_terms=3
    )
    assert joined_lexicon.inline is None
    texts_df = make_df(spark, zip(awkward.TEXTS * 2), TEXT_SCHEMA)
    for transform in (features.featurize, features.lexicon_mean):
        assert rows_of(transform(texts_df, joined_lexicon)) == rows_of(
            transform(texts_df, model.lexicon)
        )


def test_lexicon_loads_from_text_files_and_round_trips(spark, tmp_path, model):
    for lang, lines in awkward.LEXICON.items():
        (tmp_path / f"{lang}.txt").write_text("\r\n".join(lines))
    assert (
        Lexicon.from_lines(read_lexicon_lines(spark, tmp_path)).inline
        == model.lexicon.inline
    )
    assert Lexicon.from_lines(model.lexicon.to_lines()).inline == model.lexicon.inline
