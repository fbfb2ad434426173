import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import plans
from postlens.llm.token_counts import count_tokens
from postlens.llm.tokenizer import DEFAULT_FILE, BatchTokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows
from tests.support import rows_of

FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\ufeff",
    *"aZs9.,;!?'<|>é©漢あ🙂\x00",
    *["  ", " the", "'ll", "'s", "<|endoftext|>", "12", "..."],
]


def test_chunked_encoding_matches_full_text_encoding(encode):
    rng = random.Random(0)
    tokenizer = BatchTokenizer(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE).read_text()
    )
    for _ in range(20):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(400)
        ]
        expected = [encode(text) for text in texts]
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

        pre_tokens = tokenizer.pre_tokens(pa.array(texts))
        piece_counts = tokenizer.count_pieces(pre_tokens.vocabulary)[pre_tokens.ids]
        assert np.bincount(
            pre_tokens.text_no, piece_counts, len(texts)
        ).tolist() == list(map(len, expected))


@pytest.mark.parametrize("max_broadcast", [0, 10, 100_000])
def test_edge_case_counts_are_independent_of_broadcast_limit(
    spark, encode, max_broadcast
):
    rows = [*EDGE_CASE_ROWS, (4, "another text under a taken id")]
    counts = count_tokens(documents(spark, rows), max_broadcast=max_broadcast)
    assert rows_of(counts) == sorted(
        (n, len(t.encode()), len(encode(t))) for n, t in normalize_rows(rows)
    )


def test_sample_counts_match_reference_tokenizer(
    spark, sample_dir, sample_rows, encode
):
    sizes = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in sample_rows
    ]
    assert rows_of(plans.count_tokens(spark, sample_dir)) == sorted(
        (*s, s[2] > 512) for s in sizes
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, encode):
    # The text deliberately contains invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert rows_of(count_tokens(docs)) == [(1, 5, len(encode("a\ufffdb")))]


def test_empty_input_returns_no_rows(no_docs):
    assert count_tokens(no_docs).count() == 0
