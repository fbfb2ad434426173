"""Tests that entries cached from earlier batches never change the token IDs."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, normalize_rows


@pytest.mark.parametrize("limit, value", [("_CACHE_BYTES", 3_000), ("_CACHE_PARTS", 3)])
def test_token_ids_are_stable_as_cache_fills(monkeypatch, encode, limit, value):
    monkeypatch.setattr(tokenizer, limit, value)
    definition = Path(os.environ["TOKENIZER_DIR"], tokenizer.DEFAULT_FILE).read_text(
        "utf-8"
    )
    batch_tokenizer = tokenizer.BatchTokenizer(definition)
    overlapping_batches = [
        [generate_text(n, 40, 200), "", generate_text(n + 1, 40, 200)]
        for n in range(12)
    ]
    edge_cases = [text for _, text in normalize_rows(EDGE_CASE_ROWS)]
    for texts in [
        [""],
        *overlapping_batches,
        edge_cases,
        edge_cases,
        [""],
        *overlapping_batches,
    ]:
        ids, offsets = batch_tokenizer.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(encode, texts)
        )
