import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from postlens.llm.tokenizer import DEFAULT_FILE
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return the sample documents as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that maps a whole text to token IDs using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
