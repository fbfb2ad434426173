"""Compare the corpus jobs that can be expressed in SQL with their DuckDB reference queries."""

import pytest

from postlens.llm import plans, plans_sql
from tests.llm.corpora import generate_text
from tests.support import add_parquet_file, assert_matches_sql


@pytest.fixture(scope="module")
def odd_dir(odd_docs, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    odd_docs.write.parquet(str(corpus_dir / "documents.parquet"))
    items = [
        (1, None),
        (2, "ONE!"),
        (9, generate_text(1, 14)),
        (10, generate_text(1, 6)),
        (None, generate_text(3, 30)),
    ]
    add_parquet_file(
        corpus_dir / "benchmark.parquet", items, {"item_id": "BIGINT", "text": "STRING"}
    )
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "plan, sql",
    [
        pytest.param(
            plans.dedupe_substrings, plans_sql.WORDS_AFTER_DEDUP, id="repeats"
        ),
        pytest.param(
            plans.benchmark_overlap, plans_sql.BENCHMARK_OVERLAP, id="overlap"
        ),
    ],
)
def test_job_matches_reference_sql(spark, request, tables, plan, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(plan(spark, data_dir), data_dir, sql)
