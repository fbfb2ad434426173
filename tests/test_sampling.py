import pytest
from pyspark.sql import functions as F

from postlens.models.training import sample_corpus
from postlens.operators import sampling
from postlens.plans import training
from postlens.sources.inputs import read_table
from tests.support import rows_of


def counts(df, column):
    return dict(rows_of(df.groupBy(column).count()))


@pytest.mark.parametrize("size, train", [(0, 0), (1, 0), (9, 7), (12_500, 10_000)])
def test_split_exact_returns_exact_sizes(spark, size, train):
    split_sizes = counts(sampling.split_exact(spark.range(size), ["id"]), "split")
    assert (split_sizes.get("train", 0), split_sizes.get("test", 0)) == (
        train,
        size - train,
    )


@pytest.mark.parametrize("split", [sampling.split_exact, sampling.split_random])
def test_split_depends_on_seed_but_not_on_partitioning(spark, split):
    df = spark.range(500)
    baseline = rows_of(split(df, ["id"]))
    assert rows_of(split(df.repartition(7).orderBy(F.desc("id")), ["id"])) == baseline
    assert rows_of(split(df, ["id"], seed=1)) != baseline


def test_bucket_subdivision_matches_full_sort(spark):
    df = spark.range(50_000)
    order = sampling.RandomOrder(df, ["id"], seed=3, max_searched_rows=1)
    expected_df = df.orderBy(sampling.sampling_hash(["id"], 3)).limit(12_345)
    assert rows_of(df.filter(order.among_first(12_345))) == rows_of(expected_df)


def test_random_ranks_are_independent_per_group(spark):
    df = spark.range(5_000).selectExpr("id", "explode(array(0, 1)) AS copy")
    ranked_df = sampling.add_random_ranks(df, ["id"], "copy", seed=1)
    assert rows_of(ranked_df, "copy", "rank") == [
        (c, r) for c in (0, 1) for r in range(1, 5_001)
    ]
    assert ranked_df.groupBy("id", "rank").count().filter("count = 2").count() < 10


@pytest.mark.parametrize(
    "plan, share", [(training.split_random, 0.7), (training.split_exact, 0.8)]
)
def test_train_fraction_is_consistent_across_labels(spark, large_dir, plan, share):
    by_label = plan(spark, large_dir).rollup("sentiment")
    for _, size, actual_share in by_label.agg(
        F.count("*"), F.expr("avg(int(split = 'train'))")
    ).collect():
        assert abs(actual_share - share) <= 2 / size**0.5


def test_large_corpus_yields_full_samples_balanced_across_files(spark, large_dir):
    sampled_df = training.sample_training_corpus(spark, large_dir)
    sizes = counts(sampled_df, "sample_name")
    assert (sizes["keep"], sizes["translate"]) == (10_000, 2_500) and sizes[None] > 0
    rows_per_file = counts(
        sampled_df.filter("sample_name = 'translate'"), "file_name"
    ).values()
    assert max(rows_per_file) < 1.25 * min(rows_per_file)


def test_small_corpus_is_split_across_samples_and_written_unchanged(
    spark, awkward_dir, tmp_path
):
    sampled_df = sample_corpus(
        read_table(spark, awkward_dir, "corpus_lines"), f"{tmp_path}/samples"
    )
    assert counts(sampled_df, "sample_name") == {"keep": 11, "translate": 3}
    written_df = spark.read.text(f"{tmp_path}/samples")
    assert rows_of(written_df) == rows_of(sampled_df, "line", "sample_name")
