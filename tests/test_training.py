import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens import schemas
from postlens.models import evaluation, experiments, ngram_bayes, out_of_bag, training
from postlens.models.evaluation import Outcome
from postlens.plans import common, live, scoring_sql
from postlens.plans import training as plans
from postlens.sources.inputs import read_table
from tests.support import make_df, rows_of, collect_sql_rows


@pytest.fixture(scope="module")
def examples(spark, large_dir):
    lexicon = common.lexicon(spark, large_dir)
    return training.materialize_features(common.examples(spark, large_dir), lexicon)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic examples labelled by ``signal > 4``, with about 10% of labels flipped."""
    return spark.range(2_000).selectExpr(
        "id AS item_id",
        "pmod(hash(id, 1), 10) AS signal",
        "pmod(hash(id, 2), 10) AS noise",
        "pmod(hash(id, 3), 2) AS coin",
        "0 AS constant",
        "int((signal > 4) != (pmod(hash(id, 4), 10) = 0)) AS sentiment",
    )


def test_corpus_model_is_accurate_on_test_split(spark, large_dir, tmp_path):
    corpus_df = read_table(spark, large_dir, "corpus_lines")
    result = training.train_and_test(
        corpus_df, common.lexicon(spark, large_dir), str(tmp_path)
    )
    metrics = Outcome.of(result.rows.filter("is_test"))
    assert metrics.error <= 0.27
    assert sum(metrics) / result.rows.count() == pytest.approx(0.3, abs=0.015)
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "test": metrics.as_dict()
    }
    assert "tree 99: " in "".join(
        part.read_text() for part in tmp_path.glob("listing/part-*")
    )


def test_exported_nodes_match_training_statistics(examples):
    forest = training.fit_forest(examples)
    node_counts_df = evaluation.count_examples_per_node(forest, examples).drop(
        "threshold"
    )
    nodes = {
        row[:2]: row
        for row in forest.nodes.join(node_counts_df, ["tree_no", "node_no"]).collect()
    }
    assert forest.tree_numbers == list(range(100))
    for (tree_no, node_no), node in nodes.items():
        has_children = {(tree_no, 2 * node_no + side) in nodes for side in (0, 1)}
        assert node_no < 32 and has_children == {not node.is_leaf}
        assert ((node.feature_no, node.threshold) == (-1, 0)) == node.is_leaf
        assert node.node_class == (node.positive_share > 0.5)
        assert (
            abs(node.positive_share - node.positives / node.examples)
            <= 3 / node.examples**0.5
        )
    assert Outcome.of(forest.vote(examples)).error <= 0.27


def test_forest_is_independent_of_input_partitioning(spark, sample_dir, tmp_path):
    for name, num_files in [("labelled_texts", 7), ("lexicon_lines", 1)]:
        df = read_table(spark, sample_dir, name).repartition(num_files)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    nodes = rows_of(plans.train_forest(spark, sample_dir))
    assert {node[0] for node in nodes} == set(range(100))
    assert rows_of(plans.train_forest(spark, str(tmp_path))) == nodes


@pytest.mark.parametrize(
    "plan, unseen, prediction",
    [
        (plans.train_sentiment_model, "is_test", "prediction"),
        (plans.select_and_refit, "is_test", "int(reduced_share > 0.5)"),
        (plans.cross_validate_forest, "max_depth = 8", "prediction"),
        (plans.language_transfer, "true", "prediction"),
    ],
)
def test_training_plan_generalizes_to_unseen_examples(
    spark, sample_dir, plan, unseen, prediction
):
    metrics = Outcome.of(plan(spark, sample_dir).filter(unseen), prediction)
    assert sum(metrics) > 200 and metrics.error <= 0.34


@pytest.mark.parametrize("label", [0, 1])
def test_forest_trained_on_single_class_predicts_that_class(planted, label):
    forest = training.fit_forest(
        planted.filter(f"sentiment = {label}"), ["signal"], trees=3
    )
    assert set(rows_of(forest.vote(planted), "prediction")) == {(label,)}


def test_model_stays_accurate_without_weak_features(examples):
    result = experiments.select_and_refit(examples)
    assert result.rows.filter("NOT is_test").count() == examples.count() * 80 // 100
    assert (
        result.report["full"]["error"] <= 0.27
        and result.report["reduced"]["error"] <= 0.27
    )
    assert list(result.report["accuracy_loss"]) == list(schemas.FEATURES)
    important_features = set(result.report["important"])
    assert {"positive_score", "negative_score"} <= important_features
    assert important_features.isdisjoint(experiments.WEAK_FEATURES)


def test_cross_validation_predicts_each_example_once_per_depth(examples):
    result = experiments.cross_validate(examples)
    per_example_df = result.rows.groupBy("item_id", "fold").agg(
        F.sum("max_depth").alias("depths")
    )
    assert rows_of(per_example_df.groupBy("depths").count()) == [
        (4 + 8, examples.count())
    ]
    errors = {
        depth: Outcome.of(result.rows.filter(f"max_depth = {depth}")).error
        for depth in (4, 8)
    }
    assert max(errors.values()) <= 0.27
    assert result.report["best_depth"] == min(errors, key=errors.get)
    assert len(result.report["folds"]) == 6


def test_english_forest_transfers_to_malay_without_label_leakage(examples):
    result = experiments.evaluate_language_transfer(examples, "en", "ms")
    assert result.report["ms"]["error"] <= 0.27
    flipped_df = examples.withColumn(
        "sentiment", F.expr("if(lang = 'ms', 1 - sentiment, sentiment)")
    )
    flipped_result = experiments.evaluate_language_transfer(flipped_df, "en", "ms")
    assert rows_of(flipped_result.rows.drop("sentiment")) == rows_of(
        result.rows.drop("sentiment")
    )


def test_retrained_model_mostly_agrees_with_saved_model_on_stream(spark, sample_dir):
    retrained_rows = rows_of(live.retrain_and_score_stream(spark, sample_dir))
    baseline_rows = collect_sql_rows(sample_dir, scoring_sql.SENTIMENT_DOCUMENTS)
    assert [row[:-1] for row in retrained_rows] == [row[:-1] for row in baseline_rows]
    assert sum(
        new == old for new, old in zip(retrained_rows, baseline_rows)
    ) >= 0.8 * len(baseline_rows)


def test_ngram_baseline_is_accurate_on_test_split(spark, large_dir):
    assert (
        Outcome.of(plans.train_ngram_model(spark, large_dir).filter("is_test")).error
        <= 0.4
    )


def test_bigrams_capture_negation_and_unseen_ngrams_fall_back_to_prior(spark):
    labelled_rows = [
        (1, "good"),
        (1, "not bad"),
        (1, "fine"),
        (0, "bad"),
        (0, "not good"),
    ]
    model = ngram_bayes.NgramModel.fit(
        make_df(spark, labelled_rows * 5, {"sentiment": "INT", "text": "STRING"})
    )
    texts_df = make_df(
        spark, zip(["Not good!", "not bad", "unheard of"]), {"name": "STRING"}
    )
    predictions_df = model.predict(texts_df.withColumn("text", F.col("name")))
    assert rows_of(predictions_df) == [
        ("Not good!", 0),
        ("not bad", 1),
        ("unheard of", 1),
    ]


@pytest.mark.parametrize("size", [300, 2_000])
def test_out_of_bag_importance_selects_only_informative_feature(planted, size):
    features = ["signal", "noise", "coin", "constant"]
    train_df = planted.filter(f"item_id < {size}")
    importance_df = out_of_bag.out_of_bag_importance(
        train_df, features, max_sample_size=500
    )
    by_feature = {row.feature: row for row in importance_df.collect()}
    assert [name for name in features if by_feature[name].selected] == ["signal"]
    assert by_feature["signal"].trees == 100 and by_feature["signal"].mean_drop > 0.2
    assert by_feature["constant"].importance == 0


def test_out_of_bag_importance_ranks_lexicon_scores_highest(spark, sample_dir):
    ranked = (
        plans.out_of_bag_importance(spark, sample_dir)
        .orderBy(F.desc("importance"))
        .collect()
    )
    assert len(ranked) == 15 and ranked[1].selected and not ranked[-1].selected
    assert {row.feature for row in ranked[:2]} == {"positive_score", "negative_score"}


def test_trees_fit_training_samples_and_minimize_gini_impurity(spark):
    rng = np.random.default_rng(0)
    values = rng.random(120)
    labels = rng.integers(2, size=120)
    roots = rng.integers(4, size=120)
    weights = rng.integers(1, 4, size=120)
    rows = zip(
        roots.tolist(), weights.tolist(), labels.tolist(), values[:, None].tolist()
    )
    schema = {
        "node": "BIGINT",
        "weight": "INT",
        "sentiment": "INT",
        "x": "ARRAY<DOUBLE>",
    }
    trees = out_of_bag.grow_trees(
        make_df(spark, rows, schema), roots=4, width=1, seed=0
    )

    def compute_impurity(root, threshold):
        masks = [
            (roots == root) & ((values > threshold) == is_right) for is_right in (0, 1)
        ]
        child_samples = [np.repeat(labels[mask], weights[mask]) for mask in masks]
        return sum(
            len(sample) * sample.var() for sample in child_samples if len(sample)
        )

    for root in range(4):
        assert (
            trees.classify(root, values[roots == root, None]) == labels[roots == root]
        ).all()
        min_impurity = min(compute_impurity(root, threshold) for threshold in values)
        assert compute_impurity(root, trees.threshold[root]) == pytest.approx(
            min_impurity
        )
