import pytest
from pyspark.sql import functions as F

from postlens import schemas
from postlens.models import evaluation
from postlens.models.forest import Forest
from postlens.models.rescoring import ScoreStore
from postlens.models.sentiment import SentimentModel
from postlens.operators.features import featurize
from postlens.plans import common, scoring, scoring_sql
from postlens.sources.inputs import read_table
from tests import awkward
from tests.support import assert_matches_sql, make_df, rows_of, collect_sql_rows

POST = {"id": "BIGINT", "text": "STRING"}


def test_forest_too_large_to_inline_matches_reference_sql(spark, data_dir):
    lexicon = common.lexicon(spark, data_dir)
    join_based_forest = Forest(
        read_table(spark, data_dir, "model_nodes"), max_inline_nodes=2
    )
    scored = SentimentModel(lexicon, join_based_forest).score(
        common.read_staged_texts(spark, data_dir)
    )
    assert_matches_sql(scored.drop("text"), data_dir, scoring_sql.VOTES_PER_STAGED_POST)
    visit_counts = evaluation.count_examples_per_node(
        join_based_forest, featurize(common.examples(spark, data_dir), lexicon)
    )
    assert_matches_sql(visit_counts, data_dir, scoring_sql.NODE_VISIT_COUNTS)


def test_tied_vote_predicts_negative_and_null_text_predicts_null(spark, model):
    scored = model.score(make_df(spark, enumerate(["good", "", "bad", None]), POST))
    assert rows_of(scored.drop("text")) == [
        (0, 3, 1),
        (1, 2, 0),
        (2, 1, 0),
        (3, None, None),
    ]


def test_neutral_vote_range_excludes_boundaries(spark, sample_dir):
    votes = make_df(spark, zip([40, 41, 59, 60, None]), {"positive_votes": "INT"})
    moods = Forest(read_table(spark, sample_dir, "model_nodes")).add_mood(votes)
    assert dict(rows_of(moods.drop("margin"))) == {
        None: None,
        40: "negative",
        41: "neutral",
        59: "neutral",
        60: "positive",
    }


def test_empty_forest_raises_value_error(spark):
    with pytest.raises(ValueError):
        Forest(make_df(spark, [], schemas.FOREST_NODE))


def test_saved_model_preserves_lexicons_and_feature_order(spark, tmp_path, model):
    reordered_model = SentimentModel(
        model.lexicon, Forest(model.forest.nodes, sorted(schemas.FEATURES))
    )
    reordered_model.save(str(tmp_path))
    texts = make_df(spark, enumerate(awkward.TEXTS), POST)
    reloaded_scores = rows_of(SentimentModel.load(spark, str(tmp_path)).score(texts))
    assert (
        reloaded_scores
        == rows_of(reordered_model.score(texts))
        != rows_of(model.score(texts))
    )


def test_describe_lists_nodes_in_preorder(model):
    assert [row.line for row in model.forest.describe().tail(5)] == [
        "tree 7: char_length <= 100.0?",
        "  yes: class 0",
        "  no: emoji_positive <= 1.0E9?",
        "    yes: class 1",
        "    no: class 0",
    ]


def test_permuting_the_only_split_feature_halves_accuracy(spark):
    forest = Forest(make_df(spark, awkward.FOREST[:3], schemas.FOREST_NODE))
    examples = spark.range(4_000).withColumns(
        dict.fromkeys([*schemas.FEATURES, "sentiment"], F.expr("int(id % 2)"))
    )
    result = rows_of(evaluation.permutation_importance(forest, examples, ["id"]))
    repartitioned_result = evaluation.permutation_importance(
        forest, examples.repartition(3), ["id"]
    )
    assert rows_of(repartitioned_result) == result
    metrics_by_feature = {feature: metrics for feature, *metrics in result}
    baseline, mean_drop, error = metrics_by_feature.pop("positive_score")
    assert (
        baseline == 1
        and mean_drop == pytest.approx(0.5, abs=4_000**-0.5)
        and 0 < error < 0.01
    )
    assert all(metrics == [1, 0, 0] for metrics in metrics_by_feature.values())


def test_lexicon_scores_have_highest_importance_in_saved_forest(spark, sample_dir):
    ranked = (
        scoring.feature_importance(spark, sample_dir)
        .orderBy(F.desc("mean_drop"))
        .collect()
    )
    overall_error = collect_sql_rows(sample_dir, scoring_sql.ERRORS_PER_LANGUAGE)[0][-1]
    assert ranked[0].baseline_accuracy == pytest.approx(1 - overall_error)
    assert {row.feature for row in ranked[:2]} == {"positive_score", "negative_score"}


def test_rescoring_is_idempotent_and_writes_only_changed_posts(spark, tmp_path, model):
    store = ScoreStore(spark, str(tmp_path))
    english_model = SentimentModel(model.lexicon.only("en"), model.forest)
    store.add(make_df(spark, enumerate(["good", "baik"]), POST), english_model)
    for _ in range(2):
        store.rescore(model)
        assert rows_of(store.read()) == [(0, "good", 1, 1, 1), (1, "baik", 0, 1, 2)]
        assert store.log.read().count() == 3
