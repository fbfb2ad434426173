"""Model selection experiments for the production forest.

Each takes a materialized feature DataFrame with ``item_id`` and a ``sentiment`` label.
"""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.models.evaluation import Outcome, permutation_importance
from postlens.models.training import Study, fit_forest
from postlens.operators import sampling
from postlens.runtime import materialize, run_concurrently

# The least important features in previous experiments.
WEAK_FEATURES = ("numbers", "questions", "hashtags")

_ID_COLUMNS = ["item_id"]


def select_and_refit(
    examples: DataFrame,
    excluded_features: Collection[str] = WEAK_FEATURES,
    importance_threshold: float = 0.005,
    seed: int = sampling.SPLIT_SEED,
) -> Study:
    """Compare forests trained with and without ``excluded_features`` on an exact 80/20 split.

    The report contains each feature's permutation importance on the test set, the features above
    ``importance_threshold``, and both forests' counts of correct and incorrect test predictions.
    """
    spark = examples.sparkSession
    split_df = sampling.split_exact(examples, _ID_COLUMNS, seed=seed)
    split_df = split_df.withColumn("is_test", F.col("split") == "test")
    train_df = split_df.filter("NOT is_test")
    test_df = split_df.filter("is_test")
    selected_features = [
        feature for feature in schemas.FEATURES if feature not in excluded_features
    ]
    full_forest, reduced_forest = run_concurrently(
        spark,
        partial(fit_forest, train_df, seed=seed),
        partial(fit_forest, train_df, selected_features, seed=seed),
    )
    forests = {"full": full_forest, "reduced": reduced_forest}
    for name, forest in forests.items():
        vote_share_expr = f"positive_votes / {len(forest.tree_numbers)} AS {name}_share"
        split_df = forest.vote(split_df).selectExpr(
            "* EXCEPT (positive_votes, prediction)", vote_share_expr
        )
    vote_shares = split_df.select(
        *_ID_COLUMNS, "sentiment", "is_test", "full_share", "reduced_share"
    )
    predictions, importance = run_concurrently(
        spark,
        lambda: materialize(vote_shares, "vote_shares"),
        lambda: permutation_importance(
            full_forest, test_df, _ID_COLUMNS, seed=seed
        ).collect(),
    )
    report = {
        "accuracy_loss": {row.feature: row.mean_drop for row in importance},
        "important": [
            r.feature for r in importance if (r.mean_drop or 0) > importance_threshold
        ],
    }
    for name in forests:
        report[name] = Outcome.of(
            predictions.filter("is_test"), f"int({name}_share > 0.5)"
        ).as_dict()
    return Study(predictions, report)


def cross_validate(
    examples: DataFrame,
    depths: Sequence[int] = (4, 8),
    num_folds: int = 3,
    seed: int = sampling.SPLIT_SEED,
) -> Study:
    """Run k-fold cross-validation for each depth and report the depth with the lowest error."""
    examples_with_folds = sampling.assign_folds(examples, _ID_COLUMNS, num_folds, seed)

    def predict_fold(depth: int, fold: int) -> DataFrame:
        forest = fit_forest(
            examples_with_folds.filter(f"fold != {fold}"), max_depth=depth, seed=seed
        )
        fold_predictions = forest.vote(
            examples_with_folds.filter(f"fold = {fold}")
        ).selectExpr(
            f"{depth:d} AS max_depth", *_ID_COLUMNS, "sentiment", "fold", "prediction"
        )
        return materialize(fold_predictions, "fold_predictions")

    jobs = [
        partial(predict_fold, depth, fold)
        for depth in depths
        for fold in range(num_folds)
    ]
    predictions = reduce(
        DataFrame.union, run_concurrently(examples.sparkSession, *jobs)
    )
    counts = predictions.groupBy("max_depth", "fold").agg(
        F.expr("count_if(prediction = sentiment)"),
        F.expr("count_if(prediction != sentiment)"),
    )
    results = [
        {"max_depth": depth, "fold": fold} | Outcome(correct, wrong).as_dict()
        for depth, fold, correct, wrong in sorted(counts.collect())
    ]
    errors_by_depth = {
        d: sum(r["wrong"] for r in results if r["max_depth"] == d)
        for d in sorted(depths)
    }
    return Study(
        predictions,
        {"folds": results, "best_depth": min(errors_by_depth, key=errors_by_depth.get)},
    )


def evaluate_language_transfer(
    examples: DataFrame,
    train_lang: str,
    test_lang: str,
    seed: int = sampling.SPLIT_SEED,
) -> Study:
    """Train on one language and test on another to check whether translated examples are needed."""
    lang = F.col("lang")
    forest = fit_forest(examples.filter(lang == train_lang), seed=seed)
    scored_df = forest.vote(examples.filter(lang == test_lang))
    predictions = materialize(
        scored_df.select(*_ID_COLUMNS, "sentiment", "prediction"),
        "transfer_predictions",
    )
    return Study(
        predictions,
        {"trained_on": train_lang, test_lang: Outcome.of(predictions).as_dict()},
    )
