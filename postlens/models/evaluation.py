"""Evaluate a model against labels: error rates, per-node example counts and feature importance."""

import math
import statistics
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.models.forest import Forest
from postlens.operators.sampling import SPLIT_SEED, add_random_ranks
from postlens.runtime import create_local_df, shuffle_partitions

_IMPORTANCE_COLUMN_TYPES = {
    "feature": "STRING",
    "baseline_accuracy": "DOUBLE",
    "mean_drop": "DOUBLE",
    "std_error": "DOUBLE",
}


class Outcome(NamedTuple):
    """Counts of correct and incorrect predictions."""

    correct: int
    wrong: int

    @classmethod
    def of(cls, df: DataFrame, prediction_expr: str = "prediction") -> "Outcome":
        """Compare the SQL expression ``prediction_expr`` with the ``sentiment`` labels."""
        is_correct = F.expr(prediction_expr) == F.col("sentiment")
        return cls(*df.select(F.count_if(is_correct), F.count_if(~is_correct)).first())

    @property
    def error(self) -> float | None:
        """The misclassification rate, or None if there are no predictions."""
        return self.wrong / sum(self) if any(self) else None

    def as_dict(self) -> dict:
        """Return the counts and error rate for reporting."""
        return self._asdict() | {"error": self.error}


def evaluate(predictions: DataFrame, by: str) -> DataFrame:
    """Count correct and incorrect predictions per ``by`` value, plus a total row with a null key."""
    conditions = {
        "correct": "prediction = sentiment",
        "wrong": "prediction != sentiment",
        "false_positives": "prediction > sentiment",
        "false_negatives": "prediction < sentiment",
    }
    confusion_counts = predictions.groupBy(by, "sentiment", "prediction").count()
    # Each count adds to its group and the total. The zero row ensures a total even for empty input.
    zero_row = predictions.sparkSession.sql("SELECT 0L AS count")
    return (
        confusion_counts.withColumn(by, F.explode(F.array(by, F.lit(None))))
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy(by)
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .selectExpr("*", "try_divide(wrong, correct + wrong) AS error_rate")
    )


def neutral_band_tradeoff(predictions: DataFrame, num_trees: int) -> DataFrame:
    """Compute the coverage/accuracy trade-off for each candidate ``neutral_margin``.

    Returns the count (``decided``), fraction and accuracy of the non-neutral predictions.
    """
    counts_by_margin = predictions.groupBy(
        F.expr(f"abs(2 * positive_votes - {num_trees:d}) AS lead")
    ).agg(
        F.expr("count(*) AS examples"),
        F.expr("count_if(prediction = sentiment) AS correct"),
    )
    # Unpartitioned windows are safe here: there is at most one row per tree.
    return counts_by_margin.selectExpr(
        f"lead / {num_trees:d} AS neutral_margin",
        "sum(examples) OVER (ORDER BY lead DESC) AS decided",
        "decided / sum(examples) OVER () AS decided_share",
        "sum(correct) OVER (ORDER BY lead DESC) / decided AS accuracy",
    )


def count_examples_per_node(forest: Forest, examples: DataFrame) -> DataFrame:
    """Return the node listing with counts of ``examples`` and ``positives`` reaching each node."""
    leaf_counts = (
        forest.leaves_reached(examples, keep=["sentiment"])
        .groupBy("tree_no", "node_no")
        .agg(F.expr("count(*) AS examples"), F.expr("sum(sentiment) AS positives"))
    )
    path_to_root = "transform(sequence(0, length(bin(node_no)) - 1), up -> shiftright(node_no, up))"
    node_counts = (
        leaf_counts.withColumn("node_no", F.explode(F.expr(path_to_root)))
        .groupBy("tree_no", "node_no")
        .agg(F.expr("sum(examples) AS examples"), F.expr("sum(positives) AS positives"))
    )
    nodes_with_counts = forest.listing().join(
        node_counts, ["tree_no", "node_no"], "left"
    )
    return nodes_with_counts.fillna(0, ["examples", "positives"])


def permutation_importance(
    forest: Forest,
    examples: DataFrame,
    id_columns: Sequence[str],
    repeats: int = 5,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Measure the drop in accuracy when each feature is permuted across the examples.

    Returns the mean drop over ``repeats`` independent permutations and its standard error.
    ``examples`` is read twice, so it should be materialized.
    """
    if repeats < 2:
        raise ValueError("A standard error needs at least two repeats")
    trials = (
        forest.vote(
            _build_permuted_examples(
                examples, forest.features, id_columns, repeats, seed
            )
        )
        .groupBy("repeat", "shuffled")
        .agg(F.expr("avg(int(prediction = sentiment))"))
    )
    accuracy = {
        (repeat, feature_index): score
        for repeat, feature_index, score in trials.collect()
    }

    def summarize_feature(feature_index: int) -> tuple:
        if not accuracy:
            return None, None, None
        drops = [
            accuracy[0, 0] - accuracy[repeat, feature_index]
            for repeat in range(1, repeats + 1)
        ]
        return (
            accuracy[0, 0],
            statistics.fmean(drops),
            statistics.stdev(drops) / math.sqrt(repeats),
        )

    rows = [
        (feature, *summarize_feature(i)) for i, feature in enumerate(forest.features)
    ]
    return create_local_df(examples.sparkSession, rows, _IMPORTANCE_COLUMN_TYPES)


def _build_permuted_examples(
    examples: DataFrame,
    features: Sequence[str],
    id_columns: Sequence[str],
    repeats: int,
    seed: int,
) -> DataFrame:
    """Return each example unchanged (repeat 0), plus a permuted copy per repeat and feature.

    Each repeat ranks the examples in an independent random order. An example takes the permuted
    feature's value from the row whose rank in that repeat equals its own rank in repeat 0, which
    gives a uniform permutation over all examples.
    """
    replicated = examples.withColumn("lent", F.array(*features)).selectExpr(
        *id_columns, "sentiment", "lent", f"explode(sequence(0, {repeats:d})) AS repeat"
    )
    baseline_row = F.first(F.struct("sentiment", "lent")).over(
        Window.partitionBy("rank").orderBy("repeat")
    )
    feature_indices = f"sequence(0, if(repeat = 0, 0, {len(features) - 1}))"
    feature_exprs = [
        f"if(shuffled = {i}, lent[{i}], own.lent[{i}]) AS {f}"
        for i, f in enumerate(features)
    ]
    # Rows are exploded after this shuffle, so set the partition count to prevent AQE coalescing.
    num_partitions = shuffle_partitions(examples.sparkSession)
    return (
        add_random_ranks(replicated, id_columns, "repeat", seed)
        .repartition(num_partitions, "rank")
        .withColumn("own", baseline_row)
        .selectExpr("*", f"explode({feature_indices}) AS shuffled")
        .selectExpr("repeat", "shuffled", "own.sentiment", *feature_exprs)
    )
