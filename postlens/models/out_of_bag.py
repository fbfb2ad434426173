"""Feature selection by out-of-bag (OOB) permutation importance (Breiman, "Random Forests", 2001).

This requires fully grown trees and each tree's OOB rows, neither of which Spark ML provides.
Instead, each tree's bootstrap sample is drawn from the full table by hashing, and all trees are
grown together with one aggregation per level. Only the splits are collected to the driver.
"""

import math
import random
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.constants import constant_array
from postlens.models.training import NUM_TREES
from postlens.operators.sampling import SPLIT_SEED, assign_folds
from postlens.runtime import truncate_lineage, shuffle_partitions

IMPORTANCE_CUTOFF = 5.0
MAX_SAMPLE_SIZE = 25_000

_ROWS_PER_SHUFFLED_BLOCK = 5_000
_FEATURE_SUBSETS = 1_024
_MAX_DRAWS_PER_ROW = 12


class Trees(NamedTuple):
    """The nodes of all trees as parallel arrays. Node t is tree t's root; leaves have ``left`` 0.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold``, else to ``left + 1``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    vote: np.ndarray

    def classify(self, root: int, x: np.ndarray) -> np.ndarray:
        """Predict the class of each row of ``x`` using the tree at ``root``."""
        node = np.full(len(x), root)
        active_rows = np.arange(len(x))
        while len(active_rows := active_rows[self.left[node[active_rows]] > 0]):
            idx = node[active_rows]
            node[active_rows] = self.left[idx] + (
                x[active_rows, self.feature[idx]] > self.threshold[idx]
            )
        return self.vote[node]


def out_of_bag_importance(
    examples: DataFrame,
    features: Iterable[str] = schemas.FEATURES,
    num_trees: int = NUM_TREES,
    cutoff: float = IMPORTANCE_CUTOFF,
    max_sample_size: int = MAX_SAMPLE_SIZE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Compute each feature's OOB permutation importance from materialized examples.

    Each tree's bootstrap sample is about the size of the input, capped at ``max_sample_size``,
    which also bounds its node count. ``mean_drop`` is the mean per-tree decrease in accuracy on all
    OOB rows when the feature is permuted among them. ``importance`` is that mean divided by its
    standard error. A feature is ``selected`` if its importance exceeds ``cutoff``.
    """
    features = list(features)
    num_rows = max(examples.count(), 1)
    weighted_df = examples.selectExpr(
        "item_id",
        "sentiment",
        f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>) AS x",
        f"{_bootstrap_counts_sql(num_trees, min(max_sample_size / num_rows, 1), seed)} AS weights",
    )
    bootstrap_df = weighted_df.selectExpr(
        "posexplode(weights) AS (node, weight)", "sentiment", "x"
    )
    trees = grow_trees(
        bootstrap_df.filter("weight > 0"), num_trees, len(features), seed
    )
    folds_df = assign_folds(
        weighted_df, ["item_id"], math.ceil(num_rows / _ROWS_PER_SHUFFLED_BLOCK), seed
    )
    return (
        _compute_permutation_losses(folds_df, trees, features, seed)
        .groupBy("feature", "tree")
        .agg(F.expr("try_divide(sum(lost), sum(unsampled)) AS loss"))
        .groupBy("feature")
        .agg(
            F.expr("count(loss) AS trees"),
            F.expr("avg(loss) AS mean_drop"),
            F.expr("stddev_pop(loss) / sqrt(count(loss)) AS std_error"),
        )
        .selectExpr(
            "*", "coalesce(try_divide(mean_drop, std_error), mean_drop) AS importance"
        )
        .withColumn("selected", F.col("importance") > cutoff)
    )


def _bootstrap_counts_sql(num_trees: int, rate: float, seed: int) -> str:
    """Build SQL for a row's per-tree Poisson bootstrap counts, from a hash of seed, tree and id."""
    pmf = (
        rate**n * math.exp(-rate) / math.factorial(n) for n in range(_MAX_DRAWS_PER_ROW)
    )
    count_sql = " + ".join(f"int(draw >= {cdf!r}D)" for cdf in accumulate(pmf))
    uniform_sql = f"pmod(xxhash64({seed:d}L, tree, item_id), {1 << 52}) / {1 << 52}"
    return f"transform(transform(sequence(1, {num_trees:d}), tree -> {uniform_sql}), draw -> {count_sql})"


def grow_trees(bootstrap_df: DataFrame, roots: int, width: int, seed: int) -> Trees:
    """Grow full-depth trees from rows of root ``node``, ``weight``, ``sentiment`` and ``x``."""
    spark = bootstrap_df.sparkSession
    levels, num_nodes = [], roots
    active_df = truncate_lineage(
        bootstrap_df.repartition(shuffle_partitions(spark), "node")
    )
    while splits := _find_best_splits(active_df, width, seed).toArrow().sort_by("node"):
        levels.append(
            splits.append_column(
                "left", pa.array(num_nodes + 2 * np.arange(len(splits)))
            )
        )
        num_nodes += 2 * len(splits)
        active_df = truncate_lineage(
            active_df.join(F.broadcast(spark.createDataFrame(levels[-1])), "node")
            .withColumn("side", F.expr("int(x[feature] > threshold)"))
            .filter("shares[side] NOT IN (0, 1)")
            .selectExpr("left + side AS node", "weight", "sentiment", "x")
        )
    trees = Trees(
        *(np.zeros(num_nodes, dtype) for dtype in (np.int32, float, np.int32, bool))
    )
    for splits in levels:
        for name in ("feature", "threshold", "left"):
            getattr(trees, name)[splits["node"]] = splits[name]
        children = splits["left"].to_numpy()[:, None] + [0, 1]
        trees.vote[children] = _to_matrix(splits["shares"]) > 0.5
    return trees


def _find_best_splits(df: DataFrame, width: int, seed: int) -> DataFrame:
    """Find each node's split with the lowest Gini impurity among ``sqrt(width)`` random features.

    ``shares`` holds the fraction of positives in each child. A node has no split if all of its
    candidate features are constant within it.
    """
    rng = random.Random(seed)
    subsets = [
        rng.sample(range(width), math.isqrt(width)) for _ in range(_FEATURE_SUBSETS)
    ]
    subset_index = F.expr(f"int(pmod(xxhash64(node), {_FEATURE_SUBSETS}))")
    candidate_features = constant_array(subsets, "ARRAY<INT>")[subset_index]
    total_window = Window.partitionBy("node", "feature")
    running_window = total_window.orderBy("value")
    # With two classes, maximising this sum minimises the split's Gini impurity.
    purity = "left_positive * shares[0] + (positive - left_positive) * shares[1]"
    return (
        df.withColumn("feature", F.explode(candidate_features))
        .groupBy("node", "feature", F.expr("x[feature] AS value"))
        .agg(
            F.expr("sum(weight) AS drawn"),
            F.expr("sum(weight * sentiment) AS positive"),
        )
        .repartition("node")
        .select(
            "node",
            "feature",
            ((F.col("value") + F.lead("value").over(running_window)) / 2).alias(
                "threshold"
            ),
            *(
                F.sum(n).over(running_window).alias(f"left_{n}")
                for n in ("drawn", "positive")
            ),
            *(F.sum(n).over(total_window).alias(n) for n in ("drawn", "positive")),
        )
        .filter("threshold IS NOT NULL")
        .selectExpr(
            "*",
            "array(left_positive / left_drawn, (positive - left_positive) / (drawn - left_drawn))"
            " AS shares",
        )
        .groupBy("node")
        .agg(
            F.expr(
                f"max(struct({purity}, hash(node, feature), feature, threshold, shares)) best"
            )
        )
        .select("node", "best.feature", "best.threshold", "best.shares")
    )


def _compute_permutation_losses(
    folds_df: DataFrame, trees: Trees, features: list[str], seed: int
) -> DataFrame:
    """Count OOB rows and correct predictions ``lost`` per fold, tree and permuted feature."""
    broadcast_trees = folds_df.sparkSession.sparkContext.broadcast(tuple(trees))

    def evaluate_fold(key: tuple[pa.Scalar], fold: pa.Table) -> pa.Table:
        fold = fold.sort_by("item_id")
        classify = Trees(*broadcast_trees.value).classify
        all_x = _to_matrix(fold["x"])
        all_labels = fold["sentiment"].to_numpy()
        permute = np.random.default_rng([abs(seed), key[0].as_py()]).permuted
        results = []
        for tree, oob_mask in enumerate(_to_matrix(fold["weights"]).T == 0):
            x, labels = all_x[oob_mask], all_labels[oob_mask]
            baseline_correct = (classify(tree, x) == labels).sum()
            permuted_x = permute(x, axis=0)
            for name, feature_mask in zip(features, np.eye(len(features), dtype=bool)):
                correct = (
                    classify(tree, np.where(feature_mask, permuted_x, x)) == labels
                ).sum()
                results.append((name, tree, len(x), baseline_correct - correct))
        return pa.table(list(zip(*results)), ["feature", "tree", "unsampled", "lost"])

    schema = "feature STRING, tree BIGINT, unsampled BIGINT, lost BIGINT"
    return folds_df.groupBy("fold").applyInArrow(evaluate_fold, schema)


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )
