"""Profiling of model feature distributions and lexicon usage.

Features are counts, so their cardinality stays low regardless of row count. Their profiles are
computed exactly from a histogram of values.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators.features import add_distinct_words
from postlens.operators.relational import broadcast_if_small
from postlens.runtime import create_local_df


def _unpivot_features(features: DataFrame, *id_cols: str) -> DataFrame:
    return features.unpivot(list(id_cols), list(schemas.FEATURES), "feature", "value")


def compute_feature_quantiles(features: DataFrame, num_bins: int = 32) -> DataFrame:
    """Compute the ``num_bins - 1`` cut points that split each feature into equal-frequency bins."""
    feature_window = Window.partitionBy("feature")
    return (
        _unpivot_features(features)
        .groupBy("feature", "value")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(feature_window.orderBy("value")),
                "total": F.sum("count").over(feature_window),
            }
        )
        .selectExpr(
            "feature",
            "value",
            f"int((up_to - count) * {num_bins:d} div total) + 1 AS first_cut",
            f"int(least(up_to * {num_bins:d} div total, {num_bins - 1})) AS last_cut",
        )
        .filter("first_cut <= last_cut")
        .selectExpr(
            "feature",
            "explode(sequence(first_cut, last_cut)) AS cut_no",
            "value AS cut_value",
        )
    )


def compute_feature_drift(train: DataFrame, live: DataFrame) -> DataFrame:
    """Compare each feature's distribution between training and live data.

    Returns both means and population standard deviations, and ``max_gap``, the Kolmogorov-Smirnov
    distance between the two distributions.
    """
    datasets = ("train", "live")
    combined = train.selectExpr("'train' AS side", *schemas.FEATURES).union(
        live.selectExpr("'live'", *schemas.FEATURES)
    )
    histogram = (
        _unpivot_features(combined, "side")
        .groupBy("feature", "value")
        .agg(
            *(
                F.expr(f"count_if(side = '{dataset}') AS {dataset}")
                for dataset in datasets
            )
        )
    )
    feature_window = Window.partitionBy("feature")
    window_cols, agg_exprs = {}, []
    for dataset in datasets:
        total = F.sum(dataset).over(feature_window)
        window_cols[f"{dataset}_up_to"] = F.try_divide(
            F.sum(dataset).over(feature_window.orderBy("value")), total
        )
        window_cols[f"{dataset}_mean"] = F.try_divide(
            F.expr(f"sum({dataset} * value)").over(feature_window), total
        )
        variance = f"try_divide(sum({dataset} * pow(value - {dataset}_mean, 2)), sum({dataset}))"
        agg_exprs += [
            f"max({dataset}_mean) AS {dataset}_mean",
            f"sqrt({variance}) AS {dataset}_std",
        ]
    drift = (
        histogram.withColumns(window_cols)
        .groupBy("feature")
        .agg(
            *map(F.expr, agg_exprs),
            F.expr("max(abs(train_up_to - live_up_to)) AS max_gap"),
        )
    )
    feature_names = create_local_df(
        train.sparkSession, zip(schemas.FEATURES), {"feature": "STRING"}
    )
    return feature_names.join(drift, "feature", "left")


def compute_lexicon_usage(examples: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the examples using each lexicon term; ``verdict`` compares its sign to their labels."""
    usage = (
        add_distinct_words(examples)
        .selectExpr("explode(words) AS term", "sentiment")
        .join(broadcast_if_small(entries.select("term")), "term", "left_semi")
        .groupBy("term")
        .agg(
            F.expr("count(*) AS examples"),
            F.expr("count_if(sentiment = 1) AS positives"),
        )
    )
    return (
        entries.join(usage, "term", "left")
        .fillna(0, ["examples", "positives"])
        .selectExpr(
            "lang",
            "term",
            "score",
            "examples",
            "positives",
            """CASE WHEN examples = 0 THEN 'unused'
                    WHEN score = 0 OR 2 * positives = examples THEN 'undecided'
                    WHEN (score > 0) = (2 * positives > examples) THEN 'agrees'
                    ELSE 'disagrees' END AS verdict""",
        )
    )
