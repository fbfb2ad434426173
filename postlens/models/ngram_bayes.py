"""A lexicon-free baseline: multinomial naive Bayes on word unigrams and bigrams.

The model is a table with one weight per n-gram, fitted with an aggregation and applied with a join,
so the vocabulary size does not need to be capped.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models.evaluation import Outcome
from postlens.models.training import Study
from postlens.operators import sampling
from postlens.operators.features import extract_ngrams
from postlens.operators.relational import salted_join
from postlens.runtime import materialize
from postlens.sources.files import Folder

NGRAM_SIZES = (1, 2)

# Store log-odds as fixed-point integers (millionths) so sums do not depend on summation order.
_SCALE = 1_000_000
_METADATA_FILE = "model.json"


def _explode_ngrams(examples: DataFrame) -> DataFrame:
    return extract_ngrams(examples, NGRAM_SIZES).selectExpr(
        "* EXCEPT (n, grams)", "explode(grams) AS gram"
    )


@dataclass(frozen=True)
class NgramModel:
    """Models the positive-class log-odds as a ``prior`` plus the ``weight`` of each ``gram``."""

    weights: DataFrame
    prior: int

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 1.0) -> "NgramModel":
        """Fit the model on the ``text`` and ``sentiment`` columns, with additive smoothing."""
        count_exprs = [
            F.expr(f"count_if(sentiment = {label}) AS in_{label}") for label in (0, 1)
        ]
        ngrams_df = _explode_ngrams(examples.select("sentiment", "text"))
        counts_df = materialize(
            ngrams_df.groupBy("gram").agg(*count_exprs), "gram_counts"
        )
        vocab_size, *totals = counts_df.selectExpr(
            "count(*)", "sum(in_0)", "sum(in_1)"
        ).first()
        neg_log_prob, pos_log_prob = (
            F.ln(
                (F.col(f"in_{label}") + smoothing)
                / ((total or 0) + smoothing * vocab_size)
            )
            for label, total in enumerate(totals)
        )
        weight = ((pos_log_prob - neg_log_prob) * _SCALE).cast("long")
        neg_count, pos_count = examples.agg(*count_exprs).first()
        prior = int(math.log((pos_count + 1) / (neg_count + 1)) * _SCALE)
        return cls(counts_df.select("gram", weight.alias("weight")), prior)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a model written by ``save``."""
        weights_df = spark.read.schema("gram STRING, weight BIGINT").parquet(
            f"{path}/weights"
        )
        return cls(
            weights_df, json.loads(Folder(spark, path).read(_METADATA_FILE))["prior"]
        )

    def save(self, path: str) -> None:
        """Write the weights as Parquet and the prior as JSON metadata."""
        self.weights.write.parquet(f"{path}/weights")
        Folder(self.weights.sparkSession, path).write_json(
            _METADATA_FILE, {"prior": self.prior}
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with a ``prediction``. The other columns must form a unique key."""
        return (
            salted_join(_explode_ngrams(df), self.weights, "gram", "left")
            .groupBy(*(name for name in df.columns if name != "text"))
            .agg(
                F.expr(
                    f"int({self.prior} + coalesce(sum(weight), 0) > 0) AS prediction"
                )
            )
        )


def train_and_test(
    examples: DataFrame, path: str, seed: int = sampling.SPLIT_SEED
) -> Study:
    """Train on about 70% of the examples, save and reload the model, and evaluate on the rest."""
    split_df = sampling.split_random(examples, ["item_id"], seed=seed).selectExpr(
        "item_id", "sentiment", "split = 'test' AS is_test", "text"
    )
    NgramModel.fit(split_df.filter("NOT is_test")).save(path)
    scored_df = materialize(
        NgramModel.load(examples.sparkSession, path).predict(split_df), "tested"
    )
    return Study(
        scored_df, {"test": Outcome.of(scored_df.filter("is_test")).as_dict()}
    ).publish(path)
