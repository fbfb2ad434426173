"""Score documents for toxicity with a CNN classifier and filter them by per-language thresholds.

The score depends only on the text. The threshold is calibrated per language, because the model is
less confident on languages with few training examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm import text_cnn
from postlens.llm.corpus import bounded_sample, select_texts, exclude_docs
from postlens.llm.text_cnn import HashedTexts, TextCNN, TrainingConfig
from postlens.llm.words import split_text_batches
from postlens.operators.relational import broadcast_if_small, top_k_per_group
from postlens.runtime import materialize

DEFAULT_THRESHOLD = 0.3
MAX_EXAMPLES = 12_000
MAX_EXAMPLE_BYTES = 48 << 20
# Hold out one in this many labelled documents from training, so calibration has unseen data.
CALIBRATION_MODULUS = 8
MIN_CALIBRATION_EXAMPLES = 10

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, serialized in ``.npz`` format (at most about 10 MB)."""

    weights: bytes

    @classmethod
    def fit(
        cls, examples: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> "ToxicityModel":
        """Train on the ``text`` and ``toxic`` columns in a single task.

        Use ``sample_training_examples`` to bound the input size. Examples are deduplicated by text.
        With fewer than two classes, all texts get the same score.
        """

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashed_batches, labels = [], []
            for batch in split_text_batches(batches):
                hashed_batches.append(HashedTexts.of(batch["text"]))
                labels += batch["toxic"].to_pylist()
            network = text_cnn.fit(hashed_batches, np.array(labels, bool), training)
            yield pa.record_batch({"weights": [network.to_bytes()]})

        deduplicated = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
        sorted_examples = deduplicated.repartition(1).sortWithinPartitions("text")
        weights_table = sorted_examples.mapInArrow(train, "weights BINARY").toArrow()
        return cls((weights_table or next(train(iter([]))))["weights"][0].as_py())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang`` (null if the input has none) and a ``score`` from 0 to 1."""
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network = TextCNN.from_bytes(broadcast_weights.value)
            for batch in split_text_batches(batches):
                scores = network.predict(HashedTexts.of(batch["text"]))
                yield batch.drop_columns(["text"]).append_column(
                    "score", pa.array(scores)
                )

        lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
        texts = select_texts(docs, lang.cast("string").alias("lang"))
        return texts.mapInArrow(predict, "doc_id LONG, lang STRING, score DOUBLE")


def sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``toxic`` for a random sample of labelled documents.

    The sample has at most ``max_examples`` ids and ``max_bytes`` of text. Texts are not truncated.
    """
    eligible_labels = _deduplicate_labels(labels).filter(
        F.hash("doc_id") % CALIBRATION_MODULUS != 0
    )
    sampled_labels = bounded_sample(eligible_labels, "doc_id", max_examples, seed)
    examples = materialize(
        select_texts(docs).join(F.broadcast(sampled_labels), "doc_id"), "examples"
    )
    doc_sizes = examples.groupBy("doc_id").agg(
        F.expr("sum(octet_length(text)) AS bytes")
    )
    running_total = F.sum("bytes").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    cumulative_sizes = doc_sizes.filter(F.col("bytes") <= max_bytes).withColumn(
        "bytes", running_total
    )
    return examples.join(
        F.broadcast(cumulative_sizes.filter(F.col("bytes") <= max_bytes)),
        "doc_id",
        "semi",
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = MIN_CALIBRATION_EXAMPLES
) -> DataFrame:
    """Find the ``threshold`` per ``lang`` that maximizes F1 on labelled scores, in steps of 0.01.

    Ties are broken by distance to ``DEFAULT_THRESHOLD``. Languages with fewer than ``min_examples``
    of either class are omitted.
    """
    lang_window = Window.partitionBy("lang")
    cumulative_window = lang_window.orderBy(F.desc("step"))
    candidates = (
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step"))
        .agg(F.expr("count_if(toxic) AS toxic"), F.expr("count_if(NOT toxic) AS clean"))
        .select(
            "lang",
            "step",
            (F.lead("step", 1, -1).over(cumulative_window) + 1).alias(
                "lowest_equal_step"
            ),
            *(
                F.sum(name).over(cumulative_window).alias(f"{name}_hit")
                for name in ("toxic", "clean")
            ),
            *(F.sum(name).over(lang_window).alias(name) for name in ("toxic", "clean")),
        )
        .filter(f"least(toxic, clean) >= {min_examples:d}")
        .selectExpr(
            "lang",
            "2 * toxic_hit / (toxic_hit + clean_hit + toxic) AS f1",
            f"least(greatest({DEFAULT_THRESHOLD}D, lowest_equal_step / {_THRESHOLD_STEPS}), step / {_THRESHOLD_STEPS})"
            " AS threshold",
        )
    )
    order_by = [
        F.desc("f1"),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        "threshold",
    ]
    return top_k_per_group(candidates, ["lang"], order_by, 1).select(
        "lang", "threshold"
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``score``, the per-language ``threshold`` and a ``rejected`` flag.

    The network is trained on a bounded sample of the documents with ``labels`` (``doc_id``,
    ``toxic``). The remaining labelled documents are used to calibrate the thresholds. Null
    languages and those with too few calibration examples fall back to ``DEFAULT_THRESHOLD``.

    Null texts are scored as empty strings, duplicate rows are preserved, and rows with a null id
    are dropped. Labels other than 0 and 1 are ignored, and conflicting labels resolve to toxic. If
    there are no toxic labels, nothing is rejected. Other columns are ignored.
    """
    examples = sample_training_examples(
        docs, labels, max_examples, max_example_bytes, training.seed
    )
    scores = materialize(ToxicityModel.fit(examples, training).score(docs), "toxicity")
    thresholds = calibrate_thresholds(
        scores, labels.join(examples, "doc_id", "left_anti")
    )
    return (
        scores.join(broadcast_if_small(thresholds), "lang", "left")
        .selectExpr(
            "doc_id", "score", f"coalesce(threshold, {DEFAULT_THRESHOLD}D) AS threshold"
        )
        .withColumn("rejected", F.expr("score >= threshold"))
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop documents rejected by ``classify_toxicity``, including all rows that share their id."""
    return exclude_docs(
        docs, classify_toxicity(docs, labels, **options).filter("rejected")
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(
        "doc_id IS NOT NULL AND try_cast(toxic AS INT) IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.expr("max(int(toxic)) = 1 AS toxic"))
