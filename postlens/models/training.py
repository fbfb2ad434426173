"""Model training on labelled text: sampling, feature file generation and fitting."""

import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.models.evaluation import Outcome
from postlens.models.forest import Forest
from postlens.models.sentiment import SentimentModel
from postlens.operators import sampling
from postlens.operators.features import featurize
from postlens.operators.lexicon import Lexicon
from postlens.operators.posts import with_lineage
from postlens.runtime import (
    create_local_df,
    materialize,
    run_concurrently,
    scratch_folder,
)
from postlens.sources import feature_files
from postlens.sources.corpus import parse_labelled_lines
from postlens.sources.files import Folder
from postlens.warehouse.quarantine import Quarantine

log = logging.getLogger(__name__)

NUM_TREES = 100
MAX_DEPTH = 4
MAX_BINS = 32

SAMPLE_SEED = 1234567890
SAMPLE_SIZES = {"keep": 10_000, "translate": 2_500}

_MAX_ROWS_PER_TASK = 1_000_000
_CORPUS_LINE_KEY = ["file_name", "line_no"]
# Tells Spark ML that there are two classes, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Study(NamedTuple):
    """The result of a training job: row-level predictions and a summary report."""

    rows: DataFrame
    report: dict

    def publish(self, output_dir: str) -> "Study":
        """Log the report and write it to ``report.json`` in ``output_dir``."""
        Folder(self.rows.sparkSession, output_dir).write_json(
            "report.json", self.report
        )
        log.info("report in %s: %s", output_dir, self.report)
        return self


def filter_valid_examples(labelled_df: DataFrame) -> DataFrame:
    """Return the rows with non-null text and a label of 0 or 1."""
    return labelled_df.filter("text IS NOT NULL AND sentiment IN (0, 1)")


def materialize_features(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the text with features and materialize them, since fitting reads them repeatedly."""
    return materialize(featurize(examples, lexicon).drop("text"), "features")


def sample_corpus(
    corpus_lines: DataFrame,
    path: str,
    sizes: Mapping[str, int] = SAMPLE_SIZES,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Draw disjoint samples of the valid lines and write them unchanged, partitioned by sample.

    Returns every valid line with its ``sample_name``, which is null if it was not sampled.
    """
    valid_df = parse_labelled_lines(corpus_lines).filter("status = 'ok'")
    candidates_df = materialize(valid_df.select(*_CORPUS_LINE_KEY), "candidates")
    sample_name = sampling.assign_disjoint_samples(
        candidates_df, _CORPUS_LINE_KEY, sizes, seed
    )
    assigned_df = valid_df.withColumn("sample_name", sample_name)
    sampled_df = assigned_df.filter("sample_name IS NOT NULL").select(
        "sample_name", "line"
    )
    sampled_df.hint("rebalance", "sample_name").write.partitionBy("sample_name").text(
        path
    )
    return assigned_df


def prepare_training_set(
    corpus_lines: DataFrame, lexicon: Lexicon, path: str, quarantine: Quarantine
) -> None:
    """Write the label and features of every valid line as CSV, and quarantine malformed lines."""
    parsed_df = with_lineage(
        parse_labelled_lines(corpus_lines), F.col("file_name"), "line_no"
    )
    reason = F.expr("if(status = 'bad', 'bad_csv', NULL)")
    features_df = featurize(parsed_df.filter("status = 'ok'"), lexicon)
    run_concurrently(
        corpus_lines.sparkSession,
        lambda: quarantine.reject(parsed_df, reason, F.col("line")),
        lambda: feature_files.write_feature_csv(features_df, path),
    )


def fit_forest(
    examples: DataFrame,
    features: Iterable[str] = schemas.FEATURES,
    max_depth: int = MAX_DEPTH,
    trees: int = NUM_TREES,
    seed: int = sampling.SPLIT_SEED,
    ids: Sequence[str] = ("item_id",),
) -> Forest:
    """Fit a random forest to rows that have unique ``ids``, a ``sentiment`` and the features.

    Splits minimise Gini impurity over a random subset of sqrt(n) features (4 of 15). Spark ML
    samples by row position, so rows are first repartitioned and sorted by ``ids``. This makes the
    forest deterministic for the same rows and seed, regardless of file layout or cluster.
    """
    features = list(features)
    num_rows = examples.count()
    if not num_rows:
        raise ValueError("There are no examples to fit a forest to")
    # Each task holds statistics for every active node; this overhead dominates small partitions.
    num_partitions = math.ceil(
        max(math.sqrt(num_rows / (trees * 2**max_depth)), num_rows / _MAX_ROWS_PER_TASK)
    )
    partitioned_df = examples.repartition(num_partitions, *ids).sortWithinPartitions(
        *ids
    )
    vectors_df = feature_files.to_labelled_vectors(partitioned_df, features)
    model = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=seed,
    ).fit(vectors_df.withMetadata("label", _BINARY_LABEL_METADATA))
    spark = examples.sparkSession
    return Forest(
        create_local_df(spark, _iter_node_rows(spark, model), schemas.FOREST_NODE),
        features,
    )


def _iter_node_rows(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Iterator[tuple]:
    """Yield a model's nodes as ``schemas.FOREST_NODE`` rows, bounded by tree count and depth."""
    # Spark ML exposes per-node class counts only in the saved model.
    path = scratch_folder(spark, "fitted_forest")
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID",
        "nodeData.id",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D)",
        "nodeData.impurityStats",
    )
    columns = nodes_df.toArrow().to_pydict().values()
    nodes = {(tree_no, node_id): rest for tree_no, node_id, *rest in zip(*columns)}
    stack = [(tree_no, 0, 1) for tree_no, node_id in nodes if node_id == 0]
    while stack:
        tree_no, node_id, node_no = stack.pop()
        left, right, feature_no, threshold, (neg_count, pos_count) = nodes[
            tree_no, node_id
        ]
        pos_share = pos_count / (neg_count + pos_count) if pos_count else 0.0
        is_leaf = left < 0
        yield tree_no, node_no, is_leaf, feature_no, threshold, int(
            pos_share > 0.5
        ), pos_share
        if not is_leaf:
            stack += [(tree_no, left, 2 * node_no), (tree_no, right, 2 * node_no + 1)]


def train_on_all(
    labelled_df: DataFrame, lexicon: Lexicon, path: str, seed: int = sampling.SPLIT_SEED
) -> None:
    """Fit the production forest on all valid examples and save the model."""
    forest = fit_forest(
        materialize_features(filter_valid_examples(labelled_df), lexicon), seed=seed
    )
    SentimentModel(lexicon, forest).save(path)


def train_and_test(
    corpus_lines: DataFrame,
    lexicon: Lexicon,
    path: str,
    seed: int = sampling.SPLIT_SEED,
) -> Study:
    """Train on about 70% of the corpus, save and reload the model, and evaluate on the rest.

    The labelled feature vectors and the report are also written to the model directory.
    """
    spark = corpus_lines.sparkSession
    valid_df = parse_labelled_lines(corpus_lines).filter("status = 'ok'")
    vectors_df = featurize(
        sampling.split_random(valid_df, _CORPUS_LINE_KEY, seed=seed), lexicon
    ).selectExpr(*_CORPUS_LINE_KEY, "split = 'test' AS is_test", *schemas.TRAINING_ROW)
    vectors_df.write.parquet(f"{path}/vectors")
    reloaded_df = spark.read.schema(vectors_df.schema).parquet(f"{path}/vectors")
    forest = fit_forest(
        reloaded_df.filter("NOT is_test"), seed=seed, ids=_CORPUS_LINE_KEY
    )
    SentimentModel(lexicon, forest).save(path)
    scored_df = SentimentModel.load(spark, path).forest.vote(reloaded_df)
    result_df = materialize(
        scored_df.select(*_CORPUS_LINE_KEY, "sentiment", "is_test", "prediction"),
        "tested",
    )
    return Study(
        result_df, {"test": Outcome.of(result_df.filter("is_test")).as_dict()}
    ).publish(path)
