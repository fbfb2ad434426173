"""Plans for labelled data preparation, model training and experiments."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from postlens.models import experiments, ngram_bayes, out_of_bag, training
from postlens.operators import sampling
from postlens.operators.features import featurize
from postlens.plans import common
from postlens.runtime import scratch_folder
from postlens.sources import feature_files
from postlens.sources.corpus import parse_labelled_lines
from postlens.sources.inputs import read_table
from postlens.warehouse.quarantine import Quarantine


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_texts").select("item_id", "sentiment")


def _build_example_features(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = common.examples(spark, data_dir)
    return training.materialize_features(examples, common.lexicon(spark, data_dir))


def read_labeled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each corpus line into id, label and text, flagging headers and malformed lines."""
    parsed_lines = parse_labelled_lines(read_table(spark, data_dir, "corpus_lines"))
    return parsed_lines.select(
        "file_name", "line_no", "status", "item_id", "sentiment", "text"
    )


def sample_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw two samples from the English corpus: one for training and one for translation."""
    english_lines = read_table(spark, data_dir, "corpus_lines").filter("lang = 'en'")
    samples = training.sample_corpus(english_lines, scratch_folder(spark, "samples"))
    return samples.select("file_name", "line_no", "item_id", "sentiment", "sample_name")


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labels and features of the full corpus as CSV and read them back."""
    output_dir = scratch_folder(spark, "training_set")
    training.prepare_training_set(
        read_table(spark, data_dir, "corpus_lines"),
        common.lexicon(spark, data_dir),
        f"{output_dir}/features",
        Quarantine(spark, f"{output_dir}/quarantine"),
    )
    return feature_files.read_feature_csv(spark, f"{output_dir}/features")


def feature_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the examples as labelled vectors in LibSVM format and read them back."""
    path = scratch_folder(spark, "libsvm")
    example_features = featurize(
        common.examples(spark, data_dir), common.lexicon(spark, data_dir)
    )
    feature_files.write_libsvm(example_features, path)
    vectors = feature_files.read_libsvm(spark, path)
    return vectors.withColumn("features", vector_to_array(vectors["features"]))


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows deterministically into about 70% train and 30% test."""
    return sampling.split_random(_read_labels(spark, data_dir), ["item_id"])


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows deterministically into exactly 80% train and the rest test."""
    return sampling.split_exact(_read_labels(spark, data_dir), ["item_id"])


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on 70% of the corpus, save and reload it, then score the full corpus."""
    corpus = read_table(spark, data_dir, "corpus_lines")
    path = scratch_folder(spark, "model")
    return training.train_and_test(corpus, common.lexicon(spark, data_dir), path).rows


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production forest on all examples and return its saved nodes."""
    return common.retrain_model(spark, data_dir).forest.nodes


def select_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's vote share from forests fitted with and without feature selection."""
    experiment = experiments.select_and_refit(_build_example_features(spark, data_dir))
    return experiment.publish(scratch_folder(spark, "feature_selection")).rows


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's out-of-fold predictions at depths 4 and 8 for tuning tree depth."""
    experiment = experiments.cross_validate(_build_example_features(spark, data_dir))
    return experiment.publish(scratch_folder(spark, "cross_validation")).rows


def language_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the Malay examples with a forest trained only on English examples."""
    experiment = experiments.evaluate_language_transfer(
        _build_example_features(spark, data_dir), "en", "ms"
    )
    return experiment.publish(scratch_folder(spark, "language_transfer")).rows


def train_ngram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lexicon-free n-gram baseline on 70% of the examples, then score all of them."""
    path = scratch_folder(spark, "ngram_model")
    return ngram_bayes.train_and_test(common.examples(spark, data_dir), path).rows


def out_of_bag_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's scaled out-of-bag importance using fully grown trees.

    Also flag whether each feature passes the selection cutoff of 5.
    """
    return out_of_bag.out_of_bag_importance(_build_example_features(spark, data_dir))
