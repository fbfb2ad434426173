"""Plans for lexicon loading, text feature extraction and feature profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators import features, profiling
from postlens.operators.lexicon import parse_lexicon
from postlens.plans import common
from postlens.sources.inputs import read_table


def _read_labelled_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.labelled_texts(spark, data_dir).select("item_id", "text")


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per language and term, with the number of lines that define it."""
    return parse_lexicon(read_table(spark, data_dir, "lexicon_lines"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each staged post's text for lexicon lookup."""
    cleaned_text = text.clean_text(F.col("text")).alias("cleaned")
    return read_table(spark, data_dir, "staged_posts").select(
        "arrival_no", cleaned_text
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word unigrams and bigrams in each labelled text."""
    return features.count_ngrams(_read_labelled_items(spark, data_dir))


def char_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters in each staged post by character class."""
    return features.add_char_counts(common.read_staged_texts(spark, data_dir)).drop(
        "text"
    )


def lexicon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive and negative word score totals per labelled text and lexicon."""
    texts = _read_labelled_items(spark, data_dir)
    return features.score_lexicon_polarity(texts, common.lexicon(spark, data_dir)).drop(
        "text"
    )


def lexicon_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score of sentiment words per labelled text and lexicon."""
    texts = _read_labelled_items(spark, data_dir)
    return features.lexicon_mean(texts, common.lexicon(spark, data_dir)).drop("text")


def language_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each staged post's distinct words and score them against the combined lexicons."""
    texts = common.read_staged_texts(spark, data_dir)
    return features.add_language_features(texts, common.lexicon(spark, data_dir)).drop(
        "text"
    )


def social_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hashtags, mentions and URLs in each staged post's text."""
    return features.add_social_counts(common.read_staged_texts(spark, data_dir)).drop(
        "text"
    )


def emoticon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positive and negative emoticons in each staged post's text."""
    return features.add_emoticon_counts(common.read_staged_texts(spark, data_dir)).drop(
        "text"
    )


def featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 model features for each staged post."""
    texts = common.read_staged_texts(spark, data_dir)
    return features.featurize(texts, common.lexicon(spark, data_dir)).drop("text")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of 32 equal-frequency bins per feature over the staged posts."""
    texts = common.read_staged_texts(spark, data_dir).filter("text IS NOT NULL")
    return profiling.compute_feature_quantiles(
        features.featurize(texts, common.lexicon(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training examples and the collected posts."""
    lexicon = common.lexicon(spark, data_dir)
    return profiling.compute_feature_drift(
        features.featurize(common.examples(spark, data_dir), lexicon),
        features.featurize(common.read_posts_with_text(spark, data_dir), lexicon),
    )


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each lexicon term against the labels: unused, undecided, agrees or disagrees."""
    return profiling.compute_lexicon_usage(
        common.examples(spark, data_dir), load_lexicon(spark, data_dir)
    )
