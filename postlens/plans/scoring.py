"""Batch scoring and evaluation plans for the saved forest."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas
from postlens.models import evaluation
from postlens.models.rescoring import ScoreStore
from postlens.models.sentiment import SentimentModel
from postlens.models.training import materialize_features
from postlens.operators.features import featurize
from postlens.operators.messages import get_latest_per_post
from postlens.plans import common
from postlens.runtime import scratch_folder
from postlens.sources.delivery import deliver, open_sink, read_delivered_docs


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive vote count and majority class for each staged post."""
    predictions = SentimentModel.from_tables(spark, data_dir).score(
        common.read_staged_texts(spark, data_dir)
    )
    return predictions.drop("text")


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled text's class probabilities from both hard and soft voting."""
    model = SentimentModel.from_tables(spark, data_dir)
    texts = common.labelled_texts(spark, data_dir).filter("text IS NOT NULL")
    return model.forest.class_probabilities(
        featurize(texts, model.lexicon), ["item_id"]
    )


def neutral_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post as negative or positive, or as neutral if the vote margin is small."""
    model = SentimentModel.from_tables(spark, data_dir)
    predictions = model.score(common.read_posts_with_text(spark, data_dir))
    return model.forest.add_mood(predictions).select("id", "margin", "mood")


def tune_neutral_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage and accuracy of non-neutral predictions for each neutral band width."""
    model = SentimentModel.from_tables(spark, data_dir)
    predictions = model.score(common.examples(spark, data_dir), output="prediction")
    return evaluation.neutral_band_tradeoff(predictions, len(model.forest.tree_numbers))


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved forest on the labelled examples, per language and overall."""
    model = SentimentModel.from_tables(spark, data_dir)
    predictions = model.score(common.examples(spark, data_dir), output="prediction")
    return evaluation.evaluate(predictions, by="lang")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance: the drop in accuracy when each feature is shuffled."""
    model = SentimentModel.from_tables(spark, data_dir)
    examples = materialize_features(common.examples(spark, data_dir), model.lexicon)
    return evaluation.permutation_importance(model.forest, examples, ["item_id"])


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples that reach each split and leaf node of the saved forest."""
    model = SentimentModel.from_tables(spark, data_dir)
    examples = featurize(common.examples(spark, data_dir), model.lexicon)
    return evaluation.count_examples_per_node(model.forest, examples)


def rescore_after_lexicon_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store predictions from the English lexicon, then add Malay and update those that change."""
    model = SentimentModel.from_tables(spark, data_dir)
    english_model = replace(model, lexicon=model.lexicon.only("en"))
    store = ScoreStore(spark, scratch_folder(spark, "scores"))
    store.add(common.read_posts_with_text(spark, data_dir), english_model)
    store.rescore(model)
    return store.read().drop("text")


def build_sentiment_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's messages in batch and return the latest sentiment document per post."""
    model = SentimentModel.from_tables(spark, data_dir)
    docs = model.score_messages(common.read_parsed_messages(spark, data_dir))
    return get_latest_per_post(docs).select(*schemas.SENTIMENT_DOCUMENT)


def write_doc_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sentiment documents to a sink in JSON batches and read them back."""
    path = scratch_folder(spark, "received")
    deliver(build_sentiment_docs(spark, data_dir), open_sink(spark, path))
    return read_delivered_docs(
        spark, path, schemas.SENTIMENT_DOCUMENT | {"created_at": "STRING"}
    )
