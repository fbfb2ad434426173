"""Input readers and setup helpers shared by the plans."""

from pyspark.sql import Column, DataFrame, SparkSession

from postlens.models.sentiment import SentimentModel
from postlens.models.training import train_on_all, filter_valid_examples
from postlens.operators import documents, messages, posts
from postlens.operators.lexicon import Lexicon
from postlens.runtime import scratch_folder, unique_name
from postlens.sources.inputs import read_table, stream_table
from postlens.sources.landing import LandingFolder, is_finished
from postlens.streaming.loader import WarehouseLoader
from postlens.streaming.scorer import LiveScorer
from postlens.warehouse.collections import SentimentCollection
from postlens.warehouse.layout import Warehouse
from postlens.warehouse.quarantine import Quarantine


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the English and Malay sentiment lexicons."""
    return Lexicon.from_lines(read_table(spark, data_dir, "lexicon_lines"))


def retrain_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Train a model on all examples, save it and return the reloaded model."""
    model_path = scratch_folder(spark, "model")
    train_on_all(labelled_texts(spark, data_dir), lexicon(spark, data_dir), model_path)
    return SentimentModel.load(spark, model_path)


def labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all labelled texts."""
    return read_table(spark, data_dir, "labelled_texts")


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled texts that are valid for training and testing."""
    return filter_valid_examples(labelled_texts(spark, data_dir))


def read_staged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``arrival_no`` and ``text`` for every staged record."""
    return read_table(spark, data_dir, "staged_posts").select("arrival_no", "text")


def read_latest_posts(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Read ``id`` and ``columns`` from the latest staged record of each post."""
    return posts.get_latest_posts(read_table(spark, data_dir, "staged_posts"), *columns)


def read_posts_with_text(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Return the rows of ``read_latest_posts`` with non-null ``text``."""
    return read_latest_posts(spark, data_dir, "text", *columns).filter(
        "text IS NOT NULL"
    )


def read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all topic messages with their scoring fields and parse status."""
    return messages.extract_scoring_fields(
        read_table(spark, data_dir, "topic_messages")
    )


def read_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic messages that are valid for scoring, keeping the latest per post."""
    return messages.get_latest_per_post(
        messages.select_valid_posts(read_parsed_messages(spark, data_dir))
    )


def read_finished_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of the finished landing files."""
    return read_table(spark, data_dir, "landing_lines").filter(is_finished())


def read_live_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid version of every submitted search document."""
    return documents.get_latest_valid_docs(read_table(spark, data_dir, "index_updates"))


def build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and run the loader once over the landing files."""
    scratch_dir = scratch_folder(spark, "warehouse")
    landing = LandingFolder(spark, f"{scratch_dir}/landing")
    landing.restore(read_table(spark, data_dir, "landing_lines"))
    warehouse = Warehouse(spark, scratch_dir, database=unique_name("postlens"))
    WarehouseLoader(warehouse, landing).run_once()
    return warehouse


def score_topic_into_collection(
    spark: SparkSession,
    data_dir: str,
    model: SentimentModel | None = None,
    collection: SentimentCollection | None = None,
) -> SentimentCollection:
    """Score the entire topic with a new scorer and return the output collection.

    Creates a new collection if ``collection`` is not provided.
    """
    scratch_dir = scratch_folder(spark, "scorer")
    scorer = LiveScorer(
        model or SentimentModel.from_tables(spark, data_dir),
        collection or SentimentCollection(spark, f"{scratch_dir}/documents"),
        Quarantine(spark, f"{scratch_dir}/quarantine"),
        f"{scratch_dir}/checkpoint",
    )
    scorer.drain(stream_table(spark, data_dir, "topic_messages"))
    return scorer.collection
