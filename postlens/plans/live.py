"""Streaming jobs that run until all rows of their input table have been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.models.sentiment import SentimentModel
from postlens.plans import common
from postlens.runtime import scratch_folder, unique_name
from postlens.sources.inputs import stream_table
from postlens.streaming import views
from postlens.streaming.deployment import Deployment


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's messages with the saved forest and return one document per post."""
    return (
        common.score_topic_into_collection(spark, data_dir)
        .read()
        .select(*schemas.SENTIMENT_DOCUMENT)
    )


def retrain_and_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a new model, then score the topic's messages with the saved model."""
    collection = common.score_topic_into_collection(
        spark, data_dir, common.retrain_model(spark, data_dir)
    )
    return collection.read().select(*schemas.SENTIMENT_DOCUMENT)


def feed_to_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full deployment and reconcile posts across the fact, search and sentiment tables."""
    deployment = Deployment(
        spark,
        scratch_folder(spark, "deployment"),
        SentimentModel.from_tables(spark, data_dir),
        database=unique_name("postlens"),
    )
    deployment.drain(stream_table(spark, data_dir, "staged_posts"))

    warehouse = deployment.warehouse
    fact_counts = (
        warehouse.fact.read().groupBy("id").agg(F.expr("count(*) AS fact_rows"))
    )
    post_id = F.expr("bigint(left(id, length(id) - length(string(date_id)) - 1)) AS id")
    search_doc_counts = warehouse.documents.read().select(post_id).groupBy("id").count()
    scored_posts = deployment.sentiment.read().selectExpr(
        "bigint(id) AS id", "sentiment"
    )
    return (
        fact_counts.join(search_doc_counts, "id", "left")
        .join(scored_posts, "id", "left")
        .selectExpr(
            "id",
            "fact_rows",
            "coalesce(count, 0) AS search_docs",
            "sentiment IS NOT NULL AS scored",
            "sentiment",
        )
    )


def _run_streaming_view(
    view: Callable[..., views.View], spark: SparkSession, data_dir: str
) -> DataFrame:
    job, stream = view(spark, data_dir, scratch_folder(spark, view.__name__))
    job.drain(stream)
    return job.read()


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's positive and negative posts per local hour."""
    return _run_streaming_view(views.hourly_sentiment, spark, data_dir)


def stream_enrich_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed post's sentiment with its author, client and hashtags."""
    return _run_streaming_view(views.enriched_sentiment, spark, data_dir)


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses of each hashtag in one-hour windows that slide every 15 minutes."""
    return _run_streaming_view(views.hashtag_windows, spark, data_dir)


def stream_author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts into bursts, with at most 30 minutes between posts."""
    return _run_streaming_view(views.author_bursts, spark, data_dir)


def stream_postings_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index text and hashtags, then count documents and occurrences per term."""
    return (
        _run_streaming_view(views.text_postings, spark, data_dir)
        .groupBy("field_name", "term")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("sum(size(positions)) AS occurrences"),
        )
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming documents that match a saved search."""
    return _run_streaming_view(views.search_alerts, spark, data_dir)
