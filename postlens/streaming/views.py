"""Factories that connect each live table to its input tables in a data directory.

Each function returns a job and its input stream. The job stores its table and checkpoint under
``path``, and its ``read`` method returns the table's current contents.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.models.sentiment import SentimentModel
from postlens.sources.inputs import read_table, stream_table
from postlens.sources.landing import is_finished
from postlens.streaming.activity import AuthorSessions, HashtagWindows
from postlens.streaming.job import LiveTable
from postlens.streaming.search_views import Indexer, SearchAlerts
from postlens.streaming.sentiment_views import HourlySentiment, SentimentEnricher

View = tuple[LiveTable, DataFrame]


def hourly_sentiment(spark: SparkSession, data_dir: str, path: str) -> View:
    """Build the view of positive and negative post counts per local hour."""
    job = HourlySentiment(spark, path, SentimentModel.from_tables(spark, data_dir))
    return job, stream_table(spark, data_dir, "topic_messages")


def enriched_sentiment(spark: SparkSession, data_dir: str, path: str) -> View:
    """Build the view of each post's sentiment, author, client and hashtags."""
    job = SentimentEnricher(spark, path, SentimentModel.from_tables(spark, data_dir))
    lines = stream_table(spark, data_dir, "landing_lines").filter(is_finished())
    return job, job.both(stream_table(spark, data_dir, "topic_messages"), lines)


def hashtag_windows(spark: SparkSession, data_dir: str, path: str) -> View:
    """Build the view of hashtag counts over sliding windows."""
    return HashtagWindows(spark, path), stream_table(spark, data_dir, "staged_posts")


def author_bursts(spark: SparkSession, data_dir: str, path: str) -> View:
    """Build the view of posting sessions per author."""
    return AuthorSessions(spark, path), stream_table(spark, data_dir, "staged_posts")


def text_postings(spark: SparkSession, data_dir: str, path: str) -> View:
    """Build the view of index postings for document text and hashtags."""
    job = Indexer(spark, path, fields=["text", "hashtags"])
    return job, stream_table(spark, data_dir, "index_updates")


def search_alerts(spark: SparkSession, data_dir: str, path: str) -> View:
    """Build the view of alerts triggered by saved searches."""
    job = SearchAlerts(spark, path, read_table(spark, data_dir, "saved_searches"))
    return job, stream_table(spark, data_dir, "index_updates")


VIEWS = {
    "hourly-sentiment": hourly_sentiment,
    "enriched-sentiment": enriched_sentiment,
    "hashtag-windows": hashtag_windows,
    "author-bursts": author_bursts,
    "text-postings": text_postings,
    "search-alerts": search_alerts,
}
