"""Analytics reports on hourly activity, hashtags, places, authors and the mention graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.models.sentiment import SentimentModel
from postlens.operators import features, graph, messages, posts, sketches, trends
from postlens.plans import common
from postlens.runtime import materialize
from postlens.sources.inputs import read_table


def _tags() -> Column:
    return posts.distinct_tags().alias("tags")


def _author() -> Column:
    return F.expr("user.screen_name AS author")


def _score_posts(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    model = SentimentModel.from_tables(spark, data_dir)
    return model.score(common.read_posts_with_text(spark, data_dir, *columns))


def _read_mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    mentioned_col = F.expr("entities.user_mentions.screen_name AS mentioned")
    return graph.build_mention_edges(
        common.read_latest_posts(spark, data_dir, _author(), mentioned_col)
    )


def hourly_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate polarity scores by local hour, using only raw messages and the lexicons."""
    valid_posts = messages.select_valid_posts(
        common.read_parsed_messages(spark, data_dir)
    )
    scored = features.add_language_features(
        valid_posts, common.lexicon(spark, data_dir)
    )
    return trends.aggregate_hourly_polarity(messages.get_latest_per_post(scored))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count, distinct author count and positive share for each hashtag."""
    return trends.aggregate_hashtag_sentiment(
        _score_posts(spark, data_dir, _tags(), _author())
    )


def place_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and positive posts by place, by country and overall."""
    scored = _score_posts(spark, data_dir, "place.country_code", "place.full_name")
    return trends.aggregate_place_sentiment(scored)


def reply_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day sentiment of replies to each account."""
    account_col = F.expr("in_reply_to_screen_name AS account")
    replies = common.read_posts_with_text(spark, data_dir, "created_at", account_col)
    scored = SentimentModel.from_tables(spark, data_dir).score(
        replies.filter("account IS NOT NULL")
    )
    return trends.compute_reply_sentiment_trend(posts.add_local_time_keys(scored))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's activity metrics and latest profile."""
    profile_cols = [
        f"user.{field}"
        for field in ("screen_name", "name", "location", "followers_count")
    ]
    latest_posts = common.read_latest_posts(
        spark, data_dir, "created_at", *profile_cols
    )
    return trends.build_author_profiles(posts.add_local_time_keys(latest_posts))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags by increase over their prior seven-day average."""
    latest_posts = common.read_latest_posts(spark, data_dir, "created_at", _tags())
    return trends.find_trending_hashtags(posts.add_local_time_keys(latest_posts))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashtag co-occurrence to identify related topics."""
    return trends.compute_hashtag_cooccurrence(
        common.read_latest_posts(spark, data_dir, _tags())
    )


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's influence as its PageRank in the mention graph."""
    return graph.compute_pagerank(_read_mention_edges(spark, data_dir))


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into the connected components of the mutual-mention graph."""
    return graph.find_connected_components(
        graph.find_mutual_edges(_read_mention_edges(spark, data_dir))
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per day, per month and overall from persisted daily sketches."""
    staged_posts = read_table(spark, data_dir, "staged_posts").select(
        "created_at", _author()
    )
    daily_sketches = sketches.build_daily_author_sketches(
        posts.add_local_time_keys(staged_posts)
    )
    return sketches.estimate_distinct_authors(
        materialize(daily_sketches, "daily_author_sketches")
    )


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams with at least 0.05% support. Count error is at most 0.01% of all occurrences."""
    bigrams = features.extract_ngrams(
        common.read_posts_with_text(spark, data_dir), sizes=[2]
    )
    occurrences = bigrams.selectExpr("explode(grams) AS gram")
    return sketches.find_frequent_items(
        occurrences, "gram", support=0.0005, error=0.0001
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, tail and maximum warehouse arrival lag of each day's posts."""
    staged_posts = read_table(spark, data_dir, "staged_posts").select(
        "created_at", "landed_at"
    )
    return sketches.compute_arrival_lag(posts.add_local_time_keys(staged_posts))
