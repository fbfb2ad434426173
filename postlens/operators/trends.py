"""Post analytics by hour, hashtag, place and account.

Each function expects one row per post. Posts are aggregated before any sorting, so a window
partition holds at most one row per day regardless of the account's or tag's volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.times import epoch_day
from postlens.operators.relational import join_with_skew_handling, top_k_per_group
from postlens.runtime import materialize, shuffle_partitions

# Number of left-side tags per slice. Slicing spreads a long tag list's pairs across tasks.
_TAGS_PER_SLICE = 32


def aggregate_hourly_polarity(posts: DataFrame) -> DataFrame:
    """Sum lexicon scores and count unscored posts for each local hour."""
    return posts.groupBy("date_id", "hour_id").agg(
        F.expr("count(*) AS posts"),
        F.expr("sum(positive_score) AS positive_sum"),
        F.expr("sum(negative_score) AS negative_sum"),
        F.expr("count_if(positive_score = 0 AND negative_score = 0) AS unscored"),
    )


def aggregate_hashtag_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate post count, distinct authors and sentiment per hashtag.

    Requires the ``tags``, ``author`` and ``sentiment`` columns.
    """
    return (
        posts.selectExpr("explode(tags) AS tag", "author", "sentiment")
        .groupBy("tag")
        .agg(
            F.expr("count(*) AS posts"),
            F.expr("count(DISTINCT author) AS authors"),
            F.expr("sum(sentiment) AS positives"),
        )
        .selectExpr("*", "positives / posts AS positive_share")
    )


def aggregate_place_sentiment(posts: DataFrame) -> DataFrame:
    """Roll up total and positive post counts by ``grain``: ``place``, ``country`` and ``all``."""
    place_counts = posts.groupBy("country_code", "full_name").agg(
        F.expr("count(*) AS posts"), F.expr("sum(sentiment) AS positives")
    )
    stacked_counts = place_counts.selectExpr(
        """stack(3, 'place', country_code, full_name, 'country', country_code, NULL, 'all')
           AS (grain, country_code, full_name)""",
        "posts",
        "positives",
    )
    # Ensure the grand total row exists even when the input is empty.
    default_total = posts.sparkSession.sql(
        "SELECT 'all' AS grain, 0L AS posts, 0L AS positives"
    )
    return (
        stacked_counts.unionByName(default_total, allowMissingColumns=True)
        .groupBy("grain", "country_code", "full_name")
        .agg(F.expr("sum(posts) AS posts"), F.expr("sum(positives) AS positives"))
    )


def _add_day_number(posts: DataFrame) -> DataFrame:
    dated_posts = posts.filter("created_instant IS NOT NULL")
    return dated_posts.withColumn("day", epoch_day(F.col("tweet_timestamp")))


def compute_reply_sentiment_trend(replies: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily and rolling counts and sentiment of the replies to each ``account``.

    The rolling window spans ``days`` days, up to and including the current row's day.
    """
    rolling_window = (
        Window.partitionBy("account").orderBy("day").rangeBetween(1 - days, 0)
    )
    rolling_replies = F.sum("replies").over(rolling_window)
    return (
        _add_day_number(replies)
        .groupBy("account", "date_id", "day")
        .agg(
            F.expr("count(*) AS replies"),
            F.expr("count_if(sentiment = 0) AS negatives"),
        )
        .withColumns(
            {
                "week_replies": rolling_replies,
                "week_negative_share": F.sum("negatives").over(rolling_window)
                / rolling_replies,
            }
        )
        .drop("day")
    )


def find_trending_hashtags(posts: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """Return each day's top ``k`` tags by increase over their average in the prior ``days``."""
    lookback_window = Window.partitionBy("tag").orderBy("day").rangeBetween(-days, -1)
    daily_counts = (
        _add_day_number(posts)
        .selectExpr("date_id", "day", "explode(tags) AS tag")
        .groupBy("tag", "date_id", "day")
        .agg(F.expr("count(*) AS posts"))
        .withColumn(
            "prior_posts", F.coalesce(F.sum("posts").over(lookback_window), F.lit(0))
        )
    )
    trend_score = F.expr(f"{days:d} * posts - prior_posts")
    top_tags = top_k_per_group(
        daily_counts, ["date_id"], [trend_score.desc(), "tag"], k
    )
    return top_tags.select("date_id", "rank_no", "tag", "posts", "prior_posts")


def build_author_profiles(posts: DataFrame) -> DataFrame:
    """Return each author's activity metrics and the profile from their latest post."""
    return (
        posts.filter("screen_name IS NOT NULL AND created_instant IS NOT NULL")
        .groupBy("screen_name")
        .agg(
            F.expr("count(*) AS posts"),
            # The set is bounded to one entry per calendar day, regardless of post volume.
            F.expr("bigint(size(collect_set(date_id))) AS active_days"),
            F.expr("min(struct(tweet_timestamp, id, followers_count)) AS first"),
            F.expr(
                "max(struct(tweet_timestamp, id, followers_count, name, location)) AS last"
            ),
        )
        .selectExpr(
            "screen_name",
            "posts",
            "active_days",
            "last.name AS user_name",
            "last.location AS user_location",
            "last.followers_count AS followers",
            "bigint(last.followers_count) - first.followers_count AS follower_gain",
            "last.tweet_timestamp AS last_posted",
        )
    )


def compute_hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Return co-occurring tag pairs with their ``posts`` count and ``jaccard`` similarity.

    Avoids a self-join on posts. Posts are pre-aggregated by ``tags``, so each distinct tag list is
    expanded into pairs only once.
    """
    tag_lists = materialize(
        posts.filter("size(tags) > 0")
        .selectExpr(
            "sort_array(tags) AS tags",
            f"explode(sequence(1, size(tags), {_TAGS_PER_SLICE})) AS slice_start",
        )
        .groupBy("tags", "slice_start")
        .count(),
        "tag_lists",
    )
    explode_slice_sql = (
        f"posexplode(slice(tags, slice_start, {_TAGS_PER_SLICE})) AS (step, tag_a)"
    )
    tag_counts = (
        tag_lists.selectExpr(explode_slice_sql, "count").groupBy("tag_a").sum("count")
    )
    pairs = (
        tag_lists.repartition(
            shuffle_partitions(posts.sparkSession), "tags", "slice_start"
        )
        .selectExpr("*", explode_slice_sql)
        .selectExpr(
            "tag_a",
            "explode(slice(tags, slice_start + step + 1, size(tags))) AS tag_b",
            "count",
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.expr("sum(count) AS posts"))
    )
    for side in ("a", "b"):
        pairs = join_with_skew_handling(
            pairs, tag_counts.toDF(f"tag_{side}", f"posts_{side}"), f"tag_{side}"
        )
    jaccard_sql = "posts / (posts_a + posts_b - posts) AS jaccard"
    return pairs.selectExpr("tag_a", "tag_b", "posts", jaccard_sql)
