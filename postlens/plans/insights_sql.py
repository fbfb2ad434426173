"""DuckDB reference queries for the exact (non-approximate) insight plans."""

from postlens.plans.common_sql import with_ctes

_POST_CTES = {
    "texts": "FROM latest_staged",
    "scored_posts": "SELECT * FROM latest_staged JOIN text_votes USING (text)",
    "tag_uses": """SELECT id, date_id, tweet_timestamp::DATE AS day, unnest(tags) AS tag
                   FROM latest_staged""",
    "links": """
        SELECT giver, taker, count(DISTINCT id) AS weight
        FROM (SELECT id, "user".screen_name AS giver,
                     unnest(entities.user_mentions).screen_name AS taker
              FROM latest_staged)
        WHERE giver <> taker GROUP BY ALL""",
}


def _with_post_ctes(query: str, **extra_ctes: str) -> str:
    return with_ctes(query, **_POST_CTES, **extra_ctes)


HOURLY_POLARITY = with_ctes(
    """SELECT date_id, hour_id, count(*) AS posts, sum(positive_score)::BIGINT AS positive_sum,
              sum(negative_score)::BIGINT AS negative_sum,
              count(*) FILTER (positive_score = 0 AND negative_score = 0) AS unscored
       FROM winning_messages JOIN text_features USING (text) GROUP BY ALL""",
    texts="FROM winning_messages",
)

HASHTAG_SENTIMENT = _with_post_ctes("""
    SELECT tag, count(*) AS posts, count(DISTINCT "user".screen_name) AS authors,
           count(*) FILTER (class = 1) AS positives, avg(class) AS positive_share
    FROM (SELECT *, unnest(tags) AS tag FROM scored_posts) GROUP BY tag""")

PLACE_SENTIMENT = _with_post_ctes("""
    SELECT CASE grouping(country_code, full_name) WHEN 0 THEN 'place' WHEN 1 THEN 'country'
                ELSE 'all' END AS grain,
           country_code, full_name, count(*) AS posts, count(*) FILTER (class = 1) AS positives
    FROM (SELECT place.country_code AS country_code, place.full_name AS full_name, class
          FROM scored_posts)
    GROUP BY ROLLUP (country_code, full_name)""")

REPLY_SENTIMENT = _with_post_ctes(
    """
    SELECT DISTINCT account, date_id, count(*) OVER same_day AS replies,
           count(*) FILTER (class = 0) OVER same_day AS negatives,
           count(*) OVER same_week AS week_replies,
           avg(1 - class) OVER same_week AS week_negative_share
    FROM (SELECT in_reply_to_screen_name AS account, date_id, tweet_timestamp::DATE AS day, class
          FROM scored_posts)
    WHERE account IS NOT NULL AND date_id IS NOT NULL
    WINDOW same_day AS (PARTITION BY account, day),
           same_week AS (PARTITION BY account ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)"""
)

AUTHOR_PROFILES = _with_post_ctes("""
    SELECT screen_name, posts, active_days, copies[-1].name AS user_name,
           copies[-1].location AS user_location, copies[-1].followers_count AS followers,
           copies[-1].followers_count::BIGINT - copies[1].followers_count AS follower_gain,
           last_posted
    FROM (SELECT "user".screen_name AS screen_name, count(*) AS posts,
                 count(DISTINCT date_id) AS active_days, list("user" ORDER BY utc, id) AS copies,
                 max(tweet_timestamp) AS last_posted
          FROM latest_staged WHERE "user".screen_name IS NOT NULL AND utc IS NOT NULL
          GROUP BY ALL)""")

TRENDING_HASHTAGS = _with_post_ctes("""
    SELECT date_id,
           row_number() OVER (PARTITION BY date_id ORDER BY 7 * posts - prior_posts DESC, tag)::INT
           AS rank_no, tag, posts, prior_posts
    FROM (SELECT *, (SELECT count(*) FROM tag_uses u
                     WHERE u.tag = d.tag AND d.day - u.day BETWEEN 1 AND 7) AS prior_posts
          FROM (SELECT date_id, day, tag, count(*) AS posts
                FROM tag_uses WHERE date_id IS NOT NULL GROUP BY ALL) d)
    QUALIFY rank_no <= 10""")

HASHTAG_PAIRS = _with_post_ctes(
    """SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts,
              count(*) / (a.total + b.total - count(*)) AS jaccard
       FROM counted a JOIN counted b ON a.id = b.id AND a.tag < b.tag
       GROUP BY a.tag, b.tag, a.total, b.total""",
    counted="SELECT id, tag, count(*) OVER (PARTITION BY tag) AS total FROM tag_uses",
)

ACCOUNT_INFLUENCE = _with_post_ctes(
    "SELECT account, influence FROM ranks WHERE step = 20",
    # Add a zero-weight self-loop to every account so that it is retained in each iteration.
    flows="""
        SELECT giver, taker, weight / sum(weight) OVER (PARTITION BY giver) AS share, 0 AS to_all
        FROM links
        UNION ALL
        SELECT account, account, 0, (account NOT IN (SELECT giver FROM links))::INT
        FROM accounts""",
    accounts="SELECT DISTINCT unnest([giver, taker]) AS account FROM links",
    ranks="""
        SELECT 0 AS step, account, 1 / count(*) OVER () AS influence FROM accounts
        UNION ALL
        SELECT step + 1, taker,
               (0.15 + 0.85 * sum(sum(influence * to_all)) OVER ()) / count(*) OVER ()
               + 0.85 * sum(influence * share)
        FROM ranks JOIN flows ON account = giver WHERE step < 20 GROUP BY step, taker""",
)

ACCOUNT_COMMUNITIES = _with_post_ctes(
    """SELECT *, count(*) OVER (PARTITION BY community) AS members
       FROM (SELECT account, min(other) AS community FROM reachable GROUP BY account)""",
    partners="""SELECT a.giver, a.taker
                FROM links a JOIN links b ON a.giver = b.taker AND a.taker = b.giver""",
    reachable="""SELECT giver AS account, giver AS other FROM partners
                 UNION SELECT account, taker FROM reachable JOIN partners ON other = giver""",
)
