"""DuckDB SQL for the expected final results of the streaming plans, over their full input."""

from postlens.plans.common_sql import IS_VALID_DOC, with_ctes

HOURLY_SENTIMENT = with_ctes(
    """SELECT date_id, hour_id, count(*) FILTER (sentiment = 1) AS positives,
              count(*) FILTER (sentiment = 0) AS negatives, avg(sentiment) AS positive_share
       FROM sentiment_docs GROUP BY ALL""",
    texts="FROM winning_messages",
)

ENRICHED_SENTIMENT = with_ctes(
    """SELECT s.id, s.date_id, sentiment, user_screen_name, source, hashtags
       FROM sentiment_docs s LEFT JOIN landed_docs d ON d.id = s.id || '-' || s.date_id""",
    texts="FROM winning_messages",
)

HASHTAG_WINDOWS = with_ctes("""
    SELECT timezone('UTC', time_bucket(INTERVAL 15 MINUTES, utc) - to_minutes(back))
           AS window_start, tag, count(*) AS uses
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back
          FROM (SELECT DISTINCT id, utc, unnest(entities.hashtags).text AS tag FROM dated_staged))
    WHERE id IS NOT NULL AND utc IS NOT NULL AND tag <> '' GROUP BY ALL""")

AUTHOR_BURSTS = with_ctes(
    """SELECT screen_name, timezone('UTC', min(utc)) AS first_at,
              timezone('UTC', max(utc)) AS last_at, count(*) AS posts
       FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY screen_name ORDER BY utc)
                       AS burst
             FROM gaps)
       GROUP BY screen_name, burst""",
    gaps="""
        SELECT *, epoch(utc) - epoch(lag(utc) OVER (PARTITION BY screen_name ORDER BY utc)) AS gap
        FROM (SELECT DISTINCT "user".screen_name AS screen_name, id, utc FROM dated_staged)
        WHERE screen_name IS NOT NULL AND id IS NOT NULL AND utc IS NOT NULL""",
)

TERM_TOTALS = with_ctes(
    """SELECT field_name, term, count(*) AS documents, sum(len(positions))::BIGINT AS occurrences
       FROM doc_postings WHERE field_name IN ('text', 'hashtags') GROUP BY ALL""",
    docs="FROM live_docs",
)

SEARCH_ALERTS = with_ctes(
    """SELECT search_id, id, min(doc_version) AS first_version, count(*) AS versions
       FROM search_hits GROUP BY ALL""",
    docs=f"SELECT * FROM index_updates WHERE {IS_VALID_DOC}",
)
