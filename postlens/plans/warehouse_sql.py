"""DuckDB SQL queries that compute the expected results of the warehouse plans."""

from postlens.plans.common_sql import (
    ascii_only,
    add_time_keys_sql,
    parse_posts_sql,
    with_ctes,
)

FACT_ROWS = with_ctes("""
    SELECT id, created_at, tweet_timestamp, source, favorited, retweet_count,
           entities.hashtags AS entities_hashtags,
           entities.user_mentions AS entities_user_mentions, entities.urls AS entities_urls, text,
           "user".screen_name AS user_screen_name, "user".name AS user_name,
           "user".description AS user_description, "user".friends_count AS user_friends_count,
           "user".followers_count AS user_followers_count,
           "user".statuses_count AS user_statuses_count, "user".verified AS user_verified,
           "user".utc_offset AS user_utc_offset, "user".time_zone AS user_time_zone,
           "user".location AS user_location, place.full_name AS place_full_name,
           place.name AS place_name, place.country AS place_country,
           place.country_code AS place_country_code, place.place_type AS place_place_type,
           place.bounding_box.type AS place_bounding_box_type,
           place.bounding_box.coordinates AS place_bounding_box_coordinates,
           in_reply_to_screen_name, hour_id, month_id, date_id
    FROM dated_staged""")

PARTITION_GROWTH = with_ctes("""
    SELECT month_id, date_id,
           count(*) FILTER (landed_at < TIMESTAMPTZ '2016-03-09 00:00:00+00') AS rows_after_first,
           count(*) AS rows_after_second, count(DISTINCT id) AS posts
    FROM dated_staged GROUP BY ALL""")

HOURLY_ACTIVITY = with_ctes("""
    SELECT date_id, hour_id, count(*) AS fact_rows, count(DISTINCT "user".screen_name) AS authors,
           count(in_reply_to_screen_name) AS replies,
           count(*) FILTER (len(entities.hashtags) > 0) AS tagged,
           sum(coalesce(retweet_count, 0))::BIGINT AS retweets
    FROM dated_staged WHERE date_id BETWEEN 20160227 AND 20160312 GROUP BY ALL""")

LOADED_DAYS = with_ctes("""
    SELECT facts.*, coalesce(documents, 0) AS documents,
           coalesce(retweets, 0)::BIGINT AS doc_retweets
    FROM (SELECT date_id, count(*) AS fact_rows, count(DISTINCT id) AS posts
          FROM landed_posts GROUP BY ALL) facts
    LEFT JOIN (SELECT date_id, count(*) AS documents, sum(retweet_count) AS retweets
               FROM landed_docs GROUP BY ALL) USING (date_id)""")

DEDUPED_POSTS = with_ctes("""
    SELECT id, date_id, retweet_count, text, copies
    FROM latest_staged JOIN (SELECT id, count(*) AS copies FROM staged_posts GROUP BY id) USING (id)
""")

BACKFILLED_DAYS = with_ctes(
    """
    SELECT date_id, count(*) FILTER (NOT is_new) AS rows_before,
           count(*) FILTER (is_new) AS inserted, count(*) AS rows_after,
           coalesce(sum(retweet_count) FILTER (is_new), 0)::BIGINT AS inserted_retweets
    FROM (SELECT date_id, retweet_count, false AS is_new FROM landed_posts
          UNION ALL
          SELECT date_id, retweet_count, true FROM replayed ANTI JOIN landed_posts USING (id))
    GROUP BY ALL""",
    replayed=f"""
        SELECT * FROM ({add_time_keys_sql(f"({parse_posts_sql('payloads', 'payload')})")}) WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY received_at DESC, topic_partition DESC, msg_offset DESC) = 1
    """,
)

RECONCILED_DAYS = with_ctes(f"""
    SELECT coalesce(d.date_id, m.date_id)::BIGINT AS date_id,
           count(*) FILTER (d.id IS NOT NULL AND m.id IS NOT NULL) AS paired,
           count(*) FILTER (m.id IS NULL) AS search_only,
           count(*) FILTER (d.id IS NULL) AS sentiment_only,
           count(*) FILTER ({ascii_only("d.text")} <> m.text) AS text_differs
    FROM landed_docs d FULL JOIN winning_messages m ON d.id = m.id || '-' || m.date_id
    GROUP BY ALL""")

DAYS_AFTER_DELETIONS = with_ctes(
    """SELECT store, date_id::BIGINT AS date_id, count(*) AS rows_before,
              count(*) FILTER (deleted IS NULL) AS rows_after,
              list_sort(list_distinct(list(deleted))) AS removed_ids
       FROM (SELECT 'fact' AS store, date_id, id FROM landed_posts
             UNION ALL SELECT 'search', date_id, id[:-10]::BIGINT FROM landed_docs
             UNION ALL SELECT 'sentiment', date_id, id FROM winning_messages)
       LEFT JOIN notices ON id = deleted GROUP BY ALL""",
    notices="""
        SELECT DISTINCT try_cast(try(json -> '$.delete.status.id')::VARCHAR AS BIGINT) AS deleted
        FROM (SELECT line AS json FROM finished_lines UNION ALL SELECT payload FROM payloads)""",
)
