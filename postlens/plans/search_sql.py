"""DuckDB SQL for the expected results of the search plans."""

from postlens.plans.common_sql import IS_VALID_DOC, search_docs_sql, with_ctes

_FACET_VALUES = """
    SELECT id, field_name, term AS facet_value FROM doc_postings
    UNION ALL SELECT id, 'date_id', date_id::VARCHAR FROM docs WHERE date_id IS NOT NULL
    UNION ALL SELECT id, 'hour_id', hour_id::VARCHAR FROM docs WHERE hour_id IS NOT NULL"""

_SENTIMENT_TOKENS = r"""
    SELECT id, date_id, 'text' AS field_name,
           regexp_extract_all(lower(text), '\w+([''.]\w+)*') AS tokens
    FROM sentiment_docs"""


def _with_live_doc_ctes(query: str, **ctes: str) -> str:
    return with_ctes(query, docs="FROM live_docs", facet_values=_FACET_VALUES, **ctes)


SEARCH_DOCUMENTS = with_ctes(search_docs_sql("dated_staged", "arrival_no"))

DOCUMENT_VALIDATION_RESULTS = """
    SELECT *, 10 * count(missing_field) OVER () <= count(*) OVER () AS within_budget
    FROM (SELECT doc_version, id,
                 CASE WHEN id IS NULL THEN 'id'
                      WHEN user_mentions_name IS NULL THEN 'user_mentions_name'
                      WHEN text IS NULL THEN 'text'
                      WHEN user_screen_name IS NULL THEN 'user_screen_name'
                      WHEN user_name IS NULL THEN 'user_name' END AS missing_field
          FROM index_updates)"""

LIVE_DOCUMENTS = with_ctes("SELECT * FROM live_docs")

MERGED_COLLECTION = with_ctes(
    """SELECT * FROM incoming
       UNION ALL SELECT * EXCLUDE (doc_version) FROM live_docs ANTI JOIN incoming USING (id)""",
    incoming=f"""
        SELECT * EXCLUDE (arrival_no) FROM ({search_docs_sql("dated_staged", "arrival_no")})
        WHERE {IS_VALID_DOC}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no DESC) = 1""",
)

POSTINGS = _with_live_doc_ctes("SELECT * FROM doc_postings")

ALL_HITS = _with_live_doc_ctes("SELECT search_id, id FROM search_hits")

TERM_HITS = _with_live_doc_ctes("""
    SELECT search_id, id, len(found)::INT AS matched_terms, user_screen_name, text
    FROM search_hits JOIN docs USING (id) WHERE match_mode <> 'phrase'""")

PHRASE_HITS = _with_live_doc_ctes("""
    SELECT search_id, id, len(starts)::INT AS occurrences, starts[1]::INT AS first_position
    FROM search_hits WHERE match_mode = 'phrase'""")

RANKED_HITS = _with_live_doc_ctes(
    """SELECT search_id,
              row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, id)::INT
              AS rank_no, id, score
       FROM relevance QUALIFY rank_no <= 10""",
    relevance="""
        SELECT search_id, id,
               sum(sqrt(tf / words) * pow(1 + ln((SELECT count(*) FROM docs) / (df + 1)), 2))
               AS score
        FROM (SELECT search_id, id, len(tokens) AS words, unnest(found) AS term
              FROM search_hits WHERE field_name = 'text' AND match_mode <> 'phrase')
        JOIN (SELECT id, term, len(positions) AS tf, count(*) OVER (PARTITION BY term) AS df
              FROM doc_postings WHERE field_name = 'text') USING (id, term)
        GROUP BY search_id, id""",
)

FIRST_PAGES = with_ctes("""
    SELECT sort_name, rank_no::INT AS rank_no, id, retweet_count, source, user_location
    FROM (SELECT *, unnest(['retweets', 'source', 'location']) AS sort_name,
                 unnest([by_retweets, by_source, by_location]) AS rank_no
          FROM (SELECT *, row_number() OVER (ORDER BY retweet_count DESC, id) AS by_retweets,
                       row_number() OVER (ORDER BY source DESC NULLS LAST, id) AS by_source,
                       row_number() OVER (ORDER BY lower(user_location) NULLS LAST, id)
                       AS by_location
                FROM live_docs
                WHERE date_id BETWEEN 20160301 AND 20160314 AND hour_id BETWEEN 12 AND 23
                  AND retweet_count >= 1))
    WHERE rank_no <= 100""")

TOP_FACET_VALUES = _with_live_doc_ctes("""
    SELECT field_name,
           row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, facet_value)::INT
           AS rank_no, facet_value, count(*) AS documents
    FROM facet_values
    WHERE field_name IN ('hashtags', 'user_mentions_screen_name', 'source', 'user_location',
                         'date_id', 'hour_id')
    GROUP BY field_name, facet_value QUALIFY rank_no <= 20""")

HIT_FACETS = _with_live_doc_ctes("""
    SELECT search_id, field_name, facet_value, count(*) AS documents, count(*) / hits AS share
    FROM (SELECT search_id, id, count(*) OVER (PARTITION BY search_id) AS hits FROM search_hits)
    JOIN facet_values USING (id)
    WHERE field_name IN ('date_id', 'source', 'hashtags')
    GROUP BY search_id, field_name, facet_value, hits""")

DAILY_TOPIC_SENTIMENT = with_ctes(
    """SELECT search_id, date_id, count(*) AS hits, count(*) FILTER (sentiment = 1) AS positives,
              max(created_at) AS latest_at
       FROM search_hits JOIN sentiment_docs USING (id, date_id) GROUP BY ALL""",
    texts="FROM winning_messages",
    doc_tokens=_SENTIMENT_TOKENS,
)

SENTIMENT_DASHBOARD = with_ctes(
    """SELECT search_id, section, row_number() OVER (
                  PARTITION BY search_id, section ORDER BY documents DESC, item)::INT AS rank_no,
              item, documents, NULL::DOUBLE AS score, NULL AS text, NULL::INT AS sentiment
       FROM (SELECT search_id, section, item, count(*) AS documents
             FROM (SELECT search_id, unnest(['sentiment', 'date_id', 'hour_id']) AS section,
                          unnest([sentiment, date_id, hour_id])::VARCHAR AS item
                   FROM scored_hits)
             GROUP BY ALL)
       UNION ALL
       SELECT search_id, 'relevant', row_number() OVER (
                  PARTITION BY search_id ORDER BY round(score, 6) DESC, id)::INT AS rank_no,
              id, NULL, score, text, sentiment
       FROM scored_hits QUALIFY rank_no <= 10
       UNION ALL
       SELECT search_id, 'latest', row_number() OVER (
                  PARTITION BY search_id ORDER BY created_at DESC, id)::INT AS rank_no,
              id, NULL, NULL, text, sentiment
       FROM scored_hits
       WHERE created_at >= '2016-03-01 00:00:00+00' AND created_at < '2016-03-15 00:00:00+00'
       QUALIFY rank_no <= 10""",
    texts="FROM winning_messages",
    doc_tokens=_SENTIMENT_TOKENS,
    scored_hits="""
        SELECT * FROM sentiment_docs JOIN (
            SELECT search_id, id, sum(sqrt(tf / words) * pow(
                       1 + ln((SELECT count(*) FROM sentiment_docs) / (df + 1)), 2)) AS score
            FROM (SELECT search_id, id, len(tokens) AS words, unnest(found) AS term
                  FROM search_hits)
            JOIN (SELECT id, term, len(positions) AS tf, count(*) OVER (PARTITION BY term) AS df
                  FROM doc_postings) USING (id, term)
            GROUP BY search_id, id) USING (id)""",
)
