"""Shared CTEs and SQL builders for the plans' DuckDB reference queries.

The queries are deliberately simple, independent implementations of each plan. They share no logic
with the Spark code, so a bug there cannot also affect the expected results.
"""

import json
import re

_POST_SCHEMA = {
    "id": "BIGINT",
    "created_at": "VARCHAR",
    "source": "VARCHAR",
    "favorited": "BOOLEAN",
    "retweet_count": "INTEGER",
    "entities": {
        "urls": [{"expanded_url": "VARCHAR"}],
        "user_mentions": [{"screen_name": "VARCHAR", "name": "VARCHAR"}],
        "hashtags": [{"text": "VARCHAR"}],
    },
    "text": "VARCHAR",
    "user": {
        "screen_name": "VARCHAR",
        "name": "VARCHAR",
        "description": "VARCHAR",
        "friends_count": "INTEGER",
        "followers_count": "INTEGER",
        "statuses_count": "INTEGER",
        "verified": "BOOLEAN",
        "utc_offset": "INTEGER",
        "time_zone": "VARCHAR",
        "location": "VARCHAR",
    },
    "place": {
        "full_name": "VARCHAR",
        "name": "VARCHAR",
        "country": "VARCHAR",
        "country_code": "VARCHAR",
        "place_type": "VARCHAR",
        "bounding_box": {"type": "VARCHAR", "coordinates": "VARCHAR"},
    },
    "in_reply_to_screen_name": "VARCHAR",
}

# Regex for valid hex-encoded UTF-8 byte sequences; "~" is a placeholder for a continuation byte.
_UTF8_HEX = (
    "[0-7].|C[2-9A-F]~|D.~|E0[AB].~|E[1-9ABCEF]~~|ED[89].~|F0[9AB].~~|F[1-3]~~~|F48.~~"
).replace("~", "[89AB].")

FEATURE_NAMES = """char_length, letters, numbers, spaces, questions, exclamations, others,
    number_of_words, positive_score, negative_score, hashtags, name_mentions, urls,
    emoji_positive, emoji_negative"""
FEATURE_NAME_LIST = str(re.findall(r"\w+", FEATURE_NAMES))


def ascii_only(expr: str) -> str:
    """Build SQL that strips non-ASCII characters (above U+007F) from ``expr``."""
    return rf"regexp_replace({expr}, '[^\x00-\x7F]', '', 'g')"


def clean_text_sql(expr: str) -> str:
    """Build SQL that normalises ``expr`` for word lookup.

    Backticks are temporary placeholders for the apostrophes that must be preserved.
    """
    substitutions = [
        ("`", "''"),
        ("[^A-Za-z0-9_'' ]", ""),
        ("''(s|t|d|m|ve|re)", r"`\1"),
        ("[_'']", " "),
        ("`", "''"),
        ("(^| )[0-9]+", " "),
        (" +", " "),
    ]
    for pattern, replacement in substitutions:
        expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return f"trim({expr}, ' ')"


def word_list_sql(expr: str) -> str:
    """Build SQL that splits ``expr`` into a list of cleaned, lowercase words."""
    return f"string_split({clean_text_sql(f'lower({ascii_only(expr)})')}, ' ')"


def add_time_keys_sql(source: str) -> str:
    """Build a query that adds UTC time, local time and local time keys from ``created_at``."""
    return rf"""
        SELECT *, utc + INTERVAL 8 HOUR AS tweet_timestamp,
               hour(tweet_timestamp)::INT AS hour_id,
               strftime(tweet_timestamp, '%Y%m')::INT AS month_id,
               strftime(tweet_timestamp, '%Y%m%d')::INT AS date_id
        FROM (SELECT *, CASE WHEN regexp_full_match(created_at,
                    '[A-Za-z]{{3}} [A-Z][a-z][a-z] \d\d \d\d:\d\d:\d\d [+-]\d\d[0-5]\d \d{{4}}')
                    AND created_at[22:25] <= '1800' AND created_at[27:] > '0000'
                THEN try_strptime(created_at[5:20] || created_at[27:], '%b %d %H:%M:%S %Y')
                    - to_minutes(if(created_at[21] = '-', -1, 1)
                        * (60 * try_cast(created_at[22:23] AS INT)
                           + try_cast(created_at[24:25] AS INT)))
                END AS utc
              FROM {source})"""


def _build_type_checks(schema, path: str) -> list[str]:
    if schema == "VARCHAR":
        return []
    if isinstance(schema, list):
        return [
            f"coalesce(json_type(body, '{path}'), 'NULL') IN ('NULL', 'ARRAY')",
            f"list_has_all(['NULL', 'OBJECT'], json_type(body, '{path}[*]'))",
        ]
    json_type = f"coalesce(json_type(body, '{path}'), 'NULL')"
    if isinstance(schema, dict):
        field_checks = [
            c
            for key, value in schema.items()
            for c in _build_type_checks(value, f"{path}.{key}")
        ]
        return [f"{json_type} IN ('NULL', 'OBJECT')", *field_checks]
    if schema == "BOOLEAN":
        return [f"{json_type} IN ('NULL', 'BOOLEAN')"]
    in_range = f"try_cast(json_extract_string(body, '{path}') AS {schema}) IS NOT NULL"
    return [f"({json_type} = 'NULL' OR {json_type} LIKE '%BIGINT' AND {in_range})"]


def parse_posts_sql(source: str, json_col: str) -> str:
    """Build a query that parses ``json_col`` into the ten post fields and a ``malformed`` flag."""
    checks = " AND ".join(
        ["json_type(body) = 'OBJECT'", *_build_type_checks(_POST_SCHEMA, "$")]
    )
    return f"""
        SELECT * EXCLUDE (body),
               unnest(from_json(if(malformed, NULL, body), '{json.dumps(_POST_SCHEMA)}'))
        FROM (SELECT *, NOT coalesce({checks}, false) AS malformed
              FROM (SELECT *, if(json_valid({json_col}), {json_col}, 'null') AS body FROM {source}))"""


def search_docs_sql(source: str, *passthrough_cols: str) -> str:
    """Build a query that converts posts with time keys into search documents."""

    def concat_field_sql(entity: str, field: str) -> str:
        values = f"list_transform(entities.{entity}, lambda e: e.{field})"
        return f"coalesce(list_aggregate({values}, 'string_agg', ','), '')"

    return f"""
        SELECT {", ".join(passthrough_cols)}, id || '-' || date_id AS id, created_at,
               regexp_replace(source, '<[^>]*>', '', 'g') AS source, favorited,
               coalesce(retweet_count, 0)::BIGINT AS retweet_count,
               {concat_field_sql("hashtags", "text")} AS hashtags,
               {concat_field_sql("user_mentions", "screen_name")} AS user_mentions_screen_name,
               {concat_field_sql("user_mentions", "name")} AS user_mentions_name,
               text, "user".screen_name AS user_screen_name, "user".name AS user_name,
               "user".location AS user_location, month_id::BIGINT AS month_id,
               date_id::BIGINT AS date_id, hour_id::BIGINT AS hour_id
        FROM {source}"""


def _tokens(expr: str) -> str:
    return rf"""list_filter(CASE
        WHEN field_name IN ('id', 'created_at', 'source', 'user_screen_name') THEN [{expr}]
        WHEN field_name IN ('user_name', 'user_location') THEN [lower({expr})]
        WHEN field_name IN ('hashtags', 'user_mentions_screen_name') THEN string_split({expr}, ',')
        WHEN field_name = 'user_mentions_name' THEN string_split(lower({expr}), ',')
        WHEN field_name = 'text'
            THEN regexp_extract_all(lower({expr}), '[\pL\p{{Nd}}_]+([''.][\pL\p{{Nd}}_]+)*')
        END, lambda token: token <> '')"""


def _count_matches_sql(pattern: str) -> str:
    escaped_pattern = pattern.replace("'", "''")
    return f"len(regexp_extract_all(plain, '{escaped_pattern}'))"


IS_VALID_DOC = """id IS NOT NULL AND user_mentions_name IS NOT NULL AND text IS NOT NULL
    AND user_screen_name IS NOT NULL AND user_name IS NOT NULL"""

# Regexes for the count features. The last five match emoticons: one positive, then four negative.
_PATTERNS = {
    "letters": "[A-Za-z]",
    "numbers": "[0-9]",
    "spaces": r"[ \t\n\x0B\f\r]",
    "questions": "[?]",
    "exclamations": "!",
    "others": r"[^A-Za-z0-9 \t\n\x0B\f\r?!]",
    "hashtags": r"#\w+",
    "name_mentions": r"@\w+",
    "urls": r"http://\w+",
    "emoji_positive": r"[:;8xX=]'?.?[)D}\]3]|\^.?\^|#.?\)",
    "sad": r"[:;]'?.?[(D{\[<Cc#]",
    "angry": r":.?[|@]|>:.?\(",
    "horror": r"D'?:?[<8;:X]|v.?v",
    "embarrassed": r":'?.?\$",
}
_COUNTS = ", ".join(
    f"{_count_matches_sql(pattern)} AS {name}" for name, pattern in _PATTERNS.items()
)

# CTE definitions by name. Queries must supply ``texts`` to use the feature CTEs, and ``docs`` to
# use the search CTEs.
_SHARED_CTES = {
    "dated_staged": add_time_keys_sql("staged_posts"),
    "latest_staged": """
        SELECT *, list_distinct(list_filter(list_transform(entities.hashtags, lambda h: h.text),
                                            lambda tag: tag <> '')) AS tags
        FROM dated_staged WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no DESC) = 1""",
    "usable_examples": "FROM labelled_texts WHERE text IS NOT NULL AND sentiment IN (0, 1)",
    "payloads": rf"""
        SELECT *, nullif(regexp_extract(decode(unhex(coalesce(list_aggregate(
                   regexp_extract_all(hex(msg_value), 'EFBFBD|({_UTF8_HEX})|..', 1),
                   'string_agg', ''), ''))), '(?s)\{{.*\}}'), '') AS payload,
               CASE WHEN msg_value IS NULL THEN 'null_value'
                    WHEN payload IS NULL THEN 'no_object' ELSE 'ok' END AS payload_status
        FROM topic_messages""",
    "message_fields": f"""
        SELECT *, if(json_type(body, '$.id') LIKE '%BIGINT',
                     try_cast(json_extract_string(body, '$.id') AS BIGINT), NULL) AS id,
               if(json_type(body, '$.created_at') = 'VARCHAR',
                  {ascii_only("json_extract_string(body, '$.created_at')")}, NULL) AS created_at,
               if(json_type(body, '$.text') = 'VARCHAR',
                  {ascii_only("json_extract_string(body, '$.text')")}, NULL) AS text
        FROM (SELECT *, if(json_valid(payload), payload, NULL) AS body FROM payloads)""",
    "judged_messages": f"""
        SELECT *, CASE WHEN payload IS NULL THEN payload_status
                       WHEN body IS NULL THEN 'malformed'
                       WHEN id IS NULL OR created_at IS NULL OR text IS NULL THEN 'missing_field'
                       WHEN utc IS NULL THEN 'bad_time' ELSE 'ok' END AS status
        FROM ({add_time_keys_sql("message_fields")})""",
    "winning_messages": """
        SELECT * FROM judged_messages WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY id
            ORDER BY received_at DESC, topic_partition DESC, msg_offset DESC) = 1""",
    "finished_lines": r"""
        SELECT * FROM landing_lines WHERE regexp_full_match(file_name, 'FlumeData\.[0-9]+')""",
    "landed_posts": add_time_keys_sql(
        f"({parse_posts_sql('finished_lines', 'line')}) WHERE NOT malformed"
    ),
    "landed_docs": f"""
        SELECT * FROM ({search_docs_sql("landed_posts", "file_name", "line_no")}) WHERE {IS_VALID_DOC}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1""",
    "live_docs": f"""
        SELECT * FROM index_updates WHERE {IS_VALID_DOC}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_version DESC) = 1""",
    "lexicon_terms": r"""
        SELECT lang, parts[1] AS term, trim(arg_max(parts[2], line_no))::INT AS score,
               count(*) AS definitions
        FROM (SELECT *, string_split(
                  regexp_replace(line, '^[\s\x0B]+|[\s\x0B]+$', '', 'g'), ',') AS parts
              FROM lexicon_lines)
        WHERE regexp_full_match(parts[2], ' *[+-]?[0-9]{1,9} *')
        GROUP BY ALL""",
    "text_words": f"""
        SELECT row_number() OVER (ORDER BY text) AS text_no, text, {ascii_only("text")} AS plain,
               list_distinct({word_list_sql("text")}) AS words
        FROM (SELECT DISTINCT text FROM texts WHERE text IS NOT NULL)""",
    "word_scores": """
        SELECT * FROM (SELECT text_no, unnest(words) AS term FROM text_words)
        JOIN lexicon_terms USING (term) WHERE lang IN ('en', 'ms')""",
    "text_features": f"""
        SELECT text_no, text, length(plain) AS char_length, {_COUNTS},
               sad + angry + horror + embarrassed AS emoji_negative, len(words) AS number_of_words,
               coalesce(plus, 0)::BIGINT AS positive_score,
               coalesce(minus, 0)::BIGINT AS negative_score
        FROM text_words
        LEFT JOIN (SELECT text_no, sum(score) FILTER (score > 0) AS plus,
                          sum(score) FILTER (score < 0) AS minus
                   FROM word_scores GROUP BY ALL) USING (text_no)""",
    "node_visits": f"""
        SELECT text_no, [{FEATURE_NAMES}] AS vector, tree_no, node_no
        FROM text_features JOIN model_nodes ON node_no = 1
        UNION ALL
        SELECT text_no, vector, tree_no, 2 * node_no + (vector[feature_no + 1] > threshold)::INT
        FROM node_visits JOIN model_nodes USING (tree_no, node_no) WHERE NOT is_leaf""",
    "text_votes": """
        SELECT text, votes, trees, soft, (2 * votes > trees)::INT AS class
        FROM (SELECT text_no, sum(node_class)::INT AS votes, count(*) AS trees,
                     avg(positive_share) AS soft
              FROM node_visits JOIN model_nodes USING (tree_no, node_no) WHERE is_leaf GROUP BY ALL)
        JOIN text_words USING (text_no)""",
    "sentiment_docs": """
        SELECT id::VARCHAR AS id, timezone('UTC', utc) AS created_at, date_id::BIGINT AS date_id,
               hour_id::BIGINT AS hour_id, text, class AS sentiment
        FROM winning_messages JOIN text_votes USING (text)""",
    "doc_tokens": f"""
        SELECT key AS id, doc_version, date_id, field_name, {_tokens("content")} AS tokens
        FROM (UNPIVOT (SELECT id AS key, * FROM docs)
              ON id, created_at, source, hashtags, user_mentions_screen_name, user_mentions_name,
                 text, user_screen_name, user_name, user_location
              INTO NAME field_name VALUE content)""",
    "doc_postings": """
        SELECT field_name, term, id, list(place ORDER BY place)::INT[] AS positions
        FROM (SELECT field_name, id, unnest(tokens) AS term, unnest(range(len(tokens))) AS place
              FROM doc_tokens)
        GROUP BY ALL""",
    "search_hits": f"""
        SELECT * FROM (
            SELECT *, list_intersect(wanted, tokens) AS found,
                   list_filter(range(len(tokens)),
                               lambda i: tokens[i + 1:i + len(wanted)] = wanted) AS starts
            FROM (SELECT *, {_tokens("query_text")} AS wanted FROM saved_searches)
            JOIN doc_tokens USING (field_name)
            WHERE list_has_any(wanted, tokens)
              AND (from_date IS NULL OR date_id >= from_date)
              AND (until_date IS NULL OR date_id <= until_date))
        WHERE match_mode = 'any' OR match_mode = 'all' AND list_has_all(tokens, wanted)
           OR match_mode = 'phrase' AND len(starts) > 0""",
}


def with_ctes(query: str, **extra_ctes: str) -> str:
    """Prepend the shared and extra CTEs that ``query`` needs, in dependency order."""
    ctes = _SHARED_CTES | extra_ctes
    resolved: dict[str, str] = {}

    def resolve_dependencies(sql: str, current_cte: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in ctes and name != current_cte and name not in resolved:
                resolve_dependencies(ctes[name], name)
                resolved[name] = f"{name} AS ({ctes[name]})"

    resolve_dependencies(query, "")
    return (
        "WITH RECURSIVE " + ",\n".join(resolved.values()) + f"\n{query}"
        if resolved
        else query
    )
