"""DuckDB reference queries for the ingestion plans."""

from postlens.plans.common_sql import parse_posts_sql, with_ctes

ON_TOPIC_POSTS = r"""
    SELECT * FROM (
        SELECT arrival_no, id,
               coalesce(list_has_any(
                   list_transform(regexp_extract_all(text, '\w+'), lambda word: lower(word)),
                   ['malaysia', 'msia']), false) AS by_keyword,
               coalesce(list_max(xs) >= 99.64 AND list_min(xs) <= 104.53
                        AND list_max(ys) >= 1.27 AND list_min(ys) <= 6.72, false) AS by_place
        FROM (SELECT *, flatten(try_cast(place.bounding_box.coordinates AS DOUBLE[][][])) AS points,
                     list_transform(points, lambda point: point[1]) AS xs,
                     list_transform(points, lambda point: point[2]) AS ys
              FROM staged_posts))
    WHERE by_keyword OR by_place"""

SCRUBBED_LINES = r"""
    SELECT file_name, line_no,
           coalesce(list_aggregate(
               list_transform(units, lambda unit: if(unit IN ('\r', '\n'), ' ', unit)),
               'string_agg', ''), '') AS scrubbed,
           len(list_filter(units, lambda unit: unit IN ('\r', '\n')))::INT AS replaced
    FROM (SELECT *, regexp_extract_all(line, '\\.?|[^\\]+') AS units FROM landing_lines)"""

EXTRACTED_PAYLOADS = with_ctes(
    "SELECT topic_partition, msg_offset, payload_status AS status, payload FROM payloads"
)

SCORING_FIELDS = with_ctes("""
    SELECT topic_partition, msg_offset, status, if(status = 'ok', id, NULL) AS id,
           if(status = 'ok', created_at, NULL) AS created_at, if(status = 'ok', text, NULL) AS text
    FROM judged_messages""")

PARTITION_HEALTH = with_ctes("""
    SELECT topic_partition, status, count(*) AS messages, max(msg_offset) AS last_offset,
           count(*) / sum(count(*)) OVER (PARTITION BY topic_partition) AS share
    FROM judged_messages GROUP BY topic_partition, status""")

ARCHIVED_LINES = with_ctes("""
    SELECT file_name, line_no,
           strftime(make_timestamp(max(epoch_us(modified_at)) OVER (PARTITION BY file_name))
                    + INTERVAL 8 HOUR, '%Y%m%d')::INT AS archive_date,
           line
    FROM finished_lines""")

PARSED_POSTS = f"SELECT * EXCLUDE (modified_at, line) FROM ({parse_posts_sql('landing_lines', 'line')})"

LOCAL_TIME_KEYS = with_ctes(
    "SELECT arrival_no, tweet_timestamp, hour_id, month_id, date_id FROM dated_staged"
)

ON_TOPIC_LINES = f"""
    WITH objects AS MATERIALIZED (
             SELECT line, row_number() OVER () AS arrival_no FROM landing_lines
             WHERE try(json_type(line)) = 'OBJECT'),
         staged_posts AS (
             SELECT arrival_no,
                    try_cast(regexp_extract(line -> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
                    line ->> 'text' AS text,
                    {{bounding_box: {{coordinates: line ->> '$.place.bounding_box.coordinates'}}}}
                    AS place,
                    try_cast((line -> '$.retweeted_status.id')::VARCHAR AS BIGINT) AS original_id,
                    list_sort(list_distinct(json_keys(line))) AS top_keys
             FROM objects)
    SELECT id, translate(text, chr(10) || chr(13), '  ') AS text, original_id, top_keys
    FROM staged_posts SEMI JOIN ({ON_TOPIC_POSTS}) USING (arrival_no)"""
