"""Tests for collecting and profiling a feed of raw JSON lines. Corrupted lines are synthetic."""

import json

from postlens import cli, schemas
from postlens.operators import feed_schema
from postlens.plans import ingest, ingest_sql
from postlens.sources.topic import FolderTopic
from postlens.warehouse.quarantine import Quarantine
from tests.support import (
    assert_matches_sql,
    make_df,
    minutes_after_base,
    rows_of,
    collect_sql_rows,
)


def test_every_on_topic_line_is_published(spark, data_dir):
    published_df = ingest.collect_raw_feed(spark, data_dir)
    decoded_df = published_df.drop("topic_partition", "message")
    assert_matches_sql(decoded_df, data_dir, ingest_sql.ON_TOPIC_LINES)
    assert published_df.filter("topic_partition NOT BETWEEN 0 AND 19").isEmpty()


def test_lines_are_published_in_full_exactly_once_across_runs(spark, tmp_path):
    place = {"bounding_box": {"coordinates": [[[101.50, 3]]]}}
    lines_per_run = [
        [
            r'{"text": "msia\nx\u000Dy\\n", "id": "?", "more": [9007199254740993, null, "é"]}',
            "{",
        ],
        [
            json.dumps({"place": place, "user": 5}),
            '{"text": "msia", "text": "elsewhere"}',
        ]
        * 2,
    ]
    (tmp_path / "feed").mkdir()
    options = [
        f"--{o}={tmp_path}/{o}" for o in ("feed", "topic", "quarantine", "checkpoint")
    ]
    for run_index, lines in enumerate(lines_per_run):
        (tmp_path / "feed" / f"{run_index}.json").write_text("\n".join(lines))
        assert cli.main(["collect-raw", *options]) == 0

    messages = rows_of(FolderTopic(f"{tmp_path}/topic").read(spark), "msg_value")
    assert [json.loads(value) for (value,) in messages] == [
        *[{"place": place, "user": 5}] * 2,
        {"text": "msia x y\\n", "id": "?", "more": [9007199254740993, None, "é"]},
    ]
    rejected_df = Quarantine(spark, tmp_path / "quarantine").read()
    assert rows_of(rejected_df, "reason", "content") == [("malformed", b"{")]


def test_schema_profile_counts_values_and_lines_at_every_depth(spark):
    lines = [
        '{"id": "x", "id": 1, "user": {"name": null}, "more": [[1, 2], {}], "user.name": true}',
        '{"id": 2.5, "user": {"name": "a"}, "user": {"name": null}}',
        '{"id": 3} junk',
        '{"id": NaN}',
        "[1]",
    ]
    rows = [("file", n, line, minutes_after_base(-n)) for n, line in enumerate(lines)]
    profile_df = feed_schema.profile_json_schema(
        make_df(spark, rows, schemas.LANDING_LINE), schemas.POST
    )
    assert rows_of(profile_df) == [
        ("id", "number", "number", 2, 2, minutes_after_base(-1)),
        ("more", "list", None, 1, 1, minutes_after_base(0)),
        ("more[]", "list", None, 1, 1, minutes_after_base(0)),
        ("more[]", "object", None, 1, 1, minutes_after_base(0)),
        ("more[][]", "number", None, 2, 1, minutes_after_base(0)),
        ("user", "object", "object", 2, 2, minutes_after_base(-1)),
        ("user.name", "boolean", "string", 1, 1, minutes_after_base(0)),
        ("user.name", "null", "string", 2, 2, minutes_after_base(-1)),
    ]


def test_schema_profile_counts_every_key_and_hashtag_in_sample(spark, sample_dir):
    profile_df = ingest.profile_feed_schema(spark, sample_dir)
    objects_sql = "SELECT line FROM landing_lines WHERE try(json_type(line)) = 'OBJECT'"
    key_counts_sql = f"""SELECT key, count(*) FROM (SELECT unnest(list_distinct(json_keys(line))) AS key
                   FROM ({objects_sql})) GROUP BY key"""
    top_level_counts_df = (
        profile_df.filter(r"path NOT RLIKE '[.\\[]'").groupBy("path").sum("lines")
    )
    assert rows_of(top_level_counts_df) == collect_sql_rows(sample_dir, key_counts_sql)
    hashtag_count_sql = f"SELECT sum(json_array_length(line, '$.entities.hashtags'))::BIGINT FROM ({objects_sql})"
    hashtag_count_df = (
        profile_df.filter("path = 'entities.hashtags[]'").groupBy().sum("occurrences")
    )
    assert rows_of(hashtag_count_df) == collect_sql_rows(sample_dir, hashtag_count_sql)
