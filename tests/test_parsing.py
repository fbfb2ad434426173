"""Tests for parsing timestamps, raw JSON and message bytes. All corrupted input is synthetic."""

import json
import random
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
)

from postlens import schemas
from postlens.functions.tracking import Box
from postlens.operators import messages, posts
from postlens.sources.inputs import read_table
from postlens.sources.topic import FolderTopic, KafkaTopic, open_topic
from tests.support import BASE_TIME, make_df, message, post, rows_of, make_staged_rows

LINE_SCHEMA = {"line": "STRING"}

LOCAL_TIMES = {
    "Sat Apr 30 15:59:59 +0000 2016": (
        datetime(2016, 4, 30, 23, 59, 59),
        23,
        201604,
        20160430,
    ),
    "Sat Apr 30 16:00:00 +0000 2016": (datetime(2016, 5, 1), 0, 201605, 20160501),
    "Sun Feb 28 20:00:00 +0000 2016": (datetime(2016, 2, 29, 4), 4, 201602, 20160229),
    "Sat Dec 31 18:30:00 +0000 2016": (
        datetime(2017, 1, 1, 2, 30),
        2,
        201701,
        20170101,
    ),
    "Sat Mar 12 18:30:00 +0000 2016": (
        datetime(2016, 3, 13, 2, 30),
        2,
        201603,
        20160313,
    ),
    "Mon Mar 01 01:00:00 +0530 2016": (
        datetime(2016, 3, 1, 3, 30),
        3,
        201603,
        20160301,
    ),
    "Tue Mar 01 24:00:00 +0000 2016": (None,) * 4,
    "Tue Mar 01 23:59:60 +0000 2016": (None,) * 4,
    "Sun Feb 29 12:00:00 +0000 2015": (None,) * 4,
    "junk": (None,) * 4,
}


def test_local_time_keys(spark):
    dated_df = posts.add_local_time_keys(
        make_df(spark, zip(LOCAL_TIMES), {"created_at": "STRING"})
    )
    assert {
        row[0]: row[1:] for row in rows_of(dated_df.drop("created_instant"))
    } == LOCAL_TIMES


def test_local_time_offset_is_configurable(spark):
    dated_df = posts.add_local_time_keys(
        make_df(spark, [post(1)], schemas.POST), offset_hours=-13
    )
    assert rows_of(dated_df, "date_id", "hour_id") == [(20160229, 23)]


def test_non_standard_json_is_malformed(spark):
    invalid_lines = [
        "{'id': 1}",
        '{"x": NaN}',
        '{"id": 01}',
        '{"id": 1,}',
        '{"x": "a\tb"}',
        '{"id":1}]}',
    ]
    parsed_df = posts.parse_posts(make_df(spark, zip(invalid_lines), LINE_SCHEMA))
    assert rows_of(parsed_df, "malformed", "id") == [(True, None)] * len(invalid_lines)


def test_duplicate_key_uses_last_value(spark):
    expected = {
        '{"id": 1, "id": 2}': (False, 2),
        '{"id": "one", "id": 2}': (False, 2),
        '{"id": 1, "id": null}': (False, None),
        '{"id": 1, "id": "two"}': (True, None),
    }
    parsed_df = posts.parse_posts(make_df(spark, zip(expected), LINE_SCHEMA))
    assert {
        row[0]: row[1:] for row in rows_of(parsed_df, "line", "malformed", "id")
    } == expected


def test_input_cannot_spoof_or_break_parser_sentinel(spark):
    expected = {
        '{"id":1},{"end_of_parsed_text":false}]} junk': (True, None),
        '{"id":1},{"end_of_parsed_text":true}': (True, None),
        '{"id":1}],"objects":[{"id":2}': (True, None),
        '{"id":1,"end_of_parsed_text":"x","rejected":1}': (False, 1),
    }
    parsed_df = posts.parse_posts(make_df(spark, zip(expected), LINE_SCHEMA))
    assert {
        row[0]: row[1:] for row in rows_of(parsed_df, "line", "malformed", "id")
    } == expected


def test_nested_duplicate_key_uses_last_value(spark):
    expected = {
        '{"id":1,"user":{"friends_count":"x","friends_count":2}}': (False, 1, 2, None),
        '{"id":"x","id":1,"user":{"name":"a","name":"b"}}': (False, 1, None, "b"),
        '{"user":5,"user":{"name":1,"name":[],"friends_count":3}}': (
            False,
            None,
            3,
            "[]",
        ),
        '{"id":1,"user":{"friends_count":2,"friends_count":"2"}}': (
            True,
            None,
            None,
            None,
        ),
    }
    parsed_df = posts.parse_posts(make_df(spark, zip(expected), LINE_SCHEMA))
    actual = rows_of(
        parsed_df, "line", "malformed", "id", "user.friends_count", "user.name"
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_string_field_preserves_json_literals(spark):
    numbers = (
        "0.0001 1e999 2E3 1.50 -0 -0.0 12345678.5 101.123456789012345678 3.25 7".split()
    )
    expected = {number: number for number in numbers}
    expected |= {f"[ [{number}, 1.0 ]]": f"[[{number},1.0]]" for number in numbers}
    expected[r'{"a b": [1.10, "1:", ":\"", true, null]}'] = (
        r'{"a b":[1.10,"1:",":\"",true,null]}'
    )
    lines = [
        (v, f'{{"place": {{"bounding_box": {{"coordinates": {v}}}}}}}')
        for v in expected
    ]
    parsed_df = posts.parse_posts(
        make_df(spark, lines, {"value": "STRING"} | LINE_SCHEMA)
    )
    assert (
        dict(rows_of(parsed_df, "value", "place.bounding_box.coordinates")) == expected
    )


def test_valid_edge_case_messages_are_not_flagged_malformed(spark):
    valid_prefix = json.dumps(post(1, "hi"))[:-1]
    expected = {
        valid_prefix + ',"text":{"a":1,"a":2}}': ("missing_field", None),
        valid_prefix + ',"text":{"a":1,"a":2},"text":"12:"}': ("ok", "12:"),
        valid_prefix + ',"end_of_parsed_text":"x"}': ("ok", "hi"),
        valid_prefix + '},{"end_of_parsed_text":true}': ("malformed", None),
    }
    messages_df = make_df(
        spark, [message(value.encode(), 0) for value in expected], schemas.MESSAGE
    )
    actual = rows_of(
        messages.extract_scoring_fields(messages_df), "msg_value", "status", "text"
    )
    assert {row[0].decode(): row[1:] for row in actual} == expected


def generate_malformed_lines() -> list[str]:
    rng = random.Random(11)
    values = [None, True, 5, 5.0, 2**31, 2**63, "", "5", [], [None], [5], {}, [{}]]
    lines = []
    for post_id in range(6_000):
        record = post(post_id, tags=["a"], favorited=True, retweet_count=1)
        target = rng.choice([record, record, record["entities"]])
        target[rng.choice(list(target))] = rng.choice(values)
        line = json.dumps(record)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(line))
            line = (
                line[:pos]
                + rng.choice('{}[]",:\\ 1')
                + line[pos + rng.choice([0, 1, 30]) :]
            )
        lines.append(line)
    return lines


def parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def has_type(value, data_type: DataType) -> bool:
    if value is None or data_type == StringType():
        return True
    if isinstance(data_type, StructType):
        return type(value) is dict and all(
            has_type(value.get(f.name), f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        return type(value) is list and all(
            has_type(element, data_type.elementType) for element in value
        )
    if data_type == BooleanType():
        return type(value) is bool
    return type(value) is int and value.bit_length() < (
        64 if data_type == LongType() else 32
    )


def test_non_canonical_number_in_unknown_key_does_not_affect_fields(spark, sample_dir):
    lines_df = read_table(spark, sample_dir, "landing_lines").filter("line LIKE '{\"%'")
    modified_df = lines_df.withColumn(
        "line", F.expr("""concat('{"x": 1e0, ', substr(line, 2))""")
    )
    baseline, with_number = (
        rows_of(posts.parse_posts(df).drop("line")) for df in (lines_df, modified_df)
    )
    assert baseline == with_number != []


def test_corrupted_line_validation_matches_python(spark):
    post_schema = StructType.fromDDL(schemas.to_ddl(schemas.POST))
    parsed_df = posts.parse_posts(
        make_df(spark, zip(generate_malformed_lines()), LINE_SCHEMA)
    )
    for line, malformed, post_id in rows_of(parsed_df, "line", "malformed", "id"):
        record = parse_json_object(line)
        is_valid = record is not None and has_type(record, post_schema)
        assert (malformed, post_id) == (
            not is_valid,
            record.get("id") if is_valid else None,
        ), line


def test_corrupted_message_validation_matches_python(spark):
    message_rows = [
        message(line.encode(), n) for n, line in enumerate(generate_malformed_lines())
    ]
    extracted_df = messages.extract_scoring_fields(
        make_df(spark, message_rows, schemas.MESSAGE)
    )
    for value, status in rows_of(extracted_df, "msg_value", "status"):
        record = parse_json_object(
            value[value.find(b"{") : value.rfind(b"}") + 1].decode()
        )
        if record is None:
            assert status in ("no_object", "malformed"), value
        elif [type(record.get(key)) for key in ("id", "created_at", "text")] != [
            int,
            str,
            str,
        ]:
            assert status == "missing_field", value
        else:
            assert status in (
                ("ok", "bad_time") if record["id"] < 2**63 else ("missing_field",)
            )


def test_scrubbing_replaces_only_line_breaks_and_is_idempotent(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices('\\\r\nnr"é', k=8)) for _ in range(500)] + [
        "\\" * 20_000
    ]
    scrubbed_df = posts.scrub_line_breaks(
        make_df(spark, zip(map(json.dumps, texts)), LINE_SCHEMA)
    )
    for line, scrubbed, replaced in rows_of(scrubbed_df):
        original = json.loads(line)
        assert json.loads(scrubbed) == original.replace("\r", " ").replace("\n", " ")
        assert replaced == original.count("\r") + original.count("\n")
    rescrubbed_df = posts.scrub_line_breaks(scrubbed_df.selectExpr("scrubbed AS line"))
    assert rescrubbed_df.filter("replaced > 0").isEmpty()


def test_payload_extraction_from_random_bytes_matches_python(spark):
    rng = random.Random(5)
    alphabet = b"{}a\n\x80\x9f\xa0\xa8\xbd\xbf\xc0\xc3\xe0\xe2\xed\xef\xf0\xf4\xff"
    values = [bytes(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3_000)]
    messages_df = make_df(
        spark, map(message, values, range(len(values))), schemas.MESSAGE
    )
    for value, payload in rows_of(
        messages.extract_payloads(messages_df), "msg_value", "payload"
    ):
        text = value.decode(errors="ignore").replace("\N{REPLACEMENT CHARACTER}", "")
        start, end = text.find("{"), text.rfind("}")
        assert payload == (text[start : end + 1] if 0 <= start < end else None)


def test_lone_surrogate_is_stripped_as_non_ascii(spark):
    literal_escape = "\\" + "ud83d"
    messages_df = make_df(
        spark,
        [message(post(1, f"cut{chr(0xD83D)} {literal_escape}"), 0)],
        schemas.MESSAGE,
    )
    extracted_df = messages.extract_scoring_fields(messages_df)
    assert rows_of(extracted_df, "status", "text") == [("ok", f"cut {literal_escape}")]


def test_encoded_posts_round_trip_except_for_line_breaks(spark):
    def make_edge_case_post(separator):
        text = f'"a" \\n 雲{separator}b'
        place = {"bounding_box": {"coordinates": "[[[1.0, 2.0]]]"}}
        return post(2**63 - 1, text, tags=[text, None], place=place)

    encoded_df = messages.encode_posts(
        make_df(
            spark, make_staged_rows([make_edge_case_post("\r\n")]), schemas.STAGED_POST
        )
    )
    decoded_df = posts.parse_posts(encoded_df.selectExpr("string(msg_value) AS line"))
    assert rows_of(decoded_df, *schemas.POST) == rows_of(
        make_df(spark, [make_edge_case_post("  ")], schemas.POST)
    )


def test_keywords_and_bounding_box_are_configurable(spark):
    coordinates = [
        "[[[1, 2]]]",
        "[[[1, 2]]] x",
        "[[[1, 2], [3]]]",
        "[[[1, null]]]",
        "[[1, 2]]",
    ]
    rows = [
        post(n, "", place={"bounding_box": {"coordinates": c}})
        for n, c in enumerate(coordinates)
    ]
    rows += [post(10, "I like C++"), post(11, "malaysia")]
    filtered_df = posts.filter_posts(
        make_df(spark, rows, schemas.POST), ["c++"], Box(0, 0, 5, 5)
    )
    assert rows_of(filtered_df, "id", "by_keyword", "by_place") == [
        (0, False, True),
        (10, True, False),
    ]


def test_messages_round_trip_through_kafka_records(spark):
    topic = open_topic("kafka://one:9092,two:9092/posts")
    assert topic == KafkaTopic("one:9092,two:9092", "posts")
    assert open_topic("/data/posts") == FolderTopic("/data/posts")

    staged_df = make_df(
        spark, make_staged_rows(map(post, range(300))), schemas.STAGED_POST
    )
    records_df = topic.to_records(messages.encode_posts(staged_df)).selectExpr(
        "*",
        "binary(NULL) AS key",
        "7L AS offset",
        f"TIMESTAMP '{BASE_TIME}' AS timestamp",
    )
    received_df = topic.from_records(records_df)
    assert dict(received_df.dtypes) == {
        name: dtype.lower() for name, dtype in schemas.MESSAGE.items()
    }
    assert rows_of(received_df.select("topic_partition").distinct()) == list(
        zip(range(20))
    )
