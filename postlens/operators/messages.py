"""Serialising posts to topic messages, and parsing and validating messages for scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions import json_text
from postlens.functions.text import strip_non_ascii
from postlens.operators.posts import add_calendar_keys, add_creation_instant
from postlens.operators.relational import evaluate_once, latest_per_key

_SCORING_FIELDS = {"id": "BIGINT", "created_at": "STRING", "text": "STRING"}


def encode_posts(staged: DataFrame) -> DataFrame:
    """Serialise each post as one line of JSON in ``msg_value``, keeping its ``arrival_no``.

    All deliveries of a post share a ``partition_key``, as topics only guarantee per-partition order.
    """
    json = F.to_json(F.struct(*schemas.POST), {"ignoreNullFields": "false"})
    return staged.select(
        "arrival_no",
        F.coalesce("id", "arrival_no").alias("partition_key"),
        json_text.scrub_line_breaks(json).cast("binary").alias("msg_value"),
    )


def extract_payloads(messages: DataFrame) -> DataFrame:
    """Add ``payload``, the JSON text inside a message's framing, and ``status``.

    The status is ``ok`` or the reason the payload is missing: ``null_value`` or ``no_object``.
    """
    payloads = evaluate_once(
        messages, payload=json_text.extract_outer_object(F.col("msg_value"))
    )
    return payloads.selectExpr(
        "*",
        """CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN payload IS NULL THEN 'no_object'
                ELSE 'ok' END AS status""",
    )


def extract_scoring_fields(messages: DataFrame) -> DataFrame:
    """Add ``id``, ``created_at``, ``created_instant``, the ASCII-only ``text`` and a ``status``.

    Invalid messages get an error status from ``extract_payloads``, or one of ``malformed``,
    ``missing_field`` and ``bad_time``. All four fields are null for these messages.
    """
    stripped = evaluate_once(
        _decode_scoring_fields(extract_payloads(messages)),
        created_at=strip_non_ascii(F.col("created_at")),
        text=strip_non_ascii(F.col("text")),
    )
    status = F.expr("""CASE WHEN status != 'ok' THEN status
                WHEN NOT complete THEN 'malformed'
                WHEN id IS NULL OR created_at IS NULL OR text IS NULL THEN 'missing_field'
                WHEN created_instant IS NULL THEN 'bad_time'
                ELSE 'ok' END""")
    validated = evaluate_once(add_creation_instant(stripped), status=status).drop(
        "complete"
    )
    fields = [*_SCORING_FIELDS, "created_instant"]
    return validated.withColumns(
        {name: F.expr(f"if(status = 'ok', {name}, NULL)") for name in fields}
    )


def _decode_scoring_fields(payloads: DataFrame) -> DataFrame:
    """Replace ``payload`` with type-checked scoring fields and ``complete``, true if it parsed."""
    # Variants preserve the JSON type, distinguishing the string "12" from the number 12. They
    # reject some valid JSON, such as duplicate keys, so those payloads are reparsed in tagged form.
    variant_schema = dict.fromkeys(_SCORING_FIELDS, "VARIANT")
    decoders = {"BIGINT": json_text.as_integer, "STRING": json_text.as_string}
    field_exprs = [
        f"""CASE WHEN schema_of_variant(found.{name}) = '{dtype}' THEN found.{name}::{dtype}
                 WHEN tagged IS NOT NULL THEN {decoders[dtype](json_text.get_member_sql("tagged", name))}
            END AS {name}"""
        for name, dtype in _SCORING_FIELDS.items()
    ]
    payload = F.col("payload")
    needs_fallback = F.col("found").isNull() & json_text.is_single_object(payload)
    return (
        evaluate_once(payloads, payload=json_text.mask_surrogate_escapes(payload))
        .transform(evaluate_once, found=json_text.try_parse(payload, variant_schema))
        .transform(
            evaluate_once,
            tagged=F.when(needs_fallback, F.expr(json_text.tag_json_sql("payload"))),
        )
        .withColumn("complete", F.expr("found IS NOT NULL OR tagged IS NOT NULL"))
        .selectExpr("* EXCEPT (payload, found, tagged)", *field_exprs)
    )


def select_valid_posts(extracted: DataFrame) -> DataFrame:
    """Return the ``ok`` rows of ``extract_scoring_fields``, with local time keys added."""
    columns = ["id", "created_instant", "text", *schemas.MESSAGE_ORDER]
    return add_calendar_keys(extracted.filter("status = 'ok'").select(*columns))


def get_latest_per_post(df: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the row from the latest message."""
    return latest_per_key(df, ["id"], schemas.MESSAGE_ORDER)


def summarize_partition_health(extracted: DataFrame) -> DataFrame:
    """Return the message count, share of partition and last offset per partition and status."""
    counts = extracted.groupBy("topic_partition", "status").agg(
        F.expr("count(*) AS messages"), F.expr("max(msg_offset) AS last_offset")
    )
    share_expr = "messages / sum(messages) OVER (PARTITION BY topic_partition) AS share"
    return counts.selectExpr("*", share_expr)


def clear_valid_message_bytes(messages: DataFrame) -> DataFrame:
    """Null out the raw bytes of ``ok`` messages before caching, as only rejected ones need them."""
    return messages.withColumn(
        "msg_value", F.expr("if(status = 'ok', NULL, msg_value)")
    )
