"""Extraction, sanitization and strict parsing of raw JSON text.

Spark's built-in typed parsing is fast, but it rejects a value of the wrong type even if a later
duplicate key overrides it, and it reformats numbers read into a string field. The few affected
records are reparsed in *tagged* form, which encodes every string as ``":text"`` and every number as
``"digits:"``, so all values can be read as strings without losing their type or formatting.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from postlens.schemas import Schema, to_ddl, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Matches numbers that Java may reformat: those with an exponent, trailing zeros, many digits or
# a very small or large magnitude, and negative zero.
_REFORMATTED_NUMBER_PATTERN = (
    r"[:,\[]\s*+(?=[-0-9])(?:-0(?!\.)|-?(?:[0-9.]++[eE]|0\.000|[0-9]{8,}+\."
    r"|(?=[0-9]++\.)(?:[0-9.]{17}|[0-9]++\.[0-9]{2,}+(?<=0))))"
)


def extract_outer_object(value: Column) -> Column:
    """Extract the text from the first ``{`` through the last ``}`` of a binary value, or null.

    Invalid UTF-8 bytes are dropped, as is the replacement character itself.
    """
    # Only the prefix and suffix around the object are scanned. Offsets are in bytes.
    raw = value.cast("string")
    prefix_size = F.octet_length(F.substring_index(raw, "{", 1))
    size = (
        F.octet_length(value)
        - prefix_size
        - F.octet_length(F.substring_index(raw, "}", -1))
    )
    payload = F.substr(value, prefix_size + 1, size).cast("string")
    return F.when(size > 0, F.replace(F.make_valid_utf8(payload), F.lit("\ufffd")))


def scrub_line_breaks(json: Column, numeric_escapes: bool = False) -> Column:
    r"""Replace each ``\r`` and ``\n`` escape with a space, preserving JSON validity.

    Only an odd number of backslashes escapes the next letter; an even number is literal text. With
    ``numeric_escapes``, the Unicode escapes for the same two characters are also replaced.
    """
    escape_pattern = "(?:[rn]|u000[aAdD])" if numeric_escapes else "[rn]"
    return F.regexp_replace(json, rf"\\(?<!\\\\)((?:\\\\)*+){escape_pattern}", "$1 ")


def mask_surrogate_escapes(json: Column) -> Column:
    r"""Replace the surrogate escapes ``\ud800`` to ``\udfff`` with other non-ASCII escapes.

    Spark decodes an unpaired surrogate as ``?``, which is indistinguishable from a question mark.
    """
    masked = json
    # Rewrite escaped backslashes first, so the text after one is not mistaken for an escape.
    for escape, replacement in ((r"\\", r"\u005c"), (r"\ud", r"\ue"), (r"\uD", r"\ue")):
        masked = F.replace(masked, F.lit(escape), F.lit(replacement))
    return F.when(F.contains(json, F.lit(r"\u")), masked).otherwise(json)


def try_parse(text: Column, schema: Schema) -> Column:
    """Parse exactly one JSON object against ``schema`` with Spark's parser; return null on failure.

    On its own, ``from_json`` ignores content after the first value. To detect it, the text is
    parsed as the first element of an array and accepted only if a sentinel is the second and last.
    The array and the sentinel use a random key, so the input cannot forge or collide with them.
    """
    key = f"end_{uuid.uuid4().hex}"
    wrapped = F.concat(F.lit(f'{{"{key}":['), text, F.lit(f',{{"{key}":true}}]}}'))
    array_type = f"ARRAY<{struct(schema | {key: 'BOOLEAN'})}>"
    parsed = F.from_json(
        wrapped, to_ddl({key: array_type, "rejected": "STRING"}), _STRICT_JSON_OPTIONS
    )

    def unwrap(result: Column) -> Column:
        has_sentinel = (F.size(result[key]) == 2) & F.get(result[key], 1)[key]
        record = F.when(
            has_sentinel & result["rejected"].isNull(), F.get(result[key], 0)
        )
        return record.dropFields(key) if schema else record

    return F.transform(F.array(parsed), unwrap)[0]


def is_single_object(text: Column) -> Column:
    """Check whether the text is one JSON object with no trailing content. Never null."""
    return try_parse(text, {}).isNotNull()


def parse_object(column: str, schema: Schema) -> Column:
    """Parse one JSON object against ``schema``; return null for invalid input or a type mismatch.

    Duplicate keys resolve to the last value. String fields accept any value, as compact JSON text.
    """
    text = F.col(column)
    value, type_check = _cast_tagged_sql(
        "whole", StructType.fromDDL(to_ddl(schema)), depth=0
    )
    fallback = F.expr(
        f"transform(array({tag_json_sql(column)}), whole -> if({type_check}, {value}, NULL))[0]"
    )
    fast_path = F.when(
        ~text.rlike(_REFORMATTED_NUMBER_PATTERN), try_parse(text, schema)
    )
    return F.coalesce(fast_path, F.when(is_single_object(text), fallback))


def tag_json_sql(json: str) -> str:
    """Build SQL that converts valid JSON to tagged form."""
    return f"""regexp_replace({json}, r'"({_STRING_BODY})"|(-?[0-9][-+0-9.eE]*+)', '"$2:$1"')"""


def get_member_sql(tagged_object: str, *path: str) -> str:
    """Build SQL that extracts the tagged value at a key path, or null if it is missing."""
    for key in path:
        tagged_object = f"{_parse_members_sql(tagged_object, key)}.`:{key}`"
    return tagged_object


def as_string(value: str) -> str:
    """Build SQL that decodes a tagged string, returning null for any other type."""
    return f"transform(array({value}), raw -> if(startswith(raw, ':'), substr(raw, 2), NULL))[0]"


def as_integer(value: str, kind: str = "BIGINT") -> str:
    """Build SQL that casts a tagged integer to ``kind``; null for other types or on overflow."""
    return f"try_cast(regexp_extract({value}, '^(-?[0-9]+):') AS {kind})"


def tagged_to_text_sql(value: str) -> str:
    """Build SQL that returns a tagged string's content, or compact JSON for any other value."""
    scalar = r"(?s)^:(.*)|^([-0-9].*):"
    nested_scalar = f'"([-0-9][^":]*+):"|("):({_STRING_BODY}")'
    return f"regexp_replace({value}, r'{scalar}|{nested_scalar}', '$1$2$3$4$5')"


def _parse_members_sql(tagged_object: str, *keys: str) -> str:
    schema = to_ddl({f":{key}": "STRING" for key in keys})
    return f"from_json({tagged_object}, '{schema}')"


def _cast_tagged_sql(raw: str, kind: DataType, depth: int) -> tuple[str, str]:
    """Build SQL to cast a tagged value to ``kind``, and SQL to check it is null or of that type."""
    lambda_var = f"level_{depth}"
    if isinstance(kind, StringType):
        return tagged_to_text_sql(raw), "true"
    if isinstance(kind, BooleanType):
        value = f"{raw} = 'true'"
        type_check = f"{raw} IN ('true', 'false')"
    elif isinstance(kind, ArrayType):
        members = f"from_json({raw}, 'ARRAY<STRING>')"
        element, element_check = _cast_tagged_sql(
            lambda_var, kind.elementType, depth + 1
        )
        value = f"transform({members}, {lambda_var} -> {element})"
        type_check = f"startswith({raw}, '[') AND forall({members}, {lambda_var} -> {element_check})"
    elif isinstance(kind, StructType):
        members = f"array({_parse_members_sql(raw, *kind.names)})"
        casts = {
            f.name: _cast_tagged_sql(f"{lambda_var}.`:{f.name}`", f.dataType, depth + 1)
            for f in kind
        }
        fields = ", ".join(f"'{name}', {field}" for name, (field, _) in casts.items())
        field_checks = " AND ".join(field_check for _, field_check in casts.values())
        value = f"nvl2({raw}, transform({members}, {lambda_var} -> named_struct({fields}))[0], NULL)"
        type_check = f"startswith({raw}, '{{') AND forall({members}, {lambda_var} -> {field_checks})"
    else:
        value = as_integer(raw, kind.simpleString())
        type_check = f"{value} IS NOT NULL"
    return value, f"({raw} IS NULL OR {type_check})"
