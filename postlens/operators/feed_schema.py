"""Profile raw JSON lines against the declared schema used to load them."""

import json
from collections import Counter
from collections.abc import Iterator
from typing import NoReturn

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from postlens import schemas

_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    float: "number",
    str: "string",
    list: "list",
    dict: "object",
}
_DECLARED_TYPES = {
    "struct": "object",
    "array": "list",
    "string": "string",
    "boolean": "boolean",
}
_PATH_STATS_SCHEMA = {
    "path": "BINARY",
    "json_type": "STRING",
    "occurrences": "BIGINT",
    "lines": "BIGINT",
    "first_micros": "BIGINT",
}


def profile_json_schema(lines: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Return statistics per ``path`` and ``json_type`` for lines that hold a single JSON object.

    ``occurrences`` counts the values, ``lines`` counts the lines containing them, and
    ``first_seen`` is their earliest ``modified_at``. ``declared_type`` is null for paths missing
    from ``schema``, which are dropped on load. For duplicate keys, only the last value is counted.

    Spark's built-in functions cannot recurse to arbitrary depth, so tasks traverse the objects in
    Python and pre-aggregate each batch.
    """
    declared_paths = _iter_declared_paths(
        StructType.fromDDL(schemas.to_ddl(schema)), None
    )
    declared_types = F.create_map(
        *(F.lit(part) for entry in declared_paths for part in entry)
    )
    return (
        lines.selectExpr("make_valid_utf8(line)", "unix_micros(modified_at)")
        .mapInArrow(_aggregate_path_stats, schemas.to_ddl(_PATH_STATS_SCHEMA))
        .groupBy(F.col("path").cast("string"), "json_type")
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("sum(lines) AS lines"),
            F.expr("timestamp_micros(min(first_micros)) AS first_seen"),
        )
        .withColumn("declared_type", declared_types[F.col("path")])
        .select(
            "path", "json_type", "declared_type", "occurrences", "lines", "first_seen"
        )
    )


def _join_path(path: str | None, key: str) -> str:
    return key if path is None else f"{path}.{key}"


def _iter_declared_paths(
    data_type: DataType, path: str | None
) -> Iterator[tuple[str, str]]:
    if path is not None:
        yield path, _DECLARED_TYPES.get(data_type.typeName(), "number")
    if isinstance(data_type, ArrayType):
        yield from _iter_declared_paths(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_declared_paths(
                field.dataType, _join_path(path, field.name)
            )


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _iter_json_paths(line: str) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every value in a JSON object; yield nothing for other lines."""
    try:
        parsed = json.loads(line, parse_int=float, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return
    stack = list(parsed.items()) if isinstance(parsed, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += [(_join_path(path, key), child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]


def _aggregate_path_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path_stats: dict[tuple[str, str], tuple[int, int, int]] = {}
        for line, micros in zip(*batch.to_pydict().values()):
            for key, count in Counter(_iter_json_paths(line)).items():
                occurrences, line_count, first_micros = path_stats.get(
                    key, (0, 0, micros)
                )
                path_stats[key] = (
                    occurrences + count,
                    line_count + 1,
                    min(first_micros, micros),
                )
        rows = [
            (path.encode(errors="replace"), json_type, *stats)
            for (path, json_type), stats in path_stats.items()
        ]
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), list(_PATH_STATS_SCHEMA))
