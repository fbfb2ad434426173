"""Parsing, filtering and flattening posts, and deriving their time keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions import json_text, times, tracking
from postlens.operators.relational import evaluate_once, latest_per_key

# Origins are compared as strings, so rows restored from an older copy have the lowest precedence,
# and staged posts take precedence over those from landing files.
RESTORED_ORIGIN = ""
STAGING_ORIGIN = "staging"


def with_lineage(df: DataFrame, origin: Column | str, position_col: str) -> DataFrame:
    """Add the lineage columns ``origin``, from a literal or column, and ``position``."""
    return df.withColumns({"origin": F.lit(origin), "position": F.col(position_col)})


def parse_posts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse JSON lines, adding ``malformed`` and the ten post fields.

    A line is malformed unless it is one complete object whose field types match the schema. All
    post fields are null for malformed lines. Unknown keys are ignored, so a service notice parses
    as a well-formed row of nulls.
    """
    parsed = evaluate_once(lines, post=json_text.parse_object(column, schemas.POST))
    return parsed.selectExpr("* EXCEPT (post)", "post IS NULL AS malformed", "post.*")


def scan_file_lines(lines: DataFrame) -> DataFrame:
    """Apply ``parse_posts`` to numbered file lines, with file name and line number as lineage."""
    return with_lineage(parse_posts(lines), F.col("file_name"), "line_no")


def scrub_line_breaks(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``scrubbed``, with escaped line breaks replaced by spaces, and a ``replaced`` count."""
    scrubbed = lines.withColumn("scrubbed", json_text.scrub_line_breaks(F.col(column)))
    return scrubbed.withColumn(
        "replaced", F.octet_length(column) - F.octet_length("scrubbed")
    )


def filter_posts(
    posts: DataFrame,
    keywords: Sequence[str] = tracking.KEYWORDS,
    area: tracking.Box = tracking.TRACKED_AREA,
) -> DataFrame:
    """Keep posts that contain a keyword (``by_keyword``) or intersect the area (``by_place``)."""
    points = tracking.parse_polygon_points(F.col("place.bounding_box.coordinates"))
    flagged = evaluate_once(
        posts.withColumn("points", points),
        by_keyword=tracking.contains_keyword(F.col("text"), keywords),
        by_place=tracking.bbox_intersects(F.col("points"), area),
    )
    return flagged.filter("by_keyword OR by_place").drop("points")


def filter_raw_posts(
    raw_posts: DataFrame,
    keywords: Sequence[str] = tracking.KEYWORDS,
    area: tracking.Box = tracking.TRACKED_AREA,
) -> DataFrame:
    """Apply ``filter_posts`` to the JSON objects in ``line``, ignoring unrelated fields."""
    text_sql = json_text.tagged_to_text_sql(json_text.get_member_sql("tagged", "text"))
    coordinates_sql = json_text.tagged_to_text_sql(
        json_text.get_member_sql("tagged", "place", "bounding_box", "coordinates")
    )
    extracted = evaluate_once(
        evaluate_once(raw_posts, tagged=F.expr(json_text.tag_json_sql("line"))),
        text=F.expr(text_sql),
        place=F.expr(
            f"struct(struct({coordinates_sql} AS coordinates) AS bounding_box)"
        ),
    )
    return filter_posts(extracted.drop("tagged"), keywords, area).select(
        *raw_posts.columns
    )


def extract_deleted_ids(raw_json: DataFrame) -> DataFrame:
    """Extract the post ``id`` of each deletion notice from a single column of raw JSON strings."""
    # The key may contain Unicode escapes, so the prefilter must also keep rows with those escapes.
    candidates = raw_json.toDF("json").filter(
        r"contains(json, 'delete') OR contains(json, '\\u006') OR contains(json, '\\u007')"
    )
    id_sql = json_text.get_member_sql(
        json_text.tag_json_sql("json"), "delete", "status", "id"
    )
    post_id = F.when(
        json_text.is_single_object(F.col("json")), F.expr(json_text.as_integer(id_sql))
    )
    return evaluate_once(candidates, id=post_id).filter("id IS NOT NULL").select("id")


def add_creation_instant(posts: DataFrame) -> DataFrame:
    """Add ``created_instant``, which is null where ``created_at`` cannot be parsed."""
    return evaluate_once(
        posts, created_instant=times.parse_created_at(F.col("created_at"))
    )


def add_calendar_keys(
    df: DataFrame, offset_hours: int = times.LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Derive the local ``tweet_timestamp`` and hour, month and date keys of ``created_instant``."""
    local_ts = F.col("tweet_timestamp")
    return df.withColumn(
        "tweet_timestamp", times.to_local_time(F.col("created_instant"), offset_hours)
    ).withColumns(
        {
            "hour_id": F.hour(local_ts),
            "month_id": times.month_key(local_ts),
            "date_id": times.date_key(local_ts),
        }
    )


def add_local_time_keys(
    posts: DataFrame, offset_hours: int = times.LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Parse ``created_at`` and add the instant, local time and calendar keys; null if invalid."""
    return add_calendar_keys(add_creation_instant(posts), offset_hours)


def prepare_staged_posts(staged: DataFrame) -> DataFrame:
    """Add lineage columns and local time keys to staged posts."""
    return add_local_time_keys(with_lineage(staged, STAGING_ORIGIN, "arrival_no"))


def prepare_file_posts(file_lines: DataFrame) -> DataFrame:
    """Parse raw file lines into posts with lineage and local time keys, dropping malformed ones."""
    return add_local_time_keys(scan_file_lines(file_lines).filter("NOT malformed"))


def flatten_posts(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten posts into the 31 fact columns, plus ``keep``. Requires the local time keys."""
    structs = {
        "entities": schemas.ENTITIES,
        "user": schemas.USER,
        "place": schemas.PLACE,
        "place.bounding_box": schemas.BOUNDING_BOX,
    }
    paths = [
        f"{struct}.{field}" for struct, fields in structs.items() for field in fields
    ]
    path_by_column = {path.replace(".", "_"): path for path in paths}
    columns = [f"{path_by_column.get(name, name)} AS {name}" for name in schemas.FACT]
    return posts.selectExpr(*columns, *keep)


def get_latest_posts(staged: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and ``columns`` from the latest delivery of each post.

    Columns are pruned before deduplication, so only the required ones are read and shuffled.
    """
    deliveries = staged.filter("id IS NOT NULL").select("id", "arrival_no", *columns)
    return latest_per_key(deliveries, ["id"], ["arrival_no"]).drop("arrival_no")


def distinct_tags() -> Column:
    """Return a post's distinct, non-empty hashtags (case-sensitive)."""
    return F.expr("array_distinct(filter(entities.hashtags.text, tag -> tag != ''))")
