"""Ingestion plans for collecting, landing, loading, archiving and parsing posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.json_text import (
    as_integer,
    tagged_to_text_sql,
    get_member_sql,
    tag_json_sql,
)
from postlens.operators import feed_schema, messages, posts
from postlens.operators.relational import evaluate_once
from postlens.plans import common
from postlens.runtime import scratch_folder
from postlens.sources.inputs import read_table, stream_table
from postlens.sources.landing import LandingFolder, is_finished
from postlens.sources.topic import FolderTopic
from postlens.streaming.collector import start_collector, start_raw_collector
from postlens.streaming.lander import FileIngestionLog, Lander
from postlens.warehouse.archive import Archive
from postlens.warehouse.quarantine import Quarantine


def filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-topic staged records, with flags for keyword and place matches."""
    matched_posts = posts.filter_posts(read_table(spark, data_dir, "staged_posts"))
    return matched_posts.select("arrival_no", "id", "by_keyword", "by_place")


def collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's on-topic posts to a topic and return the decoded messages."""
    scratch_dir = scratch_folder(spark, "collector")
    topic = FolderTopic(f"{scratch_dir}/topic")
    feed = stream_table(spark, data_dir, "staged_posts")
    start_collector(
        feed, topic, f"{scratch_dir}/checkpoint", live=False
    ).awaitTermination()
    published = topic.read(spark).selectExpr(
        "topic_partition", "string(msg_value) AS line"
    )
    return posts.parse_posts(published).selectExpr(
        "int(topic_partition) AS topic_partition",
        "id",
        "created_at",
        "text",
        "user.screen_name AS user_screen_name",
    )


def collect_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish on-topic raw lines to a topic with all fields and return the decoded messages."""
    scratch_dir = scratch_folder(spark, "raw_collector")
    topic = FolderTopic(f"{scratch_dir}/topic")
    quarantine = Quarantine(spark, f"{scratch_dir}/quarantine")
    feed = stream_table(spark, data_dir, "landing_lines")
    for query in start_raw_collector(
        feed, topic, quarantine, f"{scratch_dir}/checkpoint", live=False
    ):
        query.awaitTermination()
    published = topic.read(spark).selectExpr(
        "topic_partition", "string(msg_value) AS message"
    )
    return evaluate_once(published, tagged=F.expr(tag_json_sql("message"))).selectExpr(
        "int(topic_partition) AS topic_partition",
        "message",
        f"{as_integer(get_member_sql('tagged', 'id'))} AS id",
        f"{tagged_to_text_sql(get_member_sql('tagged', 'text'))} AS text",
        f"{as_integer(get_member_sql('tagged', 'retweeted_status', 'id'))} AS original_id",
        "sort_array(array_distinct(json_object_keys(message))) AS top_keys",
    )


def profile_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in the raw lines, along with the type the loader expects."""
    return feed_schema.profile_json_schema(
        read_table(spark, data_dir, "landing_lines"), schemas.POST
    )


def scrub_line_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace escaped line breaks with spaces in every raw line."""
    scrubbed = posts.scrub_line_breaks(read_table(spark, data_dir, "landing_lines"))
    return scrubbed.select("file_name", "line_no", "scrubbed", "replaced")


def recover_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON payload from each message's bytes, or report why extraction failed."""
    payloads = messages.extract_payloads(read_table(spark, data_dir, "topic_messages"))
    return payloads.select("topic_partition", "msg_offset", "status", "payload")


def extract_scoring_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's id, creation time and ASCII text, or its rejection reason."""
    return common.read_parsed_messages(spark, data_dir).select(
        "topic_partition", "msg_offset", "status", "id", "created_at", "text"
    )


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume and rejection counts by reason for each topic partition."""
    return messages.summarize_partition_health(
        common.read_parsed_messages(spark, data_dir)
    )


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into rolling landing files and read their lines back."""
    scratch_dir = scratch_folder(spark, "lander")
    landing = LandingFolder(spark, f"{scratch_dir}/landing")
    writer = Lander(
        landing,
        Quarantine(spark, f"{scratch_dir}/quarantine"),
        f"{scratch_dir}/checkpoint",
    )
    writer.drain(stream_table(spark, data_dir, "topic_messages"))
    return landing.read().select("file_name", "line")


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest finished landing files in batches and return each file's size and batch."""
    scratch_dir = scratch_folder(spark, "ledger")
    landing = LandingFolder(spark, f"{scratch_dir}/landing")
    landing.restore(read_table(spark, data_dir, "landing_lines"))
    ingestion_log = FileIngestionLog(spark, scratch_dir)
    ingestion_log.drain(landing.stream())
    return ingestion_log.read()


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive finished files by last-modified date and read the archive back."""
    archive = Archive(spark, scratch_folder(spark, "archive"))
    finished_lines = read_table(spark, data_dir, "landing_lines").filter(is_finished())
    archive.add_new_files(finished_lines, processed_at="modified_at")
    return archive.read().select("file_name", "line_no", "archive_date", "line")


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into the ten post fields, or flag it as malformed."""
    parsed_posts = posts.parse_posts(read_table(spark, data_dir, "landing_lines"))
    return parsed_posts.select("file_name", "line_no", "malformed", *schemas.POST)


def add_local_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the local creation time and hour, month and date keys for each staged record."""
    dated_posts = posts.add_local_time_keys(read_table(spark, data_dir, "staged_posts"))
    return dated_posts.select(
        "arrival_no", "tweet_timestamp", "hour_id", "month_id", "date_id"
    )
