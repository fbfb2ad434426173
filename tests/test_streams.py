"""Tests that streaming results match batch results regardless of batch boundaries or restarts."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postlens import schemas
from postlens.plans import ingest_sql, live, live_sql, scoring_sql, search_sql
from postlens.plans.common_sql import ascii_only, with_ctes
from postlens.sources.delivery import open_sink, read_delivered_docs
from postlens.sources.files import Folder
from postlens.sources.inputs import (
    INPUT_SCHEMAS,
    read_table,
    stream_parquet,
    stream_table,
)
from postlens.sources.landing import LandingFolder, is_finished
from postlens.sources.topic import FolderTopic
from postlens.streaming.activity import AuthorSessions, HashtagWindows
from postlens.streaming.collector import start_collector
from postlens.streaming.deployment import Deployment
from postlens.streaming.lander import Lander
from postlens.streaming.loader import WarehouseLoader
from postlens.streaming.scorer import LiveScorer
from postlens.streaming.search_views import Indexer, SearchAlerts
from postlens.streaming.sentiment_views import HourlySentiment, SentimentEnricher
from postlens.warehouse.collections import SentimentCollection
from postlens.warehouse.layout import Warehouse
from postlens.warehouse.quarantine import Quarantine
from tests import awkward
from tests.support import (
    add_parquet_file,
    make_arrow_table,
    assert_matches_sql,
    make_df,
    message,
    minutes_after_base,
    post,
    rows_of,
    collect_sql_rows,
    make_staged_rows,
)


@pytest.fixture
def drain_with_stops(monkeypatch):
    """Return a function that drains a job, failing and restarting it after every table commit."""
    original_create = Folder.create

    def create_and_interrupt(folder, name, text):
        created = original_create(folder, name, text)
        if folder.path.endswith("_commits"):
            raise InterruptedError
        return created

    def drain(job, stream_df):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create", create_and_interrupt)
            while True:
                try:
                    return job.drain(stream_df)
                except StreamingQueryException as exc:
                    assert "InterruptedError" in str(exc)

    return drain


@pytest.fixture
def feed(spark, tmp_path, drain_with_stops):
    """Return a function that streams edge-case tables to a job in three randomized batches.

    During the second batch, the job is interrupted and restarted after every table commit.
    """

    def run(job, *table_names, combine=lambda stream_df: stream_df):
        input_dir = tmp_path / "input"
        for batch_index in range(3):
            for name in table_names:
                rows = random.Random(1).sample(
                    awkward.TABLES[name], len(awkward.TABLES[name])
                )
                add_parquet_file(
                    input_dir / f"{name}.parquet",
                    rows[batch_index::3],
                    INPUT_SCHEMAS[name],
                )
            stream_df = combine(
                *(stream_table(spark, input_dir, name) for name in table_names)
            )
            if batch_index == 1:
                drain_with_stops(job, stream_df)
            else:
                job.drain(stream_df)

    return run


def process_batches(job, input_dir: Path, batches, schema):
    for batch in batches:
        add_parquet_file(input_dir, batch, schema)
        job.drain(stream_parquet(job.spark, str(input_dir), schema))


def test_scorer_is_idempotent_across_restarts_and_replay(
    spark, tmp_path, feed, model, awkward_dir
):
    collection = SentimentCollection(spark, tmp_path / "documents")
    quarantine = Quarantine(spark, tmp_path / "quarantine")
    feed(
        LiveScorer(model, collection, quarantine, f"{tmp_path}/first"), "topic_messages"
    )
    redeployed_scorer = LiveScorer(model, collection, quarantine, f"{tmp_path}/second")
    redeployed_scorer.drain(stream_table(spark, awkward_dir, "topic_messages"))

    documents_df = collection.read().select(*schemas.SENTIMENT_DOCUMENT)
    assert_matches_sql(documents_df, awkward_dir, scoring_sql.SENTIMENT_DOCUMENTS)
    rejected_sql = f"SELECT msg_offset, status FROM ({ingest_sql.SCORING_FIELDS}) WHERE status <> 'ok'"
    assert rows_of(quarantine.read(), "position", "reason") == collect_sql_rows(
        awkward_dir, rejected_sql
    )


def test_late_stale_message_is_not_sent_to_index(spark, tmp_path, model):
    scorer = LiveScorer(
        model,
        SentimentCollection(spark, tmp_path / "documents"),
        Quarantine(spark, tmp_path / "quarantine"),
        f"{tmp_path}/checkpoint",
        open_sink(spark, f"{tmp_path}/index"),
    )
    batches = [
        [message(post(1, "new"), 0, minutes_after_base(1))],
        [message(post(1, "old"), 1)],
    ]
    process_batches(scorer, tmp_path / "topic", batches, schemas.MESSAGE)
    delivered_df = read_delivered_docs(spark, f"{tmp_path}/index", {"text": "STRING"})
    assert set(rows_of(delivered_df, "text")) == {("new",)}


def test_loader_writes_no_duplicates_across_restarts(
    spark, tmp_path, drain_with_stops, awkward_dir
):
    landing = LandingFolder(spark, f"{tmp_path}/landing", max_files=2)
    landing.restore(read_table(spark, awkward_dir, "landing_lines"))
    warehouse = Warehouse(spark, str(tmp_path), database=tmp_path.name)
    drain_with_stops(WarehouseLoader(warehouse, landing), landing.new_files())

    for table, cte_name in [
        (warehouse.fact, "landed_posts"),
        (warehouse.documents, "landed_docs"),
    ]:
        expected = collect_sql_rows(
            awkward_dir, with_ctes(f"SELECT file_name, line_no, id FROM {cte_name}")
        )
        assert rows_of(table.read(), *schemas.LINEAGE, "id") == expected
    lines = collect_sql_rows(
        awkward_dir, with_ctes("SELECT file_name, line_no, line FROM finished_lines")
    )
    assert rows_of(warehouse.archive.read(), *schemas.FILE_LINE) == lines
    assert (
        rows_of(warehouse.quarantine.log.read())
        == rows_of(warehouse.quarantine.read())
        != []
    )


def test_valid_batch_creates_no_quarantine_commit(spark, tmp_path, model):
    collection = SentimentCollection(spark, tmp_path / "documents")
    scorer = LiveScorer(
        model, collection, Quarantine(spark, tmp_path / "bad"), f"{tmp_path}/state"
    )
    process_batches(
        scorer, tmp_path / "topic", [[message(post(1), 0)]], schemas.MESSAGE
    )
    assert (collection.log.version(), scorer.quarantine.log.version()) == (1, 0)


def test_small_topic_files_are_merged_into_one_ordered_landing_file(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    messages = make_arrow_table(
        [message({"id": n}, n) for n in range(3_000)], schemas.MESSAGE
    )
    for n in range(3_000):
        pq.write_table(messages[n : n + 1], tmp_path / "topic" / f"{n}.parquet")
    landing = LandingFolder(spark, f"{tmp_path}/landing")
    writer = Lander(landing, Quarantine(spark, tmp_path / "bad"), f"{tmp_path}/state")
    writer.drain(stream_parquet(spark, f"{tmp_path}/topic", schemas.MESSAGE))
    (landing_file,) = tmp_path.glob("landing/FlumeData.*")
    assert [
        json.loads(line)["id"] for line in landing_file.read_text().splitlines()
    ] == [*range(3_000)]


def test_collector_writes_one_file_per_topic_partition(spark, tmp_path):
    for start_id in range(0, 800, 200):
        posts = make_staged_rows(map(post, range(start_id, start_id + 200)), start_id)
        add_parquet_file(tmp_path / "feed", posts, schemas.STAGED_POST)
    feed_df = stream_parquet(spark, f"{tmp_path}/feed", schemas.STAGED_POST)
    topic = FolderTopic(f"{tmp_path}/topic")
    start_collector(feed_df, topic, f"{tmp_path}/state", live=False).awaitTermination()
    assert len(list(tmp_path.glob("topic/*/part-*"))) == 20


def test_single_trigger_loads_all_pending_files_in_batches(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for n in range(120):
        (tmp_path / "landing" / f"FlumeData.{n}").write_text(json.dumps(post(n)))
    (tmp_path / "landing" / "notes 12:30.txt").write_text("stray")
    warehouse = Warehouse(spark, str(tmp_path), database=tmp_path.name)
    query = WarehouseLoader(
        warehouse, LandingFolder(spark, f"{tmp_path}/landing")
    ).keep_running()
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(1)
    finally:
        query.stop()
    reports = sorted(tmp_path.glob("quarantine/reports/2*.json"))
    assert [json.loads(report.read_text())["rows"] for report in reports] == [
        50,
        50,
        20,
    ]
    assert rows_of(warehouse.fact.read(), "id") == list(zip(range(120)))


def test_sink_error_fails_run_and_stale_version_is_never_sent(spark, tmp_path):
    def write_landing_file(file_name, *posts):
        lines = [
            (file_name, n, json.dumps(record)) for n, record in enumerate(posts, 1)
        ]
        landing.restore(make_df(spark, lines, schemas.FILE_LINE))

    def failing_sink(batch_id, body):
        raise ConnectionError("index is down")

    landing = LandingFolder(spark, f"{tmp_path}/landing")
    warehouse = Warehouse(spark, str(tmp_path), database=tmp_path.name)
    write_landing_file("FlumeData.2", post(1, "new"), post(2, None))
    with pytest.raises(StreamingQueryException, match="index is down"):
        WarehouseLoader(warehouse, landing, failing_sink).run_once()
    write_landing_file("FlumeData.1", post(1, "old"), post(3, "late"))
    WarehouseLoader(warehouse, landing, open_sink(spark, f"{tmp_path}/sent")).run_once()
    delivered_df = read_delivered_docs(spark, f"{tmp_path}/sent", {"text": "STRING"})
    assert rows_of(delivered_df, "text") == [("late",), ("new",)]
    assert warehouse.fact.read().count() == 4


def test_hourly_sentiment(spark, tmp_path, feed, model, awkward_dir):
    job = HourlySentiment(spark, str(tmp_path), model)
    feed(job, "topic_messages")
    assert_matches_sql(job.read(), awkward_dir, live_sql.HOURLY_SENTIMENT)


def test_redelivery_retracts_previous_hourly_count(spark, tmp_path, model):
    job = HourlySentiment(spark, str(tmp_path), model)
    versions = [(0, "good", 0), (2, "bad", 60), (1, "good", 120)]
    batches = [
        [message(post(1, text, minutes_after_base(minutes)), offset)]
        for offset, text, minutes in versions
    ]
    process_batches(job, tmp_path / "topic", batches, schemas.MESSAGE)
    assert rows_of(job.read()) == [(20160301, 21, 0, 1, 0.0)]


def test_enriched_sentiment(spark, tmp_path, feed, model, awkward_dir):
    def combine_streams(messages_df, lines_df):
        return job.both(messages_df, lines_df.filter(is_finished()))

    job = SentimentEnricher(spark, str(tmp_path), model)
    feed(job, "topic_messages", "landing_lines", combine=combine_streams)
    assert_matches_sql(job.read(), awkward_dir, live_sql.ENRICHED_SENTIMENT)


def test_hashtag_windows(spark, tmp_path, feed, awkward_dir):
    job = HashtagWindows(spark, str(tmp_path))
    feed(job, "staged_posts")
    assert_matches_sql(job.read(), awkward_dir, live_sql.HASHTAG_WINDOWS)


def test_author_sessions(spark, tmp_path, feed, awkward_dir):
    job = AuthorSessions(spark, str(tmp_path))
    feed(job, "staged_posts")
    assert_matches_sql(job.read(), awkward_dir, live_sql.AUTHOR_BURSTS)


def test_late_post_merges_two_sessions(spark, tmp_path):
    job = AuthorSessions(spark, str(tmp_path))
    early_batch = make_staged_rows([post(1), post(2, at=minutes_after_base(60))])
    late_batch = make_staged_rows([post(3, at=minutes_after_base(30))])
    process_batches(
        job,
        tmp_path / "feed",
        [early_batch, late_batch, early_batch],
        schemas.STAGED_POST,
    )
    assert rows_of(job.read()) == [
        ("ana", minutes_after_base(0), minutes_after_base(60), 3)
    ]


def test_live_index(spark, tmp_path, feed, awkward_dir):
    job = Indexer(spark, str(tmp_path))
    feed(job, "index_updates")
    postings_df = job.read().select("field_name", "term", "id", "positions")
    assert_matches_sql(postings_df, awkward_dir, search_sql.POSTINGS)


def test_search_alerts(spark, tmp_path, feed, awkward_dir):
    job = SearchAlerts(
        spark, str(tmp_path), read_table(spark, awkward_dir, "saved_searches")
    )
    feed(job, "index_updates")
    assert_matches_sql(job.read(), awkward_dir, live_sql.SEARCH_ALERTS)


def test_deployment_loads_every_on_topic_post_into_target_tables(spark, sample_dir):
    result_df = live.feed_to_collections(spark, sample_dir)
    expected_sql = with_ctes(
        f"""
        SELECT id, count(*) AS fact_rows,
               count(DISTINCT date_id) FILTER (id || text || "user".screen_name || "user".name
                                               IS NOT NULL) AS search_docs,
               bool_or(id || text || date_id IS NOT NULL) AS scored
        FROM dated_staged SEMI JOIN ({ingest_sql.ON_TOPIC_POSTS}) USING (arrival_no) GROUP BY id"""
    )
    assert_matches_sql(result_df.drop("sentiment"), sample_dir, expected_sql)

    cleaned_text_sql = ascii_only("translate(text, chr(10) || chr(13), '  ')")
    accepted_sql = f"""SELECT id, {cleaned_text_sql} AS text
                   FROM dated_staged SEMI JOIN ({ingest_sql.ON_TOPIC_POSTS}) USING (arrival_no)
                   WHERE date_id IS NOT NULL"""
    predictions_sql = with_ctes(
        "SELECT id, class FROM texts JOIN text_votes USING (text)", texts=accepted_sql
    )
    stored_predictions = set(rows_of(result_df.filter("scored"), "id", "sentiment"))
    assert stored_predictions and stored_predictions <= set(
        collect_sql_rows(sample_dir, predictions_sql)
    )


def test_live_deployment_processes_posts_arriving_after_start(
    spark, tmp_path, model, monkeypatch
):
    for job_class in (Lander, WarehouseLoader):
        monkeypatch.setattr(job_class, "interval", "1 second")
    (tmp_path / "feed").mkdir()
    deployment = Deployment(spark, str(tmp_path), model, database=tmp_path.name)
    queries = deployment.start(
        stream_parquet(spark, f"{tmp_path}/feed", schemas.STAGED_POST)
    )
    try:
        posts = [post(1, "good msia"), post(2, "bad msia"), post(3, "off topic")]
        add_parquet_file(
            tmp_path / "feed", make_staged_rows(posts), schemas.STAGED_POST
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert rows_of(deployment.sentiment.read(), "id", "sentiment") == [
        ("1", 1),
        ("2", 0),
    ]
    assert rows_of(spark.table(deployment.warehouse.sql_fact.name), "id") == [
        (1,),
        (2,),
    ]
