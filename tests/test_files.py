import json
import urllib.request
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.ml.functions import vector_to_array

from postlens import schemas
from postlens.plans import ingest, ingest_sql, scoring, scoring_sql
from postlens.sources import delivery, feature_files
from postlens.sources.landing import LandingFolder
from postlens.sources.table import Load
from postlens.sources.text_files import read_lines
from postlens.streaming.lander import FileIngestionLog
from tests.support import make_df, rows_of, settings, collect_sql_rows


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    expected = [
        (name, n, "" if n % 7 == 0 else f"line {n} " * (n % 5 + 1))
        for name in ("a b+c%20", "second")
        for n in range(1, 1_001)
    ]
    LandingFolder(spark, str(tmp_path)).restore(
        make_df(spark, expected[::-1], schemas.FILE_LINE)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        assert rows_of(read_lines(spark, str(tmp_path))) == expected


def test_no_line_is_lost_when_splits_change_between_planning_and_execution(
    spark, tmp_path
):
    expected = [("corpus.csv", n, f"line {n}") for n in range(1, 4_001)]
    (tmp_path / "corpus.csv").write_text("\n".join(line for _, _, line in expected))
    split_by_cores = {"spark.sql.files.openCostInBytes": 1}
    with settings(spark, split_by_cores | {"spark.sql.leafNodeDefaultParallelism": 8}):
        lines = read_lines(spark, str(tmp_path))
    with settings(spark, split_by_cores | {"spark.sql.leafNodeDefaultParallelism": 10}):
        assert rows_of(lines) == expected


def test_duplicate_file_names_are_disambiguated_by_directory(spark, tmp_path):
    for lang in ("en", "ms"):
        (tmp_path / lang).mkdir()
        (tmp_path / lang / "corpus.csv").write_text(lang)
    lines = read_lines(spark, f"{tmp_path}/en", f"{tmp_path}/ms")
    assert rows_of(lines) == [("en/corpus.csv", 1, "en"), ("ms/corpus.csv", 1, "ms")]


def test_landing_rolls_files_and_completes_an_interrupted_load(
    spark, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, str(tmp_path))
    lines = spark.range(25, numPartitions=5).selectExpr("id", "string(id) AS line")
    publish_file = LandingFolder._reveal

    def publish_one_then_fail(*args):
        publish_file(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LandingFolder, "_reveal", staticmethod(publish_one_then_fail))
        landing.land(lines, ["id"], Load("lander"), max_lines=10)
    assert landing.read().count() == 10

    for _ in range(2):
        landing.land(lines, ["id"], Load("lander"), max_lines=10)
    files = [path.read_text().split() for path in sorted(tmp_path.glob("FlumeData.*"))]
    assert list(map(len, files)) == [10, 10, 5]
    assert sum(files, []) == list(map(str, range(25)))


def test_files_matching_pattern_are_ingested_once_across_runs(spark, tmp_path):
    landing = LandingFolder(
        spark, str(tmp_path / "in"), name_pattern=r"\d\.json", max_files=2
    )
    for names in (["1.json", "2.json", "3.json"], ["4.json", "5.json.tmp"]):
        landing.restore(
            make_df(spark, [(name, 1, "é") for name in names], schemas.FILE_LINE)
        )
        ingestion_log = FileIngestionLog(spark, str(tmp_path))
        ingestion_log.drain(landing.stream())
    ingested = ingestion_log.read()
    assert rows_of(ingested.drop("batch_no")) == [
        (f"{n}.json", 1, 1) for n in range(1, 5)
    ]
    assert rows_of(ingested.groupBy("batch_no").count()) == [(0, 2), (1, 1), (2, 1)]


def test_ingestion_ignores_unmatched_files_and_preserves_bom(spark, tmp_path):
    unmatched_names = [
        "notes 12:30.txt",
        "_staging",
        "_spark_metadata",
        ".FlumeData.1.crc",
        "é" * 100,
    ]
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    lines = [("FlumeData.1", 1, f"{bom}ab"), ("FlumeData.1", 2, bom)]
    lines += [(name, 1, "") for name in unmatched_names]
    landing = LandingFolder(spark, str(tmp_path / "in"))
    landing.restore(make_df(spark, lines, schemas.FILE_LINE))
    ingestion_log = FileIngestionLog(spark, str(tmp_path))
    ingestion_log.drain(landing.stream())
    assert rows_of(ingestion_log.read()) == [("FlumeData.1", 2, 4, 0)]


def test_every_completed_file_is_fully_ingested(spark, data_dir):
    ingested = ingest.ingest_new_files(spark, data_dir)
    expected_sql = f"""SELECT file_name, count(*), sum(length(line))::BIGINT
                FROM ({ingest_sql.ARCHIVED_LINES}) GROUP BY file_name"""
    assert rows_of(ingested.drop("batch_no")) == collect_sql_rows(
        data_dir, expected_sql
    )
    assert ingested.groupBy("batch_no").count().filter("count > 50").isEmpty()


def test_every_payload_lands_as_one_line(spark, data_dir):
    expected_sql = rf"""SELECT regexp_replace(payload, '[\r\n]', ' ', 'g')
                 FROM ({ingest_sql.EXTRACTED_PAYLOADS}) WHERE status = 'ok'"""
    assert rows_of(ingest.land_raw(spark, data_dir), "line") == collect_sql_rows(
        data_dir, expected_sql
    )


def test_every_on_topic_post_is_published(spark, data_dir):
    published = ingest.collect_posts(spark, data_dir)
    expected_sql = rf"""
        SELECT id, regexp_replace(created_at, '[\r\n]', ' ', 'g'),
               regexp_replace(text, '[\r\n]', ' ', 'g'), "user".screen_name
        FROM staged_posts SEMI JOIN ({ingest_sql.ON_TOPIC_POSTS}) USING (arrival_no)"""
    assert rows_of(published.drop("topic_partition")) == collect_sql_rows(
        data_dir, expected_sql
    )
    partitions = {partition for (partition,) in rows_of(published, "topic_partition")}
    assert len(partitions) > 10 and partitions <= set(range(20))


def test_concatenated_feature_files_read_like_separate_ones(spark, tmp_path):
    row = (1, *map(float, range(-9, 1)), 1, 2, 3, 0, 0)
    df = make_df(spark, [row], schemas.TRAINING_ROW)
    feature_files.write_feature_csv(df, str(tmp_path / "csv"))
    content = "".join(part.read_text() for part in tmp_path.glob("csv/part-*"))
    (tmp_path / "joined.csv").write_text(content * 3)
    assert content.startswith("sentiment,char_length,")
    assert (
        rows_of(feature_files.read_feature_csv(spark, str(tmp_path / "joined.csv")))
        == [row] * 3
    )

    feature_files.write_libsvm(df, str(tmp_path / "svm"))
    vectors = feature_files.read_libsvm(spark, str(tmp_path / "svm"))
    values = vectors.select("label", vector_to_array(vectors["features"]))
    assert rows_of(values) == [(1, list(row[1:]))]


def test_delivery_sends_full_batches_and_flushes_remainder(spark, tmp_path):
    docs = spark.range(250, numPartitions=1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 33}):
        for _ in range(2):
            assert delivery.deliver(docs, delivery.open_sink(spark, str(tmp_path))) == (
                3,
                250,
            )
    batch_sizes = [len(json.loads(path.read_text())) for path in tmp_path.iterdir()]
    assert sorted(batch_sizes) == [50, 100, 100]


def test_delivery_is_idempotent_on_task_retry(spark, tmp_path):
    sink = delivery.open_sink(spark, str(tmp_path))

    def send_then_fail_first_attempt(batch_id, body):
        sink(batch_id, body)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionResetError

    assert delivery.deliver(
        spark.range(500).repartition(2), send_then_fail_first_attempt
    ) == (6, 500)
    received = delivery.read_delivered_docs(spark, str(tmp_path), {"id": "BIGINT"})
    assert rows_of(received, "id") == list(zip(range(500)))


def test_sink_error_fails_the_job(spark):
    def failing_sink(batch_id, body):
        raise ConnectionError("index is down")

    with pytest.raises(PythonException, match="index is down"):
        delivery.deliver(spark.range(1), failing_sink)


def test_http_sink_posts_json(spark, monkeypatch):
    monkeypatch.setattr(urllib.request, "urlopen", Mock())
    delivery.open_sink(spark, "https://index.example/update")("batch-1", b"[{}]")
    (request,) = urllib.request.urlopen.call_args.args
    assert (request.get_method(), request.data) == ("POST", b"[{}]")
    assert request.get_header("Content-type") == "application/json"


def test_documents_are_delivered_unchanged(spark, data_dir):
    received = scoring.write_doc_batches(spark, data_dir)
    expected_sql = f"""
        SELECT * REPLACE (strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')
                          AS created_at)
        FROM ({scoring_sql.SENTIMENT_DOCUMENTS})"""
    assert rows_of(received, *schemas.SENTIMENT_DOCUMENT) == collect_sql_rows(
        data_dir, expected_sql
    )
    batches = received.groupBy("batch_id", "batch_size").count()
    assert batches.filter("count != batch_size OR count > 100").isEmpty()
