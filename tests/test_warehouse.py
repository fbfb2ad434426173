import json
import threading
from contextlib import contextmanager
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators.documents import filter_valid_docs
from postlens.operators.posts import (
    prepare_file_posts,
    scan_file_lines,
    prepare_staged_posts,
)
from postlens.operators.search import Searches, get_top_hits
from postlens.plans import search_sql
from postlens.runtime import for_each_with_prefetch
from postlens.sources import table
from postlens.sources.inputs import read_table
from postlens.sources.landing import LandingFolder
from postlens.sources.table import Load
from postlens.streaming.loader import WarehouseLoader
from postlens.warehouse import deletions, maintenance
from postlens.warehouse.collections import build_docs_from_update_log, search_docs
from postlens.warehouse.deletions import noticed_posts
from postlens.warehouse.fact import FactTable, fact_rows
from postlens.warehouse.layout import Warehouse
from postlens.warehouse.postings import PostingsIndex
from postlens.warehouse.quarantine import LoadReport
from tests.support import (
    MANY_SMALL_FILES_CONF,
    BASE_TIME,
    assert_matches_sql,
    document,
    make_df,
    message,
    minutes_after_base,
    get_physical_plan,
    post,
    rows_of,
    count_scanned_rows,
    settings,
    make_staged_rows,
)

NEXT_DAY = minutes_after_base(24 * 60)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), database=tmp_path.name)


def make_deliveries(spark, posts, first_arrival=0):
    return prepare_staged_posts(
        make_df(spark, make_staged_rows(posts, first_arrival), schemas.STAGED_POST)
    )


def load(fact, posts, first_arrival=0):
    fact.load(fact_rows(make_deliveries(fact.spark, posts, first_arrival)))


def make_logged_docs(spark, version, text):
    return build_docs_from_update_log(
        make_df(spark, [document(version, "a", text)], schemas.INDEX_UPDATE)
    )


def count_files_per_day(fact):
    return {
        day: sum(folder.files for folder in folders)
        for day, folders in fact.days().items()
    }


def test_facts_are_snappy_parquet_partitioned_by_month_and_day(warehouse, tmp_path):
    load(warehouse.fact, [post(1)])
    assert list(
        tmp_path.glob("fact/month_id=201603/date_id=20160301/*/*.snappy.parquet")
    )


def test_sql_table_reflects_loads_and_rewrites_and_prunes_partitions(spark, warehouse):
    def query_ids(condition="true"):
        warehouse.sql_fact.refresh()
        return spark.sql(f"SELECT id FROM {warehouse.sql_fact.name} WHERE {condition}")

    assert rows_of(query_ids()) == []
    load(warehouse.fact, [post(1), {"id": 2}])
    assert rows_of(query_ids()) == [(1,), (2,)]
    load(warehouse.fact, [post(3), {"id": 4}, post(5, at=NEXT_DAY)])
    assert rows_of(query_ids("date_id IS NULL")) == [(2,), (4,)]
    maintenance.compact_partitions(warehouse.fact)
    assert rows_of(query_ids()) == [(1,), (2,), (3,), (4,), (5,)]
    assert "PartitionFilters: [isnotnull(date_id" in get_physical_plan(
        query_ids("date_id = 20160302")
    )
    assert sum("date_id=" in path for path in warehouse.obsolete_folders()) == 4
    assert spark.table(warehouse.sql_fact.name).columns == list(schemas.FACT)


def test_incremental_refresh_registers_only_new_partitions(
    spark, warehouse, monkeypatch
):
    load(warehouse.fact, [post(1)])
    warehouse.sql_fact.refresh()
    load(warehouse.fact, [post(2, at=NEXT_DAY)])
    monkeypatch.setattr(spark, "sql", Mock(wraps=spark.sql))
    warehouse.sql_fact.refresh()
    (statement,) = [call.args[0] for call in spark.sql.call_args_list]
    assert "20160302" in statement and "20160301" not in statement


def test_merges_partition_with_many_small_loads(warehouse, monkeypatch):
    monkeypatch.setattr(table, "WRITES_PER_MERGE", 3)
    load(warehouse.fact, [post(0, at=NEXT_DAY)])
    for _ in range(3):
        load(warehouse.fact, [post(1)])
        warehouse.fact.merge_small_loads()
    assert count_files_per_day(warehouse.fact) == {20160301: 1, 20160302: 1}
    assert rows_of(warehouse.fact.read(), "id") == [(0,), (1,), (1,), (1,)]


def test_refresh_rejects_table_name_used_by_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.sql_fact.refresh()
    with pytest.raises(ValueError, match="another table"):
        Warehouse(spark, f"{tmp_path}/other", database=tmp_path.name).sql_fact.refresh()


def test_compaction_rewrites_only_partitions_with_multiple_small_files(warehouse):
    fact = warehouse.fact
    load(fact, [post(0, at=NEXT_DAY)])
    for _ in range(4):
        load(fact, [post(1)] * 30)
    rows_before = rows_of(fact.read())
    untouched_partition = fact.days()[20160302]
    partition_bytes = sum(folder.size for folder in fact.days()[20160301])

    assert maintenance.compact_partitions(fact, small_file_bytes=100) == []
    assert maintenance.compact_partitions(
        fact, target_file_bytes=partition_bytes // 2 + 1
    ) == [20160301]
    assert count_files_per_day(fact) == {20160301: 2, 20160302: 1}
    maintenance.compact_partitions(fact)
    assert count_files_per_day(fact) == {20160301: 1, 20160302: 1}
    assert (rows_of(fact.read()), fact.days()[20160302]) == (
        rows_before,
        untouched_partition,
    )


def test_deduplication_recovers_from_failure_and_is_idempotent(warehouse, monkeypatch):
    fact = warehouse.fact
    load(
        fact,
        [
            post(1, "old"),
            post(1, "new", NEXT_DAY),
            {},
            {},
            post(2, at=minutes_after_base(9_000)),
        ],
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(FactTable, "rewrite", lambda *args: 1 / 0)
        maintenance.deduplicate_posts(fact, warehouse.removed_facts)

    assert set(maintenance.deduplicate_posts(fact, warehouse.removed_facts)) == {
        20160301,
        20160302,
        None,
    }
    assert rows_of(fact.read(), "id", "text") == [(1, "new"), (2, "malaysia")]
    assert rows_of(warehouse.removed_facts.read(), "position") == [(2,), (3,)]
    assert maintenance.deduplicate_posts(fact, warehouse.removed_facts) == []


def test_backfill_is_idempotent(spark, warehouse):
    load(warehouse.fact, [post(1, "loaded")])
    messages = [
        message(post(1, "replayed"), 0),
        message(post(2, "a"), 1),
        message(post(2, "b"), 2),
    ]
    for _ in range(2):
        messages_df = make_df(spark, messages, schemas.MESSAGE)
        maintenance.backfill(warehouse.fact, warehouse.archive, messages_df)
        assert rows_of(warehouse.fact.read(), "id", "text") == [(1, "loaded"), (2, "b")]


def test_rebuild_preserves_backfilled_and_staged_posts(spark, warehouse):
    place = {"bounding_box": {"coordinates": "[1.50]"}}
    edge_case_post = post(1, 'a "b"\n雲', tags=["x", None], place=place)
    warehouse.load_staged(
        make_df(spark, make_staged_rows([edge_case_post]), schemas.STAGED_POST),
        Load("first"),
    )
    messages_df = make_df(spark, [message(post(2), 7)], schemas.MESSAGE)
    maintenance.backfill(warehouse.fact, warehouse.archive, messages_df)
    rows_before = rows_of(warehouse.fact.read())
    maintenance.rebuild_days(warehouse.fact, warehouse.archive, 20160301, 20160301)
    assert rows_of(warehouse.fact.read()) == rows_before and len(rows_before) == 2


def test_delete_notices_must_be_well_formed_with_bigint_id(spark):
    notices = [
        '{"delete": {"status": {"id": 1}}}',
        '{"delete": 0, "d\\u0065lete": {"status": {"id": "x", "id": -2}}}',
        '{"delete": {"status": {"id": "3"}}}',
        '{"delete": {"status": {"id": 4.0}}}',
        '{"delete": {"status": {"id": 5}}} junk',
        '{"delete": [{"status": {"id": 6}}]}',
        '{"delete": {"Status": {"id": 7}}}',
        '{"delete": {"status": {"id": 9223372036854775808}}}',
    ]
    lines_df = make_df(spark, zip(notices * 2), {"line": "STRING"})
    assert rows_of(noticed_posts(lines_df)) == [(-2,), (1,)]


def test_delete_notices_allow_unicode_escapes_in_key(spark):
    keys = ["delete".replace(letter, f"\\u{ord(letter):04X}") for letter in "delt"]
    notices = [
        f'{{"{key}": {{"status": {{"id": {n}}}}}}}' for n, key in enumerate(keys)
    ]
    lines_df = make_df(spark, zip(notices), {"line": "STRING"})
    assert rows_of(noticed_posts(lines_df)) == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_upsert_evaluates_documents_once_after_deletion(
    spark, warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        deletions, "MAX_BROADCAST_BYTES", broadcast_bytes, raising=False
    )
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or value).asNondeterministic()
    docs_df = search_docs(make_deliveries(spark, [post(1), post(2), post(3)]))
    warehouse.documents.delete_posts(make_df(spark, [(2,)], {"id": "BIGINT"}))
    warehouse.documents.upsert(docs_df.withColumn("id", counting_udf("id")))
    assert rows_of(warehouse.documents.read(), "id") == [
        ("1-20160301",),
        ("3-20160301",),
    ]
    assert call_count.value == 3


def test_deleted_post_stays_deleted_after_reload_and_rebuild(
    spark, warehouse, tmp_path
):
    posts = [
        post(1),
        post(1, at=NEXT_DAY),
        post(2),
        post(3, at=minutes_after_base(9_000)),
        {},
    ]
    staged_df = make_df(spark, make_staged_rows(posts), schemas.STAGED_POST)
    warehouse.load_staged(staged_df, Load("first"))
    warehouse.build_index()
    untouched_partition = warehouse.fact.days()[20160308]
    for _ in range(2):
        warehouse.delete_posts(make_df(spark, [(1,), (99,)], {"id": "BIGINT"}))
        assert (warehouse.fact.version(), warehouse.fact.days()[20160308]) == (
            2,
            untouched_partition,
        )
    assert rows_of(spark.table(warehouse.sql_fact.name), "id") == [(None,), (2,), (3,)]

    reopened = Warehouse(spark, str(tmp_path), database=tmp_path.name)
    reopened.load_staged(staged_df, Load("second"))
    maintenance.rebuild_days(reopened.fact, reopened.archive, 20160301, 20160302)
    assert set(rows_of(reopened.fact.read(), "id")) == {(None,), (2,), (3,)}
    for stored_table in (
        reopened.documents.log,
        reopened.index.postings,
        reopened.index.current.log,
    ):
        assert set(rows_of(stored_table.read(), "id")) == {
            ("2-20160301",),
            ("3-20160308",),
        }


def test_deletion_across_writes_does_not_restore_older_versions(spark, warehouse):
    for first_arrival, text in [(0, "old"), (2, "new")]:
        docs_df = search_docs(
            make_deliveries(spark, [post(1), post(2, text)], first_arrival)
        )
        warehouse.documents.upsert(docs_df)
    warehouse.documents.delete_posts(make_df(spark, [(1,)], {"id": "BIGINT"}))
    assert rows_of(warehouse.documents.read(), "text") == [("new",)]


def test_archive_and_rebuild_are_idempotent(spark, warehouse):
    lines_df = make_df(
        spark,
        [("late", 1, json.dumps(post(1)), minutes_after_base(90_000))],
        schemas.LANDING_LINE,
    )
    warehouse.fact.load(fact_rows(prepare_file_posts(lines_df.union(lines_df))))
    load(
        warehouse.fact,
        [post(2, at=NEXT_DAY), post(3, at=minutes_after_base(9_000)), {"id": 4}],
    )
    for _ in range(2):
        warehouse.archive.add_new_files(lines_df, "modified_at")
        maintenance.rebuild_days(warehouse.fact, warehouse.archive, 20160301, 20160302)
        assert rows_of(warehouse.archive.read(), "archive_date") == [(20160503,)]
        assert rows_of(warehouse.fact.read(), "id") == [(1,), (3,), (4,)]


def test_document_submission_is_idempotent(spark, warehouse):
    docs_df = search_docs(make_deliveries(spark, [post(1, "kept"), post(1, None), {}]))
    for _ in range(2):
        assert warehouse.documents.submit(docs_df, warehouse.quarantine) == LoadReport(
            3, 2
        )
        assert rows_of(warehouse.documents.read(), "id", "text") == [
            ("1-20160301", "kept")
        ]
        reasons = rows_of(warehouse.quarantine.read(), "reason")
        assert reasons == [("missing_id",), ("missing_text",)]


def test_load_fails_only_above_ten_percent_error_rate():
    assert [LoadReport(*counts).failed for counts in [(0, 0), (10, 1), (19, 2)]] == [
        False,
        False,
        True,
    ]


def test_load_over_error_threshold_reports_failure_but_keeps_valid_rows(
    spark, warehouse, tmp_path, caplog
):
    lines = [json.dumps(post(1)), "not json", '{"limit": 1}']
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    landing_rows = [
        ("FlumeData.1", n, line, BASE_TIME) for n, line in enumerate(lines, 1)
    ]
    landing.restore(make_df(spark, landing_rows, schemas.LANDING_LINE))

    assert WarehouseLoader(warehouse, landing).run_once() == LoadReport(3, 2)
    assert "warehouse load FAILED" in caplog.text
    assert json.loads(max(tmp_path.glob("quarantine/reports/2*.json")).read_text())[
        "failed"
    ]
    assert rows_of(spark.table(warehouse.sql_fact.name), "id") == [(None,), (1,)]
    assert rows_of(warehouse.archive.read(), "line_no", "line") == list(
        enumerate(lines, 1)
    )
    assert rows_of(warehouse.quarantine.read()) == [
        ("FlumeData.1", 2, "malformed", lines[1].encode()),
        ("FlumeData.1", 3, "missing_id", lines[2].encode()),
    ]
    assert WarehouseLoader(warehouse, landing).run_once() == LoadReport(0, 0)


def test_loader_parses_next_batch_while_writing_current_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, str(tmp_path / "landing"), max_files=1)
    landing_rows = [
        (f"FlumeData.{n}", 1, json.dumps(post(n)), BASE_TIME) for n in (1, 2)
    ]
    landing.restore(make_df(spark, landing_rows, schemas.LANDING_LINE))
    parse_started = [threading.Event(), threading.Event()]
    load_facts = warehouse.fact.load

    def signal_and_scan(lines_df):
        next(event for event in parse_started if not event.is_set()).set()
        return scan_file_lines(lines_df)

    def load_after_second_parse_starts(df, part):
        assert parse_started[1].wait(20)
        return load_facts(df, part)

    monkeypatch.setattr("postlens.operators.posts.scan_file_lines", signal_and_scan)
    monkeypatch.setattr(warehouse.fact, "load", load_after_second_parse_starts)
    assert WarehouseLoader(warehouse, landing).run_once() == LoadReport(2, 0)
    assert rows_of(warehouse.fact.read(), "id") == [(1,), (2,)]


@pytest.mark.parametrize("failing", ["enter", "use"])
def test_prefetch_closes_resources_and_stops_on_failure(spark, failing):
    open_resources, processed = set(), []

    @contextmanager
    def open_resource(n):
        if (failing, n) == ("enter", 2):
            raise InterruptedError
        open_resources.add(n)
        try:
            yield n
        finally:
            open_resources.remove(n)

    def process(n):
        assert {n} <= open_resources <= {n, n + 1}
        if (failing, n) == ("use", 2):
            raise InterruptedError
        processed.append(n)

    with pytest.raises(InterruptedError):
        for_each_with_prefetch(spark, map(open_resource, range(5)), process)
    assert (processed, open_resources) == ([0, 1], set())


def test_replaced_document_stops_matching_and_compaction_drops_its_postings(
    spark, tmp_path
):
    index = PostingsIndex(spark, str(tmp_path), fields=["text"])
    for version, text in [(1, "old"), (3, "new"), (2, "stale"), (3, "new")]:
        index.update(make_logged_docs(spark, version, text))
    searches = [
        (n, "text", "any", term) for n, term in enumerate(["old", "stale", "new"])
    ]
    searches = Searches(make_df(spark, searches, schemas.SAVED_SEARCH))
    assert rows_of(index.search(searches), "search_id", "id") == [(2, "a")]
    assert "In(term, [new,old,stale])" in get_physical_plan(
        index.postings_for(searches)
    )
    index.compact()
    assert rows_of(index.postings.read(), "term", "positions") == [("new", [0])]


def test_incremental_index_search_matches_sql_and_uses_data_skipping(
    spark, sample_dir, warehouse
):
    updates_df = build_docs_from_update_log(
        read_table(spark, sample_dir, "index_updates")
    )
    with settings(spark, MANY_SMALL_FILES_CONF):
        for remainder in (1, 2, 0):
            warehouse.index.update(updates_df.filter(f"doc_version % 3 = {remainder}"))
    warehouse.documents.upsert(filter_valid_docs(updates_df))
    searcher = warehouse.searcher()
    searches_df = read_table(spark, sample_dir, "saved_searches")
    is_phrase = searches_df["match_mode"] == "phrase"

    matched_docs_df = searcher.documents(Searches(searches_df.filter(~is_phrase)))
    term_hits_df = matched_docs_df.select(
        "search_id", "id", "matched_terms", "user_screen_name", "text"
    )
    assert_matches_sql(term_hits_df, sample_dir, search_sql.TERM_HITS)
    phrase_hits_df = searcher.hits(Searches(searches_df.filter(is_phrase))).drop(
        "date_id", "matched_terms"
    )
    assert_matches_sql(phrase_hits_df, sample_dir, search_sql.PHRASE_HITS)
    scores_df = searcher.scores(
        Searches(searches_df.filter(~is_phrase).filter("field_name = 'text'"))
    )
    ranked_hits_df = get_top_hits(scores_df, 10).select(
        "search_id", "rank_no", "id", "score"
    )
    assert_matches_sql(ranked_hits_df, sample_dir, search_sql.RANKED_HITS)

    single_term_search = Searches(
        make_df(spark, [(0, "text", "any", "malaysia")], schemas.SAVED_SEARCH)
    )
    scanned_row_count = count_scanned_rows(
        warehouse.index.postings_for(single_term_search)
    )
    assert 0 < scanned_row_count < warehouse.index.postings.read().count() / 10


def test_compaction_preserves_postings_of_incomplete_load(spark, tmp_path, monkeypatch):
    index = PostingsIndex(spark, str(tmp_path), fields=["text"])
    index.update(make_logged_docs(spark, 1, "old"), Load("indexer", 0))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(index.current, "upsert", lambda *args: 1 / 0)
        index.update(make_logged_docs(spark, 2, "new"), Load("indexer", 1))
    index.compact()
    assert rows_of(index.read(), "term") == [("old",)]
    index.update(make_logged_docs(spark, 2, "new"), Load("indexer", 1))
    assert rows_of(index.read(), "term") == [("new",)]
