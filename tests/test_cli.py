"""End-to-end CLI tests that chain commands as an operator would."""

import json
import shlex
import uuid

import pytest

from postlens import cli, schemas
from postlens.warehouse.collections import SentimentCollection
from tests import awkward
from tests.support import add_parquet_file, message, post, rows_of, make_staged_rows

POSTS = [
    post(1, "good msia"),
    post(2, "bad day in msia"),
    post(2, "awful msia"),
    post(3, "other"),
]


def run(command: str, status: int = 0) -> None:
    assert cli.main(shlex.split(command)) == status


@pytest.fixture
def work(spark, tmp_path):
    """Create a working directory with a synthetic feed, lexicons and corpus."""
    add_parquet_file(tmp_path / "feed", make_staged_rows(POSTS), schemas.STAGED_POST)
    (tmp_path / "words").mkdir()
    for lang, lines in awkward.LEXICON.items():
        (tmp_path / "words" / f"{lang}.txt").write_text("\n".join(lines))
    lines = [
        f"{n},{n % 2},{['hina', 'good'][n % 2]} {'a' * (n % 7)}" for n in range(200)
    ]
    (tmp_path / "corpus.csv").write_text(
        "\n".join(["id,sentiment,text", *lines, "bad line"])
    )
    return tmp_path


@pytest.fixture
def saved(awkward_dir):
    """Return the CLI options for a saved model and its lexicons."""
    lexicons_path = f"{awkward_dir}/lexicon_lines.parquet"
    return f"--model {awkward_dir}/model_nodes.parquet --lexicons {lexicons_path}"


def test_train_and_score_end_to_end(spark, work, capsys):
    corpus_args = f"--corpus {work}/samples/*/part-* --lexicons {work}/words"
    run(f"sample-corpus --corpus {work}/corpus.csv --output {work}/samples")
    run(
        f"prepare-training-set {corpus_args} --output {work}/csv --quarantine {work}/bad"
    )
    assert spark.read.csv(f"{work}/csv", header=True).count() == 200
    run(f"train {corpus_args} --model {work}/model")
    assert json.loads(capsys.readouterr().out)["test"]["error"] == 0
    run(f"score --input {work}/feed --model {work}/model --output {work}/scores")
    moods = dict(rows_of(spark.read.parquet(f"{work}/scores"), "text", "mood"))
    assert (moods["good msia"], moods["awful msia"]) == ("positive", "negative")


def test_ingest_search_and_sql_end_to_end(spark, work, saved, capsys):
    topic_args = f"--topic {work}/topic"
    warehouse_args = f"--warehouse {work}/dw --database {work.name}"
    run(f"collect --feed {work}/feed {topic_args} --checkpoint {work}/c1")
    run(
        f"land {topic_args} --landing {work}/landing --quarantine {work}/q1 --checkpoint {work}/c2"
    )
    run(f"load-warehouse --landing {work}/landing {warehouse_args}")
    run(
        f"score-stream {topic_args} {saved} --collection {work}/docs --quarantine {work}/q2"
        f" --checkpoint {work}/c3 --index {work}/index --batch-size 1"
    )
    documents = SentimentCollection(spark, f"{work}/docs").read()
    assert rows_of(documents, "id", "sentiment") == [("1", 1), ("2", 0)]
    assert len(list(work.glob("index/*.json"))) == 2

    run(f"rebuild {warehouse_args} --days 20160301 20160301")
    run(f"load-staged --input {work}/feed {warehouse_args} --load-name first")
    for maintenance_command in (f"backfill {topic_args}", "compact", "dedupe"):
        run(f"{maintenance_command} {warehouse_args}")
    run(
        f"sql {warehouse_args} --query 'SELECT id FROM {work.name}.fact_posts' --output {work}/ids"
    )
    assert rows_of(spark.read.parquet(f"{work}/ids")) == [(1,), (2,), (3,)]
    run(
        f"search --warehouse {work}/dw --query 'Awful, MSIA' --mode phrase --output {work}/hits"
    )
    assert rows_of(spark.read.parquet(f"{work}/hits"), "id") == [("2-20160301",)]
    run(f"obsolete --warehouse {work}/dw")
    assert capsys.readouterr().out.count("date_id=20160301") == 4


def test_existing_index_is_updated_by_later_loads(spark, work, saved):
    deploy_command = (
        f"deploy --feed {work}/feed --root {work} {saved} --database {work.name}"
    )
    run(deploy_command)
    run(f"build-index --warehouse {work}/warehouse")
    new_rows = make_staged_rows(
        [post(1, "msia"), post(4, "good msia")], first_arrival=10
    )
    add_parquet_file(work / "feed", new_rows, schemas.STAGED_POST)
    run(deploy_command)
    run(f"search --warehouse {work}/warehouse --query good --output {work}/hits")
    assert rows_of(spark.read.parquet(f"{work}/hits"), "id") == [("4-20160301",)]


def test_both_collections_support_delivery_search_and_deletion(spark, work, saved):
    def search(search_args, *columns):
        output = f"{work}/found/{uuid.uuid4().hex}"
        run(f"search {search_args} --output {output}")
        return rows_of(spark.read.parquet(output), *columns)

    index_args = f"--search-index {work}/search --sentiment-index {work}/moods"
    run(
        f"deploy --feed {work}/feed --root {work} {saved} --database {work.name} {index_args}"
    )
    assert [len(list(work.glob(f"{name}/*.json"))) for name in ("search", "moods")] == [
        1,
        1,
    ]
    sentiment_args = f"--collection {work}/sentiment/documents"
    warehouse_args = f"--warehouse {work}/warehouse"
    ranked = search(f"{sentiment_args} --query 'msia good' --ranked", "rank_no", "id")
    assert ranked == [(1, "1"), (2, "2")]
    assert search(f"{sentiment_args} --query msia --range sentiment '' 0", "text") == [
        ("awful msia",)
    ]
    assert search(f"{sentiment_args} --sort sentiment --top 1", "id") == [("1",)]
    assert search(f"{warehouse_args} --facets hour_id", "facet_value", "documents") == [
        ("20", 2)
    ]

    delete_message = message({"delete": {"status": {"id": 1}}}, 0)
    add_parquet_file(work / "notices", [delete_message], schemas.MESSAGE)
    run(
        f"apply-deletions {warehouse_args} --database {work.name} {sentiment_args} --topic {work}/notices"
    )
    assert (search(sentiment_args, "id"), search(warehouse_args, "id")) == (
        [("2",)],
        [("2-20160301",)],
    )


def test_watch_resumes_from_saved_state(spark, awkward_dir, tmp_path, capsys):
    outputs = []
    for _ in range(2):
        run(f"watch --view search-alerts --data {awkward_dir} --root {tmp_path}")
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1] and "first_version" in outputs[0]


def test_deploy_exits_with_1_when_error_budget_is_exceeded(work, saved):
    deploy_command = (
        f"deploy --feed {work}/feed --root {work}/all {saved} --database {work.name}"
    )
    run(deploy_command)
    add_parquet_file(
        work / "feed", make_staged_rows([post(None, "msia")], 10), schemas.STAGED_POST
    )
    run(deploy_command, status=1)


def test_plans_are_listed_and_run_by_name(spark, awkward_dir, capsys):
    run("plans")
    assert "load_lexicon: One score per language and term" in capsys.readouterr().out
    run(f"plan --name load_lexicon --data {awkward_dir}")
    assert "can't stand" in capsys.readouterr().out
