"""Command-line interface: ``python -m postlens <command> --help``.

Streaming commands process all available input and stop, unless ``--live`` keeps them running. A
load that exceeds its error budget exits with status 1.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions import tracking
from postlens.functions.analyzers import ANALYZERS
from postlens.models import training
from postlens.models.sentiment import SentimentModel
from postlens.operators import sampling
from postlens.operators.facets import facet_counts
from postlens.operators.lexicon import Lexicon
from postlens.operators.search import (
    Searches,
    get_first_pages,
    get_top_hits,
    filter_by_ranges,
)
from postlens.plans.directory import all_plans
from postlens.runtime import create_local_df
from postlens.sources import delivery, landing
from postlens.sources.corpus import read_lexicon_lines
from postlens.sources.inputs import UNLIMITED_FILE_AGE, read_parquet, stream_parquet
from postlens.sources.table import Load
from postlens.sources.text_files import read_lines, tag_with_file
from postlens.sources.topic import open_topic
from postlens.streaming.collector import start_collector, start_raw_collector
from postlens.streaming.deployment import Deployment
from postlens.streaming.lander import Lander
from postlens.streaming.loader import WarehouseLoader
from postlens.streaming.scorer import LiveScorer
from postlens.streaming.views import VIEWS
from postlens.warehouse import maintenance
from postlens.warehouse.collections import SentimentCollection
from postlens.warehouse.deletions import noticed_posts
from postlens.warehouse.layout import DATABASE, Warehouse
from postlens.warehouse.quarantine import Quarantine
from postlens.warehouse.searcher import Searcher

Args = argparse.Namespace
# A command returns True if it ran to completion but must be reported as failed.
Command = Callable[[SparkSession, Args], bool | None]

_OPTION_SPECS = {
    "feed": dict(required=True, help="folder of staged posts, as Parquet"),
    "topic": dict(required=True, help="kafka://<brokers>/<topic>, or a folder"),
    "landing": dict(required=True, help="folder of raw JSON files"),
    "warehouse": dict(required=True, help="folder of the warehouse's tables"),
    "database": dict(default=DATABASE, help="SQL database of the fact table"),
    "collection": dict(required=True, help="folder of the sentiment documents"),
    "quarantine": dict(required=True, help="folder for rejected input"),
    "checkpoint": dict(required=True, help="folder for this job's progress"),
    "root": dict(required=True, help="folder for the job's tables and progress"),
    "live": dict(action="store_true", help="keep running at the job's interval"),
    "keywords": dict(
        nargs="*", default=tracking.KEYWORDS, help="words that make a post on-topic"
    ),
    "box": dict(
        nargs=4, type=float, default=tracking.TRACKED_AREA, help="west south east north"
    ),
    "name-pattern": dict(
        default=landing.FINISHED_NAME, help="regex for finished file names"
    ),
    "max-files": dict(
        type=int, default=landing.MAX_FILES_PER_BATCH, help="files per batch"
    ),
    "model": dict(required=True, help="folder of a saved model"),
    "lexicons": dict(
        required=True, help="folder of en.txt and ms.txt, or a table of their lines"
    ),
    "index": dict(help="http(s) address or folder that documents are also sent to"),
    "search-index": dict(
        help="http(s) address or folder that search documents are sent to"
    ),
    "sentiment-index": dict(
        help="http(s) address or folder that sentiment documents are sent to"
    ),
    "batch-size": dict(
        type=int, default=delivery.BATCH_SIZE, help="documents per send"
    ),
    "corpus": dict(
        required=True, nargs="+", help="labelled CSV files: id,sentiment,text"
    ),
    "seed": dict(
        type=int, default=sampling.SPLIT_SEED, help="seed of all random choices"
    ),
    "input": dict(required=True, help="Parquet table to read"),
    "output": dict(required=True, help="new folder for the result"),
    "load-name": dict(
        required=True, help="names this load; running it again adds nothing"
    ),
    "days": dict(
        required=True, nargs=2, type=int, help="first and last day, as yyyyMMdd"
    ),
    "query": dict(required=True, help="what to ask"),
    "field": dict(default="text", choices=ANALYZERS, help="document field to search"),
    "mode": dict(
        default="any", choices=["any", "all", "phrase"], help="how the terms must match"
    ),
    "range": dict(
        nargs=3,
        action="append",
        default=[],
        metavar=("FIELD", "LOW", "HIGH"),
        help="inclusive bounds on a field, '' for none; may be repeated",
    ),
    "ranked": dict(
        action="store_true", help="show the most relevant matches, with their scores"
    ),
    "sort": dict(
        metavar="FIELD", help="show the matches that are greatest in this field"
    ),
    "facets": dict(
        nargs="+", metavar="FIELD", help="count the matches by these fields' values"
    ),
    "top": dict(
        type=int, default=10, help="how many ranked or sorted matches, or facet values"
    ),
    "name": dict(required=True, help="name of a plan; the 'plans' command lists them"),
    "view": dict(required=True, choices=VIEWS, help="which live table to keep"),
    "data": dict(required=True, help="folder of the input tables"),
}
_OPTIONAL = {"required": False}
_OPTIONAL_OUTPUT = {
    "required": False,
    "help": "new folder for the result; without it, the start is shown",
}

_COMMANDS: dict[Command, dict[str, dict]] = {}


def _register_command(*options: str, **overrides: dict) -> Callable[[Command], Command]:
    """Register a subcommand with options from ``_OPTION_SPECS`` and any per-option overrides."""

    def register(handler: Command) -> Command:
        names = [*options, *overrides]
        _COMMANDS[handler] = {
            name: _OPTION_SPECS[name] | overrides.get(name, {}) for name in names
        }
        return handler

    return register


@_register_command("feed", "topic", "checkpoint", "keywords", "box", "live")
def collect(spark: SparkSession, args: Args) -> None:
    """Publish feed posts that match the tracked keywords or area to the topic."""
    feed = stream_parquet(spark, args.feed, schemas.STAGED_POST)
    topic = open_topic(args.topic)
    area = tracking.Box(*args.box)
    start_collector(
        feed, topic, args.checkpoint, args.keywords, area, args.live
    ).awaitTermination()


@_register_command(
    "topic",
    "quarantine",
    "checkpoint",
    "keywords",
    "box",
    "live",
    feed={"help": "folder of text files with one JSON post per line"},
)
def collect_raw(spark: SparkSession, args: Args) -> None:
    """Publish matching lines of a raw JSON feed to the topic, preserving all fields."""
    feed = tag_with_file(
        spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE).text(args.feed)
    )
    topic = open_topic(args.topic)
    quarantine = Quarantine(spark, args.quarantine)
    filters = (args.keywords, tracking.Box(*args.box))
    queries = start_raw_collector(
        feed, topic, quarantine, args.checkpoint, *filters, args.live
    )
    if args.live:
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


@_register_command("topic", "landing", "quarantine", "checkpoint", "live")
def land(spark: SparkSession, args: Args) -> None:
    """Consume the topic and write its messages to rolling landing files."""
    folder = landing.LandingFolder(spark, args.landing)
    writer = Lander(folder, Quarantine(spark, args.quarantine), args.checkpoint)
    writer.start(open_topic(args.topic).stream(spark), args.live).awaitTermination()


@_register_command(
    "landing",
    "warehouse",
    "database",
    "name-pattern",
    "max-files",
    "index",
    "batch-size",
    "live",
)
def load_warehouse(spark: SparkSession, args: Args) -> bool:
    """Load new landing files into the warehouse, once or every ten minutes."""
    folder = landing.LandingFolder(
        spark, args.landing, args.name_pattern, args.max_files
    )
    sink = _open_receiver(spark, args.index)
    loader = WarehouseLoader(
        _open_warehouse(spark, args), folder, sink, args.batch_size
    )
    if not args.live:
        return loader.run_once().failed
    loader.keep_running().awaitTermination()
    return False


@_register_command("input", "warehouse", "database", "load-name")
def load_staged(spark: SparkSession, args: Args) -> bool:
    """Load a table of staged posts into the fact table and the search collection."""
    staged = read_parquet(spark, args.input, schemas.STAGED_POST)
    return _open_warehouse(spark, args).load_staged(staged, Load(args.load_name)).failed


@_register_command(
    "topic",
    "model",
    "collection",
    "quarantine",
    "checkpoint",
    "index",
    "batch-size",
    "live",
    lexicons=_OPTIONAL,
)
def score_stream(spark: SparkSession, args: Args) -> None:
    """Score the topic's messages and write the results to the sentiment collection."""
    scorer = LiveScorer(
        SentimentModel.load(spark, args.model, args.lexicons),
        SentimentCollection(spark, args.collection),
        Quarantine(spark, args.quarantine),
        args.checkpoint,
        _open_receiver(spark, args.index),
        args.batch_size,
    )
    scorer.start(open_topic(args.topic).stream(spark), args.live).awaitTermination()


@_register_command(
    "feed",
    "root",
    "model",
    "database",
    "keywords",
    "box",
    "search-index",
    "sentiment-index",
    "batch-size",
    "live",
    topic=_OPTIONAL,
    lexicons=_OPTIONAL,
)
def deploy(spark: SparkSession, args: Args) -> bool:
    """Run the collector, landing file writer, warehouse loader and scorer together."""
    deployment = Deployment(
        spark,
        args.root,
        SentimentModel.load(spark, args.model, args.lexicons),
        args.topic and open_topic(args.topic),
        args.keywords,
        tracking.Box(*args.box),
        args.database,
        _open_receiver(spark, args.search_index),
        _open_receiver(spark, args.sentiment_index),
        args.batch_size,
    )
    feed = stream_parquet(spark, args.feed, schemas.STAGED_POST)
    if not args.live:
        return deployment.drain(feed).failed
    deployment.start(feed)
    spark.streams.awaitAnyTermination()
    return False


@_register_command("corpus", "output", seed={"default": training.SAMPLE_SEED})
def sample_corpus(spark: SparkSession, args: Args) -> None:
    """Draw one corpus sample for training and another for translation."""
    training.sample_corpus(read_lines(spark, *args.corpus), args.output, seed=args.seed)


@_register_command("corpus", "lexicons", "output", "quarantine")
def prepare_training_set(spark: SparkSession, args: Args) -> None:
    """Write the label and features of every corpus line as CSV."""
    corpus = read_lines(spark, *args.corpus)
    quarantine = Quarantine(spark, args.quarantine)
    training.prepare_training_set(
        corpus, _load_lexicon(spark, args), args.output, quarantine
    )


@_register_command(
    "corpus", "lexicons", "seed", model={"help": "new folder for the model"}
)
def train(spark: SparkSession, args: Args) -> None:
    """Train the sentiment model, save it and print its test error."""
    corpus = read_lines(spark, *args.corpus)
    result = training.train_and_test(
        corpus, _load_lexicon(spark, args), args.model, args.seed
    )
    print(json.dumps(result.report))


@_register_command("input", "model", lexicons=_OPTIONAL, output=_OPTIONAL_OUTPUT)
def score(spark: SparkSession, args: Args) -> None:
    """Add votes, class and mood to any table that has a text column."""
    model = SentimentModel.load(spark, args.model, args.lexicons)
    _write_or_show(
        model.forest.add_mood(model.score(spark.read.parquet(args.input))), args
    )


@_register_command("warehouse", "database", "query", output=_OPTIONAL_OUTPUT)
def sql(spark: SparkSession, args: Args) -> None:
    """Run a SQL query against <database>.fact_posts."""
    _open_warehouse(spark, args).sql_fact.refresh()
    _write_or_show(spark.sql(args.query), args)


@_register_command(
    "field",
    "mode",
    "range",
    "ranked",
    "sort",
    "facets",
    "top",
    warehouse=_OPTIONAL,
    collection=_OPTIONAL,
    query={
        "required": False,
        "help": "terms to match; without them, all documents match",
    },
    days=_OPTIONAL,
    output=_OPTIONAL_OUTPUT,
)
def search(spark: SparkSession, args: Args) -> None:
    """Search, rank, filter or facet the warehouse's documents or the sentiment collection."""
    if bool(args.warehouse) == bool(args.collection):
        raise SystemExit("search needs either --warehouse or --collection")
    if args.ranked and args.query is None:
        raise SystemExit("--ranked needs a --query")
    if args.warehouse:
        searcher = Warehouse(spark, args.warehouse).searcher()
    else:
        searcher = Searcher(SentimentCollection(spark, args.collection))

    ranges = {field: (low or None, high or None) for field, low, high in args.range}
    results = filter_by_ranges(_fetch_matching_docs(spark, searcher, args), ranges)
    if args.days:
        results = filter_by_ranges(results, {"date_id": args.days})
    if args.facets:
        results = facet_counts(results, args.facets, args.top).orderBy(
            "field_name", "rank_no"
        )
    elif args.ranked:
        results = get_top_hits(results, args.top).orderBy("rank_no")
    elif args.sort:
        results = get_first_pages(
            results, {args.sort: F.desc_nulls_last(args.sort)}, args.top
        )
    _write_or_show(results.drop("search_id", "sort_name"), args)


@_register_command("warehouse")
def build_index(spark: SparkSession, args: Args) -> None:
    """Build the inverted index that speeds up searches. Later loads keep it current."""
    Warehouse(spark, args.warehouse).build_index()


@_register_command("warehouse", "database")
def compact(spark: SparkSession, args: Args) -> None:
    """Compact small files in the fact table, the search collection and its index."""
    _open_warehouse(spark, args).compact()


@_register_command("warehouse", "database")
def dedupe(spark: SparkSession, args: Args) -> None:
    """Deduplicate the fact table, keeping the last delivered record for each post."""
    warehouse = _open_warehouse(spark, args)
    maintenance.deduplicate_posts(warehouse.fact, warehouse.removed_facts)
    warehouse.sql_fact.refresh()


@_register_command("warehouse", "database", "topic")
def backfill(spark: SparkSession, args: Args) -> None:
    """Backfill posts missing from the fact table using the topic's retained messages."""
    warehouse = _open_warehouse(spark, args)
    maintenance.backfill(
        warehouse.fact, warehouse.archive, open_topic(args.topic).read(spark)
    )
    warehouse.sql_fact.refresh()


@_register_command("warehouse", "database", "days")
def rebuild(spark: SparkSession, args: Args) -> None:
    """Rebuild a date range of the fact table from the archive."""
    warehouse = _open_warehouse(spark, args)
    maintenance.rebuild_days(warehouse.fact, warehouse.archive, *args.days)
    warehouse.sql_fact.refresh()


@_register_command("warehouse", "database", collection=_OPTIONAL, topic=_OPTIONAL)
def apply_deletions(spark: SparkSession, args: Args) -> None:
    """Permanently delete posts that have a deletion notice in the archive or the topic."""
    warehouse = _open_warehouse(spark, args)
    messages = open_topic(args.topic).read(spark) if args.topic else None
    posts_to_delete = noticed_posts(warehouse.archive.read(), messages)
    warehouse.delete_posts(posts_to_delete)
    if args.collection:
        SentimentCollection(spark, args.collection).delete_posts(posts_to_delete)


@_register_command("warehouse")
def obsolete(spark: SparkSession, args: Args) -> None:
    """List warehouse folders orphaned by rewrites and failed writes."""
    for path in Warehouse(spark, args.warehouse).obsolete_folders():
        print(path)


@_register_command()
def plans(spark: SparkSession, args: Args) -> None:
    """List the built-in jobs and reports."""
    for name, plan_fn in all_plans().items():
        print(f"{name}: {plan_fn.__doc__.splitlines()[0]}")


@_register_command(
    "data", name={"choices": all_plans(), "metavar": "PLAN"}, output=_OPTIONAL_OUTPUT
)
def plan(spark: SparkSession, args: Args) -> None:
    """Run a built-in job or report over a folder of input tables."""
    _write_or_show(all_plans()[args.name](spark, args.data), args)


@_register_command("view", "data", "root", "live")
def watch(spark: SparkSession, args: Args) -> None:
    """Refresh a streaming view from a folder of input tables and show its first rows."""
    job, stream = VIEWS[args.view](spark, args.data, args.root)
    job.start(stream, args.live).awaitTermination()
    job.read().show(truncate=60)


def _open_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _open_receiver(spark: SparkSession, location: str | None) -> delivery.Sink | None:
    return delivery.open_sink(spark, location) if location else None


def _fetch_matching_docs(
    spark: SparkSession, searcher: Searcher, args: Args
) -> DataFrame:
    if args.query is None:
        return searcher.collection.read().select(*searcher.collection.fields)
    search_row = (0, args.field, args.mode, args.query, *(args.days or (None, None)))
    searches = Searches(create_local_df(spark, [search_row], schemas.SAVED_SEARCH))
    hits = (
        searcher.scores(searches)
        if args.ranked
        else searcher.hits(searches).select("id")
    )
    return searcher.fetch(hits)


def _load_lexicon(spark: SparkSession, args: Args) -> Lexicon:
    return Lexicon.from_lines(read_lexicon_lines(spark, args.lexicons))


def _write_or_show(result: DataFrame, args: Args) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="postlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        summary = handler.__doc__
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option, settings in options.items():
            subparser.add_argument(f"--{option}", **settings)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("postlens").getOrCreate()
    return 1 if args.run(spark, args) else 0
