"""Plans that build and query the search collection and its inverted index."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators import dashboard, documents, facets, posts, search
from postlens.plans import common
from postlens.plans.scoring import build_sentiment_docs
from postlens.runtime import scratch_folder
from postlens.sources.inputs import read_table
from postlens.warehouse.collections import (
    SearchCollection,
    SentimentCollection,
    build_docs_from_update_log,
    search_docs,
)
from postlens.warehouse.postings import PostingsIndex
from postlens.warehouse.quarantine import Quarantine
from postlens.warehouse.searcher import Searcher

BROWSE_FACETS = (
    "hashtags",
    "user_mentions_screen_name",
    "source",
    "user_location",
    "date_id",
    "hour_id",
)
DASHBOARD_FACETS = ("date_id", "source", "hashtags")
# Posts from 1-14 March 2016, between 12:00 and 23:59, with at least one retweet.
BROWSE_RANGES = {
    "date_id": (20160301, 20160314),
    "hour_id": (12, 23),
    "retweet_count": (1, None),
}
RECENT_PERIOD = tuple(datetime(2016, 3, day, tzinfo=timezone.utc) for day in (1, 15))


def _load_saved_searches(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> search.Searches:
    return search.Searches(
        read_table(spark, data_dir, "saved_searches").filter(condition)
    )


def _seed_collection(spark: SparkSession, data_dir: str) -> SearchCollection:
    collection = SearchCollection(spark, scratch_folder(spark, "documents"))
    updates = read_table(spark, data_dir, "index_updates")
    collection.upsert(build_docs_from_update_log(documents.filter_valid_docs(updates)))
    return collection


def _build_indexed_collection(
    spark: SparkSession, data_dir: str, searches: search.Searches
) -> Searcher:
    """Return a searcher over the stored live documents, indexing only the queried fields."""
    collection = _seed_collection(spark, data_dir)
    index = PostingsIndex(spark, scratch_folder(spark, "index"), searches.fields)
    index.update(collection.read())
    return Searcher(collection, index)


def _build_postings_index(spark: SparkSession, data_dir: str) -> PostingsIndex:
    index = PostingsIndex(spark, scratch_folder(spark, "index"))
    index.update(build_docs_from_update_log(common.read_live_docs(spark, data_dir)))
    return index


def build_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each staged post onto the 15 search fields, without validation or deduplication."""
    posts_with_time_keys = posts.add_local_time_keys(
        read_table(spark, data_dir, "staged_posts")
    )
    return documents.build_search_docs(posts_with_time_keys, keep=["arrival_no"])


def validate_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid updates and quarantine the rest.

    Return each update's validation result and whether the load is within its error budget.
    """
    updates = read_table(spark, data_dir, "index_updates")
    collection = SearchCollection(spark, scratch_folder(spark, "documents"))
    quarantine = Quarantine(spark, scratch_folder(spark, "quarantine"))
    report = collection.submit(build_docs_from_update_log(updates), quarantine)
    return documents.validate_docs(updates).select(
        "doc_version",
        "id",
        "missing_field",
        F.lit(not report.failed).alias("within_budget"),
    )


def upsert_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update log into a collection and return the latest valid document per id."""
    live_docs = _seed_collection(spark, data_dir).read()
    return live_docs.selectExpr("position AS doc_version", *schemas.SEARCH_DOCUMENT)


def load_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged posts' documents into the existing collection and read it back."""
    collection = _seed_collection(spark, data_dir)
    staged_posts = posts.prepare_staged_posts(
        read_table(spark, data_dir, "staged_posts")
    )
    collection.submit(
        search_docs(staged_posts),
        Quarantine(spark, scratch_folder(spark, "quarantine")),
    )
    return collection.read().drop(*schemas.LINEAGE)


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the positional inverted index of the live documents and read it back."""
    return (
        _build_postings_index(spark, data_dir)
        .read()
        .select("field_name", "term", "id", "positions")
    )


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each saved search using only the stored postings."""
    hits = _build_postings_index(spark, data_dir).search(
        _load_saved_searches(spark, data_dir)
    )
    return hits.select("search_id", "id")


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live documents that match each saved any-term or all-terms search."""
    searches = _load_saved_searches(spark, data_dir, "match_mode != 'phrase'")
    matched_docs = _build_indexed_collection(spark, data_dir, searches).documents(
        searches
    )
    return matched_docs.select(
        "search_id", "id", "matched_terms", "user_screen_name", "text"
    )


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each saved phrase search, with occurrence count and first position."""
    phrase_searches = _load_saved_searches(spark, data_dir, "match_mode = 'phrase'")
    hits = _build_indexed_collection(spark, data_dir, phrase_searches).hits(
        phrase_searches
    )
    return hits.select("search_id", "id", "occurrences", "first_position")


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most relevant live documents for each saved free-text search."""
    searches = _load_saved_searches(
        spark, data_dir, "field_name = 'text' AND match_mode != 'phrase'"
    )
    scores = _build_indexed_collection(spark, data_dir, searches).scores(searches)
    return search.get_top_hits(scores, k=10).select(
        "search_id", "rank_no", "id", "score"
    )


def search_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter live documents by date, hour and retweet ranges; return the top 100 per sort order."""
    sort_orders = {
        "retweets": F.desc_nulls_last("retweet_count"),
        "source": F.desc_nulls_last("source"),
        "location": F.lower("user_location").asc_nulls_last(),
    }
    output_cols = ["id", "retweet_count", "source", "user_location"]
    docs = search.filter_by_ranges(
        common.read_live_docs(spark, data_dir), BROWSE_RANGES
    ).select(*output_cols)
    return search.get_first_pages(docs, sort_orders, page_size=100).select(
        "sort_name", "rank_no", *output_cols
    )


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 values of each browse facet by live document count."""
    return facets.facet_counts(
        common.read_live_docs(spark, data_dir), BROWSE_FACETS, k=20
    )


def search_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits for each saved search by day, client and hashtag."""
    searches = _load_saved_searches(spark, data_dir)
    matched_docs = _build_indexed_collection(spark, data_dir, searches).documents(
        searches
    )
    return facets.count_facet_hits(matched_docs, DASHBOARD_FACETS)


def browse_sentiment_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facets, top hits and latest hits per saved text search over the scored stream."""
    collection = SentimentCollection(
        spark, common.score_topic_into_collection(spark, data_dir).log.path
    )
    text_searches = _load_saved_searches(spark, data_dir, "field_name = 'text'")
    searcher = Searcher(collection)
    return dashboard.build_sentiment_dashboard(
        searcher.fetch(searcher.scores(text_searches)), *RECENT_PERIOD
    )


def search_sentiment_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sentiment over the documents that match each saved text search."""
    text_searches = _load_saved_searches(spark, data_dir, "field_name = 'text'")
    docs = build_sentiment_docs(spark, data_dir)
    hits = text_searches.match_docs(docs, keep=["sentiment", "created_at"])
    return hits.groupBy("search_id", "date_id").agg(
        F.expr("count(*) AS hits"),
        F.expr("sum(sentiment) AS positives"),
        F.expr("max(created_at) AS latest_at"),
    )
