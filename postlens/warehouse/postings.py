"""The persisted inverted index of the search documents."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.analyzers import ANALYZERS
from postlens.operators.documents import filter_valid_docs
from postlens.operators.relational import latest_per_key
from postlens.operators.search import Searches, build_postings
from postlens.runtime import materialize, unique_name
from postlens.sources.keyed import KeyedTable
from postlens.sources.table import Load, Table
from postlens.warehouse.deletions import PostTombstones

# Maximum number of query terms to push down to the scan. Above this, only the join filters by term.
MAX_PUSHDOWN_TERMS = 1_000

_CURRENT_VERSION_SCHEMA = {"id": "STRING"} | schemas.LINEAGE | {"indexed_in": "STRING"}
_POSTING_SCHEMA = {
    "field_name": "STRING",
    "term": "STRING",
    "id": "STRING",
    "positions": "ARRAY<INT>",
    "field_length": "INT",
    "date_id": "BIGINT",
    "indexed_in": "STRING",
}


class PostingsIndex:
    """Positional postings, partitioned by field and range-partitioned into files by term.

    Each posting records the load that wrote it, and a second table maps each document to the load
    containing its current version. Upserting that row atomically invalidates all of the document's
    older postings, which are physically removed during compaction.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: Iterable[str] = ANALYZERS
    ):
        self.fields = list(fields)
        self.postings = Table(
            spark, f"{path}/postings", _POSTING_SCHEMA, partition_by=["field_name"]
        )
        self.current = KeyedTable(
            spark,
            f"{path}/current",
            _CURRENT_VERSION_SCHEMA,
            key=["id"],
            version=[*schemas.LINEAGE, "indexed_in"],
        )

    def exists(self) -> bool:
        """Return whether at least one update has been committed."""
        return self.current.log.version() > 0

    def update(self, docs: DataFrame, load_id: Load | None = None) -> None:
        """Index documents with lineage columns. Invalid and stale documents have no effect."""
        load_id = load_id or Load(unique_name("update"))
        latest_docs = latest_per_key(filter_valid_docs(docs), ["id"], schemas.LINEAGE)
        latest_docs = latest_docs.withColumn("indexed_in", F.lit(load_id.name))
        postings = build_postings(latest_docs, self.fields, keep=["indexed_in"])
        self.postings.append(_partition_and_sort_by_term(postings), load_id)
        self.current.upsert(latest_docs, load_id)
        self.postings.merge_similar_writes(self._without_retired)

    def compact(self) -> None:
        """Rewrite the index, dropping stale postings."""
        self.current.compact()
        if folders := self.postings.folders():
            self.postings.replace(
                folders, self._without_retired(self.postings.read(folders))
            )

    def purge(self, tombstones: PostTombstones) -> None:
        """Remove all postings and version records for the documents of deleted posts."""
        tombstones.purge(self.current.log, self.current.as_one_write)
        tombstones.purge(self.postings, _partition_and_sort_by_term)

    def read(self) -> DataFrame:
        """Return the postings for the current version of every document."""
        current_versions = self.current.read()
        postings = self.postings.read()
        current_postings = (
            postings
            if self._built_at_once()
            else _filter_current_postings(postings, current_versions)
        )
        return current_postings.drop("indexed_in")

    def postings_for(self, searches: Searches) -> DataFrame:
        """Return the postings for the query terms, including stale postings."""
        postings = self.postings.read().filter(
            F.col("field_name").isin(searches.fields)
        )
        if (
            searches.known_terms is not None
            and len(searches.known_terms) <= MAX_PUSHDOWN_TERMS
        ):
            postings = postings.filter(F.col("term").isin(searches.known_terms))
        return searches.asked_for(postings)

    def tokens_for(self, searches: Searches) -> DataFrame:
        """Return current tokens for the query terms, checking only matching documents' versions."""
        postings = self.postings_for(searches)
        if not self._built_at_once():
            postings = materialize(postings, "postings")
            postings = _filter_current_postings(postings, self.current.lookup(postings))
        return postings.selectExpr(
            "* EXCEPT (positions)", "explode(positions) AS position"
        )

    def search(self, searches: Searches) -> DataFrame:
        """Return the matches for saved searches. See ``Searches.match_tokens``."""
        return searches.match_tokens(self.tokens_for(searches))

    def _built_at_once(self) -> bool:
        return self.current.log.version() == self.postings.version() == 1

    def _without_retired(self, postings: DataFrame) -> DataFrame:
        # Keep postings from partially committed loads, since they become current on retry.
        pending_loads = [
            load_id.name
            for load_id in self.postings.last_loads()
            if not self.current.log.has(load_id)
        ]
        is_pending = F.col("indexed_in").isin(pending_loads)
        current_versions = self.current.lookup(postings.select("id").distinct())
        current_postings = _filter_current_postings(
            postings.filter(~is_pending), current_versions
        )
        return _partition_and_sort_by_term(
            current_postings.unionByName(postings.filter(is_pending))
        )


def _filter_current_postings(
    postings: DataFrame, current_versions: DataFrame
) -> DataFrame:
    return postings.join(current_versions, ["id", "indexed_in"], "left_semi")


def _partition_and_sort_by_term(postings: DataFrame) -> DataFrame:
    # Include the id in the range key so a high-frequency term is spread across several files.
    sort_cols = ["field_name", "term", "id"]
    return postings.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
