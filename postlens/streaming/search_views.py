"""Live tables derived from incoming search documents: the inverted index and search alerts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.analyzers import ANALYZERS
from postlens.operators.documents import filter_valid_docs
from postlens.operators.search import Searches
from postlens.sources.keyed import AggregateTable
from postlens.sources.table import Load
from postlens.streaming.job import LiveTable
from postlens.warehouse.collections import build_docs_from_update_log
from postlens.warehouse.postings import PostingsIndex

_ALERT_SCHEMA = {
    "search_id": "BIGINT",
    "id": "STRING",
    "first_version": "BIGINT",
    "versions": "BIGINT",
}


class Indexer(LiveTable):
    """Incrementally updates an index, so a replaced document stops matching its old terms."""

    def __init__(
        self, spark: SparkSession, path: str, fields: Iterable[str] = ANALYZERS
    ):
        super().__init__(spark, path)
        self.index = PostingsIndex(spark, path, fields)

    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        self.index.update(build_docs_from_update_log(batch_df), load_id)

    def read(self) -> DataFrame:
        return self.index.read()


class SearchAlerts(LiveTable):
    """Maintains one alert per saved search and document that matched it in any valid version.

    Each alert records the first matching version and the number of matching versions. It is
    retained even if a later version no longer matches.
    """

    def __init__(self, spark: SparkSession, path: str, saved_searches: DataFrame):
        super().__init__(spark, path)
        self.searches = Searches(saved_searches)
        self.alerts = AggregateTable(
            spark,
            f"{path}/alerts",
            _ALERT_SCHEMA,
            ["search_id", "id"],
            extremes={"first_version": "min"},
        )

    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        hits = self.searches.match_docs(
            filter_valid_docs(batch_df), keep=["doc_version"]
        )
        deltas = hits.selectExpr("*", "doc_version AS first_version", "1L AS versions")
        self.alerts.add(deltas, load_id)

    def read(self) -> DataFrame:
        return self.alerts.read()
