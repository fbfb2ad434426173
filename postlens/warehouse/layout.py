"""The warehouse's table layout and the operations that span its tables."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.posts import prepare_staged_posts
from postlens.runtime import run_concurrently
from postlens.sources.table import Load
from postlens.warehouse.archive import Archive, to_archive_lines
from postlens.warehouse.catalog import SqlFactTable
from postlens.warehouse.collections import SearchCollection, search_docs
from postlens.warehouse.fact import FactTable, fact_rows
from postlens.warehouse.maintenance import FactQuarantine, compact_partitions
from postlens.warehouse.postings import PostingsIndex
from postlens.warehouse.quarantine import LoadReport, Quarantine
from postlens.warehouse.searcher import Searcher

DATABASE = "postlens"


class Warehouse:
    """Groups the load's target tables under one root directory and one SQL database name."""

    def __init__(self, spark: SparkSession, path: str, database: str = DATABASE):
        self.spark = spark
        self.path = path
        self.fact = FactTable(spark, f"{path}/fact")
        self.sql_fact = SqlFactTable(self.fact, database)
        self.documents = SearchCollection(spark, f"{path}/documents")
        self.index = PostingsIndex(spark, f"{path}/index")
        self.archive = Archive(spark, f"{path}/archive")
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self.removed_facts = FactQuarantine(spark, f"{path}/removed_facts")

    def load_staged(self, staged_posts: DataFrame, load_id: Load) -> LoadReport:
        """Load already parsed posts. Rerunning the same load is idempotent."""
        posts_df = prepare_staged_posts(staged_posts)
        self.archive.add_lines(to_archive_lines(posts_df), load_id)
        self.fact.load(fact_rows(posts_df), load_id)
        self.sql_fact.refresh()
        report = self.documents.submit(search_docs(posts_df), self.quarantine)
        self.update_index(search_docs(posts_df), load_id)
        return report

    def build_index(self) -> None:
        """Index all documents. Run this between loads; later loads keep the index up to date."""
        self.index.update(self.documents.read())

    def update_index(self, docs: DataFrame, load_id: Load) -> None:
        """Index newly loaded documents, if this warehouse has an index."""
        if self.index.exists():
            self.index.update(self.documents.deleted.exclude(docs), load_id)

    def searcher(self) -> Searcher:
        """Return a searcher over the search documents, using the index if it exists."""
        return Searcher(self.documents, self.index if self.index.exists() else None)

    def delete_posts(self, ids: DataFrame) -> None:
        """Permanently delete each post ``id`` from facts, documents and index, not the archive."""
        run_concurrently(
            self.spark,
            lambda: self.fact.delete_posts(ids),
            lambda: self.documents.delete_posts(ids),
        )
        self.sql_fact.refresh()
        self.index.purge(self.documents.deleted)

    def compact(self) -> None:
        """Compact the small files left by frequent loads and drop superseded documents."""
        compact_partitions(self.fact)
        self.sql_fact.refresh()
        self.documents.compact()
        self.index.compact()

    def obsolete_folders(self) -> list[str]:
        """List the folders of all tables that may be deleted after the retention period."""
        logs = [self.documents.log, self.quarantine.log, self.index.current.log]
        tables = [
            self.fact,
            self.archive,
            self.removed_facts,
            self.index.postings,
            *logs,
        ]
        return [path for table in tables for path in table.obsolete_folders()]
