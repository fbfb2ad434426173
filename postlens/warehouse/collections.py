"""The stored search and sentiment collections: one current document per id."""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators import documents
from postlens.operators.posts import RESTORED_ORIGIN, with_lineage
from postlens.runtime import cached, run_concurrently
from postlens.schemas import Schema
from postlens.sources.keyed import KeyedTable
from postlens.sources.table import Load
from postlens.warehouse.deletions import PostTombstones
from postlens.warehouse.quarantine import LoadReport, Quarantine


def search_docs(posts_df: DataFrame) -> DataFrame:
    """Build search documents from posts with lineage columns and local time keys."""
    return documents.build_search_docs(posts_df, keep=list(schemas.LINEAGE))


def build_docs_from_update_log(updates: DataFrame) -> DataFrame:
    """Add lineage to documents from the update log. Any newly ingested post supersedes them."""
    return with_lineage(updates, RESTORED_ORIGIN, "doc_version")


def missing_field_reason() -> Column:
    """Return the quarantine reason for a validated document, or null if it is valid."""
    return F.expr("concat('missing_', missing_field)")


class Collection(KeyedTable):
    """Stores one document per ``id``. ``post_id`` is a SQL expression for a document's post id."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: Schema,
        fields: Schema,
        post_id: str,
    ):
        super().__init__(spark, path, version | fields, key=["id"], version=version)
        self.fields = list(fields)
        self.deleted = PostTombstones(spark, self.log.path, post_id)

    def upsert(self, df: DataFrame, load_id: Load | None = None) -> None:
        with cached(df) if self.deleted.is_long() else nullcontext():
            super().upsert(self.deleted.exclude(df), load_id)

    def delete_posts(self, ids: DataFrame) -> None:
        """Delete all document versions for each post ``id`` and exclude it from future upserts."""
        self.deleted.add(ids)
        self.deleted.purge(self.log, self.as_one_write)


class SearchCollection(Collection):
    """Search documents, deduplicated by id. The latest delivery is kept."""

    def __init__(self, spark: SparkSession, path: str):
        post_id = documents.POST_ID_EXPR
        super().__init__(spark, path, schemas.LINEAGE, schemas.SEARCH_DOCUMENT, post_id)

    def submit(self, docs: DataFrame, quarantine: Quarantine) -> LoadReport:
        """Upsert valid documents and quarantine invalid ones, which never overwrite stored data."""
        validated = documents.validate_docs(docs)
        reason = missing_field_reason()
        content = F.to_json(F.struct(*schemas.SEARCH_DOCUMENT))
        report, *_ = run_concurrently(
            docs.sparkSession,
            lambda: LoadReport.count(validated, reason),
            lambda: quarantine.reject(validated, reason, content),
            lambda: self.upsert(documents.filter_valid_docs(docs)),
        )
        quarantine.announce("document load", report)
        return report


class SentimentCollection(Collection):
    """Sentiment documents, deduplicated by id. The document from the latest message is kept."""

    def __init__(self, spark: SparkSession, path: str):
        post_id = "try_cast(id AS BIGINT)"
        super().__init__(
            spark, path, schemas.MESSAGE_ORDER, schemas.SENTIMENT_DOCUMENT, post_id
        )
