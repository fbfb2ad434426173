"""Load landing files into the warehouse's fact table, search collection and archive."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens import schemas
from postlens.operators import documents, posts
from postlens.runtime import cached, run_concurrently, for_each_with_prefetch
from postlens.sources.delivery import BATCH_SIZE, Sink, deliver
from postlens.sources.landing import LandingFolder
from postlens.sources.table import Load
from postlens.sources.text_files import number_lines, with_row_numbers
from postlens.streaming.job import StreamJob
from postlens.warehouse.collections import missing_field_reason
from postlens.warehouse.fact import fact_rows
from postlens.warehouse.layout import Warehouse
from postlens.warehouse.quarantine import LoadReport


class WarehouseLoader(StreamJob):
    """Loads every finished landing file exactly once, even if interrupted between table writes.

    Malformed lines are quarantined. Every other line produces a fact row, plus a search document
    unless a required field is missing, in which case the line is also quarantined. Each run
    processes all pending files in batches of the landing folder's ``max_files``. Batches are
    written strictly in order, and the next batch is parsed concurrently.

    If a ``sink`` is given, upserted documents are also sent to an external index in batches of
    ``batch_size``. A failed delivery fails the run, and the next run resends the documents.
    """

    interval = "10 minutes"

    def __init__(
        self,
        warehouse: Warehouse,
        landing: LandingFolder,
        sink: Sink | None = None,
        batch_size: int = BATCH_SIZE,
    ):
        super().__init__(warehouse.spark, f"{warehouse.path}/checkpoint")
        self.warehouse = warehouse
        self.landing = landing
        self.receiver = sink
        self.batch_size = batch_size
        self._run_report = LoadReport()

    def run_once(self) -> LoadReport:
        """Load all new files and return a report for the whole run."""
        self._run_report = LoadReport()
        self.drain(self.landing.new_files())
        self.warehouse.quarantine.announce("warehouse load", self._run_report)
        return self._run_report

    def keep_running(self) -> StreamingQuery:
        """Start a query that loads all new files immediately and then every ``interval``."""
        return self.start(self.landing.new_files())

    def process(self, batch_df: DataFrame, load: Load) -> None:
        chunks = starmap(_parse_and_cache, self.landing.read_in_batches(batch_df, load))
        for_each_with_prefetch(self.spark, chunks, lambda chunk: self._load(*chunk))

    def _load(self, lines_df: DataFrame, load: Load) -> None:
        warehouse = self.warehouse
        docs_df = documents.validate_docs(
            documents.build_search_docs(
                lines_df, keep=[*schemas.LINEAGE, "malformed", "line"]
            )
        )
        reason = F.when(F.col("malformed"), "malformed").otherwise(
            missing_field_reason()
        )
        report, *_ = run_concurrently(
            self.spark,
            lambda: LoadReport.count(docs_df, reason),
            lambda: warehouse.fact.load(
                fact_rows(lines_df.filter("NOT malformed")), load
            ),
            lambda: warehouse.archive.add_lines(lines_df, load),
            lambda: warehouse.quarantine.reject(docs_df, reason, F.col("line"), load),
        )
        warehouse.fact.merge_small_loads()
        # Upsert documents last, so that search never returns a post not yet visible in SQL.
        warehouse.sql_fact.refresh()
        warehouse.documents.upsert(documents.filter_valid_docs(docs_df), load)
        warehouse.update_index(docs_df, load)
        if self.receiver:
            self._send_winners(documents.filter_valid_docs(docs_df))
        warehouse.quarantine.announce(f"warehouse batch {load.number}", report)
        self._run_report += report

    def _send_winners(self, docs_df: DataFrame) -> None:
        """Send the documents that are current in the collection, skipping superseded versions."""
        current_df = self.warehouse.documents.lookup(docs_df)
        upserted_df = current_df.join(docs_df, list(schemas.LINEAGE), "left_semi")
        deliver(
            upserted_df.select(*schemas.SEARCH_DOCUMENT), self.receiver, self.batch_size
        )


@contextmanager
def _parse_and_cache(text: DataFrame, load: Load) -> Iterator[tuple[DataFrame, Load]]:
    """Number and parse the lines of one load, keeping them cached until the context exits."""
    with cached(with_row_numbers(text)) as rows_df:
        parsed_df = posts.scan_file_lines(number_lines(rows_df))
        with cached(posts.add_local_time_keys(parsed_df)) as lines_df:
            yield lines_df, load
