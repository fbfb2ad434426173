"""The quarantine table for rejected input, and the per-load error budget."""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.runtime import unique_name
from postlens.sources.files import Folder
from postlens.sources.keyed import KeyedTable
from postlens.sources.table import Load

log = logging.getLogger(__name__)

ERROR_BUDGET_PERCENT = 10

QUARANTINE_SCHEMA = schemas.LINEAGE | {"reason": "STRING", "content": "BINARY"}


@dataclass(frozen=True)
class LoadReport:
    """Total and quarantined row counts for a load."""

    rows: int = 0
    quarantined: int = 0
    budget_percent: int = ERROR_BUDGET_PERCENT

    @classmethod
    def count(cls, df: DataFrame, reason: Column) -> "LoadReport":
        """Build a report by counting all rows and those with a non-null ``reason``."""
        return cls(*df.select(F.count("*"), F.count(reason)).first())

    @property
    def failed(self) -> bool:
        """Whether the load exceeded its error budget. Valid rows are loaded regardless."""
        return 100 * self.quarantined > self.budget_percent * self.rows

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(
            self.rows + other.rows,
            self.quarantined + other.quarantined,
            self.budget_percent,
        )

    def __str__(self) -> str:
        return (
            f"{'FAILED' if self.failed else 'ok'}: {self.quarantined} of {self.rows} rows"
            f" quarantined, {self.budget_percent}% allowed"
        )


class Quarantine(KeyedTable):
    """Rejected records with their reasons, keyed by lineage so replays create no duplicates."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, QUARANTINE_SCHEMA, key=schemas.LINEAGE, version=["reason"]
        )

    def reject(
        self,
        df: DataFrame,
        reason: Column,
        content: Column,
        load_id: Load | None = None,
    ) -> None:
        """Quarantine rows with a non-null ``reason``, storing their lineage and ``content``."""
        candidates = df.select(
            *schemas.LINEAGE, reason.alias("reason"), content.alias("content")
        )
        rejected = candidates.filter("reason IS NOT NULL")
        if not rejected.isEmpty():
            self.upsert(rejected, load_id)

    def reject_messages(self, messages: DataFrame, load_id: Load | None = None) -> None:
        """Quarantine the raw bytes of messages whose ``status`` is not ``ok``."""
        messages_with_lineage = messages.selectExpr(
            "*",
            "concat('partition-', topic_partition) AS origin",
            "msg_offset AS position",
        )
        self.reject(
            messages_with_lineage,
            F.expr("nullif(status, 'ok')"),
            F.col("msg_value"),
            load_id,
        )

    def announce(self, job_name: str, report: LoadReport) -> None:
        """Log a load report, as an error if it failed, and write it as JSON under ``reports``."""
        log.log(
            logging.ERROR if report.failed else logging.INFO, "%s %s", job_name, report
        )
        report_name = unique_name(f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}")
        payload = {"job": job_name, "failed": report.failed} | asdict(report)
        Folder(self.log.spark, f"{self.log.path}/reports").write_json(
            f"{report_name}.json", payload
        )
