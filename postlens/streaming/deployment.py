"""The end-to-end pipeline: feed to topic, topic to warehouse, and topic to sentiment collection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import tracking
from postlens.models.sentiment import SentimentModel
from postlens.runtime import run_concurrently
from postlens.sources.delivery import BATCH_SIZE, Sink
from postlens.sources.landing import LandingFolder
from postlens.sources.topic import FolderTopic, Topic
from postlens.streaming.collector import start_collector
from postlens.streaming.lander import Lander
from postlens.streaming.loader import WarehouseLoader
from postlens.streaming.scorer import LiveScorer
from postlens.warehouse.collections import SentimentCollection
from postlens.warehouse.layout import DATABASE, Warehouse
from postlens.warehouse.quarantine import LoadReport, Quarantine


class Deployment:
    """Orchestrates the four streaming jobs under one root folder, each with its own checkpoint.

    Each collection's documents are also sent to its external sink, if one is configured.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: SentimentModel,
        topic: Topic | None = None,
        keywords: Sequence[str] = tracking.KEYWORDS,
        area: tracking.Box = tracking.TRACKED_AREA,
        database: str = DATABASE,
        search_sink: Sink | None = None,
        sentiment_sink: Sink | None = None,
        batch_size: int = BATCH_SIZE,
    ):
        self.spark = spark
        self.path = path
        self.keywords = keywords
        self.area = area
        self.topic = topic or FolderTopic(f"{path}/topic")
        self.landing = LandingFolder(spark, f"{path}/landing")
        self.warehouse = Warehouse(spark, f"{path}/warehouse", database)
        self.sentiment = SentimentCollection(spark, f"{path}/sentiment/documents")
        self._lander = Lander(
            self.landing,
            Quarantine(spark, f"{path}/lander/quarantine"),
            f"{path}/lander/checkpoint",
        )
        self._loader = WarehouseLoader(
            self.warehouse, self.landing, search_sink, batch_size
        )
        self._scorer = LiveScorer(
            model,
            self.sentiment,
            Quarantine(spark, f"{path}/sentiment/quarantine"),
            f"{path}/sentiment/checkpoint",
            sentiment_sink,
            batch_size,
        )

    def start(self, feed_df: DataFrame) -> list[StreamingQuery]:
        """Start all jobs, each with its own trigger interval, and return the running queries."""
        return [
            self._start_collector(feed_df, live=True),
            self._lander.start(self.topic.stream(self.spark)),
            self._loader.keep_running(),
            self._scorer.start(self.topic.stream(self.spark)),
        ]

    def drain(self, feed_df: DataFrame) -> LoadReport:
        """Process all available input end to end and return the warehouse load report."""
        self._start_collector(feed_df, live=False).awaitTermination()
        report, _ = run_concurrently(
            self.spark,
            self._drain_into_warehouse,
            lambda: self._scorer.drain(self.topic.stream(self.spark)),
        )
        return report

    def _start_collector(self, feed_df: DataFrame, live: bool) -> StreamingQuery:
        checkpoint = f"{self.path}/collector/checkpoint"
        return start_collector(
            feed_df, self.topic, checkpoint, self.keywords, self.area, live
        )

    def _drain_into_warehouse(self) -> LoadReport:
        self._lander.drain(self.topic.stream(self.spark))
        return self._loader.run_once()
