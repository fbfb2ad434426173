"""The fact table: every ingested post, flattened and partitioned by local month and day."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postlens import schemas
from postlens.operators import posts
from postlens.sources.table import DataFolder, Load, Table, parse_partition_values
from postlens.warehouse.deletions import PostTombstones

PARTITION_COLUMNS = ("month_id", "date_id")
STORED_FACT_SCHEMA = schemas.LINEAGE | schemas.FACT
SMALL_FILE_BYTES = 256 << 20


def fact_rows(posts_df: DataFrame) -> DataFrame:
    """Build fact rows from posts with lineage columns and local time keys."""
    return posts.flatten_posts(posts_df, keep=list(schemas.LINEAGE))


class FactTable(Table):
    """Stores the 31 fact columns plus each row's lineage. Loads do not deduplicate posts."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_FACT_SCHEMA, PARTITION_COLUMNS)
        self.deleted = PostTombstones(spark, self.path, post_id="id")

    def load(self, df: DataFrame, load_id: Load | None = None) -> bool:
        """Append fact rows. Late rows go to their event-date partition. Retries are idempotent."""
        return self.append(self._to_store(df), load_id)

    def rewrite(self, folders: Sequence[DataFolder], df: DataFrame) -> None:
        """Atomically replace the given folders with the fact rows in ``df``."""
        self.replace(folders, self._to_store(df))

    def merge_small_loads(self) -> None:
        """Compact a date partition once it has many small loads, to keep their number bounded."""
        self.merge_similar_writes(self._to_store, SMALL_FILE_BYTES)

    def delete_posts(self, ids: DataFrame) -> None:
        """Delete the rows for each ``id`` and exclude them from all future loads."""
        self.deleted.add(ids)
        self.remove(self.deleted.among, self._to_store)

    def days(self) -> dict[int | None, list[DataFolder]]:
        """Group the current folders by ``date_id``. Rows without a timestamp are under ``None``."""
        folders_by_date = defaultdict(list)
        for folder in self.folders():
            date_id = parse_partition_values(folder.path)["date_id"]
            folders_by_date[None if date_id is None else int(date_id)].append(folder)
        return dict(folders_by_date)

    def _to_store(self, df: DataFrame) -> DataFrame:
        # Unlike repartitioning by date, rebalancing splits a skewed partition across tasks.
        return self.deleted.exclude(df).hint("rebalance", *PARTITION_COLUMNS)
