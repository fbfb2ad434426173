"""Applies the feed's post deletion notices using tombstones."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.messages import extract_payloads
from postlens.operators.posts import extract_deleted_ids
from postlens.runtime import materialize
from postlens.sources.keyed import KeyedTable
from postlens.sources.table import Table

# Maximum on-disk size at which the tombstone table is broadcast in full.
MAX_BROADCAST_BYTES = 2 << 20


def noticed_posts(
    file_lines: DataFrame, messages: DataFrame | None = None
) -> DataFrame:
    """Return distinct post ``id`` values from deletion notices in raw lines or topic messages."""
    payloads = file_lines.select("line")
    if messages is not None:
        payloads = payloads.union(extract_payloads(messages).select("payload"))
    return materialize(extract_deleted_ids(payloads).distinct(), "noticed_posts")


class PostTombstones:
    """Tracks the posts deleted from a store. ``post_id`` is a SQL expression for a row's post id.

    Tombstones are kept in the store's own directory, so every job that writes there applies them.
    """

    def __init__(self, spark: SparkSession, store_path: str, post_id: str):
        self.post_id = post_id
        key_schema = {"deleted_id": "BIGINT"}
        self._ids = KeyedTable(
            spark,
            f"{store_path}/_deleted/ids",
            key_schema,
            key_schema,
            version=key_schema,
        )

    def add(self, ids: DataFrame) -> None:
        """Record a tombstone for each ``id``."""
        new_ids = ids.join(self._ids.log.read(), F.expr("id = deleted_id"), "left_anti")
        if not new_ids.isEmpty():
            self._ids.upsert(new_ids.selectExpr("id AS deleted_id"))

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to deleted posts."""
        return df.join(
            self._ids.log.read(), F.expr(f"{self.post_id} = deleted_id"), "left_semi"
        )

    def is_long(self) -> bool:
        """Return whether the tombstone table exceeds the broadcast threshold."""
        return (
            sum(folder.size for folder in self._ids.log.folders()) > MAX_BROADCAST_BYTES
        )

    def exclude(self, df: DataFrame) -> DataFrame:
        """Filter out rows of deleted posts, in a single pass unless ``is_long`` is true.

        A large tombstone table is pruned to the key ranges near the input ids. Finding those ranges
        takes extra passes, so in that case cache ``df`` if it is expensive to compute.
        """
        if not self._ids.log.folders():
            return df
        if self.is_long():
            tombstones = self._ids.lookup(
                df.selectExpr(f"{self.post_id} AS deleted_id")
            )
        else:
            tombstones = F.broadcast(self._ids.log.read())
        return df.join(tombstones, F.expr(f"{self.post_id} = deleted_id"), "left_anti")

    def purge(
        self, table: Table, apply_layout: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Remove rows of deleted posts from a table by rewriting the folders that contain them."""
        table.remove(self.among, lambda df: apply_layout(self.exclude(df)))
