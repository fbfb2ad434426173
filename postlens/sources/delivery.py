"""Send documents to an external index in JSON batches, directly from the executors."""

import hashlib
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote, urlparse

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators.relational import latest_per_key
from postlens.sources.files import Folder

BATCH_SIZE = 100

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

# Called with a batch's id and its JSON array. It must raise unless the batch was accepted.
Sink = Callable[[str, bytes], None]


class DeliveryStats(NamedTuple):
    """Counts of delivered batches and documents."""

    batches: int
    documents: int


@dataclass(frozen=True)
class HttpSink:
    """Posts each batch to an index's JSON update endpoint."""

    url: str
    timeout_seconds: float = 60

    def __call__(self, batch_id: str, body: bytes) -> None:
        headers = {"Content-Type": "application/json", "Idempotency-Key": batch_id}
        request = urllib.request.Request(self.url, body, headers)
        urllib.request.urlopen(request, timeout=self.timeout_seconds).close()


@dataclass(frozen=True)
class FolderSink:
    """Writes each batch to ``<batch_id>.json`` in a folder accessible to all executors."""

    uri: str

    def __call__(self, batch_id: str, body: bytes) -> None:
        fs, folder = pyarrow.fs.FileSystem.from_uri(self.uri)
        fs.create_dir(folder)
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(body)
        fs.move(temp_path, f"{folder}/{batch_id}.json")


def open_sink(spark: SparkSession, location: str) -> Sink:
    """Return an ``HttpSink`` for an HTTP(S) URL, or a ``FolderSink`` for any other location."""
    if urlparse(location).scheme in ("http", "https"):
        return HttpSink(location)
    # Only Spark can resolve an unqualified path's file system. Arrow uses s3:// instead of s3a://.
    uri = quote(Folder(spark, location).path, safe="/:@")
    return FolderSink(uri.replace("s3a://", "s3://", 1))


def read_delivered_docs(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read the documents written by a ``FolderSink``, with ``batch_id`` and ``batch_size``."""
    return _read_batch_files(spark, path, schema).drop("received_at")


def read_latest_delivered_docs(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Like ``read_delivered_docs``, but keep the latest document per ``id``, as an index would."""
    latest_docs = latest_per_key(
        _read_batch_files(spark, path, schema), ["id"], ["received_at", "batch_id"]
    )
    return latest_docs.drop("received_at")


def _read_batch_files(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    Folder(spark, path).make()
    return (
        spark.read.text(path)
        .select(
            F.from_json("value", f"ARRAY<{schemas.struct(schema)}>").alias("documents"),
            F.substring_index("_metadata.file_name", ".", 1).alias("batch_id"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
        .selectExpr("*", "size(documents) AS batch_size")
        .selectExpr("inline_outer(documents)", "batch_id", "batch_size", "received_at")
    )


def deliver(docs: DataFrame, sink: Sink, batch_size: int = BATCH_SIZE) -> DeliveryStats:
    """Send documents in batches of ``batch_size``. Each task's last batch may be smaller.

    A failed send fails its task, and fails the job once Spark exhausts its retries. The batch id is
    a content hash, so a sink can deduplicate batches resent by a retried task.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")

    def send_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        json_docs = (doc for chunk in chunks for doc in chunk.column(0).to_pylist())
        sizes = []
        while batch := list(islice(json_docs, batch_size)):
            body = f"[{','.join(batch)}]".encode()
            sink(hashlib.sha256(body).hexdigest()[:32], body)
            sizes.append(len(batch))
        yield pa.record_batch({"size": pa.array(sizes, pa.int64())})

    json_df = docs.sortWithinPartitions("id").select(
        F.to_json(F.struct("*"), _JSON_OPTIONS)
    )
    sizes_df = json_df.mapInArrow(send_partition, "size BIGINT")
    return DeliveryStats(
        *sizes_df.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    )
