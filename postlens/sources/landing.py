"""The landing folder, which holds raw JSON lines in plain text files for the warehouse load."""

import json
import logging
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.runtime import run_concurrently
from postlens.sources.files import Folder
from postlens.sources.inputs import UNLIMITED_FILE_AGE
from postlens.sources.table import Load, parse_partition_values
from postlens.sources.text_files import tag_with_file

log = logging.getLogger(__name__)

# A landing file is finished once its full name is this prefix followed by digits.
FINISHED_PREFIX = "FlumeData."
FINISHED_NAME = r"FlumeData\.[0-9]+"
FINISHED_GLOB = "FlumeData.*[0-9]"

MAX_FILES_PER_BATCH = 50
MAX_LINES_PER_FILE = 10_000

_MAX_FILES_PER_RUN = 100_000
_FILES_PER_WRITER = 10
_STAGING_SUFFIX = ".staging"
_VALID_NAME_PATTERN = r"[^_.:/][^:/]*"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def is_finished(name_pattern: str = FINISHED_NAME) -> Column:
    """Return a predicate that checks whether ``file_name`` fully matches ``name_pattern``."""
    return F.col("file_name").rlike(rf"^(?:{name_pattern})\z")


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder with a name pattern for finished files and a per-batch file limit."""

    spark: SparkSession
    path: str
    name_pattern: str = FINISHED_NAME
    max_files: int = MAX_FILES_PER_BATCH

    def stream(self) -> DataFrame:
        """Stream the lines of finished files, at most ``max_files`` files per micro-batch.

        Each file is read once, in full. The schema matches the output of ``tag_with_file``.
        """
        Folder(self.spark, self.path).make()
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.max_files, maxFileAge=UNLIMITED_FILE_AGE
        )
        if self.name_pattern == FINISHED_NAME:
            # Prevent in-progress files from counting toward maxFilesPerTrigger.
            reader = reader.option("pathGlobFilter", FINISHED_GLOB)
        return tag_with_file(reader.text(self.path)).filter(
            is_finished(self.name_pattern)
        )

    def new_files(self) -> DataFrame:
        """Stream the ``path`` of each finished file once, without opening the file.

        Each micro-batch lists all pending files. Use ``read_in_batches`` to read them.
        """
        Folder(self.spark, self.path).make()
        files_df = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
            )
            .options(
                maxFilesPerTrigger=_MAX_FILES_PER_RUN, maxFileAge=UNLIMITED_FILE_AGE
            )
            .load(self.path)
        )
        named_files_df = files_df.withColumn(
            "file_name", F.substring_index("path", "/", -1)
        )
        return named_files_df.filter(is_finished(self.name_pattern)).select("path")

    def read_in_batches(
        self, files_df: DataFrame, load_id: Load
    ) -> Iterator[tuple[DataFrame, Load]]:
        """Yield lines and a load ID for every ``max_files`` files in a ``new_files`` batch."""
        paths = sorted(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for (path,) in files_df.collect()
        )
        for offset in range(0, len(paths), self.max_files):
            lines_df = tag_with_file(
                self.spark.read.text(paths[offset : offset + self.max_files])
            )
            yield lines_df, Load(
                load_id.writer, load_id.number * _MAX_FILES_PER_RUN + offset
            )

    def read(self) -> DataFrame:
        """Read all currently finished files as a batch, with the same schema as ``stream``."""
        Folder(self.spark, self.path).make()
        return tag_with_file(self.spark.read.text(self.path)).filter(
            is_finished(self.name_pattern)
        )

    def land(
        self,
        lines_df: DataFrame,
        sort_cols: Sequence[str],
        load_id: Load,
        max_lines: int = MAX_LINES_PER_FILE,
    ) -> None:
        """Write the ``line`` column, sorted by ``sort_cols``, to timestamp-named landing files.

        The file count depends on the line count, not on the input partitioning. Files are written
        to a sibling staging folder, and their final names are recorded in a manifest before any
        file is moved. Retrying the load only completes the remaining moves.
        """
        staging = self._staging()
        manifest = f"{load_id.name}.json"
        if not staging.exists(manifest):
            temp_dir = uuid.uuid4().hex
            num_partitions = 1 + lines_df.count() // (_FILES_PER_WRITER * max_lines)
            (
                lines_df.repartitionByRange(num_partitions, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .select("line")
                .write.option("maxRecordsPerFile", max_lines)
                .text(f"{staging.path}/{temp_dir}")
            )
            parts = [
                part
                for part in staging.find(f"{temp_dir}/part-*")
                if staging.usage(part)[1]
            ]
            stem = f"{FINISHED_PREFIX}{time.time_ns() // 1000}"
            staging.create(
                manifest, json.dumps({p: f"{stem}{i:07d}" for i, p in enumerate(parts)})
            )
        for part, name in json.loads(staging.read(manifest)).items():
            if staging.exists(part):
                self._reveal(staging, part, name)

    def restore(self, lines_df: DataFrame) -> None:
        """Rebuild the original files from numbered lines, such as those in the archive.

        Files whose names are invalid or reserved in Hadoop are skipped with a warning.
        """
        staging = self._staging()
        temp_dir = uuid.uuid4().hex
        # Readers strip a leading byte order mark (BOM), so write it twice if it is part of the data.
        starts_with_bom = (F.col("line_no") == 1) & F.col("line").startswith(
            _BYTE_ORDER_MARK
        )
        line = F.concat(F.when(starts_with_bom, _BYTE_ORDER_MARK).otherwise(""), "line")
        keyed_df = lines_df.withColumn("file", F.sha2("file_name", 256))
        writer = (
            keyed_df.repartition(self.spark.sparkContext.defaultParallelism, "file")
            .sortWithinPartitions("file", "line_no")
            .select("file", line)
            .write.partitionBy("file")
            .option("maxRecordsPerFile", 0)
        )
        names_by_hash, _ = run_concurrently(
            self.spark,
            lambda: dict(keyed_df.select("file", "file_name").distinct().collect()),
            lambda: writer.text(f"{staging.path}/{temp_dir}"),
        )
        for part in staging.find(f"{temp_dir}/file=*/part-*"):
            name = names_by_hash[parse_partition_values(part.split("/")[-2])["file"]]
            if re.fullmatch(_VALID_NAME_PATTERN, name):
                self._reveal(staging, part, name)
            else:
                log.warning(
                    "%r is not restored to %s: no file can have that name",
                    name,
                    self.path,
                )

    def _staging(self) -> Folder:
        folder = Folder(self.spark, self.path)
        folder.make()
        return Folder(self.spark, f"{folder.path}{_STAGING_SUFFIX}")

    @staticmethod
    def _reveal(staging: Folder, part_path: str, file_name: str) -> None:
        landing_path = staging.path.removesuffix(_STAGING_SUFFIX)
        if not staging.rename(
            part_path, f"../{landing_path.rpartition('/')[2]}/{file_name}"
        ):
            raise FileExistsError(f"{landing_path}/{file_name}")
