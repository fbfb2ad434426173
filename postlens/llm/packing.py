"""Packing of tokenized documents into fixed-length training sequences.

Documents are hashed into groups, and each group is bin-packed independently using first-fit
decreasing. Spark's external sort orders each group's pieces by descending length, so a task can
stream them with only a tournament tree of remaining bin capacity as packing state.
"""

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.corpus import select_texts
from postlens.llm.tokenizer import distribute_tokenizer
from postlens.llm.words import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from postlens.runtime import shuffle_partitions

SEQUENCE_LENGTH = 1024
DOCUMENTS_PER_GROUP = 4096

_PIECE_SCHEMA = "doc_id LONG, start LONG, length LONG, doc_tokens LONG, ids BINARY"
_GROUPS_PER_TASK = 4
_HELD_IN_MEMORY_BYTES = 32 << 20


class FirstFitPacker:
    """First-fit bin packer with logarithmic-time placement.

    Each leaf of the tournament tree stores a bin's remaining capacity, and each internal node the
    maximum of its children. Descending left whenever the item fits finds the first suitable bin.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = [0, capacity]
        self._bin_at_leaf: list[int] = []
        self._bins = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its zero-based bin index and its offset within that bin."""
        if size == self._capacity:
            return self._open_bin(), 0
        if self._room[1] < size:
            self._double()
        tree = self._room
        num_leaves = len(self._room) // 2
        node = 1
        while node < num_leaves:
            node = 2 * node + (tree[2 * node] < size)
        leaf = node - num_leaves
        offset = self._capacity - tree[node]
        if leaf == len(self._bin_at_leaf):
            self._bin_at_leaf.append(self._open_bin())
        tree[node] -= size
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return self._bin_at_leaf[leaf], offset

    def _open_bin(self) -> int:
        self._bins += 1
        return self._bins - 1

    def _double(self) -> None:
        num_leaves = len(self._room) // 2
        tree = (
            [0] * (2 * num_leaves)
            + self._room[num_leaves:]
            + [self._capacity] * num_leaves
        )
        for node in range(2 * num_leaves - 1, 0, -1):
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        self._room = tree


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each document is tokenized and terminated with ``end_id``, giving ``doc_tokens`` tokens, and is
    split only at multiples of ``sequence_length``. A piece covers ``length`` tokens from ``start``,
    stored in ``ids`` as little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    Equal-length pieces are ordered by ``doc_id``, so the result does not depend on partitioning.
    Null or empty texts produce only ``end_id``, duplicate rows are each packed, and rows with a
    null id are dropped. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be at least 1, not {sequence_length}")

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    packer = FirstFitPacker(sequence_length)
                bin_idx, offset = packer.place(length)
                sequence_ids.append(bin_idx * num_groups + group)
                offsets.append(offset)
            yield (
                batch.drop_columns(["group"])
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    texts = select_texts(docs)
    num_groups = max(-(-texts.count() // documents_per_group), 1)
    num_partitions = max(
        -(-num_groups // _GROUPS_PER_TASK),
        min(num_groups, shuffle_partitions(docs.sparkSession)),
    )
    return (
        _tokenize_into_pieces(texts, tokenizer_path, sequence_length, end_id)
        .withColumn(
            "group", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(num_groups))
        )
        .repartitionById(
            num_partitions, F.pmod("group", F.lit(num_partitions)).cast("int")
        )
        .sortWithinPartitions(
            "group", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(
            lambda batches: map(
                _widen_token_ids, _buffer_with_spill(assign_sequences(batches))
            ),
            f"{_PIECE_SCHEMA}, sequence_id LONG, offset LONG",
        )
    )


def _tokenize_into_pieces(
    texts: DataFrame, tokenizer_path: str | None, limit: int, end_id: int
) -> DataFrame:
    """Tokenize texts into pieces of up to ``limit`` tokens, as uint16 if every possible id fits."""
    load_tokenizer = distribute_tokenizer(texts.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokenizer = load_tokenizer()
            fits_uint16 = tokenizer.largest_id < 1 << 16 and 0 <= end_id < 1 << 16
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(
                "<u2" if fits_uint16 else "<u4", copy=False
            )
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // limit)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * limit
            lengths = np.minimum(doc_tokens[doc_idx] - starts, limit)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(
                        ids, ids.itemsize * lengths_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )

    return texts.mapInArrow(
        lambda batches: _buffer_with_spill(tokenize_batches(batches)), _PIECE_SCHEMA
    )


def _widen_token_ids(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Upcast the token ids in ``ids`` to 32 bits if needed."""
    data, _ = to_bytes_and_offsets(pieces["ids"])
    offsets = lengths_to_offsets(pieces["length"].to_numpy())
    if len(data) == 4 * offsets[-1]:
        return pieces
    ids_uint32 = to_binary_array(np.frombuffer(data, "<u2").astype("<u4"), 4 * offsets)
    return pieces.set_column(
        pieces.schema.get_field_index("ids"), "ids", ids_uint32.cast(pa.binary())
    )


def _buffer_with_spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all of a task's output before yielding it, spilling to disk above the memory limit.

    Spark keeps sending input while the Python worker writes output. Large batches in both
    directions can fill the socket buffers at both ends and deadlock the task.
    """
    buffered, buffered_bytes = [], 0
    while buffered_bytes <= _HELD_IN_MEMORY_BYTES:
        if (batch := next(batches, None)) is None:
            yield from buffered
            return
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    with tempfile.TemporaryFile() as spill_file:
        with pa.ipc.new_stream(spill_file, batch.schema) as writer:
            for batch in batches:
                writer.write_batch(batch)
        yield from buffered
        spill_file.seek(0)
        yield from pa.ipc.open_stream(spill_file)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into training rows of ``sequence_id``, ``piece_lengths`` and ``input_ids``.

    Each sequence is padded to ``sequence_length`` unless its length is already a power of two.
    """

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, byte_offsets = to_bytes_and_offsets(batch["ids"])
            lengths = np.diff(byte_offsets) // 4
            offsets = lengths_to_offsets(
                np.where(lengths & (lengths - 1), sequence_length, lengths)
            )
            ids = np.full(offsets[-1], pad_id, np.int32)
            ids[concat_ranges(offsets[:-1], lengths)] = np.frombuffer(data, "<u4")
            padded = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            yield batch.drop_columns(["ids"]).append_column("input_ids", padded)

    return (
        pieces.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.length AS piece_lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
        .mapInArrow(
            pad_sequences,
            "sequence_id LONG, piece_lengths ARRAY<LONG>, input_ids ARRAY<INT>",
        )
    )
