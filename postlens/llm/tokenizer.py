"""Apply a byte-level BPE tokenizer to batches of text inside Spark tasks.

These tokenizers never merge a word with the whitespace or sentence punctuation that follows it.
Texts are split into chunks at those boundaries, so the ``tokenizers`` library encodes each distinct
chunk once. The result is identical to encoding the whole text.
"""

import json
import os
import re
import string
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from postlens.llm.words import (
    WHITESPACE,
    Words,
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_FILE = "byte_bpe_50k.json"

_CHUNKS_PER_CALL = 128
_CACHE_BYTES = 64 << 20
_CACHE_PARTS = 256
_CACHE_ENTRY_SCHEMA = pa.schema(
    {"slot": pa.uint32(), "chunk": pa.large_binary(), "packed": pa.large_binary()}
)
_SLOT_BITS = 22
_SLOT_WEIGHTS = np.random.default_rng(0).integers(1 << 32, size=64, dtype=np.uint32)

_SENTENCE_PUNCTUATION = ".,;:!?"
_BLANK, _MARK, _LETTER = 1, 2, 3
_CHAR_CLASS_BY_BYTE = {
    **dict.fromkeys(WHITESPACE, _BLANK),
    **dict.fromkeys(_SENTENCE_PUNCTUATION.encode(), _MARK),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
}
_CHAR_CLASS_TABLE = bytes(_CHAR_CLASS_BY_BYTE.get(byte, 0) for byte in range(256))


def distribute_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "BatchTokenizer"]:
    """Broadcast a ``tokenizers`` JSON file and return a factory that tasks call to load it.

    ``path`` only needs to be readable on the driver. It defaults to ``DEFAULT_FILE`` in
    ``$TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    definition = Path(path).read_text(encoding="utf-8")
    if not _splits_at_whitespace(json.loads(definition)):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_tokenizer() -> BatchTokenizer:
        # Workers reuse broadcast values across tasks, so the tokenizer's chunk cache is reused too.
        state = broadcast_state.value
        if "tokenizer" not in state:
            state["tokenizer"] = BatchTokenizer(state["definition"])
        return state["tokenizer"]

    return get_tokenizer


def _splits_at_whitespace(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(rf"[\s{_SENTENCE_PUNCTUATION}]", token["content"])
            for token in definition["added_tokens"]
        )
    )


class BatchTokenizer:
    """Tokenizes Arrow text arrays without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        added_tokens = {
            token_id: str(token)
            for token_id, token in self._library.get_added_tokens_decoder().items()
        }
        longest_first = map(
            re.escape, sorted(added_tokens.values(), key=len, reverse=True)
        )
        self._added_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        # Vocabulary entries use one character per byte, except for added tokens.
        vocabulary = self._library.get_vocab()
        self.largest_id = max(vocabulary.values())
        token_byte_lengths = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in vocabulary.items():
            token_byte_lengths[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )
        self._ids = _ChunkCache(self._ids_of, token_byte_lengths.take)
        self._pre_token_lengths = _ChunkCache(self._pre_token_lengths_of, np.asarray)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return self._ids.expand(*to_bytes_and_offsets(texts))

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split each text into pre-tokens, the spans that the tokenizer encodes independently."""
        data, byte_offsets = to_bytes_and_offsets(texts)
        lengths, offsets = self._pre_token_lengths.expand(data, byte_offsets)
        return Words.of(to_binary_array(data, lengths_to_offsets(lengths)), offsets)

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of subword tokens in each pre-token."""
        return np.diff(self._ids.compute(*to_bytes_and_offsets(pre_tokens))[1])

    def _ids_of(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _pre_token_lengths_of(self, text: str) -> list[int]:
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        lengths = []
        for i, part in enumerate(self._added_token.split(text)):
            lengths += (
                [len(part.encode())]
                if i % 2
                else [len(pre_token) for pre_token, _ in pre_tokenize(part)]
            )
        return lengths


def _safe_split_mask(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where splitting is guaranteed not to change the encoding.

    Splits are safe at the start of a whitespace run and between a letter and sentence punctuation.
    """
    char_classes = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8)
    byte_values = np.frombuffer(data, np.uint8)
    prev_class = char_classes[:-1]
    next_class = char_classes[1:]
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = (next_class == _BLANK) & (prev_class != _BLANK) | (
        next_class == _MARK
    ) & (prev_class == _LETTER)
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1-E3.
    is_safe[2:-1] &= byte_values[:-2] != 0xC2
    is_safe[3:-1] &= (byte_values[:-3] < 0xE1) | (byte_values[:-3] > 0xE3)
    return is_safe


def _hash_to_slots(chunks: pa.Array) -> np.ndarray:
    """Compute a fast ``_SLOT_BITS``-bit hash of each chunk. Chunks must be non-empty."""
    data, byte_offsets = to_bytes_and_offsets(chunks)
    weight_indices = concat_ranges(
        np.zeros(len(chunks), np.int64), np.diff(byte_offsets)
    ) & (len(_SLOT_WEIGHTS) - 1)
    weighted_bytes = np.frombuffer(data, np.uint8) * _SLOT_WEIGHTS.take(weight_indices)
    return np.add.reduceat(weighted_bytes, byte_offsets[:-1], dtype=np.uint32) >> (
        32 - _SLOT_BITS
    )


class _ChunkCache:
    """Cache of each chunk's encoded values (token ids or pre-token lengths), cleared when full.

    ``encode_fn`` maps a text to integer values, and ``byte_lengths_fn`` returns the number of input
    bytes that each value covers.
    """

    def __init__(
        self,
        encode_fn: Callable[[str], list[int]],
        byte_lengths_fn: Callable[[np.ndarray], np.ndarray],
    ):
        self._numbers_of = encode_fn
        self._bytes_in = byte_lengths_fn
        self._known = _CACHE_ENTRY_SCHEMA.empty_table()

    def expand(
        self, data: bytes, byte_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts delimited by ``byte_offsets`` into flat values and per-text offsets."""
        split_mask = _safe_split_mask(data)
        split_mask[byte_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        chunks = Words.of(
            to_binary_array(data, split_offsets),
            np.searchsorted(split_offsets, byte_offsets),
        )
        packed, offsets = to_bytes_and_offsets(
            self._look_up(chunks.vocabulary).take(chunks.ids)
        )
        return np.frombuffer(packed, np.uint32), offsets[chunks.offsets] // 4

    def compute(
        self, data: bytes, byte_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``expand``, but uncached. Short texts are batched into one call across safe splits."""
        is_batch_boundary = ~_safe_split_mask(data)[byte_offsets]
        is_batch_boundary[::_CHUNKS_PER_CALL] = True
        batches = (
            data[start:stop].decode()
            for start, stop in pairwise(byte_offsets[is_batch_boundary].tolist())
        )
        values = np.fromiter(
            chain.from_iterable(map(self._numbers_of, batches)), np.uint32
        )
        return values, np.searchsorted(
            lengths_to_offsets(self._bytes_in(values)), byte_offsets
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return each chunk's values packed into bytes, encoding and caching any misses."""
        # Prefilter by hash slot, which rules out most cache entries before comparing bytes.
        slots = _hash_to_slots(distinct_chunks)
        slot_mask = np.zeros(1 << _SLOT_BITS, bool)
        slot_mask[slots] = True
        candidates = self._known.filter(
            pc.take(pa.array(slot_mask), self._known["slot"])
        )
        match_indices = pc.index_in(candidates["chunk"], distinct_chunks)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_chunks)), hits)
        cached = candidates["packed"].filter(match_indices.is_valid())
        packed = pa.concat_arrays(
            [*cached.chunks, self._learn(distinct_chunks.take(misses), slots[misses])]
        )
        return packed.take(np.argsort(np.append(hits, misses)))

    def _learn(self, chunks: pa.Array, slots: np.ndarray) -> pa.Array:
        values, offsets = self.compute(*to_bytes_and_offsets(chunks))
        packed = to_binary_array(values, 4 * offsets)
        new_entries = pa.table([slots, chunks, packed], schema=_CACHE_ENTRY_SCHEMA)
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known.nbytes > _CACHE_BYTES:
            self._known = _CACHE_ENTRY_SCHEMA.empty_table()
        elif self._known["chunk"].num_chunks > _CACHE_PARTS:
            self._known = self._known.combine_chunks()
        return packed
