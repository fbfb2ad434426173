"""Split Arrow text batches into words inside a task, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Maximum bytes of text a task processes at a time. A larger document gets its own batch.
BATCH_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each start offset, then the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and each text's offset into them. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    content = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    return content, offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``text``. A larger row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
            )
            stop = max(int(stop_within_limit), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Dictionary-encoded words of a text batch. Text ``n`` has ``ids[offsets[n]:offsets[n + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes, lower_ascii: bool = False
    ) -> "Words":
        """Split each text into words on any byte in ``separators``."""
        data, byte_offsets = to_bytes_and_offsets(texts)
        if lower_ascii:
            data = data.lower()
        is_word_byte = np.frombuffer(
            data.translate(bytes(b not in separators for b in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[byte_offsets] = False
        word_starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        word_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        words = to_binary_array(
            data.translate(None, separators),
            lengths_to_offsets(word_ends - word_starts + 1),
        )
        return cls.of(words, np.searchsorted(word_starts, byte_offsets))

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode words that have already been split."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.ids)) - np.repeat(self.offsets[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.ids
        ]

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle at each word. Only valid where ``remaining >= width``."""
        hashes = self._word_hashes.copy()
        for shift in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes[:-shift] += self._word_hashes[shift:]
        return hashes.view(np.int64)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the word spans given by ``starts`` and ``lengths`` as space-separated strings."""
        return self.joined(self.ids[concat_ranges(starts, lengths)], lengths)

    def joined(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode ``ids`` into space-separated strings, with word counts given by ``lengths``."""
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self.vocabulary.take(ids)
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.string()
        )
