"""A convolutional text classifier in NumPy, for use inside tasks.

Hashed word embeddings go through filters of several widths, each filter keeps its maximum over the
whole text, and a logistic unit weighs those. See Kim, "Convolutional Neural Networks for Sentence
Classification" (2014).
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postlens.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    lengths_to_offsets,
    concat_ranges,
)

# A word's embedding is the sum of its own and those of its first so many characters, so that
# inflections and compounds of a known stem are understood too.
STEM_LENGTHS = (3, 4, 5, 7)
# Punctuation beyond ASCII that may cling to a word.
ATTACHED_PUNCTUATION = "«»‹›“”„‘’‚…–—¡¿\u00a0"


@dataclass(frozen=True)
class TrainingConfig:
    """The network's shape, and how long it learns. At most ``max_buckets`` hashes get a vector."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    max_buckets: int = 1 << 18
    min_uses: int = 2
    steps: int = 800
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0


@dataclass
class HashedTexts:
    """Texts as words, each of which indexes a row of ``buckets``: its own hash and its stems'."""

    buckets: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        """Split, lower-case and hash texts that are not null."""
        words = Words.split(texts, NON_ALPHANUMERIC, lower_ascii=True)
        forms = pc.utf8_lower(
            pc.utf8_trim(words.vocabulary.cast(pa.string()), ATTACHED_PUNCTUATION)
        )
        ended = pc.binary_join_element_wise(forms, " " * max(STEM_LENGTHS), "")
        features = [
            ended,
            *(pc.utf8_slice_codeunits(ended, 0, size) for size in STEM_LENGTHS),
        ]
        encoded = (
            pa.concat_arrays(features).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        buckets = np.fromiter(
            map(xxhash.xxh32_intdigest, encoded), np.uint32, len(encoded)
        )
        return cls(buckets.reshape(len(features), -1).T, words.ids, words.offsets)


@dataclass
class TextCNN:
    """The weights. Only hash ``buckets`` met in training have a vector; the last one is zero.

    ``kernels[j]`` applies to the j-th word under a filter, and is zero beyond a filter's width.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def to_bytes(self) -> bytes:
        """The weights as an ``.npz`` file."""
        content = io.BytesIO()
        np.savez(content, **vars(self))
        return content.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "TextCNN":
        """The reverse of ``to_bytes``."""
        return cls(**np.load(io.BytesIO(content)))

    def predict(self, texts: HashedTexts) -> np.ndarray:
        """Each text's probability of label 1."""
        vectors = self.embed(self.rows_of(texts.buckets)).take(texts.words, axis=0)
        padded, starts = self.pad(vectors, texts.offsets, 0)
        return self.output(
            np.maximum.reduceat(self.convolve(padded), starts, axis=1).T
        )[1]

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """The row of ``embeddings`` for each hash."""
        rows = pc.index_in(buckets.ravel(), pa.array(self.buckets)).fill_null(
            len(self.buckets)
        )
        return rows.to_numpy().reshape(buckets.shape)

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Each word's vector, from the rows of its hashes."""
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def pad(
        self, words: np.ndarray, offsets: np.ndarray, blank: int
    ) -> tuple[np.ndarray, ...]:
        """Words with blanks between texts, so that no filter spans two, and the texts' starts."""
        gap = len(self.kernels)
        padded = np.insert(words, np.repeat(offsets, gap), blank, axis=0)
        return padded, offsets[:-1] + gap * np.arange(len(offsets) - 1)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Each filter's response at each position."""
        stop = len(vectors) - len(self.kernels)
        responses = self.kernels[0] @ vectors[:stop].T
        for shift in range(1, len(self.kernels)):
            responses += self.kernels[shift] @ vectors[shift : stop + shift].T
        return responses

    def output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each text's strongest responses, its activations and its probability."""
        active = np.maximum(pooled + self.kernel_bias, 0)
        logits = (active @ self.weights + self.bias).astype(np.float64)
        return active, np.exp(-np.logaddexp(0, -logits))


def fit(
    parts: Sequence[HashedTexts], labels: np.ndarray, training: TrainingConfig
) -> TextCNN:
    """Train on texts, given in parts, by minibatch gradient descent on the logistic loss."""
    random = np.random.default_rng(training.seed)
    network = _initialize_network(parts, labels, training, random)
    if labels.all() or not labels.any():
        network.weights[:] = 0
        network.bias[:] = np.log(len(labels) + 10) * (1 if labels.any() else -1)
        return network

    rows = network.rows_of(np.concatenate([part.buckets for part in parts]))
    first_rows = lengths_to_offsets([len(part.buckets) for part in parts]).tolist()
    words = np.concatenate(
        [part.words + first for part, first in zip(parts, first_rows)]
    )
    counts = np.concatenate([np.diff(part.offsets) for part in parts])
    starts = lengths_to_offsets(counts)

    in_use = network.kernels != 0
    dense = _Adam([network.kernels, network.kernel_bias, network.weights, network.bias])
    order = np.resize(
        random.permutation(len(labels)), (training.steps, training.batch_size)
    )
    for step, batch in enumerate(order):
        batch_rows = rows.take(
            words[concat_ranges(starts[batch], counts[batch])], axis=0
        )
        slopes, touched, row_slopes = compute_gradients(
            network, batch_rows, lengths_to_offsets(counts[batch]), labels[batch]
        )
        slopes[0] *= in_use
        decay = 1 - step / training.steps
        dense.step(slopes, training.learning_rate * decay)
        np.subtract.at(
            network.embeddings, touched, training.embedding_rate * decay * row_slopes
        )
        network.embeddings[-1] = 0
    return network


def compute_gradients(
    network: TextCNN, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The mean loss's slopes for kernels, their bias, weights and bias; and some embedding rows'.

    Only the words under each filter's maximum have a slope.
    """
    rows, starts = network.pad(rows, offsets, len(network.buckets))
    vectors = network.embed(rows)
    responses = network.convolve(vectors)
    by_text = np.split(responses, starts[1:], axis=1)
    peaks = starts[:, None] + np.array([part.argmax(axis=1) for part in by_text])
    active, probability = network.output(
        np.take_along_axis(responses, peaks.T, axis=1).T
    )

    error = ((probability - labels) / len(labels)).astype(np.float32)
    at_peak = error[:, None] * network.weights * (active > 0)
    under = peaks + np.arange(len(network.kernels))[:, None, None]
    slopes = [
        np.einsum("tf,jtfd->jfd", at_peak, vectors[under]),
        at_peak.sum(axis=0),
        error @ active,
        error.sum(keepdims=True),
    ]
    return (
        slopes,
        rows[under],
        np.einsum("tf,jfd->jtfd", at_peak, network.kernels)[..., None, :],
    )


class _Adam:
    """The optimiser of Kingma and Ba (2015), which updates arrays in place."""

    def __init__(self, arrays: list[np.ndarray]):
        self._state = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in arrays
        ]
        self._steps = 0

    def step(self, slopes: list[np.ndarray], rate: float) -> None:
        self._steps += 1
        unbiased = rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (array, mean, square), slope in zip(self._state, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            array -= unbiased * mean / (np.sqrt(square) + 1e-4)


def _initialize_network(
    parts: Sequence[HashedTexts],
    labels: np.ndarray,
    training: TrainingConfig,
    random: np.random.Generator,
) -> TextCNN:
    """Small random weights, except that every filter starts out looking for telling words.

    Max pooling teaches only the strongest words of a text. From a wholly random start, the few that
    matter in a long text would rarely be among them.
    """

    def noise(scale: float, *shape: int) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    buckets, evidence = _select_and_score_buckets(parts, labels, training)
    embeddings = noise(0.01, len(buckets) + 1, training.dimensions)
    embeddings[:-1, 0], embeddings[-1] = evidence, 0
    widths = np.repeat(training.widths, training.filters_per_width)
    kernels = noise(0.1, widths.max(), len(widths), training.dimensions)
    kernels[0, :, 0] += 0.5
    kernels[np.arange(widths.max())[:, None] >= widths] = 0
    weights = np.full(len(widths), 2 / len(widths), np.float32)
    return TextCNN(
        buckets, embeddings, kernels, noise(0.1, len(widths)), weights, np.float32([-3])
    )


def _select_and_score_buckets(
    parts: Sequence[HashedTexts], labels: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """The buckets worth a vector, and a cautious log ratio of their use under the two labels.

    Each word counts once per text, so a stem gains from every different word that has it.
    """
    tallies = [np.empty((3, 0), np.uint32)]
    first_text = 0
    for part in parts:
        text_no = first_text + np.repeat(
            np.arange(len(part.offsets) - 1), np.diff(part.offsets)
        )
        pairs = np.sort(text_no << 32 | part.words)
        text_no, word = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
        buckets, bucket_no = np.unique(part.buckets.T.ravel(), return_inverse=True)
        by_word = [
            np.bincount(word, labels[text_no] == label) for label in (True, False)
        ]
        by_bucket = [
            np.bincount(bucket_no, np.resize(uses, len(bucket_no))) for uses in by_word
        ]
        tallies.append(np.array([buckets, *by_bucket], np.uint32))
        first_text += len(part.offsets) - 1
    totals = (
        pa.table(list(np.hstack(tallies)), ["bucket", "positive", "negative"])
        .group_by("bucket", use_threads=False)
        .aggregate([("positive", "sum"), ("negative", "sum")])
    )
    buckets, positive, negative = (column.to_numpy() for column in totals)
    kept = np.argsort(positive + negative, kind="stable")[-training.max_buckets :]
    kept = kept[(positive + negative)[kept] >= training.min_uses]
    usual_ratio = (positive.sum() + 1) / (negative.sum() + 1)
    positive = positive[kept] + 0.5
    negative = negative[kept] + 0.5
    standard_error = np.sqrt(1 / positive + 1 / negative)
    lower_bound = np.log(positive / negative / usual_ratio) - 2 * standard_error
    return buckets[kept], np.maximum(lower_bound - 1, 0)
