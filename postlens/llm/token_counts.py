"""Count tokens per document without materializing its token ids.

The subword count of each distinct pre-token is computed once. A document's token count is then the
sum of frequency times subword count over its pre-tokens.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.corpus import DOCUMENT_KEY, select_keyed_texts, sample_by_hash
from postlens.llm.tokenizer import BatchTokenizer, distribute_tokenizer
from postlens.llm.words import lengths_to_offsets, split_text_batches

MAX_BROADCAST_PRE_TOKENS = 300_000
MAX_BROADCAST_PRE_TOKEN_BYTES = 128
SAMPLED_DOCUMENTS = 20_000

_TokenizerFactory = Callable[[], BatchTokenizer]
_TERM_SCHEMA = "doc_id LONG, text_hash INT, n_bytes INT, weight LONG"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_broadcast: int = MAX_BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, without adding BOS/EOS tokens.

    Subword counts for up to ``max_broadcast`` common pre-tokens are broadcast and joined map-side.
    Only the remaining frequencies are shuffled by pre-token, which keeps the shuffle small and
    avoids hot keys. The result is the same whether a pre-token is broadcast or shuffled.

    Null or empty texts have zero tokens, duplicate rows are preserved, and rows with a null id are
    dropped. Other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    get_tokenizer = distribute_tokenizer(docs.sparkSession, tokenizer_path)
    common_pre_tokens = _collect_common_pre_tokens(texts, get_tokenizer, max_broadcast)
    # Salt subtotal rows and pre-tokens too long to broadcast with doc_id to avoid skew.
    salt = f"if(length(pre_token) BETWEEN 1 AND {MAX_BROADCAST_PRE_TOKEN_BYTES}, 0, doc_id)"
    by_pre_token = (
        _join_common_pre_tokens(texts, common_pre_tokens, get_tokenizer)
        .repartition("pre_token", F.expr(salt))
        .sortWithinPartitions("pre_token")
    )
    return (
        _join_remaining_pre_tokens(by_pre_token, get_tokenizer)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("bigint(max(n_bytes)) AS n_bytes"),
            F.expr("int(count(n_bytes)) AS copies"),
            F.expr("sum(weight) AS total"),
        )
        .withColumn(
            "n_tokens", F.expr("explode(array_repeat(total DIV copies, copies))")
        )
        .select("doc_id", "n_bytes", "n_tokens")
    )


def _count_pre_tokens(
    texts: pa.Array, tokenizer: BatchTokenizer
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and parallel arrays of text index, pre-token id and frequency."""
    pre_tokens = tokenizer.pre_tokens(texts)
    packed_keys, frequencies = np.unique(
        pre_tokens.text_no << 32 | pre_tokens.ids, return_counts=True
    )
    return (
        pre_tokens.vocabulary,
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        frequencies,
    )


def _collect_common_pre_tokens(
    texts: DataFrame, get_tokenizer: _TokenizerFactory, limit: int
) -> pa.Table:
    """Collect subword counts for the top ``limit`` short pre-tokens by sampled document frequency."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            vocabulary, _, pre_token_ids, _ = _count_pre_tokens(
                batch["text"], get_tokenizer()
            )
            yield pa.record_batch(
                {"pre_token": vocabulary, "documents": np.bincount(pre_token_ids)}
            )

    def add_subword_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subword_counts = get_tokenizer().count_pieces(batch["pre_token"])
            yield batch.append_column("pieces", pa.array(subword_counts))

    return (
        sample_by_hash(texts, "doc_id", SAMPLED_DOCUMENTS, seed=0)
        .select("text")
        .mapInArrow(count_doc_frequencies, "pre_token BINARY, documents LONG")
        .filter(F.length("pre_token") <= MAX_BROADCAST_PRE_TOKEN_BYTES)
        .groupBy("pre_token")
        .agg(F.expr("sum(documents) AS documents"))
        .filter("documents > 1")
        .mapInArrow(add_subword_counts, "pre_token BINARY, documents LONG, pieces LONG")
        .orderBy(F.desc("documents"))
        .limit(limit)
        .select("pre_token", "pieces")
        .toArrow()
    )


def _join_common_pre_tokens(
    texts: DataFrame, common_pre_tokens: pa.Table, get_tokenizer: _TokenizerFactory
) -> DataFrame:
    """Emit a token subtotal with ``n_bytes`` per document, plus unmatched pre-token frequencies."""
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        common_pre_tokens.combine_chunks()
    )

    def map_side_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_keys = broadcast_lookup.value["pre_token"].cast(pa.large_binary())
        tokenizer = get_tokenizer()
        for batch in split_text_batches(batches):
            vocabulary, text_indices, pre_token_ids, frequencies = _count_pre_tokens(
                batch["text"], tokenizer
            )
            subword_counts = broadcast_lookup.value["pieces"].take(
                pc.index_in(vocabulary, lookup_keys)
            )
            subword_counts = subword_counts.fill_null(0).to_numpy()[pre_token_ids]
            text_offsets = np.searchsorted(text_indices, np.arange(batch.num_rows + 1))
            doc_keys = batch.select(DOCUMENT_KEY)
            unmatched = np.flatnonzero(subword_counts == 0)
            yield (
                doc_keys.append_column(
                    "n_bytes", pc.binary_length(batch["text"]).cast(pa.int32())
                )
                .append_column(
                    "weight",
                    pa.array(
                        np.diff(
                            lengths_to_offsets(frequencies * subword_counts)[
                                text_offsets
                            ]
                        )
                    ),
                )
                .append_column("pre_token", pa.repeat(b"", batch.num_rows))
            )
            yield (
                doc_keys.take(text_indices[unmatched])
                .append_column("n_bytes", pa.nulls(len(unmatched), pa.int32()))
                .append_column("weight", pa.array(frequencies[unmatched]))
                .append_column(
                    "pre_token",
                    vocabulary.take(pre_token_ids[unmatched]).cast(pa.binary()),
                )
            )

    return texts.mapInArrow(map_side_join, f"{_TERM_SCHEMA}, pre_token BINARY")


def _join_remaining_pre_tokens(
    by_pre_token: DataFrame, get_tokenizer: _TokenizerFactory
) -> DataFrame:
    """Multiply frequencies by subword counts, tokenizing each distinct pre-token once per batch."""

    def apply_subword_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["pre_token"].dictionary_encode()
            subword_counts = get_tokenizer().count_pieces(encoded.dictionary)[
                encoded.indices.to_numpy()
            ]
            token_counts = pa.array(
                batch["weight"].to_numpy() * np.maximum(subword_counts, 1)
            )
            yield batch.drop_columns(["weight", "pre_token"]).append_column(
                "weight", token_counts
            )

    return by_pre_token.mapInArrow(apply_subword_counts, _TERM_SCHEMA)
