import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm import packing, plans
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, normalize_rows
from tests.support import rows_of, settings


def test_tournament_tree_matches_naive_first_fit():
    rng, packer, bin_loads = random.Random(0), packing.FirstFitPacker(50), []
    for size in (rng.randint(1, 50) for _ in range(2_000)):
        expected_bin = next(
            (i for i, load in enumerate(bin_loads) if load + size <= 50), len(bin_loads)
        )
        bin_loads += [0] * (expected_bin == len(bin_loads))
        assert packer.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def assert_contiguous(packed_df, max_length):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= max_length
    return sequence_lengths


def test_packs_each_token_exactly_once_on_edge_cases(odd_docs, encode):
    packed_df = packing.pack_documents(
        odd_docs, sequence_length=100, documents_per_group=4
    ).cache()
    expected = Counter()
    for doc_id, text in normalize_rows(EDGE_CASE_ROWS):
        token_ids = np.array(encode(text) + [0], "<u4")
        for start in range(0, len(token_ids), 100):
            segment = token_ids[start : start + 100]
            expected[
                doc_id, start, len(segment), len(token_ids), segment.tobytes()
            ] += 1
    assert (
        Counter(rows_of(packed_df, "doc_id", "start", "length", "doc_tokens", "ids"))
        == expected
    )
    assert_contiguous(packed_df, 100)


def test_packs_sample_data_with_under_one_percent_padding(
    spark, sample_dir, sample_rows, encode
):
    packed_df = plans.pack_sequences(spark, sample_dir).cache()
    tokens_by_doc = {
        doc_id: np.array(encode(text) + [0], "<u4") for doc_id, text in sample_rows
    }
    for doc_id, start, length, crc, doc_tokens, _, _ in rows_of(packed_df):
        assert (crc, doc_tokens) == (
            zlib.crc32(tokens_by_doc[doc_id][start:][:length]),
            len(tokens_by_doc[doc_id]),
        )
    sequence_lengths = assert_contiguous(packed_df, 1024)
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(sequence_lengths.values())
        > 0.99 * 1024 * len(sequence_lengths)
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n % 5, 7)) for n in range(60)]
    results = [
        rows_of(
            packing.pack_documents(docs_df, sequence_length=64, documents_per_group=20)
        )
        for docs_df in (documents(spark, rows, 1), documents(spark, reversed(rows), 4))
    ]
    assert results[0] == results[1]


def test_tasks_consume_all_input_before_yielding_output(spark, monkeypatch):
    docs_df = documents(spark, [(n, generate_text(n, 7)) for n in range(40)], 2)
    expected = rows_of(packing.pack_documents(docs_df))
    original_map_in_arrow = type(docs_df).mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def check_input_consumed(batches):
            batches = iter(batches)
            for result in func(batches):
                if next(batches, None) is not None:
                    raise RuntimeError("answered before the end of the input")
                yield result

        return original_map_in_arrow(df, check_input_consumed, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", checked_map_in_arrow)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert rows_of(packing.pack_documents(docs_df)) == expected


@pytest.mark.parametrize("count", [0, 1, 3, 7])
def test_spill_to_disk_preserves_batch_order(monkeypatch, count):
    monkeypatch.setattr(packing, "_HELD_IN_MEMORY_BYTES", 20)
    expected = [pa.record_batch({"n": [n]}) for n in range(count)]
    batches, actual = iter(expected), []
    for batch in packing._buffer_with_spill(batches):
        assert next(batches, None) is None
        actual.append(batch)
    assert actual == expected


def test_groups_per_partition_are_bounded(spark):
    docs_df = documents(spark, [(n, "a") for n in range(400)])
    packed_df = packing.pack_documents(docs_df, documents_per_group=10)
    partition_groups = set(
        rows_of(packed_df.selectExpr("spark_partition_id()", "sequence_id % 40"))
    )
    assert Counter(
        partition_id for partition_id, _ in partition_groups
    ) == dict.fromkeys(range(10), 4)


@pytest.mark.parametrize("end_id", [2**16 - 1, 2**16])
def test_token_ids_at_uint16_boundary_are_not_truncated(spark, encode, end_id):
    packed_df = packing.pack_documents(
        documents(spark, [(1, "a few words")]), end_id=end_id
    )
    token_ids = np.array(encode("a few words") + [end_id], "<u4")
    assert rows_of(packed_df, "ids") == [(token_ids.tobytes(),)]


def test_pads_sequences_unless_length_is_power_of_two(spark, encode):
    (token_id,) = encode(" a")
    docs_df = documents(
        spark, [(1, " a" * 8), (2, " a" * 7), (3, " a" * 6), (4, " a" * 2)]
    )
    packed_df = packing.pack_documents(docs_df, sequence_length=10)
    sequences_df = packing.assemble_sequences(packed_df, sequence_length=10, pad_id=-1)
    assert rows_of(sequences_df) == [
        (0, [9], [token_id] * 8 + [0, -1]),
        (1, [8], [token_id] * 7 + [0]),
        (2, [7, 3], [token_id] * 6 + [0, token_id, token_id, 0]),
    ]


def test_empty_input_returns_no_sequences(no_docs):
    assert packing.assemble_sequences(packing.pack_documents(no_docs)).count() == 0


def test_rejects_tokenizer_without_chunked_encoding_support(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        packing.pack_documents(
            no_docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )
