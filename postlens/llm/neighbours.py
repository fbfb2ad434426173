"""Approximate nearest neighbour search using cross-polytope LSH, reranked by exact distance.

Each vector is assigned to one cell (bucket) per hash table, and each query probes its most likely
cells. The required probe count depends on the data, so it is tuned: a brute-force search provides
ground truth for a bounded sample, and the probe count is increased until the target recall is met.

The sample also provides a search radius. Cells emit only candidates within that radius, which keeps
the shuffle small regardless of the probe count. Queries with too few results are retried without
the radius, so it does not affect the output.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.corpus import bounded_sample
from postlens.llm.cross_polytope import CrossPolytopeHash
from postlens.operators.relational import top_k_per_group
from postlens.runtime import create_local_df, materialize

NUM_HASH_TABLES = 4
TARGET_RECALL = 0.98
TRIAL_QUERIES = 200
MAX_PROBES = 1024
ROWS_PER_CELL = 256
ROWS_PER_BLOCK = 1024

_MIN_CELLS = 32
_ELEMENTS_PER_STEP = 1 << 20
_RESULT_COLUMN_TYPES = {
    "query_id": "BIGINT",
    "rank": "INT",
    "vec_id": "BIGINT",
    "distance": "DOUBLE",
}
_PAIR_SCHEMA = "query_id LONG, vec_id LONG, distance DOUBLE"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    num_tables: int = NUM_HASH_TABLES,
    target_recall: float = TARGET_RECALL,
    num_trial_queries: int = TRIAL_QUERIES,
    max_probes: int = MAX_PROBES,
    rows_per_block: int = ROWS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``distance`` for ``k`` neighbours per query.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id.
    Distances are Euclidean, in double precision, with ties broken by the smaller id. A query whose
    cells contain fewer than ``k`` vectors falls back to brute force. The centroid and probe count
    are fitted on at most ``num_trial_queries`` vectors. If reaching ``target_recall`` takes more
    than ``max_probes`` probes per table, the cell size is increased until the limit is met.

    Rows with a null id are dropped, as are vectors that are null, all zero, contain a null or
    non-finite value, or do not have the most common dimension. Rows are deduplicated, and an id
    with multiple vectors is ranked by its minimum distance. Other columns are ignored, and an empty
    input produces an empty result.
    """
    if k < 1 or max_probes < 2:
        raise ValueError("k must be at least 1, and max_probes at least 2")
    dimension, num_vectors = _most_common_dimension(vectors)
    if not num_vectors:
        return create_local_df(vectors.sparkSession, [], _RESULT_COLUMN_TYPES)
    vectors = materialize(
        _drop_excess_duplicates(_filter_valid_vectors(vectors, dimension), k), "vectors"
    )
    queries = _filter_valid_vectors(queries, dimension)

    sample = bounded_sample(vectors, "vec_id", num_trial_queries, seed).toArrow()
    neighbours = _collect_ground_truth(vectors, sample, 2 * k)
    ground_truth = neighbours.filter(pc.field("rank") <= k)
    radius = pc.max(neighbours["distance"]).as_py()
    num_cells = max(num_vectors // ROWS_PER_CELL, _MIN_CELLS)
    num_probes = None
    while num_probes is None:
        hasher = CrossPolytopeHash.draw(
            _to_embedding_matrix(sample).mean(axis=0), num_tables, num_cells, seed
        )
        num_probes = _tune_probe_count(
            hasher, sample, ground_truth, target_recall, max_probes
        )
        num_cells //= 4

    hashed_vectors = materialize(_assign_cells(vectors, hasher, 1), "hashed_vectors")
    pending_queries = materialize(_assign_cells(queries, hasher, num_probes), "queries")
    search_cells = partial(_compare_in_cells, rows_per_block=rows_per_block)
    results = create_local_df(vectors.sparkSession, [], _RESULT_COLUMN_TYPES)
    for search in (partial(search_cells, radius=radius or 0), search_cells):
        top_k = materialize(
            _select_top_k(search(hashed_vectors, pending_queries, k), k), "neighbours"
        )
        completed_ids = top_k.filter(f"rank = {k:d}").select("query_id")
        results = results.union(top_k.join(completed_ids, "query_id", "left_semi"))
        pending_queries = materialize(
            pending_queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti"),
            "queries",
        )
        if pending_queries.isEmpty():
            return results
    return results.union(
        _select_top_k(_compare_all_pairs(hashed_vectors, pending_queries, k), k)
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Brute-force equivalent of ``nearest_neighbours``, with one scan per block of queries."""
    dimension, _ = _most_common_dimension(vectors)
    vectors = _drop_excess_duplicates(_filter_valid_vectors(vectors, dimension), k)
    return _select_top_k(
        _compare_all_pairs(vectors, _filter_valid_vectors(queries, dimension), k), k
    )


def compute_recall(found: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours in ``found``, or 1 if there are none."""
    hits = found.selectExpr("query_id", "vec_id", "1 AS hit")
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )
    return (
        valid if dimension is None else valid.filter(F.size("embedding") == dimension)
    )


def _most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common dimension among valid vectors and its row count."""
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    return dimension_counts.orderBy(F.desc("count"), "length").first() or (0, 0)


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding, since the rest always lose the tie-break."""
    return top_k_per_group(vectors.distinct(), ["embedding"], ["vec_id"], k + 1).drop(
        "rank_no"
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(rows)["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(rows.num_rows, -1)


def _collect_ground_truth(vectors: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    pairs = _select_top_k(_scan_query_block(vectors, sample, k), k)
    return (
        vectors.join(F.broadcast(pairs), "vec_id").limit(k * sample.num_rows).toArrow()
    )


def _tune_probe_count(
    hasher: CrossPolytopeHash,
    sample: pa.Table,
    ground_truth: pa.Table,
    target_recall: float,
    max_probes: int,
) -> int | None:
    """Return the fewest probes per table (within 12.5%) that meet the target recall, or None."""
    if not ground_truth.num_rows:
        return 1
    index_by_id = {vec_id: i for i, vec_id in enumerate(sample["vec_id"].to_pylist())}
    query_idx = np.array(
        [index_by_id[vec_id] for vec_id in ground_truth["query_id"].to_pylist()]
    )
    neighbour_keys = (
        hasher.cells(_to_embedding_matrix(ground_truth)) * sample.num_rows
        + query_idx[:, None]
    )
    num_probes = 1
    while num_probes <= max_probes:
        probed_keys = (
            hasher.cells(_to_embedding_matrix(sample), num_probes) * sample.num_rows
        )
        probed_keys += np.arange(sample.num_rows)[:, None]
        if np.isin(neighbour_keys, probed_keys).any(axis=1).mean() >= min(
            target_recall, 1
        ):
            return num_probes
        num_probes += 1 + num_probes // 8
    return None


def _assign_cells(
    vectors: DataFrame, hasher: CrossPolytopeHash, num_probes: int
) -> DataFrame:
    chunk_size = max(
        _ELEMENTS_PER_STEP // (16 * num_probes + hasher.signs.shape[-1]), 1
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                cells = hasher.cells(_to_embedding_matrix(chunk), num_probes)
                cell_lists = pa.FixedSizeListArray.from_arrays(
                    cells.ravel(), cells.shape[1]
                )
                yield chunk.append_column(
                    "cells", cell_lists.cast(pa.list_(pa.int64()))
                )

    return vectors.mapInArrow(
        hash_batches, f"{vectors.schema.toDDL()}, cells ARRAY<LONG>"
    )


def _compare_in_cells(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_block: int = ROWS_PER_BLOCK,
    radius: float = math.inf,
) -> DataFrame:
    """Return the nearest query-vector pairs that share at least one of their ``cells``.

    Skewed cells are salted into a grid of blocks, so each pair is still compared once per cell.
    """
    columns = ["vec_id", "embedding", "explode(cells) AS cell"]
    cell_members = vectors.selectExpr(*columns, "false AS asks").union(
        queries.selectExpr(*columns, "true AS asks")
    )
    block_counts = (
        cell_members.groupBy("cell")
        .agg(
            F.expr(f"int(ceil(count_if(NOT asks) / {rows_per_block:d})) AS row_blocks"),
            F.expr(f"int(ceil(count_if(asks) / {rows_per_block:d})) AS query_blocks"),
        )
        .filter("row_blocks > 0 AND query_blocks > 0")
    )

    def build_salt_expr(is_salted_side: str, num_blocks_col: str) -> str:
        salt = f"array(int(pmod(xxhash64(vec_id), {num_blocks_col})))"
        return (
            f"explode(if({is_salted_side}, {salt}, sequence(0, {num_blocks_col} - 1)))"
        )

    def search_block(block: pa.Table) -> pa.Table:
        is_query = block["asks"].to_numpy()
        nearest = _nearest_in_block(block.filter(is_query), block.filter(~is_query), k)
        return nearest.filter(pc.less_equal(nearest["distance"], radius))

    return (
        cell_members.join(materialize(block_counts, "cell_grids"), "cell")
        .withColumn("row_block", F.expr(build_salt_expr("NOT asks", "row_blocks")))
        .withColumn("query_block", F.expr(build_salt_expr("asks", "query_blocks")))
        .drop("row_blocks", "query_blocks")
        .groupBy("cell", "row_block", "query_block")
        .applyInArrow(search_block, _PAIR_SCHEMA)
    )


def _nearest_in_block(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return the ``k`` nearest vectors in the block for each query.

    Candidates are first pruned using a matrix product, with a tolerance for its rounding error.
    Exact distances for the remaining pairs are then computed from the vector differences.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_idx, vec_idx, distances = np.empty(0, int), np.empty(0, int), np.empty(0)
    if len(query_ids) and len(vec_ids):
        query_matrix = _to_embedding_matrix(queries)
        vec_matrix = _to_embedding_matrix(vectors)
        sq_norm_sums = np.square(query_matrix).sum(axis=1)[:, None] + np.square(
            vec_matrix
        ).sum(axis=1)
        approx_sq_dist = sq_norm_sums - 2 * query_matrix @ vec_matrix.T
        tolerance = 1e-11 * sq_norm_sums
        is_self_match = query_ids[:, None] == vec_ids
        kth = min(k, len(vec_ids)) - 1
        upper_bound = np.partition(
            np.where(is_self_match, np.inf, approx_sq_dist + tolerance), kth, axis=1
        )[:, kth, None]
        query_idx, vec_idx = np.nonzero(
            ~(approx_sq_dist - tolerance > upper_bound) & ~is_self_match
        )
        num_chunks = 1 + len(vec_idx) * vec_matrix.shape[1] // _ELEMENTS_PER_STEP
        chunks = np.array_split(np.arange(len(vec_idx)), num_chunks)
        distances = np.concatenate(
            [
                np.sqrt(
                    np.square(
                        query_matrix[query_idx[chunk]] - vec_matrix[vec_idx[chunk]]
                    ).sum(axis=1)
                )
                for chunk in chunks
            ]
        )
    order = np.lexsort((vec_ids[vec_idx], distances, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    columns = [query_ids[query_idx[top_k]], vec_ids[vec_idx[top_k]], distances[top_k]]
    return pa.table(columns, ["query_id", "vec_id", "distance"])


def _scan_query_block(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Broadcast a bounded block of queries and return each query's top ``k`` per vector block."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
                block = batch.slice(start, ROWS_PER_BLOCK)
                yield from _nearest_in_block(
                    broadcast_queries.value, block, k
                ).to_batches()

    return vectors.mapInArrow(search_batches, _PAIR_SCHEMA)


def _compare_all_pairs(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compare every query with every vector, using a single cell split into blocks."""
    single_cell = {"cells": F.array(F.lit(0))}
    return _compare_in_cells(
        vectors.withColumns(single_cell), queries.withColumns(single_cell), k
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    ranked = top_k_per_group(distinct_pairs, ["query_id"], ["distance", "vec_id"], k)
    return ranked.withColumnRenamed("rank_no", "rank").select(*_RESULT_COLUMN_TYPES)
