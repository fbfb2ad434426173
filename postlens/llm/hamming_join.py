"""Hamming distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs, and a pair is pruned once its accumulated bit differences exceed
the maximum distance. The work is distributed in three ways:

- Bits are split into more blocks than the maximum distance, so matching fingerprints must agree on
  some blocks. Each combination of blocks has a trie that requires an exact match on those blocks
  first. The subtrees below that prefix are independent and are partitioned across tasks.
- Node pairs with too many fingerprints for one task are split in Spark, one bit at a time.
- Each task emits only a spanning forest of its matches and skips nodes that are already connected.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.corpus import assign_shards
from postlens.llm.words import lengths_to_offsets
from postlens.operators.relational import broadcast_if_small
from postlens.runtime import materialize

MAX_PAIR_SIZE = 20_000

_FINGERPRINT_BITS = 64
_TARGET_SUBTREE_SIZE = 512
_PAIRS_PER_STEP = 1 << 15
# The side of a node pair that a fingerprint belongs to. A node paired with itself uses _BOTH.
_BOTH, _LEFT, _RIGHT = 0, 1, 2


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_pair_size: int = MAX_PAIR_SIZE
) -> DataFrame:
    """Return ID edges (``high``, ``low``) that span the connected components of the match graph.

    Two fingerprints match if their Hamming distance is at most ``max_distance``. ``fingerprints``
    must have one ``id`` per distinct ``fingerprint`` and should already be materialized.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 2 or max_pair_size < 2:
        raise ValueError(
            "max_distance must lie in 0..31, and max_pair_size be at least 2"
        )
    num_fingerprints = fingerprints.count()
    masks = _build_prefix_masks(num_fingerprints, max_distance)
    members = fingerprints.selectExpr(
        "id",
        "fingerprint",
        f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS tested",
    ).selectExpr(
        "*",
        "xxhash64(tested, fingerprint & tested) AS pair",
        f"{_BOTH} AS side",
        "0 AS errors",
    )
    final_members = members.limit(0)
    while not (
        splits := materialize(_choose_split_bits(members, max_pair_size), "splits")
    ).isEmpty():
        splits = broadcast_if_small(splits)
        final_members = final_members.unionByName(
            members.join(splits, "pair", "left_anti")
        )
        members = materialize(
            _descend(members.join(splits, "pair"), max_distance), "node_pairs"
        )
    final_members = final_members.unionByName(members).select(
        "pair", "side", "fingerprint", "id"
    )
    return (
        assign_shards(
            final_members, "pair", num_fingerprints * len(masks), 5 * max_pair_size
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _join_pairs(shard, max_distance), "high LONG, low LONG"
        )
        .distinct()
    )


def _build_prefix_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build each trie's prefix mask, with enough bits to keep subtrees small on random input."""
    prefix_blocks = 1
    while (
        num_fingerprints
        >> (_FINGERPRINT_BITS * prefix_blocks // (max_distance + prefix_blocks))
        > _TARGET_SUBTREE_SIZE
    ):
        prefix_blocks += 1
    num_blocks = max_distance + prefix_blocks
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected_masks)
        for selected_masks in combinations(block_masks, prefix_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _choose_split_bits(members: DataFrame, max_pair_size: int) -> DataFrame:
    """Choose the untested ``bit`` that splits each oversized node pair most evenly.

    The bit is null if either node is empty, since the pair cannot produce any matches.
    """
    oversized_pairs = (
        members.groupBy("pair").count().filter(f"count > {max_pair_size:d}")
    )
    return (
        members.join(broadcast_if_small(oversized_pairs), "pair", "left_semi")
        .selectExpr("*", f"explode(sequence(0, {_FINGERPRINT_BITS - 1})) AS bit")
        .filter("getbit(tested, bit) = 0")
        .groupBy("pair", "bit")
        .agg(
            F.expr("abs(sum(2 * getbit(fingerprint, bit) - 1)) AS imbalance"),
            F.expr(f"bit_or(side) IN ({_BOTH}, {_LEFT | _RIGHT}) AS occupied"),
        )
        .groupBy("pair")
        .agg(F.expr("if(any(occupied), min(struct(imbalance, bit)).bit, NULL) AS bit"))
    )


def _descend(members: DataFrame, max_distance: int) -> DataFrame:
    """Pair each fingerprint's child node with both children of the other node.

    Pairs whose bit differences exceed ``max_distance`` are pruned.
    """
    return (
        members.filter("bit IS NOT NULL")
        .selectExpr(
            "*", "int(getbit(fingerprint, bit)) AS own", "explode(array(0, 1)) AS other"
        )
        .withColumn("errors", F.expr("errors + (own ^ other)"))
        .filter(f"errors <= {max_distance:d}")
        .withColumn(
            "side", F.expr(f"if(side = {_BOTH} AND own != other, {_LEFT} + own, side)")
        )
        .selectExpr(
            "id",
            "fingerprint",
            "tested | shiftleft(1L, bit) AS tested",
            f"xxhash64(pair, if(side = {_RIGHT}, array(other, own), array(own, other))) AS pair",
            "side",
            "errors",
        )
    )


class _Tries:
    """Path-compressed binary tries over runs of sorted fingerprints. Node n is the root of run n.

    A node covers ``values[first:last + 1]``; ``ones`` and ``zeros`` mask the bits that are set or
    unset in all of those values. Its children are ``left`` and ``left + 1``; a leaf's ``left`` is -1.
    """

    def __init__(self, values: np.ndarray, run_starts: np.ndarray):
        first = run_starts
        last = np.append(run_starts[1:], len(values)) - 1
        levels, node_offset = [], 0
        while len(first):
            node_offset += len(first)
            internal = first < last
            levels.append(
                (
                    first,
                    last,
                    np.where(internal, node_offset + 2 * (np.cumsum(internal) - 1), -1),
                )
            )
            first, last = first[internal], last[internal]
            split = _find_branch_points(values, first, last)
            first = np.ravel([first, split], "F")
            last = np.ravel([split - 1, last], "F")
        self.first, self.last, self.left = map(np.concatenate, zip(*levels))
        self.ones, self.zeros = values[self.first], ~values[self.first]
        for _, _, left in reversed(levels):
            node_offset -= len(left)
            internal = node_offset + np.flatnonzero(left >= 0)
            left = left[left >= 0]
            for shared_bits in (self.ones, self.zeros):
                shared_bits[internal] = shared_bits[left] & shared_bits[left + 1]

    def differing_bits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a lower bound on the Hamming distance between values under ``a`` and ``b``."""
        return np.bitwise_count(
            self.ones[a] & self.zeros[b] | self.zeros[a] & self.ones[b]
        )

    def child_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Split each pair of distinct nodes into two pairs by expanding the larger node."""
        swap = self.last[a] - self.first[a] < self.last[b] - self.first[b]
        left_child = self.left[np.where(swap, b, a)]
        smaller_node = np.where(swap, a, b)
        return np.array(
            [np.ravel([left_child, left_child + 1], "F"), np.repeat(smaller_node, 2)]
        )


def _find_branch_points(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Binary search each sorted range for the first index where its highest varying bit is 1."""
    low, high = first, last
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_bit_set = (values[middle] ^ values[last]) < (values[middle] ^ values[first])
        low = np.where(is_bit_set, low, middle)
        high = np.where(is_bit_set, middle, high)
    return high


def _join_pairs(members: pa.Table, max_distance: int) -> pa.Table:
    """Traverse a shard's node pairs and link each ID to the smallest ID in its component."""
    pair, side, values, ids = (
        members[c].to_numpy() for c in ("pair", "side", "fingerprint", "id")
    )
    order = np.lexsort((values.view(np.uint64), side, pair))
    pair, side = pair[order], side[order]
    ids, dense_ids = np.unique(ids[order], return_inverse=True)
    run_starts = np.flatnonzero(
        np.r_[True, (pair[1:] != pair[:-1]) | (side[1:] != side[:-1])]
    )
    tries = _Tries(values.view(np.uint64)[order], run_starts)

    # Self-joining a subtree is equivalent to joining the two children of each of its internal nodes.
    left_siblings = tries.left[(tries.left >= 0) & (side[tries.first] == _BOTH)]
    left_roots = np.flatnonzero(pair[run_starts[:-1]] == pair[run_starts[1:]])
    start_nodes = np.append(left_roots, left_siblings)
    stack = [np.array([start_nodes, start_nodes + 1])]
    root = np.arange(len(ids))
    component = _node_components(tries, dense_ids)
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack.append(pairs[:, :-_PAIRS_PER_STEP])
        a, b = pairs[:, -_PAIRS_PER_STEP:]
        is_connected = (component[a] == component[b]) & (component[a] >= 0)
        candidate_idx = np.flatnonzero(
            (tries.differing_bits(a, b) <= max_distance) & ~is_connected
        )
        a, b = a[candidate_idx], b[candidate_idx]
        is_leaf_pair = (tries.left[a] < 0) & (tries.left[b] < 0)
        if is_leaf_pair.any():
            root = _union_components(
                root, *(dense_ids[tries.first[node[is_leaf_pair]]] for node in (a, b))
            )
            component = _node_components(tries, root[dense_ids])
        if not is_leaf_pair.all():
            stack.append(tries.child_pairs(a[~is_leaf_pair], b[~is_leaf_pair]))
    non_root_idx = np.flatnonzero(root != np.arange(len(ids)))
    return pa.table({"high": ids[non_root_idx], "low": ids[root[non_root_idx]]})


def _node_components(tries: _Tries, labels: np.ndarray) -> np.ndarray:
    """Return the component label shared by all leaves under each node, or -1 if they differ."""
    change_counts = lengths_to_offsets(labels[1:] != labels[:-1])
    return np.where(
        change_counts[tries.first] == change_counts[tries.last], labels[tries.first], -1
    )


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``(a, b)`` with union-find and return each element's smallest connected element."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root
