"""Bitmask-based random forest inference in a single compact column expression.

Each leaf covers a region of feature space, defined by one interval per feature. Each region is
assigned one bit. A row looks up a bitmask for each of its features and ANDs them; the bits that
remain set identify the leaves it reaches (based on Lucchese et al., "QuickScorer", 2015). Nested
conditionals would give the same result, but Spark would have to plan and compile thousands of them
for every query and every micro-batch.
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens import schemas
from postlens.functions.constants import constant_array

# Mask tables have one row per distinct split condition, so forests over this limit are not inlined.
MAX_DISTINCT_TESTS = 1_000
# Features are merged into one lookup table while their bin combinations stay within this limit.
_MAX_BINS_PER_LOOKUP = 128

LEAF_COLUMNS = ("tree_no", "node_no", "node_class", "positive_share")


class _BinLookup(NamedTuple):
    """A SQL expression for a row's bin index, and a bin-by-region membership matrix."""

    bin: str
    within: np.ndarray


class LeafMasks:
    """Builds inference expressions for a forest from collected ``schemas.FOREST_NODE`` rows."""

    def __init__(self, nodes: Sequence[NamedTuple], features: Sequence[str]):
        self._features = features
        # Sort so that parents precede their children.
        self._nodes = {(node.tree_no, node.node_no): node for node in sorted(nodes)}

    @cached_property
    def positive_votes(self) -> Column:
        """The number of trees that predict class 1 for a row; null if any feature is null."""
        positive_keys = {
            key for key, n in self._nodes.items() if n.is_leaf and n.node_class == 1
        }
        # Collapse two positive siblings into their parent, which needs only one bit.
        for tree_no, node_no in reversed(self._nodes):
            children = {(tree_no, 2 * node_no), (tree_no, 2 * node_no + 1)}
            if children <= positive_keys:
                positive_keys -= children
                positive_keys.add((tree_no, node_no))
        mask = self._mask_of(sorted(positive_keys))
        return F.aggregate(mask, F.lit(0), lambda acc, word: acc + F.bit_count(word))

    def leaves_reached(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the reached leaf's ``LEAF_COLUMNS`` per row and tree."""
        leaves = {key: node for key, node in self._nodes.items() if node.is_leaf}

        def get_leaf_column(name: str) -> Column:
            values = [getattr(leaf, name) for leaf in leaves.values()]
            return constant_array(values, schemas.FOREST_NODE[name])[
                F.expr("64 * word_no + bit")
            ]

        return (
            df.withColumn("reached", self._mask_of(list(leaves)))
            .selectExpr(*keep, "posexplode_outer(reached) AS (word_no, word)")
            .selectExpr("*", "explode(sequence(0, 63)) AS bit")
            .filter("bit_get(word, bit) = 1")
            .select(
                *keep, *(get_leaf_column(name).alias(name) for name in LEAF_COLUMNS)
            )
        )

    def _mask_of(self, keys: Sequence[tuple[int, int]]) -> Column:
        """Build a mask of 64-bit words with bit ``n`` set if a row reaches node ``keys[n]``."""
        num_features = len(self._features)
        lower = np.full((num_features, len(keys)), -np.inf)
        upper = np.full((num_features, len(keys)), np.inf)
        for i, (tree_no, node_no) in enumerate(keys):
            while node_no > 1:
                node_no, is_right_child = divmod(node_no, 2)
                parent = self._nodes[tree_no, node_no]
                bounds, tighten = (lower, max) if is_right_child else (upper, min)
                bounds[parent.feature_no, i] = tighten(
                    bounds[parent.feature_no, i], parent.threshold
                )

        lookups: list[_BinLookup] = []
        for lookup in map(_build_feature_lookup, self._features, lower, upper):
            if (
                lookups
                and len(lookups[-1].within) * len(lookup.within) <= _MAX_BINS_PER_LOOKUP
            ):
                lookup = _combine_lookups(lookups.pop(), lookup)
            lookups.append(lookup)
        return reduce(
            lambda left, right: F.zip_with(left, right, lambda a, b: a.bitwiseAND(b)),
            map(_lookup_mask_words, lookups),
        )


def _build_feature_lookup(
    name: str, above: np.ndarray, up_to: np.ndarray
) -> _BinLookup:
    # No threshold falls inside a bin, so testing the bin's upper edge is sufficient.
    edges = np.unique(np.concatenate([above[np.isfinite(above)], up_to, [np.inf]]))
    cases = " ".join(
        f"WHEN `{name}` <= double('{edge}') THEN {n}" for n, edge in enumerate(edges)
    )
    return _BinLookup(
        f"CASE {cases} END", (above < edges[:, None]) & (edges[:, None] <= up_to)
    )


def _combine_lookups(first: _BinLookup, second: _BinLookup) -> _BinLookup:
    membership = np.concatenate([row & second.within for row in first.within])
    return _BinLookup(
        f"({first.bin}) * {len(second.within)} + {second.bin}", membership
    )


def _lookup_mask_words(lookup: _BinLookup) -> Column:
    padded = np.pad(lookup.within, [(0, 0), (0, 64 - lookup.within.shape[1] % 64)])
    words = np.packbits(padded, axis=1, bitorder="little").view("<i8")
    return F.get(constant_array(words.tolist(), "ARRAY<BIGINT>"), F.expr(lookup.bin))
