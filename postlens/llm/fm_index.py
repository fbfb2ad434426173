"""A compressed FM-index over the passages of one shard, with vectorised batch queries.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Ohlebusch,
Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
Indexes" (2010).
"""

import numpy as np

from postlens.llm.words import lengths_to_offsets


class RankBitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in ``at``."""
        word_idx = at >> 6
        remaining_bits = self._words.take(word_idx) >> (at & 63).view(np.uint64)
        return self._ones_through.take(word_idx) - np.bitwise_count(remaining_bits)


class WaveletTree:
    """A wavelet tree over the symbols 0 to k - 1, each of which must occur in the sequence.

    Nodes are balanced by symbol frequency rather than alphabet size, so frequent symbols are near
    the root and the encoded size is close to the entropy. The bits of all nodes are stored in one
    bit vector in level order.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        levels, sizes, splits, children = [], [], [], []
        num_nodes = 1
        self._depth = np.zeros(len(self.smaller), np.uint8)
        while len(low):
            size = self.smaller[high] - self.smaller[low]
            split = np.searchsorted(self.smaller, self.smaller[low] + size // 2)
            split = split.clip(low + 1, high - 1)
            is_right = sequence >= np.repeat(split, size)
            levels.append(is_right)
            sizes.append(size)
            splits.append(split)

            low = np.append(low, split)
            high = np.append(split, high)
            is_internal = high - low > 1
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T
            )
            num_nodes += is_internal.sum()
            self._depth[low[~is_internal]] = len(levels)
            needs_split = np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            sequence = np.append(sequence[~is_right], sequence[is_right])[needs_split]
            low, high = low[is_internal], high[is_internal]
        self._bits = RankBitVector(np.concatenate(levels))
        self._start = lengths_to_offsets(np.concatenate(sizes))
        self._ones_before = self._bits.rank(self._start)
        self._split = np.concatenate(splits)
        self._child = np.concatenate(children).ravel()

    @property
    def bits(self) -> int:
        """The size of the encoded sequence in bits."""
        return int(self._start[-1])

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position, for each row of ``at``."""
        # Sort by depth so that symbols that have not reached their leaf form a trailing slice.
        depths = self._depth.take(symbols)
        depth_order = np.argsort(depths, kind="stable")
        symbols, node = symbols.take(depth_order), np.zeros(len(symbols), np.int64)
        active_ranks = sorted_ranks = at.take(depth_order, axis=-1)
        for num_done in np.bincount(depths)[:-1]:
            symbols = symbols[num_done:]
            node = node[num_done:]
            active_ranks = active_ranks[..., num_done:]
            ones = self._bits.rank(self._start.take(node) + active_ranks)
            ones -= self._ones_before.take(node)
            is_right = symbols >= self._split.take(node)
            active_ranks -= ones
            active_ranks += is_right * (ones - active_ranks)
            node = self._child.take(2 * node + is_right)
        ranks = np.empty_like(at)
        ranks[..., depth_order] = sorted_ranks
        return ranks


class MinSegmentTree:
    """A segment tree for range-minimum and nearest-smaller-value queries."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << (len(values) - 1).bit_length()
        self._tree = np.full(2 * self._leaves, np.iinfo(values.dtype).max, values.dtype)
        self._tree[self._leaves :][: len(values)] = values
        width = self._leaves
        while width := width // 2:
            children = self._tree[2 * width : 4 * width]
            self._tree[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self._tree[self._leaves + at]

    def any_below(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``low:high`` contains a value less than its ``bound``."""
        found = np.zeros(len(low), bool)
        active_idx = np.flatnonzero(low < high)
        first = low[active_idx] + self._leaves
        last = high[active_idx] + self._leaves - 1
        while len(active_idx):
            found[active_idx] = is_below = (
                np.minimum(self._tree[first], self._tree[last]) < bound[active_idx]
            )
            first, last = (first + 1) >> 1, (last - 1) >> 1
            is_active = ~is_below & (first <= last)
            active_idx = active_idx[is_active]
            first = first[is_active]
            last = last[is_active]
        return found

    def nearest_smaller(self, at: np.ndarray, step: int) -> np.ndarray:
        """Return the nearest position with a smaller value, to the left (step -1) or right (1).

        Such a position must exist.
        """
        tree = self._tree
        bound = self[at]
        node = at + self._leaves
        near_side = int(step < 0)
        active_idx = np.arange(len(at))
        while len(active_idx):
            adjacent = node[active_idx] + step
            node[active_idx] = np.where(
                adjacent & 1 == near_side, adjacent >> 1, adjacent
            )
            active_idx = active_idx[tree[node[active_idx]] >= bound[active_idx]]
        active_idx = np.flatnonzero(node < self._leaves)
        while len(active_idx):
            near_child = 2 * node[active_idx] + near_side
            node[active_idx] = np.where(
                tree[near_child] < bound[active_idx], near_child, near_child + step
            )
            active_idx = active_idx[node[active_idx] < self._leaves]
        return node - self._leaves


class FMIndex:
    """An FM-index over concatenated passages of the symbols 0 to k - 1.

    ``order_keys`` has one key per position and determines which of two occurrences is earlier. The
    index stores only the Burrows-Wheeler transform, the longest common prefix (LCP) array and the
    order keys of the sorted suffixes. The text and suffix array are discarded.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, order_keys: np.ndarray
    ):
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._common = MinSegmentTree(
            np.r_[-1, lcp, -1].astype(np.min_scalar_type(-1 - lcp.max()))
        )
        self._places = MinSegmentTree(
            np.insert(order_keys, offsets[1:], 0)[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        order_keys: np.ndarray,
        threshold: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest match with a smaller order key at each query position.

        All query passages are scanned right to left in lockstep. A match is extended one symbol to
        the left if the index has an earlier occurrence of the longer substring, and is otherwise
        shortened from the right. Once no match in the rest of a passage can reach ``threshold``,
        its remaining positions are skipped and get length 0.
        """
        lengths = np.zeros(len(symbols), np.int32)
        starts, at = offsets[:-1], offsets[1:] - 1
        low, high, match_len = (
            np.zeros_like(at),
            np.full_like(at, self._size),
            np.zeros_like(at),
        )
        while (
            is_active := (at >= starts) & (at - starts + 1 + match_len >= threshold)
        ).any():
            starts, at, low, high, match_len = (
                v[is_active] for v in (starts, at, low, high, match_len)
            )
            new_low, new_high = self._prepend(symbols[at] + 1, low, high)
            can_extend = self._places.any_below(new_low, new_high, order_keys[at])
            must_shorten = ~can_extend & (match_len > 0)
            low, high = np.where(can_extend, new_low, low), np.where(
                can_extend, new_high, high
            )
            match_len += can_extend
            low[must_shorten], high[must_shorten], match_len[must_shorten] = (
                self._widen(low[must_shorten], high[must_shorten])
            )
            lengths[at] = match_len
            at -= ~must_shorten
        return lengths

    def _prepend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run one backward search step, prepending a symbol to the match for each ``low:high``."""
        ranks = self._transform.rank(symbols, np.array([low, high]))
        return self._transform.smaller[symbols] + ranks

    def _widen(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the parent LCP interval of ``low:high`` and its common prefix length."""
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        nearest_smaller = self._common.nearest_smaller
        return (
            nearest_smaller(boundary, -1),
            nearest_smaller(boundary, 1),
            self._common[boundary],
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each 0 terminates a passage and acts as a unique sentinel, so no common prefix spans passages.
    """
    sentinel_counts = np.cumsum(text == 0)
    rank = np.where(text == 0, sentinel_counts, sentinel_counts[-1] + text) - 1
    ranks_by_level = []
    while rank.max() < len(text) - 1:
        prefix_len = 1 << len(ranks_by_level)
        ranks_by_level.append(rank.astype(np.int32))
        rank = np.unique(
            rank * len(text) + np.roll(rank, -prefix_len), return_inverse=True
        )[1]
    suffix_array = np.argsort(rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp
