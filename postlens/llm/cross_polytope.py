"""Cross-polytope locality-sensitive hashing (LSH) of vectors, with multiprobe support.

See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).
"""

from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to rows whose length is a power of two."""
    num_vectors, dim = vectors.shape
    for _ in range(dim.bit_length() - 1):
        even, odd = vectors[:, ::2], vectors[:, 1::2]
        vectors = np.empty((num_vectors, dim))
        np.add(even, odd, out=vectors[:, : dim // 2])
        np.subtract(even, odd, out=vectors[:, dim // 2 :])
    return vectors / np.sqrt(dim)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables that assign a vector to a cell by its nearest signed axis under random rotations.

    ``signs`` holds a random diagonal for each table, rotation and round. Rotation r uses only its
    first ``axes[r]`` axes. Cell IDs are unique across all tables.
    """

    centre: np.ndarray
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, centre: np.ndarray, tables: int, cells: int, seed: int
    ) -> "CrossPolytopeHash":
        """Create random hash tables with at least ``cells`` cells each, centred on ``centre``."""
        padded_dim = 1 << (len(centre) - 1).bit_length()
        axes = []
        while cells > 1 or not axes:
            axes.append(min(padded_dim, max(-(-cells // 2), 1)))
            cells = -(-cells // (2 * axes[-1]))
        shape = (tables, len(axes), _ROTATION_ROUNDS, padded_dim)
        return cls(
            centre, np.random.default_rng(seed).choice([-1.0, 1.0], shape), tuple(axes)
        )

    @property
    def cells_per_table(self) -> int:
        """The number of cells in one table."""
        return int(np.prod([2 * num_axes for num_axes in self.axes]))

    def cells(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return each vector's top ``num_probes`` cells per table, starting with its own cell.

        The cost of an axis is its squared gap to the nearest axis: the higher the cost, the less
        likely a neighbour hashes to it. Costs are summed over a table's rotations.
        """
        unit_vectors = self._directions(vectors)
        cells_by_table = []
        for table_idx, rotations in enumerate(self.signs):
            cells = np.full((len(unit_vectors), 1), table_idx)
            costs = np.zeros((len(unit_vectors), 1))
            for num_axes, diagonals in zip(self.axes, rotations):
                rotated = unit_vectors
                for diagonal in diagonals:
                    rotated = hadamard_transform(rotated * diagonal)
                projections = np.hstack([rotated[:, :num_axes], -rotated[:, :num_axes]])
                axis_costs = np.square(
                    projections.max(axis=1, keepdims=True) - projections
                )
                cells, costs = _extend_partial_cells(
                    cells, costs, axis_costs, num_probes
                )
            cells_by_table.append(cells)
        return np.hstack(cells_by_table)

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        centred = np.zeros((len(vectors), self.signs.shape[-1]))
        centred[:, : len(self.centre)] = vectors - self.centre
        norms = np.linalg.norm(centred, axis=1, keepdims=True)
        return centred / np.where(norms > 0, norms, 1)


def _extend_partial_cells(
    cells: np.ndarray, costs: np.ndarray, axis_costs: np.ndarray, num_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend cost-sorted partial cells by one axis and keep the ``num_probes`` cheapest."""
    if num_probes == 1:
        return (
            cells * axis_costs.shape[1] + axis_costs.argmin(axis=1, keepdims=True),
            costs,
        )
    axis_order = np.argsort(axis_costs, axis=1, kind="stable")
    # Prune by rank: the i-th cheapest cell with the j-th cheapest axis costs at least as much as
    # i * j combinations.
    ranks = np.outer(
        np.arange(1, cells.shape[1] + 1), np.arange(1, axis_costs.shape[1] + 1)
    )
    cell_rank, axis_rank = np.nonzero(ranks <= num_probes)
    axes = axis_order[:, axis_rank]
    cells = cells[:, cell_rank] * axis_costs.shape[1] + axes
    costs = costs[:, cell_rank] + np.take_along_axis(axis_costs, axes, axis=1)
    top_idx = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
    return np.take_along_axis(cells, top_idx, axis=1), np.take_along_axis(
        costs, top_idx, axis=1
    )
