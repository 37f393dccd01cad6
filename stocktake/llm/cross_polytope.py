"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., NeurIPS 2015).

Each hash function rotates a unit vector and returns the nearest signed axis. The random rotation is
approximated by three rounds of random sign flips and fast Hadamard transforms. A table's bucket key
concatenates several hashes, the last of which may use only a subset of the axes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns whose length is a power of two."""
    dimension, count = columns.shape
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(dimension >> level + 1, 2, count << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimension, count) / np.sqrt(dimension)


class CrossPolytopeLSH(NamedTuple):
    """LSH with `tables` hash tables of 2 ** `bits` buckets. A cell id encodes (table, bucket)."""

    dimension: int
    tables: int
    bits: int
    seed: int

    def _closeness(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the cosine similarities between vectors and signed axes for each hash in a table."""
        padded_dim = 1 << (self.dimension - 1).bit_length()
        columns = np.zeros((padded_dim, len(vectors)))
        columns[: self.dimension] = vectors.T / np.abs(vectors).max(axis=1)
        columns /= np.linalg.norm(columns, axis=0)
        rng = np.random.RandomState([self.seed, table])
        for bits_left in range(self.bits, 0, -padded_dim.bit_length()):
            rotated = columns
            for signs in rng.choice([-1.0, 1.0], (3, padded_dim, 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << bits_left - 1].T
            yield np.hstack([projections, -projections])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each table, with shape (vectors, tables)."""
        cells = np.tile(np.arange(self.tables), (len(vectors), 1))
        for table in range(self.tables):
            for cosines in self._closeness(vectors, table):
                cells[:, table] = cells[:, table] * cosines.shape[1] + cosines.argmax(
                    axis=1
                )
        return cells

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the cells most likely to contain neighbours, in order of increasing cost.

        The result has shape (vectors, tables, up to `n_probes`). An axis's cost is the squared
        difference between its cosine similarity and that of the nearest axis. A cell's cost is the
        sum over its hashes.
        """
        table_probes = []
        for table in range(self.tables):
            cells, costs = np.full((len(vectors), 1), table), np.zeros(
                (len(vectors), 1)
            )
            for cosines in self._closeness(vectors, table):
                axes = np.argsort(-cosines, axis=1, kind="stable")[:, :n_probes]
                top_cosines = np.take_along_axis(cosines, axes, axis=1)
                # The i-th best cell with the j-th best axis ranks behind at least i * j - 1 others.
                min_ranks = np.outer(
                    np.arange(costs.shape[1]) + 1, np.arange(axes.shape[1]) + 1
                )
                cell_idx, axis_idx = np.nonzero(min_ranks <= n_probes)
                cells = cells[:, cell_idx] * cosines.shape[1] + axes[:, axis_idx]
                costs = (
                    costs[:, cell_idx]
                    + ((top_cosines[:, :1] - top_cosines) ** 2)[:, axis_idx]
                )
                top_idx = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
                cells, costs = (
                    np.take_along_axis(arr, top_idx, axis=1) for arr in (cells, costs)
                )
            table_probes.append(cells)
        return np.stack(table_probes, axis=1)
