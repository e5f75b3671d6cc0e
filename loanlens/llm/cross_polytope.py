"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

A unit vector is randomly rotated and hashed to its nearest signed axis. Three rounds of random
sign flips and a fast Hadamard transform approximate the rotation in O(d log d) time.
"""

import math

import numpy as np

from loanlens.llm.arrays import random_uint64

_TRANSFORMS = 3


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column (of power-of-two length)."""
    result = matrix / math.sqrt(len(matrix))
    stride = 1
    result = np.ascontiguousarray(result)
    while stride < len(result):
        pairs = result.reshape(len(result) // (2 * stride), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return result


def _top_k(
    scores: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` highest scores in each row and their labels."""
    if scores.shape[1] <= k:
        return scores, labels
    top_indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.take_along_axis(scores, top_indices, 1), np.take_along_axis(
        labels, top_indices, 1
    )


class CrossPolytopeHash:
    """Hash vectors into ``tables`` independent LSH tables with at least ``cells`` cells each.

    A single polytope has two cells per padded dimension. If more cells are needed, several
    polytopes are combined, and the last one may use only a subset of the axes.
    """

    def __init__(self, dimensions: int, cells: int, tables: int, seed: int = 0):
        self.width = 1 << max(dimensions - 1, 0).bit_length()
        self._axes, self.cells = [self.width], 2 * self.width
        while self.cells < cells:
            self._axes.append(min(self.width, math.ceil(cells / self.cells / 2)))
            self.cells *= 2 * self._axes[-1]
        shape = (tables, len(self._axes), _TRANSFORMS, self.width, 1)
        random_bits = random_uint64(math.prod(shape), seed) & np.uint64(1)
        self._signs = (1.0 - 2.0 * random_bits).reshape(shape)

    def _nearest_cells(
        self, unit_vectors: np.ndarray, polytopes: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each vector's top ``k`` cells, scored by summed projections on the signed axes."""
        num_vectors = unit_vectors.shape[1]
        scores = np.zeros((num_vectors, 1))
        cells = np.zeros((num_vectors, 1), np.int64)
        for num_axes, transforms in zip(self._axes, polytopes):
            rotated = unit_vectors
            for signs in transforms:
                rotated = hadamard(rotated * signs)
            projections = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            projections, vertices = _top_k(
                projections,
                np.broadcast_to(np.arange(2 * num_axes), projections.shape),
                k,
            )
            scores, cells = _top_k(
                (scores[:, :, None] + projections[:, None, :]).reshape(num_vectors, -1),
                (cells[:, :, None] * 2 * num_axes + vertices[:, None, :]).reshape(
                    num_vectors, -1
                ),
                k,
            )
        return cells

    def probe(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest cells per table for each row of length ``width``.

        Cell IDs are unique across tables. A single probe returns the cells the vector hashes to.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.ascontiguousarray(
            (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).T
        )
        return np.hstack(
            [
                table_index * self.cells
                + self._nearest_cells(unit_vectors, polytopes, num_probes)
                for table_index, polytopes in enumerate(self._signs)
            ]
        )
