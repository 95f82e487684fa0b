"""An inverted multi-index over L2-normalized vectors.

Based on Babenko and Lempitsky, "The Inverted Multi-Index" (CVPR 2012). Each unit vector is split
into two subvectors with separate codebooks, and a cell is a pair of codewords, one from each. Two
small codebooks thus provide enough cells for a large table, and the squared distance to a cell is
the sum of two precomputed subvector distances.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_KMEANS_STEPS = 8

# Limits the number of entries in a single distance matrix.
_BLOCK_ENTRIES = 2**20


@dataclass(frozen=True)
class MultiIndex:
    """An index that assigns each vector to its nearest cell and probes the `n_probes` nearest."""

    codebooks: tuple[np.ndarray, np.ndarray]
    n_probes: int = 1

    @property
    def n_cells(self) -> int:
        """The total number of cells in the grid."""
        return len(self.codebooks[0]) ** 2

    def widened(self) -> "MultiIndex":
        """Return a copy of the index with 25% more probes, capped at `n_cells`."""
        return replace(
            self, n_probes=min(math.ceil(1.25 * self.n_probes), self.n_cells)
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, nearest first."""
        blocks = split_row_blocks(normalize_vectors(vectors), len(self.codebooks[0]))
        return np.concatenate([self._traverse(block) for block in blocks])

    def _traverse(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over all inputs.

        With both codebooks sorted by distance, the next nearest cell is the first unvisited cell in
        one of the grid's rows. `frontier` holds the distances to those cells.
        """
        distances = list(
            map(_distances, _split_subvectors(unit_vectors), self.codebooks)
        )
        orders = [np.argsort(dists, axis=1)[:, : self.n_probes] for dists in distances]
        row_dists, col_dists = (
            np.take_along_axis(*pair, axis=1) for pair in zip(distances, orders)
        )
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        vec_idx = np.arange(len(unit_vectors))
        frontier = row_dists + col_dists[:, :1]
        n_visited = np.zeros(row_dists.shape, np.intp)
        cells = np.empty((len(unit_vectors), self.n_probes), np.int32)
        for probe in range(self.n_probes):
            row = frontier.argmin(axis=1)
            column = n_visited[vec_idx, row]
            cells[:, probe] = orders[0][vec_idx, row] * len(self.codebooks[1])
            cells[:, probe] += orders[1][vec_idx, column]
            n_visited[vec_idx, row] += 1
            frontier[vec_idx, row] = (
                row_dists[vec_idx, row] + col_dists[vec_idx, column + 1]
            )
        return cells


def fit_multi_index(
    sample: np.ndarray, n_cells: int, threshold: float, recall: float, seed: int = 0
) -> MultiIndex:
    """Fit codebooks for about `n_cells` cells and tune probes to reach `recall` at `threshold`.

    Pairs right at the threshold are the hardest to find and rarely occur in a sample. They are
    synthesized by rotating each sampled vector towards another by the threshold angle.
    """
    rng = np.random.default_rng(seed)
    unit_vectors = normalize_vectors(sample)
    n_codewords = max(1, min(math.ceil(math.sqrt(n_cells)), len(unit_vectors) // 16))
    index = MultiIndex(
        tuple(
            _kmeans(half, n_codewords, rng) for half in _split_subvectors(unit_vectors)
        )
    )

    unit_vectors = unit_vectors[rng.integers(len(unit_vectors), size=2000)]
    tangents = np.roll(unit_vectors, 1, axis=0) + rng.normal(
        0, 1e-3, unit_vectors.shape
    )
    tangents = normalize_vectors(
        tangents - unit_vectors * (tangents * unit_vectors).sum(axis=1, keepdims=True)
    )
    rotated = threshold * unit_vectors + math.sqrt(1 - threshold**2) * tangents
    while (
        is_candidate_pair(index.probes(unit_vectors), index.probes(rotated)).mean()
        < recall
    ):
        index = index.widened()
    return index


def probes_home_cell(probes: np.ndarray, other_probes: np.ndarray) -> np.ndarray:
    """Return whether the first vector of each pair probes the second vector's assigned cell."""
    return (probes == other_probes[:, :1]).any(axis=1)


def is_candidate_pair(probes: np.ndarray, other_probes: np.ndarray) -> np.ndarray:
    """Return whether either vector of each pair probes the other's assigned cell."""
    return probes_home_cell(probes, other_probes) | probes_home_cell(
        other_probes, probes
    )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to doubles and scale them exactly by powers of 2 so squaring cannot overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(float), -exponents)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors, leaving zero vectors unchanged."""
    scaled = rescale_vectors(vectors)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def split_row_blocks(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Split rows into blocks to limit the size of a matrix product with `n_columns` columns."""
    return np.array_split(rows, 1 + len(rows) * n_columns // _BLOCK_ENTRIES)


def _split_subvectors(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(unit_vectors, 2, axis=1)


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _kmeans(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = rng.choice(points, n_codewords, replace=False)
    for _ in range(_KMEANS_STEPS):
        blocks = split_row_blocks(points, n_codewords)
        nearest = np.concatenate(
            [_distances(block, codebook).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(nearest, minlength=n_codewords)[:, None]
        np.add.at(sums, nearest, points)
        np.divide(sums, counts, out=codebook, where=counts > 0)
    return codebook
