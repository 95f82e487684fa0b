"""Cores: the dense centres of large clusters of near-duplicate vectors.

Two vectors within half the threshold angle of the same centre are within the threshold angle of
each other. All members of a core are therefore linked and can be counted without being compared.
"""

import math
from dataclasses import dataclass

import numpy as np

from dipsift.llm.multi_index import normalize_vectors

# A cluster needs _MIN_MEMBERS of the _SAMPLE_ROWS sampled vectors to get a core (at most 500 cores).
_MIN_MEMBERS, _SAMPLE_ROWS = 4, 2000

# Prevents rounding error from admitting a vector just outside a core.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Cores:
    """Unit-length core `centres` and the minimum cosine similarity required for membership."""

    centres: np.ndarray
    min_cosine: float

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's 1-based core ID, or 0 if it belongs to no core."""
        cosines = normalize_vectors(vectors) @ self.centres.T
        return (
            np.insert(cosines, 0, self.min_cosine, axis=1)
            .argmax(axis=1)
            .astype(np.int32)
        )


def find_cores(sample: np.ndarray, threshold: float) -> Cores:
    """Find the cores of clusters large enough to appear in a random sample, largest first."""
    unit_vectors = normalize_vectors(sample[:_SAMPLE_ROWS])
    is_neighbour = unit_vectors @ unit_vectors.T >= threshold
    n_neighbours = is_neighbour.sum(axis=1)
    centres = unit_vectors[:0]
    while n_neighbours.max() >= _MIN_MEMBERS:
        members = np.flatnonzero(is_neighbour[n_neighbours.argmax()])
        centres = np.vstack([centres, unit_vectors[members].mean(axis=0)])
        n_neighbours -= is_neighbour[:, members].sum(axis=1)
        is_neighbour[:, members] = False
    return Cores(normalize_vectors(centres), math.sqrt((1 + threshold) / 2) + _MARGIN)
