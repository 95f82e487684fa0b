"""Brute-force, in-memory reference implementations of model fitting and metrics."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dipsift.catalog import CLASS_COLUMN, FALSE_POSITIVE, KEY_COLUMN, MEASURES


@dataclass(frozen=True)
class Examples:
    """A standardized design matrix with a leading intercept column, plus labels and keys."""

    design: np.ndarray
    labels: np.ndarray
    keys: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "Examples":
        return Examples(self.design[rows], self.labels[rows], self.keys[rows])

    def __len__(self) -> int:
        return len(self.labels)

    def draws(self, seed: int) -> np.ndarray:
        digests = (
            hashlib.md5(f"{seed}:{key}".encode()).hexdigest() for key in self.keys
        )
        return np.array([int(digest[:8], 16) / 2**32 for digest in digests])

    def margins(self, params: Sequence[float]) -> np.ndarray:
        return (self.design * params).sum(axis=1)

    def objective(self, params: Sequence[float], reg_param: float) -> float:
        margins = self.margins(params)
        log_loss = np.mean(np.logaddexp(0, margins) - self.labels * margins)
        return log_loss + reg_param * np.abs(params[1:]).sum()

    def optimum(self, reg_param: float) -> np.ndarray:
        """Find the optimal parameters by accelerated proximal gradient descent (FISTA)."""
        step_size = 4 * len(self) / np.linalg.norm(self.design, 2) ** 2
        thresholds = np.r_[0, np.full(self.design.shape[1] - 1, step_size * reg_param)]
        params = lookahead = np.zeros(self.design.shape[1])
        for iteration in range(2000):
            residuals = sigmoid(self.design @ lookahead) - self.labels
            updated = lookahead - step_size * (residuals @ self.design) / len(self)
            previous = params
            params = np.sign(updated) * np.maximum(np.abs(updated) - thresholds, 0)
            lookahead = params + iteration / (iteration + 3) * (params - previous)
        return params

    def minimum(self, reg_param: float) -> float:
        return self.objective(self.optimum(reg_param), reg_param)

    def area(self, params: Sequence[float]) -> float | None:
        return pairwise_roc_auc(self.margins(params), self.labels)

    def accuracy(self, params: Sequence[float]) -> float:
        return np.mean((self.margins(params) > 0) == self.labels)


def build_examples(
    table: pa.Table,
    feature_names: Sequence[str] = MEASURES,
    scaled_by: np.ndarray | slice = slice(None),
) -> Examples:
    """Build zero-imputed examples, standardized using the statistics of the `scaled_by` rows."""
    features = np.nan_to_num(
        np.array([table[name].to_pylist() for name in feature_names], float).T
    )
    return Examples(
        build_design_matrix(features, scaled_by),
        extract_labels(table),
        table[KEY_COLUMN].to_numpy(),
    )


def build_design_matrix(
    features: np.ndarray, scaled_by: np.ndarray | slice = slice(None)
) -> np.ndarray:
    fit_rows = features[scaled_by]
    stddevs = np.where(
        np.ptp(fit_rows, axis=0) > 0, fit_rows.std(axis=0, ddof=1), np.inf
    )
    return np.c_[np.ones(len(features)), (features - fit_rows.mean(axis=0)) / stddevs]


def extract_labels(table: pa.Table) -> np.ndarray:
    return np.array(
        [
            class_name == FALSE_POSITIVE
            for class_name in table[CLASS_COLUMN].to_pylist()
        ],
        float,
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def pairwise_roc_auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair. Ties count as half."""
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    concordance = (positives > negatives) + (positives == negatives) / 2
    return concordance.mean() if concordance.size else None
