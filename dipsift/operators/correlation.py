"""Pearson correlations between features, computed in a single pass without shuffling rows."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dipsift.literal import create_literal_df
from dipsift.operators.partials import Summary, feature_matrix, reduce_batches


def compute_correlations(
    examples: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per feature pair, with a null correlation if either feature is constant."""
    n_features = len(feature_names)
    moments = reduce_batches(
        examples.select("features"), _cross_moments, _merge_cross_moments
    )
    products = np.zeros((n_features, n_features)) if moments is None else moments[-1]
    norms = np.sqrt(np.diag(products))

    def correlation(i: int, j: int) -> float | None:
        if not (norms[i] and norms[j]):
            return None
        return float(np.clip(products[i, j] / norms[i] / norms[j], -1, 1))

    rows = [
        (feature_names[i], feature_names[j], correlation(i, j))
        for i, j in combinations(range(n_features), 2)
    ]
    schema = "feature_a string, feature_b string, correlation double"
    return create_literal_df(examples.sparkSession, rows, schema)


def _cross_moments(batch: pa.RecordBatch) -> Summary:
    """Return the batch's row count, feature means and centred cross products."""
    values = feature_matrix(batch)
    # Shift by the first row so constant features are exactly 0 and accumulate no rounding error.
    offsets = values - values[0]
    mean_offset = offsets.mean(axis=0)
    offsets -= mean_offset
    return len(values), values[0] + mean_offset, offsets.T @ offsets


def _merge_cross_moments(first: Summary, second: Summary) -> Summary:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (n_first, mean_first, products_first), (n_second, mean_second, products_second) = (
        first,
        second,
    )
    n_rows = n_first + n_second
    delta = mean_second - mean_first
    products = (
        products_first
        + products_second
        + np.outer(delta, delta) * (n_first * n_second / n_rows)
    )
    return n_rows, mean_first + delta * (n_second / n_rows), products
