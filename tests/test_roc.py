"""Check ROC AUC against a brute-force pairwise reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from dipsift.operators.roc import approx_areas, exact_areas
from tests.brute_force import pairwise_roc_auc

N_ROWS = 1500


@pytest.fixture(scope="module")
def curves():
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=N_ROWS).astype(float)
    continuous_scores = labels + rng.normal(size=N_ROWS)
    return [
        (continuous_scores, labels),
        (continuous_scores.round(), labels),
        (
            np.where(
                rng.random(N_ROWS) < 0.6,
                rng.choice([0.0, -0.0], N_ROWS),
                continuous_scores,
            ),
            labels,
        ),
        (np.full(N_ROWS, 3.0), labels),
        (1e6 + 1e-6 * continuous_scores, labels),
        (-1e300 * continuous_scores, labels),
        (continuous_scores, np.ones(N_ROWS)),
    ]


@pytest.fixture
def scores(spark, configure, curves):
    values, labels = map(np.concatenate, zip(*curves))
    table = pa.table(
        {"curve": np.arange(len(values)) // N_ROWS, "score": values, "label": labels}
    )
    # Simulate a large table with multiple tasks, each processing multiple Arrow batches.
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    return spark.createDataFrame(table)


@pytest.mark.parametrize("areas, error", [(exact_areas, 1e-15), (approx_areas, 0.002)])
def test_auc_matches_pairwise_reference(scores, curves, areas, error):
    rows = sorted(areas(scores).collect())
    for row, (values, labels) in zip(rows, curves, strict=True):
        assert (row.n_positive, row.n_negative) == (labels.sum(), N_ROWS - labels.sum())
        assert row.auc == approx(pairwise_roc_auc(values, labels), abs=error)


@pytest.mark.parametrize("areas", [exact_areas, approx_areas])
def test_auc_returns_no_rows_for_empty_input(scores, areas):
    assert areas(scores.filter("curve < 0")).collect() == []
