"""Check that sketch error bounds hold on inputs much larger than the sketch size."""

import numpy as np
import pytest
from pytest import approx

from dipsift.operators.profile import approx_cardinalities, approx_quantiles


@pytest.fixture(scope="module")
def large(spark):
    return spark.range(200_000, numPartitions=7).selectExpr(
        "double(id) AS rising",
        "exp(8 * randn(1)) AS heavy_tail",
        "double(id % 1000) AS repeating",
    )


def test_approx_quantiles_are_within_rank_error_bound(large):
    values = large.toPandas()
    for feature, pct, n_values, quantile in approx_quantiles(
        large, large.columns
    ).collect():
        assert n_values == len(values)
        assert np.mean(values[feature] < quantile) <= pct / 100 + 0.001
        assert np.mean(values[feature] <= quantile) >= pct / 100 - 0.001


def test_approx_cardinalities_are_within_tolerance(large):
    estimates = {
        row.column_name: row.n_distinct for row in approx_cardinalities(large).collect()
    }
    assert estimates == approx(
        {"rising": 200_000, "heavy_tail": 200_000, "repeating": 1000}, 0.03
    )
