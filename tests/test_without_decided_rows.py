"""Tests that reports keep their rows, with zero or null statistics, when all objects are candidates."""

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from dipsift.catalog import CANDIDATE, CLASS_COLUMN
from dipsift.queries import features, jobs, profiling, scoring, streams, training

# Maps each query to its expected row count and the column values expected in every row.
EXPECTED = {
    jobs.clean_catalog_job: (0, {}),
    profiling.describe_columns: (56, {"n_values": 0, "mean": None, "min_text": None}),
    profiling.column_cardinality: (78, {"n_distinct": 0}),
    profiling.flag_leakage: (5, {"tn": 0, "tp": 0, "accuracy": None}),
    profiling.feature_auc: (55, {"n_positive": 0, "n_negative": 0, "auc": None}),
    profiling.feature_correlations: (1485, {"correlation": None}),
    features.fit_scaler: (55, {"n_rows": 0, "mean": None, "stddev": 0}),
    features.standardize_features: (0, {}),
    features.validate_features: (0, {}),
    training.leaky_flag_comparison: (2, {"n_train": 0, "n_test": 0, "accuracy": None}),
    scoring.model_auc: (1, {"n_positive": 0, "auc": None}),
    scoring.approx_auc: (6, {"n_negative": 0, "auc": None}),
    scoring.threshold_sweep: (99, {"fp": 0, "fn": 0, "tpr": None, "accuracy": None}),
    scoring.model_optimality: (26, {"gradient": None, "violation": None}),
    streams.stream_scaler: (
        55,
        {"n_rows": 0, "mean": None, "stddev": 0, "is_constant": False},
    ),
    streams.stream_model_update: (0, {}),
}


@pytest.fixture(scope="module")
def undecided_dir(odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("undecided")
    shutil.copytree(f"{odd_dir}/saved_models.parquet", folder / "saved_models.parquet")
    for name in ("koi_catalog.parquet", "koi_deliveries.parquet"):
        candidates = pq.read_table(f"{odd_dir}/{name}").filter(
            pc.field(CLASS_COLUMN) == CANDIDATE
        )
        pq.write_table(candidates, folder / name)
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_output_without_labeled_rows(spark, undecided_dir, query):
    n_rows, expected = EXPECTED[query]
    rows = query(spark, undecided_dir).collect()
    assert [{name: row[name] for name in expected} for row in rows] == [
        expected
    ] * n_rows


def test_training_fails_without_labeled_rows(spark, undecided_dir):
    with pytest.raises(ValueError, match="no training rows"):
        jobs.train_job_parquet(spark, undecided_dir)
