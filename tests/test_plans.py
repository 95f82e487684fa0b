"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from dipsift.operators.joins import get_latest_per_key
from dipsift.operators.scoring import score
from dipsift.queries import cleaning, features, inputs, profiling, scoring
from tests.support import get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.exclude_class,
        cleaning.fill_numeric,
        cleaning.error_bounds,
        cleaning.text_bounds,
        features.assemble_features,
        features.densify_vectors,
        features.standardize_features,
        features.random_split,
        features.hash_split,
    ],
)
def test_narrow_transformations_avoid_shuffles_sorts_and_udfs(spark, data_dir, query):
    assert not re.search(
        "Exchange|Sort|Python|Arrow|UDF", get_physical_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        profiling.shape_and_schema,
        profiling.missing_values,
        profiling.class_feature_summary,
        profiling.star_class_counts,
        profiling.approx_cardinality,
        features.fit_scaler,
        scoring.confusion_matrix,
        scoring.threshold_sweep,
    ],
)
def test_reports_use_single_scan_and_partial_aggregation(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("ReadSchema") == 1
    assert "partial_" in plan
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_class_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = get_physical_plan(features.hash_split(spark, data_dir))
    assert "PushedFilters: [Not(EqualNullSafe(koi_disposition,CANDIDATE))]" in plan
    assert get_scanned_columns(plan) == {"rowid", "koi_disposition"}


def test_scoring_prunes_unused_feature_columns(spark, data_dir):
    model = inputs.newest_classifier(spark, data_dir)
    active_features = {
        term.feature for term in model.terms if term.weight and term.spread
    }
    assert (
        get_scanned_columns(
            get_physical_plan(score(inputs.catalog(spark, data_dir), model, ()))
        )
        == active_features
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir):
    latest_df = get_latest_per_key(
        inputs.catalog(spark, data_dir), "kepid", "koi_vet_date"
    )
    for ranked_df in (latest_df, profiling.frequent_values(spark, data_dir)):
        assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(ranked_df))
