"""Check queries with no exact SQL equivalent against brute-force results on synthetic data."""

import math
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from dipsift.catalog import CANDIDATE, CLASS_COLUMN, FLAG_COLUMNS, MEASURES
from dipsift.classifier import INTERCEPT
from dipsift.queries import features, jobs, profiling, scoring, streams, training
from dipsift.queries.features_sql import DENSIFY_VECTORS
from dipsift.queries.inputs_sql import (
    LATEST_VERDICTS,
    DECIDED_ROWS,
    ALL_MODELS,
    decided_rows_sql,
    scored_rows_sql,
)
from dipsift.queries.jobs_sql import CLEAN_EXPORT_JOB
from tests.brute_force import (
    Examples,
    build_design_matrix,
    build_examples,
    extract_labels,
    pairwise_roc_auc,
    sigmoid,
)
from tests.made_up import LATEST_GRID
from tests.support import run_sql

DEFAULT_GRID = [10 ** (step / 2 - 6) for step in range(13)]


@pytest.fixture(scope="module")
def catalog(odd_dir):
    return run_sql(odd_dir, "FROM koi_catalog")


@pytest.fixture(scope="module")
def decided_rows(odd_dir):
    return run_sql(odd_dir, f"FROM {DECIDED_ROWS}")


@pytest.fixture(scope="module")
def examples(decided_rows):
    return build_examples(decided_rows)


def get_model_parameters(row) -> list[float]:
    return [row.intercept, *row.coefficients]


def assert_minimizes_objective(examples, params, penalty):
    assert examples.objective(params, penalty) <= examples.minimum(penalty) + 1e-4


def assert_valid_report(report, examples, grid):
    n_test = report.tn + report.fp + report.fn + report.tp
    assert (report.n_rows, report.n_positive) == (len(examples), examples.labels.sum())
    assert report.grid == approx(list(grid))
    assert report.reg_param in report.grid
    assert abs(n_test - len(examples) / 10) <= 1 + 1.5 * math.sqrt(len(examples))
    assert report.accuracy == (report.tn + report.tp) / n_test
    best_auc = max(examples.area(examples.optimum(penalty)) for penalty in grid)
    assert examples.area(get_model_parameters(report)) >= best_auc - 0.06


def test_preview_returns_intact_rows_with_smallest_keys(spark, odd_dir, catalog):
    preview = profiling.preview_rows(spark, odd_dir).collect()
    assert [row.rowid for row in preview] == sorted(catalog["rowid"].to_pylist())[:5]
    source_rows = {
        (row["rowid"], row["koi_comment"], row["koi_time0"])
        for row in catalog.to_pylist()
    }
    time0_index = MEASURES.index("koi_time0")
    assert {
        (row.rowid, row.koi_comment, row.measure_values[time0_index]) for row in preview
    } <= source_rows


def test_approx_cardinality_is_within_tolerance(spark, odd_dir, catalog):
    rows = profiling.approx_cardinality(spark, odd_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(catalog.column_names)
    for name, n_rows, estimate in rows:
        exact = len(
            {"NaN" if value != value else value for value in catalog[name].to_pylist()}
        )
        assert n_rows == len(catalog)
        assert estimate == approx(exact, rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, odd_dir, catalog):
    rows = profiling.approx_quantiles(spark, odd_dir).collect()
    assert len(rows) == 5 * len(MEASURES)
    for feature, pct, n_values, quantile in rows:
        values = np.array(catalog[feature].to_pylist(), float)
        values = values[~np.isnan(values)]
        assert n_values == len(values)
        if not n_values:
            assert quantile is None
            continue
        assert quantile in values
        assert (values < quantile).sum() <= (pct / 100 + 0.001) * n_values + 1
        assert (values <= quantile).sum() >= (pct / 100 - 0.001) * n_values - 1


def test_approx_auc_is_within_tolerance(spark, odd_dir):
    scores = run_sql(
        odd_dir,
        f"SELECT model_id, margin, label FROM {scored_rows_sql(DECIDED_ROWS, ALL_MODELS)}",
    )
    model_ids, margins, labels = (column.to_numpy() for column in scores.columns)
    rows = scoring.approx_auc(spark, odd_dir).collect()
    assert sorted(row.model_id for row in rows) == sorted(set(model_ids))
    for model_id, n_positive, n_negative, auc in rows:
        model_mask = model_ids == model_id
        assert (n_positive, n_negative) == (
            labels[model_mask].sum(),
            (1 - labels[model_mask]).sum(),
        )
        tolerance = 0.002 if np.ptp(margins[model_mask]) else 0
        assert (
            abs(auc - pairwise_roc_auc(margins[model_mask], labels[model_mask]))
            <= tolerance
        )


def test_random_split_preserves_rows_and_is_deterministic(spark, odd_dir, decided_rows):
    rows = features.random_split(spark, odd_dir).collect()
    assert Counter(row.rowid for row in rows) == Counter(
        decided_rows["rowid"].to_pylist()
    )
    assert {row.side for row in rows} == {"train", "test"}
    sorted_rows = sorted(rows, key=lambda row: row.rowid)
    midpoint = len(rows) // 2
    classes = {row[CLASS_COLUMN] for row in rows}
    rows_by_class = [
        [row for row in rows if row[CLASS_COLUMN] == name] for name in classes
    ]
    for subset in (
        rows,
        sorted_rows[:midpoint],
        sorted_rows[midpoint:],
        *rows_by_class,
    ):
        n_test = sum(row.side == "test" for row in subset)
        assert abs(n_test - len(subset) / 10) <= 2 + 1.5 * math.sqrt(len(subset))
    assert features.random_split(spark, odd_dir).collect() == rows


def test_fit_l1_logistic_minimizes_objective(spark, odd_dir, examples):
    rows = {
        row.feature: row for row in training.fit_l1_logistic(spark, odd_dir).collect()
    }
    params = [rows[name].coefficient for name in [INTERCEPT, *MEASURES]]
    assert_minimizes_objective(examples, params, 0.001)
    assert rows[INTERCEPT].n_rows == len(examples)
    assert rows[INTERCEPT].objective == approx(examples.objective(params, 0.001))
    for constant_feature in ("koi_longp", "koi_ingress", "koi_eccen", "koi_cadence"):
        assert rows[constant_feature].coefficient == 0


def test_fit_stored_vectors_minimizes_objective(spark, odd_dir):
    join_sql = f"FROM ({DENSIFY_VECTORS}) JOIN {decided_rows_sql('koi_vectors')} USING (vector_id)"
    table = run_sql(odd_dir, join_sql)
    design = build_design_matrix(np.array(table["features"].to_pylist()))
    vector_examples = Examples(
        design, extract_labels(table), table["vector_id"].to_numpy()
    )
    rows = sorted(training.fit_stored_vectors(spark, odd_dir).collect())
    params = [row.coefficient for row in rows]
    assert [row.feature_no for row in rows] == list(range(-1, 120))
    assert_minimizes_objective(vector_examples, params, 0.01)
    assert rows[0].objective == approx(vector_examples.objective(params, 0.01))


def test_regularization_path_minimizes_objective_for_each_penalty(
    spark, odd_dir, examples
):
    rows = sorted(training.penalty_path(spark, odd_dir).collect())
    assert [row.reg_param for row in rows] == approx(DEFAULT_GRID)
    for row in rows:
        assert_minimizes_objective(examples, get_model_parameters(row), row.reg_param)
        assert row.objective == approx(
            examples.objective(get_model_parameters(row), row.reg_param)
        )
        assert row.selected_features == np.compress(row.coefficients, MEASURES).tolist()
    assert rows[-1].selected_features == []


def test_grid_search_selects_highest_validation_auc(spark, odd_dir, examples):
    training_rows = examples[examples.draws(12345) < 0.9]
    is_fit = training_rows.draws(123456) < 0.7
    fit_rows = training_rows[is_fit]
    validation_rows = training_rows[~is_fit]
    rows = sorted(training.tune_penalty(spark, odd_dir).collect())
    for row in rows:
        assert (row.n_fit, row.n_validation) == (len(fit_rows), len(validation_rows))
        assert_minimizes_objective(fit_rows, get_model_parameters(row), row.reg_param)
        assert row.validation_auc == approx(
            validation_rows.area(get_model_parameters(row))
        )
    best_index = np.argmax([row.validation_auc for row in rows])
    assert [row.grid_no for row in rows if row.chosen] == [best_index]


def test_leaky_flags_inflate_accuracy(spark, odd_dir, decided_rows):
    rows = {
        row[0]: row for row in training.leaky_flag_comparison(spark, odd_dir).collect()
    }
    for feature_set, feature_names in {
        "measures": MEASURES,
        "with_flags": MEASURES + FLAG_COLUMNS,
    }.items():
        examples = build_examples(decided_rows, feature_names)
        is_test = examples.draws(12345) >= 0.9
        train = examples[~is_test]
        test = examples[is_test]
        assert rows[feature_set][1:4] == (len(feature_names), len(train), len(test))
        assert rows[feature_set].accuracy == approx(
            test.accuracy(train.optimum(0.001)), abs=0.01
        )
    assert rows["with_flags"].accuracy > rows["measures"].accuracy + 0.05


def test_candidates_are_scored_by_model_trained_on_non_candidates(
    spark, odd_dir, catalog
):
    is_decided = np.array(
        [disposition != CANDIDATE for disposition in catalog[CLASS_COLUMN].to_pylist()]
    )
    all_examples = build_examples(catalog, scaled_by=is_decided)
    candidates = all_examples[~is_decided]
    probabilities = sigmoid(candidates.margins(all_examples[is_decided].optimum(0.001)))
    rows = np.array(sorted(training.classify_candidates(spark, odd_dir).collect()))
    assert rows[:, :2] == approx(
        np.array(sorted(zip(candidates.keys, probabilities))), abs=0.01
    )
    assert (rows[:, 2] == (rows[:, 1] > 0.5)).all()


def test_retraining_uses_latest_labels(spark, odd_dir):
    relabelled_sql = f"""(
        SELECT c.* REPLACE (coalesce(v.koi_disposition, c.koi_disposition) AS koi_disposition)
        FROM koi_catalog c LEFT JOIN {LATEST_VERDICTS} v ON c.rowid = v.rowid)"""
    examples = build_examples(
        run_sql(odd_dir, f"FROM {decided_rows_sql(relabelled_sql)}")
    )
    (row,) = training.retrain_on_new_labels(spark, odd_dir).collect()
    assert (row.n_rows, row.n_positive) == (len(examples), examples.labels.sum())
    assert_minimizes_objective(examples, get_model_parameters(row), 0.001)
    assert row.objective == approx(examples.objective(get_model_parameters(row), 0.001))


def test_training_on_parquet_refits_on_all_training_rows(spark, odd_dir, examples):
    scores = jobs.train_job_parquet(spark, odd_dir).toPandas()
    assert list(scores) == [
        "rowid",
        "label",
        "side",
        "probability",
        "prediction",
        "reg_param",
    ]
    assert sorted(zip(scores.rowid, scores.label)) == sorted(
        zip(examples.keys, examples.labels)
    )
    assert (scores.prediction == (scores.probability > 0.5)).all()
    (penalty,) = set(scores.reg_param)
    train = scores[scores.side == "train"]
    test = scores[scores.side == "test"]
    assert len(train) + len(test) == len(examples)
    train_examples = examples[~np.isin(examples.keys, test.rowid)]
    log_loss = -np.log(
        np.where(train.label, train.probability, 1 - train.probability)
    ).mean()
    assert log_loss == approx(
        train_examples.objective(train_examples.optimum(penalty), 0), abs=0.005
    )
    assert pairwise_roc_auc(test.probability.to_numpy(), test.label.to_numpy()) > 0.85


def test_training_on_csv_uses_latest_penalty_grid_file(spark, odd_dir, examples):
    (report,) = jobs.train_job_csv_user_grid(spark, odd_dir).collect()
    assert report.feature_names == list(MEASURES)
    assert_valid_report(report, examples, LATEST_GRID)


def test_strict_holdout_excludes_test_set_from_model_and_scaler_fit(
    spark, odd_dir, decided_rows, examples
):
    is_test = examples.draws(12345) >= 0.9
    scaled_examples = build_examples(decided_rows, scaled_by=~is_test)
    (report,) = jobs.train_job_strict_holdout(spark, odd_dir).collect()
    assert_valid_report(report, scaled_examples, DEFAULT_GRID)
    assert_minimizes_objective(
        scaled_examples[~is_test], get_model_parameters(report), report.reg_param
    )
    assert report.accuracy == approx(
        scaled_examples[is_test].accuracy(get_model_parameters(report))
    )


def test_export_to_model_job_trains_valid_classifier(spark, odd_dir):
    cleaned = run_sql(odd_dir, CLEAN_EXPORT_JOB)
    feature_columns = ("feature_values", "koi_ror_max", "koi_ror_min")
    design = build_design_matrix(
        np.column_stack([cleaned[name].to_pylist() for name in feature_columns])
    )
    (report,) = jobs.export_to_model_job(spark, odd_dir).collect()
    assert report.feature_names[-2:] == ["koi_ror_max", "koi_ror_min"]
    examples = Examples(design, extract_labels(cleaned), cleaned["rowid"].to_numpy())
    assert_valid_report(report, examples, DEFAULT_GRID)


def test_model_updates_deduplicate_deliveries_and_reduce_loss_on_unseen_rows(
    spark, odd_dir
):
    monthly_counts_sql = f"""
        SELECT date_trunc('month', received_at)::DATE AS month, count(DISTINCT delivery_id) AS n
        FROM {decided_rows_sql("koi_deliveries")} GROUP BY month ORDER BY month"""
    expected = [
        tuple(row.values()) for row in run_sql(odd_dir, monthly_counts_sql).to_pylist()
    ]
    versions = sorted(streams.stream_model_update(spark, odd_dir).collect())
    assert [(row.model_id, row.parent_id) for row in versions] == [
        (12, 9),
        (13, 12),
        (14, 13),
    ]
    assert [(row.month_start, row.n_rows) for row in versions] == expected
    assert all(row.log_loss_after < row.log_loss_before for row in versions)
    assert versions[-1].log_loss_before < 0.7 * versions[0].log_loss_before
