"""Tests for L1 logistic regression on edge cases, and for its partial aggregation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pytest import approx

from dipsift.operators import logistic
from dipsift.operators.logistic import fit_classifiers, fit_penalties, get_model_params
from dipsift.operators.newton import solve_lasso
from dipsift.operators.partials import add_sums, reduce_batches
from dipsift.operators.scaling import fit_scaler
from tests.brute_force import Examples, build_design_matrix, sigmoid

FEATURE_NAMES = ["plain", "mirror", "heavy_tail", "constant", "far_from_zero", "rare"]


def make_synthetic_rows(n_rows=600):
    rng = np.random.default_rng(3)
    signal, noise = rng.normal(size=(2, n_rows))
    edge_features = [
        rng.pareto(0.8, n_rows),
        np.full(n_rows, 0.1),
        1e9 + noise,
        np.arange(n_rows) == 7,
    ]
    labels = rng.random(n_rows) < sigmoid(2 * signal - noise)
    return np.column_stack([signal, -3 * signal, *edge_features]), labels.astype(float)


def make_examples_frame(spark, values, labels):
    return spark.createDataFrame(
        pa.table({"label": labels, "features": values.tolist()})
    )


def assert_minimizes_objective(fit, values, labels):
    examples = Examples(build_design_matrix(values), labels, np.arange(len(labels)))
    objective = examples.objective(get_model_params(fit.model), fit.model.reg_param)
    assert fit.n_rows == len(labels)
    assert fit.objective == approx(objective, abs=1e-6)
    assert objective <= examples.minimum(fit.model.reg_param) + 1e-4


@pytest.mark.parametrize("solver", ["newton", "spark-ml"])
def test_solver_converges_to_minimum(spark, solver):
    values, labels = make_synthetic_rows()
    df = make_examples_frame(spark, values, labels)
    fits = fit_penalties(
        df, fit_scaler(df, FEATURE_NAMES), [0.003, 0.1, 1.0], solver=solver
    )
    for fit in fits:
        assert_minimizes_objective(fit, values, labels)
        assert fit.model.weights[FEATURE_NAMES.index("constant")] == 0
    assert not any(fits[-1].model.weights)


def test_replicating_rows_preserves_iteration_count_and_objective(spark):
    df = make_examples_frame(spark, *make_synthetic_rows())
    scaler = fit_scaler(df, FEATURE_NAMES)
    (small_fit,) = fit_penalties(df, scaler, [0.003])
    replicated_df = df.selectExpr("*", "explode(sequence(1, 250))")
    (large_fit,) = fit_penalties(replicated_df, scaler, [0.003])
    assert (large_fit.n_rows, large_fit.iterations) == (150_000, small_fit.iterations)
    assert large_fit.objective == approx(small_fit.objective, abs=1e-9)


def test_solver_is_not_selected_automatically(spark, monkeypatch):
    monkeypatch.delattr(logistic, "LogisticRegression")
    values = np.random.default_rng(0).normal(size=(60, 501))
    labels = (values[:, 0] > 0).astype(float)
    df = make_examples_frame(spark, values, labels).coalesce(1)
    feature_names = list(map(str, range(501)))
    (fit,) = fit_classifiers(df, feature_names, [0.2])
    assert_minimizes_objective(fit, values, labels)
    with pytest.raises(ValueError, match="solver"):
        fit_penalties(df, fit_scaler(df, feature_names), [0.2], solver="auto")


@pytest.mark.parametrize("n_outliers", [1, 8])
def test_extreme_outliers_do_not_cause_premature_convergence(spark, n_outliers):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(4000, 3))
    labels = (rng.random(4000) < sigmoid(values[:, 0] + values[:, 1])).astype(float)
    values[:n_outliers, 0], labels[:n_outliers] = 1e5 * rng.uniform(1, 2, n_outliers), 1
    (fit,) = fit_classifiers(
        make_examples_frame(spark, values, labels), ["a", "b", "c"], [1e-6]
    )
    true_params = np.r_[
        values[:, :2].mean(axis=0).sum(), values[:, :2].std(axis=0, ddof=1), 0
    ]
    examples = Examples(build_design_matrix(values), labels, np.arange(4000))
    assert fit.objective <= examples.objective(true_params, 1e-6)


@pytest.mark.parametrize("threshold", [0, 99], ids=["separable", "one label"])
def test_fit_terminates_without_finite_optimum(spark, threshold):
    values, _ = make_synthetic_rows(80)
    labels = (values[:, 0] > threshold).astype(float)
    for fit in fit_classifiers(
        make_examples_frame(spark, values, labels).coalesce(1),
        FEATURE_NAMES,
        [0.0, 1e-6],
    ):
        assert_minimizes_objective(fit, values, labels)
        assert fit.iterations < 50


def test_empty_input_returns_all_zero_model(spark):
    (fit,) = fit_classifiers(
        make_examples_frame(spark, *make_synthetic_rows()).filter("label > 1"),
        FEATURE_NAMES,
    )
    assert (fit.n_rows, fit.objective) == (0, None)
    assert not get_model_params(fit.model).any()


@pytest.mark.parametrize("penalties", [[], [0.1, -1e-9], [np.inf], [np.nan]])
def test_invalid_penalties_are_rejected(penalties):
    with pytest.raises(ValueError, match="penalties"):
        logistic.validate_penalties(penalties)


@pytest.mark.parametrize("seed", range(20))
def test_lasso_step_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    design = rng.normal(size=(30, 12))
    design[:, 1] = design[:, 2] + 1e-4 * rng.normal(size=30)
    quadratic = design.T @ design
    linear = design.T @ rng.normal(size=30)
    penalties = np.r_[0, np.full(11, 10 ** rng.uniform(-3, 1))]
    solution = solve_lasso(quadratic, linear, penalties, rng.normal(size=12).round())
    gradient = quadratic @ solution + linear
    is_active = solution != 0
    assert gradient[is_active] == approx(
        -(penalties * np.sign(solution))[is_active], abs=1e-7
    )
    assert (np.abs(gradient) <= penalties + 1e-7).all()


def test_tree_reduce_merges_partial_aggregates_after_task_retry(spark):
    def summarize(batch):
        task_context = TaskContext.get()
        if task_context.partitionId() == 2 and task_context.attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return len(batch), batch["id"].to_numpy().sum()

    df = spark.range(7, numPartitions=9)
    assert reduce_batches(df, summarize, add_sums, fan_in=2) == (7, 21)
