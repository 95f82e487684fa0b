"""Fit L1-regularized logistic regression models to standardized examples.

The objective is the mean log-loss plus the penalty times the L1 norm of the weights; the intercept
is not penalized. On large tables, the number of passes over the data dominates the cost. Spark ML
needs dozens per penalty. It is cheaper to aggregate the Hessian too: Newton's method then converges
in a few passes, shared by all penalties in a grid. The Hessian grows quadratically with the number
of features, so use the 'spark-ml' solver for thousands of features.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from dipsift.classifier import Classifier, Term
from dipsift.operators.newton import NewtonOptimizer, LocalLoss
from dipsift.operators.partials import Summary, add_sums, feature_matrix, reduce_batches
from dipsift.operators.scaling import Scaler, fit_scaler, standardize
from dipsift.session import cached

logger = logging.getLogger(__name__)

TOLERANCE = 1e-5
MAX_ITERATIONS = 300

# Penalty for jobs that fit a single model instead of running a grid search.
DEFAULT_PENALTY = 0.001

SOLVERS = ("newton", "spark-ml")

# Large enough to keep the weight of any standardized feature at 0.
_PROHIBITIVE_PENALTY = 1e9

# Maximum number of values a task returns per pass; larger grids are split over several passes.
_MAX_SUMMARY_SIZE = 500_000

# Rows per matrix multiplication, small enough to fit in the CPU cache.
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class FitResult:
    """A fitted classifier and its objective value, which is None if there were no rows."""

    model: Classifier
    n_rows: int = 0
    objective: float | None = None
    iterations: int = 0


def fit_classifiers(
    examples: DataFrame,
    feature_names: Sequence[str],
    penalties: Sequence[float] = (DEFAULT_PENALTY,),
) -> list[FitResult]:
    """Fit a scaler and then one classifier per penalty, using all the examples."""
    with cached(examples.select("label", "features")) as train_df:
        return fit_penalties(train_df, fit_scaler(train_df, feature_names), penalties)


def fit_penalties(
    examples: DataFrame,
    scaler: Scaler,
    penalties: Sequence[float],
    *,
    solver: str = "newton",
    start: Classifier | None = None,
) -> list[FitResult]:
    """Fit one model per penalty, standardizing with `scaler`. The examples should be cached.

    `start` is a warm-start classifier with the same scaler, expected to be near the optimum.
    """
    validate_penalties(penalties)
    if solver not in SOLVERS:
        raise ValueError(
            f"the solver must be one of {', '.join(SOLVERS)}, not {solver!r}"
        )
    if solver == "spark-ml":
        return _fit_with_spark_ml(examples, scaler, penalties)
    penalty_vectors = [np.full(len(scaler.names), penalty) for penalty in penalties]
    optimizers = _minimize(examples, scaler, penalty_vectors, start)
    return [
        _to_fit_result(opt, scaler, penalty)
        for opt, penalty in zip(optimizers, penalties)
    ]


def fit_feature_sets(
    examples: DataFrame,
    scaler: Scaler,
    feature_sets: Collection[Sequence[str]],
    penalty: float,
) -> list[FitResult]:
    """Fit one model per feature set, with all other weights at 0. The fits share data passes."""
    validate_penalties([penalty])
    penalty_vectors = [
        np.where(np.isin(scaler.names, features), penalty, _PROHIBITIVE_PENALTY)
        for features in feature_sets
    ]
    return [
        _to_fit_result(opt, scaler, penalty)
        for opt in _minimize(examples, scaler, penalty_vectors)
    ]


def run_optimizers(
    examples: DataFrame,
    scaler: Scaler,
    optimizers: Sequence[NewtonOptimizer],
    earlier_rows: LocalLoss | None = None,
) -> None:
    """Run the optimizers together until they converge, with one data pass per Newton step.

    `earlier_rows` summarizes rows that contribute to the loss but are not read again.
    """
    train_df = examples.select("label", "features")
    fits_per_pass = max(1, _MAX_SUMMARY_SIZE // (len(scaler.names) + 1) ** 2)
    for _ in range(MAX_ITERATIONS):
        for group in batched(
            [opt for opt in optimizers if not opt.converged], fits_per_pass
        ):
            losses = _compute_local_losses(
                train_df, scaler, [opt.trial for opt in group]
            )
            if not losses:
                return
            for opt, loss in zip(group, losses):
                opt.advance(loss if earlier_rows is None else loss.plus(earlier_rows))
        if all(opt.converged for opt in optimizers):
            return
    logger.warning("a fit had not converged after %d iterations", MAX_ITERATIONS)


def validate_penalties(penalties: Sequence[float]) -> None:
    """Raise ValueError if the grid is empty or any penalty is negative or not finite."""
    if not penalties or not all(0 <= penalty < np.inf for penalty in penalties):
        raise ValueError(
            f"penalties must be finite and not negative, but are {list(penalties)}"
        )


def get_model_params(model: Classifier) -> np.ndarray:
    """Return a classifier's intercept and weights as one vector."""
    return np.array([model.intercept, *model.weights])


def get_model_scaler(model: Classifier) -> Scaler:
    """Return the scaler that a classifier applies to its features."""
    means = tuple(term.centre for term in model.terms)
    return Scaler(
        tuple(model.features), means, tuple(term.spread for term in model.terms)
    )


def build_model_from_params(
    params: np.ndarray, scaler: Scaler, penalty: float
) -> Classifier:
    """Build a classifier from a vector of its intercept and standardized feature weights."""
    intercept, *weights = params.tolist()
    terms = tuple(map(Term, scaler.names, scaler.means, scaler.deviations, weights))
    return Classifier(intercept, terms, float(penalty))


def build_model_from_loss(
    loss: LocalLoss, scaler: Scaler, penalty: float
) -> Classifier:
    """Build the classifier at `loss.point`, storing the loss's row count and mean Hessian."""
    mean_hessian = tuple((loss.hessian / loss.n_rows).ravel().tolist())
    model = build_model_from_params(loss.point, scaler, penalty)
    return replace(model, n_fitted=round(loss.n_rows), curvature=mean_hessian)


def from_spark_ml(spark_model: LogisticRegressionModel, scaler: Scaler) -> Classifier:
    """Convert a Spark ML model trained on features standardized by `scaler` to a classifier."""
    params = np.r_[spark_model.intercept, spark_model.coefficients.toArray()]
    return build_model_from_params(params, scaler, spark_model.getRegParam())


def _minimize(
    examples: DataFrame,
    scaler: Scaler,
    penalty_vectors: list[np.ndarray],
    start: Classifier | None = None,
) -> list[NewtonOptimizer]:
    """Run and return one optimizer per vector of per-weight penalties, using all the examples."""
    initial_params = (
        get_model_params(start) if start else np.zeros(len(scaler.names) + 1)
    )
    optimizers = [
        NewtonOptimizer(vector, initial_params, TOLERANCE) for vector in penalty_vectors
    ]
    run_optimizers(examples, scaler, optimizers)
    return optimizers


def _to_fit_result(opt: NewtonOptimizer, scaler: Scaler, penalty: float) -> FitResult:
    if opt.best is None:
        return FitResult(build_model_from_params(opt.trial, scaler, penalty))
    model = build_model_from_loss(opt.best, scaler, penalty)
    return FitResult(model, int(opt.best.n_rows), float(opt.objective), opt.iterations)


def _fit_with_spark_ml(
    examples: DataFrame, scaler: Scaler, penalties: Sequence[float]
) -> list[FitResult]:
    estimator = LogisticRegression(
        family="binomial",
        elasticNetParam=1.0,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    train_df = standardize(examples, scaler).select(
        "label", array_to_vector("scaled_features").alias("features")
    )

    def fit(penalty: float, n_rows: int) -> FitResult:
        if not n_rows:
            return FitResult(
                build_model_from_params(
                    np.zeros(len(scaler.names) + 1), scaler, penalty
                )
            )
        spark_model = estimator.fit(train_df, {estimator.regParam: penalty})
        history = spark_model.summary.objectiveHistory
        model = replace(from_spark_ml(spark_model, scaler), n_fitted=n_rows)
        return FitResult(model, n_rows, history[-1], len(history) - 1)

    with cached(train_df):
        n_rows = train_df.count()
        return [fit(penalty, n_rows) for penalty in penalties]


def _compute_local_losses(
    df: DataFrame, scaler: Scaler, points: list[np.ndarray]
) -> list[LocalLoss]:
    """Compute the local loss at each point in one pass, returning an empty list for empty input."""
    unique_points, indices = np.unique(points, axis=0, return_inverse=True)
    totals = reduce_batches(
        df, partial(_loss_sums, scaler=scaler, points=unique_points), add_sums
    )
    if totals is None:
        return []
    n_rows, losses, gradients, hessians = totals
    return [
        LocalLoss(
            point, float(n_rows), losses[index], gradients[index], hessians[index]
        )
        for point, index in zip(points, indices.ravel())
    ]


def _design_matrix(batch: pa.RecordBatch, scaler: Scaler) -> np.ndarray:
    """Build the design matrix: an intercept column of ones, then the standardized features."""
    deviations = np.array(scaler.deviations)
    design = np.empty((batch.num_rows, len(deviations) + 1))
    design[:, 0] = 1
    np.subtract(feature_matrix(batch), scaler.means, out=design[:, 1:])
    design *= np.r_[1.0, 1 / np.where(deviations != 0, deviations, np.inf)]
    return design


def _loss_sums(batch: pa.RecordBatch, scaler: Scaler, points: np.ndarray) -> Summary:
    """Return the batch's row count and its summed log-loss, gradient and Hessian at each point."""
    design = _design_matrix(batch, scaler)
    signs = 2 * batch["label"].to_numpy() - 1
    signed_margins = (points @ design.T) * signs
    exp_term = np.exp(-np.abs(signed_margins))
    losses = (np.log1p(exp_term) - np.minimum(signed_margins, 0)).sum(axis=1)
    error_probs = np.where(signed_margins > 0, exp_term, 1) / (1 + exp_term)
    gradients = -(error_probs * signs) @ design

    sqrt_curvatures = np.sqrt(exp_term) / (1 + exp_term)
    hessians = np.zeros((len(points), design.shape[1], design.shape[1]))
    for offset in range(0, len(design), _CHUNK_ROWS):
        chunk = slice(offset, offset + _CHUNK_ROWS)
        for hessian, sqrt_curvature in zip(hessians, sqrt_curvatures):
            weighted = design[chunk] * sqrt_curvature[chunk, None]
            hessian += weighted.T @ weighted
    return len(design), losses, gradients, hessians
