"""Proximal Newton optimizer for L1-regularized logistic regression (Lee, Sun and Saunders, 2014).

The optimizer never reads rows. It takes the loss, gradient and Hessian that Spark aggregated at one
point and proposes the next point to evaluate. A point is the intercept followed by the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A step is accepted if it achieves at least this fraction of the predicted decrease.
_SUFFICIENT_GAIN = 1e-3

# Keeps the Hessian invertible when features are constant or perfectly collinear.
_DAMPING = 1e-10


@dataclass(frozen=True)
class LocalLoss:
    """Second-order approximation around `point` of the log-loss summed over `n_rows` rows."""

    point: np.ndarray
    n_rows: float
    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def at(self, point: np.ndarray) -> LocalLoss:
        """Extrapolate the approximation to another point."""
        delta = point - self.point
        gradient_change = self.hessian @ delta
        value = self.value + (self.gradient + gradient_change / 2) @ delta
        return LocalLoss(
            point, self.n_rows, value, self.gradient + gradient_change, self.hessian
        )

    def plus(self, other: LocalLoss) -> LocalLoss:
        """Return the combined loss of both sets of rows, expanded around `self.point`."""
        other = other.at(self.point)
        return LocalLoss(
            self.point,
            self.n_rows + other.n_rows,
            self.value + other.value,
            self.gradient + other.gradient,
            self.hessian + other.hessian,
        )


class NewtonOptimizer:
    """Optimizer for one fit: evaluate the loss at `trial` and call `advance` until `converged`.

    The penalty is either a scalar or an array with one value per weight.
    """

    def __init__(
        self, penalty: float | np.ndarray, start: np.ndarray, tolerance: float
    ):
        self.trial = start
        self.first: LocalLoss | None = None
        self.best: LocalLoss | None = None
        self.objective = np.inf
        self.iterations = 0
        self.converged = False
        self._tolerance = tolerance
        self._costs = np.r_[0.0, np.full(len(start) - 1, penalty)]
        self._step = np.zeros(len(start))
        self._step_share = 1.0
        self._expected_gain = 0.0

    def advance(self, loss: LocalLoss) -> None:
        """On sufficient decrease, accept the trial and compute a new step; otherwise backtrack."""
        self.iterations += 1
        self.first = self.first or loss
        objective = loss.value / loss.n_rows + self._costs @ np.abs(loss.point)
        may_improve = False
        if (
            objective
            <= self.objective
            - _SUFFICIENT_GAIN * self._step_share * self._expected_gain
        ):
            may_improve = objective > self._tolerance and not _is_curvature_stable(
                self.best, loss
            )
            self.best, self.objective = loss, objective
            self._step, self._expected_gain = _newton_step(loss, self._costs)
            self._step_share = min(4 * self._step_share, 1.0)
        else:
            self._step_share /= 4
        self.trial = self.best.point + self._step_share * self._step
        # The floor ensures termination on separable data, where the objective only approaches 0.
        threshold = self._tolerance * max(self.objective, 1e-3)
        self.converged = self._expected_gain <= threshold and not may_improve


def _is_curvature_stable(previous: LocalLoss | None, current: LocalLoss) -> bool:
    """Return whether the last step preserved over half of the curvature along every feature.

    A single outlier can dominate the curvature. The predicted decrease is then tiny, and the
    decrease available from the other rows appears only after a few more steps have fit the outlier.
    """
    return previous is not None and all(
        2 * np.diag(_damped_hessian(current)) > np.diag(_damped_hessian(previous))
    )


def _damped_hessian(loss: LocalLoss) -> np.ndarray:
    return loss.hessian / loss.n_rows + _DAMPING * np.eye(len(loss.point))


def _newton_step(loss: LocalLoss, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the step that minimizes the penalized quadratic model, and its predicted decrease."""
    gradient = loss.gradient / loss.n_rows
    hessian = _damped_hessian(loss)
    target = solve_lasso(
        hessian, gradient - hessian @ loss.point, penalties, loss.point
    )
    step = target - loss.point
    loss_change = (gradient + hessian @ step / 2) @ step
    return step, -loss_change - penalties @ (np.abs(target) - np.abs(loss.point))


def solve_lasso(
    quadratic: np.ndarray, linear: np.ndarray, penalties: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the x that minimizes `x @ quadratic @ x / 2 + linear @ x + penalties @ abs(x)`.

    Uses an active-set method: with the signs fixed, the optimum solves a linear system. This is
    exact even for nearly collinear features, where coordinate descent converges slowly.
    """
    point, signs = start.copy(), np.sign(start)
    for _ in range(50 * len(point)):
        active = (signs != 0) | (penalties == 0)
        target = np.zeros_like(point)
        system = quadratic[np.ix_(active, active)]
        target[active] = np.linalg.solve(system, -(linear + penalties * signs)[active])
        sign_flips = np.flatnonzero((target * signs < 0) & (penalties > 0))
        if sign_flips.size:
            step_sizes = point[sign_flips] / (point[sign_flips] - target[sign_flips])
            point += step_sizes.min() * (target - point)
            leaving = sign_flips[step_sizes.argmin()]
            point[leaving] = signs[leaving] = 0
            continue
        point = target
        gradient = quadratic @ point + linear
        kkt_violation = np.where(active, 0, np.abs(gradient) - penalties)
        entering = kkt_violation.argmax()
        if kkt_violation[entering] <= 1e-12:
            break
        signs[entering] = -np.sign(gradient[entering])
    return point
