"""Immutable logistic regression model shared by training, persistence and scoring."""

import hashlib
import math
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

INTERCEPT = "(intercept)"


class Term(NamedTuple):
    """A feature's margin contribution: `weight * (value - centre) / spread`; 0 if spread is 0."""

    feature: str
    centre: float
    spread: float
    weight: float

    @property
    def slope(self) -> float:
        """The coefficient of the unscaled feature."""
        return self.weight / self.spread if self.spread else 0.0


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model with its feature scaling. Label 1 is the FALSE POSITIVE class.

    A trained model also stores its training row count and the flattened Hessian of the mean
    log-loss, which determine how much incremental updates can change it.
    """

    intercept: float
    terms: tuple[Term, ...]
    reg_param: float
    model_id: int = 0
    saved_at: datetime | None = field(default=None, compare=False)
    n_fitted: int | None = None
    curvature: tuple[float, ...] = field(default=(), repr=False)

    @property
    def identity(self) -> str:
        """A hash of all scoring parameters. Unlike `model_id`, it uniquely identifies a model."""
        terms = sorted(
            (feature, *map(float, params)) for feature, *params in self.terms
        )
        return hashlib.sha256(repr((float(self.intercept), terms)).encode()).hexdigest()

    @property
    def features(self) -> list[str]:
        return [term.feature for term in self.terms]

    @property
    def weights(self) -> list[float]:
        return [term.weight for term in self.terms]

    @property
    def penalty_exponent(self) -> float | None:
        """The log10 of the L1 penalty, rounded to one decimal; None for an unregularized model."""
        return round(math.log10(self.reg_param), 1) if self.reg_param > 0 else None
