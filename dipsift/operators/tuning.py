"""L1 penalty tuning and feature set selection on held-out data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from dipsift.catalog import KEY_COLUMN
from dipsift.literal import create_literal_df
from dipsift.operators.features import assemble_features
from dipsift.operators.logistic import (
    DEFAULT_PENALTY,
    FitResult,
    fit_feature_sets,
    fit_penalties,
)
from dipsift.operators.roc import exact_areas
from dipsift.operators.scaling import Scaler, fit_scaler
from dipsift.operators.scoring import score_examples
from dipsift.operators.splits import (
    FIT,
    TEST,
    TRAIN,
    VALIDATION,
    hash_split,
    filter_by_split,
)
from dipsift.session import cached


@dataclass(frozen=True)
class PenaltySearchResult:
    """Fit and validation AUC per penalty. AUCs are None unless the validation set has both labels."""

    fits: list[FitResult]
    areas: list[float | None]
    n_validation: int

    @property
    def chosen(self) -> int:
        """Grid index of the highest AUC, with ties going to the lowest index."""
        return max(range(len(self.areas)), key=lambda index: self.areas[index] or 0.0)


def search_penalties(
    examples: DataFrame,
    scaler: Scaler,
    penalties: Sequence[float],
    solver: str = "newton",
) -> PenaltySearchResult:
    """Fit one model per penalty on the 'fit' split and compute its AUC on the 'validation' split."""
    fits = fit_penalties(
        filter_by_split(examples, FIT), scaler, penalties, solver=solver
    )
    scores = score_examples(
        filter_by_split(examples, VALIDATION), [fit.model for fit in fits]
    )
    auc_df = exact_areas(
        scores.selectExpr("model_no AS curve", "margin AS score", "label")
    )
    auc_rows = sorted(auc_df.collect(), key=lambda row: row.curve)
    if not auc_rows:
        return PenaltySearchResult(fits, [None] * len(fits), 0)
    return PenaltySearchResult(
        fits,
        [row.auc for row in auc_rows],
        auc_rows[0].n_positive + auc_rows[0].n_negative,
    )


def refit_best(
    examples: DataFrame,
    scaler: Scaler,
    search: PenaltySearchResult,
    solver: str = "newton",
) -> FitResult:
    """Refit on the full training set ('fit' and 'validation') with the search's best penalty."""
    best_model = search.fits[search.chosen].model
    train_df = filter_by_split(examples, TRAIN)
    return fit_penalties(
        train_df, scaler, [best_model.reg_param], solver=solver, start=best_model
    )[0]


def compare_feature_sets(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Train one model per named feature set and report its test accuracy, splitting by key hash."""
    feature_names = list(
        dict.fromkeys(name for features in feature_sets.values() for name in features)
    )
    with cached(
        hash_split(assemble_features(df, feature_names)).drop(KEY_COLUMN)
    ) as examples:
        scaler = fit_scaler(examples, feature_names)
        fits = fit_feature_sets(
            filter_by_split(examples, TRAIN), scaler, feature_sets.values(), penalty
        )
        metrics_df = (
            score_examples(filter_by_split(examples, TEST), [fit.model for fit in fits])
            .groupBy("model_no")
            .agg(count("*"), expr("avg(double(prediction = label))"))
        )
        metrics_by_model = {
            index: (n_test, accuracy)
            for index, n_test, accuracy in metrics_df.collect()
        }
    return create_literal_df(
        df.sparkSession,
        [
            (
                name,
                len(features),
                fits[index].n_rows,
                *metrics_by_model.get(index, (0, None)),
            )
            for index, (name, features) in enumerate(feature_sets.items())
        ],
        "feature_set string, n_features int, n_train bigint, n_test bigint, accuracy double",
    )
