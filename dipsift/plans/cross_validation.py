"""Grouped k-fold cross-validation: each row is scored by a model trained without its star.

Objects of the same star share its measures, so a row-level split would leak information across
folds and inflate the metrics. A confident prediction that contradicts its label flags label noise.
"""

from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor

from dipsift.catalog import KEY_COLUMN, MEASURES, STAR_ID_COLUMN
from dipsift.operators.cleaning import exclude_class
from dipsift.operators.features import assemble_features
from dipsift.operators.logistic import DEFAULT_PENALTY, fit_penalties
from dipsift.operators.roc import exact_areas
from dipsift.operators.scaling import fit_scaler
from dipsift.operators.scoring import score_examples
from dipsift.operators.splits import DEFAULT_SPLIT, hash_draw
from dipsift.session import cached, run_concurrently
from dipsift.sources.tables import materialize_parquet


@dataclass(frozen=True)
class CrossValidation:
    """The saved out-of-fold scores, plus each fold's row count, accuracy and ROC AUC."""

    scores: DataFrame
    folds: pd.DataFrame

    def __str__(self) -> str:
        return self.folds.to_string(index=False)


def cross_validate(
    catalog: DataFrame,
    output_path: str,
    n_folds: int = 5,
    penalty: float = DEFAULT_PENALTY,
) -> CrossValidation:
    """Write an out-of-fold score for each non-candidate row, with folds grouped by star.

    The scaler is also fitted on the training folds only. Rows without a star ID are assigned to a
    fold by their own key.
    """
    hash_fraction = hash_draw(
        coalesce(STAR_ID_COLUMN, KEY_COLUMN), DEFAULT_SPLIT.train_seed
    )
    folds_df = exclude_class(catalog).withColumn(
        "fold_no", floor(n_folds * hash_fraction).cast("int")
    )
    passthrough_columns = [KEY_COLUMN, STAR_ID_COLUMN, "fold_no"]

    with cached(assemble_features(folds_df, MEASURES, passthrough_columns)) as examples:

        def score_fold(fold_no: int) -> DataFrame:
            train_df = examples.where(col("fold_no") != fold_no)
            (fit,) = fit_penalties(train_df, fit_scaler(train_df, MEASURES), [penalty])
            holdout_df = examples.where(col("fold_no") == fold_no)
            return score_examples(
                holdout_df, [fit.model], [*passthrough_columns, "label"]
            ).drop("model_no", "margin")

        fold_scores = run_concurrently(catalog.sparkSession, score_fold, range(n_folds))
        scores = materialize_parquet(reduce(DataFrame.union, fold_scores), output_path)
    return CrossValidation(scores, _build_fold_report(scores))


def _build_fold_report(scores: DataFrame) -> pd.DataFrame:
    auc_df = exact_areas(
        scores.selectExpr("fold_no AS curve", "probability AS score", "label")
    )
    accuracy_df = scores.groupBy("fold_no").agg(
        expr("count(*) AS n_rows"), expr("avg(double(prediction = label)) AS accuracy")
    )
    report_df = accuracy_df.join(
        auc_df.selectExpr("curve AS fold_no", "auc"), "fold_no"
    )
    return report_df.toPandas().sort_values("fold_no")
