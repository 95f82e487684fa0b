"""Refresh job: update the catalog, retrain, and promote the new classifier if it is better."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dipsift.classifier import Classifier
from dipsift.literal import create_single_row_df
from dipsift.operators.cumulative import apply_deliveries
from dipsift.operators.evaluation import compute_model_aucs
from dipsift.operators.features import assemble_features, feature_columns
from dipsift.operators.labels import relabel
from dipsift.operators.scaling import fit_scaler
from dipsift.operators.splits import TEST, TRAIN, hash_split, filter_by_split
from dipsift.operators.tuning import refit_best, search_penalties
from dipsift.plans.cleaning import clean
from dipsift.session import cached
from dipsift.sources.grids import DEFAULT_PENALTIES
from dipsift.sources.models import (
    load_model,
    get_latest_model,
    save_model,
    get_next_model_id,
)
from dipsift.sources.tables import materialize_parquet


@dataclass(frozen=True)
class Refresh:
    """Row counts after cleaning, plus the old and new classifiers and their test ROC AUCs."""

    n_rows: int
    n_positive: int
    n_test: int
    old: Classifier
    new: Classifier
    old_auc: float | None
    new_auc: float | None

    @property
    def promoted(self) -> bool:
        """Whether the new classifier has a higher test AUC; False if the test set lacks a class."""
        return self.new_auc is not None and self.new_auc > self.old_auc

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame."""
        values = {
            "n_rows bigint": self.n_rows,
            "n_positive bigint": self.n_positive,
            "n_test bigint": self.n_test,
            "feature_names array<string>": self.new.features,
            "reg_param double": self.new.reg_param,
            "intercept double": self.new.intercept,
            "coefficients array<double>": self.new.weights,
            "old_model_id bigint": self.old.model_id,
            "old_auc double": self.old_auc,
            "new_auc double": self.new_auc,
            "promoted boolean": self.promoted,
        }
        return create_single_row_df(spark, values)

    def __str__(self) -> str:
        return (
            f"On {self.n_test} of {self.n_rows} rows, classifier {self.new.model_id} has ROC area "
            f"{self.new_auc} and classifier {self.old.model_id} has {self.old_auc}; the "
            f"{'new' if self.promoted else 'old'} one is current"
        )


def refresh_model(
    catalog: DataFrame,
    deliveries: DataFrame,
    vettings: DataFrame,
    models: DataFrame,
    output_path: str,
) -> Refresh:
    """Merge deliveries, relabel, clean and retrain; promote the new classifier if it is better.

    Writes the `relabelled` and `cleaned` tables and saves the new classifier as `candidate`. It is
    compared with the latest model in `models`, and the one with the higher test ROC AUC is saved as
    `current`. Test objects are excluded from scaler fitting, tuning and training. Reruns overwrite
    all four outputs.
    """
    spark = catalog.sparkSession
    old_model = get_latest_model(models)
    merged_df = relabel(apply_deliveries(catalog, deliveries), vettings)
    relabelled_df = materialize_parquet(merged_df, f"{output_path}/relabelled")
    cleaned_df = materialize_parquet(clean(relabelled_df), f"{output_path}/cleaned")

    feature_names = feature_columns(cleaned_df)
    with cached(hash_split(assemble_features(cleaned_df, feature_names))) as examples:
        scaler = fit_scaler(filter_by_split(examples, TRAIN), feature_names)
        refit = refit_best(
            examples, scaler, search_penalties(examples, scaler, DEFAULT_PENALTIES)
        )
        n_rows, n_positive = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
    if not refit.n_rows:
        raise ValueError(
            "there are no training rows; the classifiers were left as they are"
        )
    save_model(
        spark, refit.model, f"{output_path}/candidate", get_next_model_id(models)
    )
    new_model = load_model(spark, f"{output_path}/candidate")

    missing_feature_defaults = {
        name: lit(0.0) for name in old_model.features if name not in cleaned_df.columns
    }
    test_df = filter_by_split(
        hash_split(cleaned_df.withColumns(missing_feature_defaults)), TEST
    )
    auc_by_model_id = dict(
        compute_model_aucs(test_df, [old_model, new_model])
        .select("model_id", "auc")
        .collect()
    )
    counts = n_rows, n_positive, n_rows - refit.n_rows
    report = Refresh(
        *counts,
        old_model,
        new_model,
        auc_by_model_id[old_model.model_id],
        auc_by_model_id[new_model.model_id],
    )
    current_model = new_model if report.promoted else old_model
    save_model(spark, current_model, f"{output_path}/current", current_model.model_id)
    return report
