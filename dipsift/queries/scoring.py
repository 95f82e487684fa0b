"""Scoring and evaluation queries for saved models."""

from pyspark.sql import DataFrame, SparkSession

from dipsift.catalog import CANDIDATE, CLASS_COLUMN, MEASURES, RELEASE_COLUMN
from dipsift.functions.labels import has_class
from dipsift.literal import create_literal_df
from dipsift.operators import evaluation
from dipsift.operators.cleaning import exclude_class
from dipsift.operators.columns import select_columns
from dipsift.operators.scoring import explain, rank_planet_candidates
from dipsift.operators.splits import VALIDATION, hash_split, filter_by_split
from dipsift.plans.models import round_trip_models, store_scores
from dipsift.queries import inputs
from dipsift.sources.folders import new_scratch_path
from dipsift.sources.tables import load_table

MAX_AUC_ERROR = 0.002


def score_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every catalog row with the latest model, then write and return the scores."""
    model = inputs.newest_classifier(spark, data_dir)
    return store_scores(
        inputs.catalog(spark, data_dir), model, new_scratch_path(spark, "scores")
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's top three feature contributions for each catalog row."""
    return explain(
        inputs.catalog(spark, data_dir), inputs.newest_classifier(spark, data_dir)
    )


def exchange_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip models through Spark ML format; return parameters and catalog score summaries."""
    models = round_trip_models(
        spark,
        inputs.load_classifiers(spark, data_dir),
        new_scratch_path(spark, "models"),
    )
    models_df = create_literal_df(
        spark,
        [
            (
                model.model_id,
                model.reg_param,
                model.intercept,
                model.features,
                [term.centre for term in model.terms],
                [term.spread for term in model.terms],
                model.weights,
            )
            for model in models
        ],
        "model_id bigint, reg_param double, intercept double, feature_names array<string>, "
        "centres array<double>, spreads array<double>, coefficients array<double>",
    )
    summaries_df = evaluation.prediction_summaries(
        inputs.catalog(spark, data_dir), models
    )
    return models_df.join(summaries_df, "model_id", "left").fillna(
        0, ["n_rows", "n_predicted_positive"]
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 candidates most likely to be planets, for follow-up."""
    candidates_df = inputs.catalog(spark, data_dir).filter(has_class(CANDIDATE))
    return rank_planet_candidates(
        candidates_df, inputs.newest_classifier(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix and accuracy on non-candidate rows."""
    models = inputs.load_classifiers(spark, data_dir)
    return evaluation.confusion_matrices(
        inputs.load_decided_rows(spark, data_dir), models
    )


def accuracy_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's accuracy per data release across the catalog and deliveries."""
    catalog_df, deliveries_df = (
        select_columns(
            exclude_class(load_table(spark, data_dir, table_name)),
            [RELEASE_COLUMN, CLASS_COLUMN, *MEASURES],
        )
        for table_name in ("koi_catalog", "koi_deliveries")
    )
    model = inputs.newest_classifier(spark, data_dir)
    return evaluation.accuracy_by_group(
        catalog_df.union(deliveries_df), RELEASE_COLUMN, model
    )


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's exact ROC AUC on non-candidate rows."""
    model = inputs.newest_classifier(spark, data_dir)
    return evaluation.compute_model_aucs(
        inputs.load_decided_rows(spark, data_dir), [model]
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved model's ROC AUC on non-candidate rows to within `MAX_AUC_ERROR`."""
    models = inputs.load_classifiers(spark, data_dir)
    return evaluation.compute_model_aucs(
        inputs.load_decided_rows(spark, data_dir), models, MAX_AUC_ERROR
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's exact ROC AUC on the validation split and flag the best model."""
    validation_df = filter_by_split(
        hash_split(inputs.load_decided_rows(spark, data_dir)), VALIDATION
    )
    return evaluation.rank_models(
        validation_df, inputs.load_classifiers(spark, data_dir)
    )


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest model's features by mean absolute contribution to the catalog's scores."""
    model = inputs.newest_classifier(spark, data_dir)
    return evaluation.rank_feature_effects(inputs.catalog(spark, data_dir), model)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's confusion counts and ROC point at thresholds in steps of 1%."""
    model = inputs.newest_classifier(spark, data_dir)
    return evaluation.threshold_sweep(inputs.load_decided_rows(spark, data_dir), model)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's calibration curve on non-candidate rows, in bins of width 0.1."""
    model = inputs.newest_classifier(spark, data_dir)
    return evaluation.calibration(inputs.load_decided_rows(spark, data_dir), model)


def model_optimality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's L1 optimality (KKT) violations on current non-candidate rows."""
    model = inputs.newest_classifier(spark, data_dir)
    return evaluation.optimality_gaps(inputs.load_decided_rows(spark, data_dir), model)
