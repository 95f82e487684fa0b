"""Model training and tuning queries. Coefficients apply to the standardized features."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dipsift.catalog import FLAG_COLUMNS, KEY_COLUMN, MEASURES, VECTOR_FEATURES
from dipsift.classifier import INTERCEPT
from dipsift.functions.labels import label
from dipsift.literal import create_literal_df
from dipsift.operators.cleaning import exclude_class
from dipsift.operators.logistic import fit_classifiers, get_model_params
from dipsift.operators.scaling import fit_scaler
from dipsift.operators.splits import hash_split
from dipsift.operators.tuning import compare_feature_sets, search_penalties
from dipsift.plans.cross_validation import cross_validate
from dipsift.plans.models import classify_undecided, retrain
from dipsift.queries import inputs
from dipsift.session import cached
from dipsift.sources.folders import new_scratch_path
from dipsift.sources.grids import DEFAULT_PENALTIES, expand_grids, validate_grids
from dipsift.sources.tables import load_table

logger = logging.getLogger(__name__)

# Stored vectors are wider and sparser than catalog features, so they need stronger regularization.
VECTOR_PENALTY = 0.01


def penalty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the penalties in each user's grid file, falling back to defaults if it is invalid."""
    return expand_grids(
        load_table(spark, data_dir, "grid_files").select("grid_id", "file_text")
    )


def penalty_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid file's validation outcome and the number of penalties to evaluate."""
    validated_df = validate_grids(load_table(spark, data_dir, "grid_files"))
    return validated_df.selectExpr(
        "grid_id", "outcome", "size(penalties) AS n_penalties"
    )


def fit_l1_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model on all non-candidate rows and return its intercept and coefficients."""
    (fit,) = fit_classifiers(inputs.load_examples(spark, data_dir), MEASURES)
    coefficients = zip([INTERCEPT, *MEASURES], get_model_params(fit.model))
    return create_literal_df(
        spark,
        [(name, value, fit.n_rows, fit.objective) for name, value in coefficients],
        "feature string, coefficient double, n_rows bigint, objective double",
    )


def fit_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on stored non-candidate vectors and return coefficients; index -1 is the intercept."""
    vectors_df = exclude_class(inputs.load_dense_vectors(spark, data_dir)).select(
        label(), "features"
    )
    (fit,) = fit_classifiers(vectors_df, VECTOR_FEATURES, [VECTOR_PENALTY])
    coefficients = enumerate(get_model_params(fit.model), start=-1)
    return create_literal_df(
        spark,
        [(index, value, fit.n_rows, fit.objective) for index, value in coefficients],
        "feature_no int, coefficient double, n_rows bigint, objective double",
    )


def penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularization path, with the features selected at each default penalty."""
    fits = fit_classifiers(
        inputs.load_examples(spark, data_dir), MEASURES, DEFAULT_PENALTIES
    )
    return create_literal_df(
        spark,
        [
            (
                grid_no,
                fit.model.reg_param,
                fit.n_rows,
                fit.model.intercept,
                fit.model.weights,
                [term.feature for term in fit.model.terms if term.weight],
                fit.objective,
            )
            for grid_no, fit in enumerate(fits)
        ],
        "grid_no int, reg_param double, n_rows bigint, intercept double, "
        "coefficients array<double>, selected_features array<string>, objective double",
    )


def tune_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fit and validation ROC AUC for each default penalty, using a hash split by key."""
    with cached(
        hash_split(inputs.load_examples(spark, data_dir)).drop(KEY_COLUMN)
    ) as examples_df:
        search = search_penalties(
            examples_df, fit_scaler(examples_df, MEASURES), DEFAULT_PENALTIES
        )
    return create_literal_df(
        spark,
        [
            (
                grid_no,
                fit.model.reg_param,
                fit.n_rows,
                search.n_validation,
                fit.model.intercept,
                fit.model.weights,
                search.areas[grid_no],
                grid_no == search.chosen,
            )
            for grid_no, fit in enumerate(search.fits)
        ],
        "grid_no int, reg_param double, n_fit bigint, n_validation bigint, intercept double, "
        "coefficients array<double>, validation_auc double, chosen boolean",
    )


def leaky_flag_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test accuracy with and without false-positive flags, which inflate it via leakage."""
    feature_sets = {"measures": MEASURES, "with_flags": (*MEASURES, *FLAG_COLUMNS)}
    return compare_feature_sets(inputs.load_decided_rows(spark, data_dir), feature_sets)


def cross_validate_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores for non-candidate rows, using five folds grouped by host star."""
    result = cross_validate(
        inputs.catalog(spark, data_dir), new_scratch_path(spark, "cross-validation")
    )
    logger.info("%s", result)
    return result.scores


def classify_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on non-candidate rows and predict each candidate's false-positive probability."""
    return classify_undecided(inputs.catalog(spark, data_dir)).drop("margin")


def retrain_on_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the catalog's latest vetting labels; return the saved and reloaded model."""
    vettings_df = load_table(spark, data_dir, "koi_vettings")
    run = retrain(
        inputs.catalog(spark, data_dir), vettings_df, new_scratch_path(spark, "model")
    )
    return create_literal_df(
        spark,
        [
            (
                run.n_rows,
                run.n_positive,
                run.model.intercept,
                run.model.weights,
                run.objective,
            )
        ],
        "n_rows bigint, n_positive bigint, intercept double, coefficients array<double>, "
        "objective double",
    )
