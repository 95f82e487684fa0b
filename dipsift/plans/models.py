"""Small jobs that apply, retrain or import a classifier. Reruns overwrite the output."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dipsift.catalog import CANDIDATE, CLASS_COLUMN, EXPORT_SCHEMA, KEY_COLUMN, MEASURES
from dipsift.classifier import Classifier
from dipsift.functions.labels import has_class
from dipsift.operators.cleaning import exclude_class
from dipsift.operators.columns import text_columns
from dipsift.operators.features import assemble_features, feature_columns
from dipsift.operators.labels import relabel
from dipsift.operators.logistic import (
    DEFAULT_PENALTY,
    fit_classifiers,
    fit_penalties,
    from_spark_ml,
    get_model_scaler,
)
from dipsift.operators.scaling import fit_scaler
from dipsift.operators.scoring import score
from dipsift.plans.cleaning import clean
from dipsift.session import cached, run_concurrently
from dipsift.sources.csv import read_checked
from dipsift.sources.folders import require_disjoint_paths
from dipsift.sources.models import get_current_version_path, load_model, save_model
from dipsift.sources.tables import (
    QuarantineResult,
    materialize_parquet,
    write_with_quarantine,
)


@dataclass(frozen=True)
class RetrainingResult:
    """The training row counts, the reloaded classifier and its regularized mean log loss."""

    n_rows: int
    n_positive: int
    model: Classifier
    objective: float


def store_scores(catalog: DataFrame, model: Classifier, output_path: str) -> DataFrame:
    """Write the classifier's margin, probability and prediction for every catalog row."""
    return materialize_parquet(score(catalog, model), output_path)


def classify_undecided(
    catalog: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Score the candidate rows using a scaler and classifier fitted on all other rows."""
    (fit,) = fit_classifiers(
        assemble_features(exclude_class(catalog), MEASURES), MEASURES, [penalty]
    )
    return score(catalog.filter(has_class(CANDIDATE)), fit.model).drop("model_id")


def train_on_catalog(
    catalog: DataFrame, model_path: str, penalty: float = DEFAULT_PENALTY
) -> Classifier:
    """Clean the catalog, fit a classifier on all cleaned rows with one penalty, and save it."""
    cleaned = clean(catalog)
    feature_names = feature_columns(cleaned, ignore=text_columns(cleaned))
    (fit,) = fit_classifiers(
        assemble_features(cleaned, feature_names), feature_names, [penalty]
    )
    if not fit.n_rows:
        raise ValueError("no row is decided; the saved classifier was left as it is")
    save_model(catalog.sparkSession, fit.model, model_path)
    return fit.model


def classify_downloads(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> QuarantineResult:
    """Score the valid records in raw CSV downloads and quarantine the malformed ones.

    The feature list and scaler come only from the saved classifier, so each record is scored
    independently. Quarantined records keep their source file, raw text and rejection reason.
    """
    for source_path in (model_path, input_path):
        require_disjoint_paths(spark, source_path, output_path)
    records = read_checked(spark, input_path, EXPORT_SCHEMA, KEY_COLUMN)
    diagnostic_columns = ["raw_text", "defect"]
    is_valid = col("defect").isNull()
    scores = score(
        records,
        load_model(spark, model_path),
        ["source_file", KEY_COLUMN, CLASS_COLUMN, *diagnostic_columns],
    )
    score_columns = ("margin", "probability", "prediction")
    classified_df = scores.withColumns(
        {name: when(is_valid, col(name)) for name in score_columns}
    )
    return write_with_quarantine(
        classified_df, output_path, ~is_valid, diagnostic_columns
    )


def round_trip_models(
    spark: SparkSession, models: Sequence[Classifier], output_dir: str
) -> list[Classifier]:
    """Save each classifier to `output_dir/model-ID` and reload it through Spark ML."""

    def save_and_reload(model: Classifier) -> Classifier:
        path = f"{output_dir}/model-{model.model_id}"
        save_model(spark, model, path, model.model_id)
        return load_via_spark_ml(spark, path)

    return run_concurrently(spark, save_and_reload, models)


def load_via_spark_ml(spark: SparkSession, path: str) -> Classifier:
    """Load a classifier with the standard Spark ML reader and attach its saved scaler."""
    saved_model = load_model(spark, path)
    spark_model = LogisticRegressionModel.load(get_current_version_path(spark, path))
    return replace(
        from_spark_ml(spark_model, get_model_scaler(saved_model)),
        model_id=saved_model.model_id,
    )


def retrain(
    catalog: DataFrame,
    vettings: DataFrame,
    model_path: str,
    penalty: float = DEFAULT_PENALTY,
) -> RetrainingResult:
    """Apply the latest vetting labels, refit the classifier and replace the saved one."""
    spark = catalog.sparkSession
    train_df = exclude_class(
        relabel(catalog.select(KEY_COLUMN, CLASS_COLUMN, *MEASURES), vettings)
    )
    with cached(assemble_features(train_df, MEASURES, keep=())) as examples:
        (fit,) = fit_penalties(examples, fit_scaler(examples, MEASURES), [penalty])
        n_positive = examples.filter("label = 1").count()
    if not fit.n_rows:
        raise ValueError("no row is decided; the saved classifier was left as it is")
    save_model(spark, fit.model, model_path)
    return RetrainingResult(
        fit.n_rows, n_positive, load_model(spark, model_path), fit.objective
    )


def adopt_model(
    fitted: LogisticRegressionModel, cleaned: DataFrame, model_path: str
) -> Classifier:
    """Save a Spark ML model as a classifier, given the cleaned table it was trained on.

    The Spark ML model has coefficients for standardized features, but no feature names or scaler.
    """
    feature_names = feature_columns(cleaned)
    if fitted.numFeatures != len(feature_names):
        raise ValueError(
            f"the model has {fitted.numFeatures} features, the table {len(feature_names)}"
        )
    model = from_spark_ml(
        fitted,
        fit_scaler(
            assemble_features(cleaned, feature_names, keep=(), fill=False),
            feature_names,
        ),
    )
    save_model(cleaned.sparkSession, model, model_path)
    return model
