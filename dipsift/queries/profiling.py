"""Data profiling queries that inform how the catalog is cleaned."""

from pyspark.sql import DataFrame, SparkSession

from dipsift.catalog import CLASS_COLUMN, FLAG_COLUMNS, MEASURES, RELEASE_COLUMN
from dipsift.operators import evaluation, profile
from dipsift.operators.cleaning import report_column_status
from dipsift.operators.columns import slice_columns
from dipsift.operators.correlation import compute_correlations
from dipsift.operators.scaling import compute_drift_by_group, fit_scaler
from dipsift.plans.inspection import PREVIEW_COLUMN_SLICE
from dipsift.queries import inputs
from dipsift.sources.tables import load_table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five catalog rows with the smallest keys."""
    return inputs.with_packed_measures(
        profile.first_rows(inputs.catalog(spark, data_dir))
    )


def shape_and_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's schema, null counts per column, and row and column counts."""
    return profile.shape_and_schema(inputs.catalog(spark, data_dir))


def column_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog's 10th to 19th columns."""
    return slice_columns(
        inputs.catalog(spark, data_dir),
        PREVIEW_COLUMN_SLICE.start,
        PREVIEW_COLUMN_SLICE.stop,
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows per class, without normalizing the class values."""
    return profile.class_counts(inputs.catalog(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the class and feature columns of non-candidate rows, before imputation."""
    return profile.describe(
        inputs.load_decided_rows(spark, data_dir), [CLASS_COLUMN, *MEASURES]
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each column over non-candidate rows."""
    return profile.cardinalities(inputs.load_decided_rows(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each column over the full catalog."""
    return profile.approx_cardinalities(inputs.catalog(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median, quartiles and tail quantiles, as outliers skew the mean."""
    return profile.approx_quantiles(inputs.catalog(spark, data_dir), MEASURES)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether cleaning drops each column by name, drops it as constant or keeps it."""
    return report_column_status(inputs.load_decided_rows(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values (later imputed as zero) and actual zeros per class and feature."""
    return profile.count_missing_by_group(
        inputs.catalog(spark, data_dir), CLASS_COLUMN, MEASURES
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string column's ten most frequent values, to help decide whether to keep it."""
    return profile.frequent_values(inputs.catalog(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in non-candidate rows, which fan out cleaning's label-feature join."""
    return profile.audit_duplicate_keys(inputs.load_decided_rows(spark, data_dir))


def class_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature by class."""
    return profile.describe_by_group(
        inputs.catalog(spark, data_dir), CLASS_COLUMN, MEASURES
    )


def star_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, distinct object and per-class counts for each host star."""
    return profile.count_classes_by_star(inputs.catalog(spark, data_dir))


def flag_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage from the false-positive flags, the reason cleaning drops them."""
    return evaluation.flag_leakage(
        inputs.load_decided_rows(spark, data_dir), FLAG_COLUMNS
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact ROC AUC to identify strong predictors or target leakage."""
    return evaluation.compute_feature_aucs(
        inputs.load_decided_rows(spark, data_dir), MEASURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of zero-imputed features to find duplicate or negated ones."""
    return compute_correlations(inputs.load_examples(spark, data_dir), MEASURES)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's feature drift from the catalog, in catalog standard deviations."""
    scaler = fit_scaler(inputs.load_examples(spark, data_dir), MEASURES)
    return compute_drift_by_group(
        load_table(spark, data_dir, "koi_deliveries"), RELEASE_COLUMN, scaler
    )
