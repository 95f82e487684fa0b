"""Queries for individual cleaning steps and label updates."""

from pyspark.sql import DataFrame, SparkSession

from dipsift.catalog import (
    CLASS_COLUMN,
    KEY_COLUMN,
    MEASURES,
    MEASURES_WITH_ERRORS,
    RADIUS_RATIO_COLUMN,
    get_measure_columns,
)
from dipsift.operators import cleaning
from dipsift.operators.columns import select_columns
from dipsift.operators.labels import attach_labels, count_class_changes
from dipsift.plans.tables import store_relabelled
from dipsift.queries import inputs
from dipsift.sources.folders import new_scratch_path
from dipsift.sources.tables import load_table


def exclude_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog without candidate rows or metadata columns."""
    return cleaning.drop_metadata_columns(inputs.load_decided_rows(spark, data_dir))


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with numeric nulls and NaNs replaced by zero."""
    return inputs.with_packed_measures(
        cleaning.fill_missing_numeric(inputs.catalog(spark, data_dir))
    )


def error_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upper and lower bounds for measures with error columns; missing values propagate."""
    catalog = inputs.catalog(spark, data_dir)
    bounds_df = cleaning.add_bounds(catalog, MEASURES_WITH_ERRORS)
    return bounds_df.drop(*(name for name in catalog.columns if name != KEY_COLUMN))


def text_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each vetting's hand-entered radius ratio, add bounds and count unparseable values."""
    vettings = load_table(spark, data_dir, "koi_vettings")
    parsed_df = cleaning.parse_numeric_columns(
        vettings, get_measure_columns(RADIUS_RATIO_COLUMN)
    )
    return cleaning.add_bounds(parsed_df, [RADIUS_RATIO_COLUMN]).select(
        "vetting_id", RADIUS_RATIO_COLUMN, "koi_ror_max", "koi_ror_min", "n_unreadable"
    )


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each catalog row's measures to all vetting labels for the same object."""
    measures = select_columns(inputs.catalog(spark, data_dir), [KEY_COLUMN, *MEASURES])
    labels = load_table(spark, data_dir, "koi_vettings").select(
        KEY_COLUMN, "vetting_id", CLASS_COLUMN
    )
    return attach_labels(measures, labels)


def relabel_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog with the latest vetting labels and return the old and new classes."""
    catalog = inputs.catalog(spark, data_dir)
    vettings = load_table(spark, data_dir, "koi_vettings")
    relabelled_df = store_relabelled(
        catalog, vettings, new_scratch_path(spark, "relabelled")
    )
    return relabelled_df.select(
        KEY_COLUMN, "old_disposition", CLASS_COLUMN, "vetting_id"
    )


def class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog rows changed by the latest vetting labels, by old and new class."""
    vettings = load_table(spark, data_dir, "koi_vettings")
    return count_class_changes(inputs.catalog(spark, data_dir), vettings)
