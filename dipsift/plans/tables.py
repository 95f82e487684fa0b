"""Small jobs that load, validate and reshape the catalog. Reruns overwrite the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from dipsift.catalog import EXPORT_SCHEMA, KEY_COLUMN, MEASURES
from dipsift.operators.cleaning import exclude_class
from dipsift.operators.features import with_missing_features
from dipsift.operators.labels import relabel, split_labels
from dipsift.sources.csv import read_checked
from dipsift.sources.folders import require_disjoint_paths
from dipsift.sources.tables import (
    QuarantineResult,
    materialize_parquet,
    write_with_quarantine,
)


def load_downloads(
    spark: SparkSession, input_path: str, output_path: str
) -> QuarantineResult:
    """Convert raw CSV downloads to typed Parquet, quarantining malformed records.

    Quarantined records keep their source file, raw text and rejection reason so they can be fixed.
    """
    require_disjoint_paths(spark, input_path, output_path)
    records = read_checked(spark, input_path, EXPORT_SCHEMA, KEY_COLUMN)
    is_malformed = col("defect").isNotNull()
    return write_with_quarantine(
        records, output_path, is_malformed, ["raw_text", "defect"]
    )


def quarantine_incomplete(catalog: DataFrame, output_path: str) -> QuarantineResult:
    """Write the non-candidate rows, quarantining those with missing measures."""
    checked_df = with_missing_features(exclude_class(catalog), MEASURES)
    is_incomplete = size("missing_features") > 0
    return write_with_quarantine(
        checked_df, output_path, is_incomplete, ["missing_features"]
    )


def store_labels_apart(catalog: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Write the non-candidate rows as 'features' and 'labels' tables that share a join key."""
    tables = zip(("features", "labels"), split_labels(exclude_class(catalog)))
    return {
        name: materialize_parquet(df, f"{output_path}/{name}") for name, df in tables
    }


def store_relabelled(
    catalog: DataFrame, vettings: DataFrame, output_path: str
) -> DataFrame:
    """Write the full catalog with each object's class updated to its latest vetting label."""
    return materialize_parquet(relabel(catalog, vettings), output_path)
