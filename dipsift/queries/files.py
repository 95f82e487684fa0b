"""Queries that import and export catalog files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from dipsift.catalog import EXPORT_SCHEMA
from dipsift.operators.profile import summarize_table
from dipsift.plans.tables import load_downloads, store_labels_apart
from dipsift.queries import inputs
from dipsift.sources.archive import extract_file_id
from dipsift.sources.csv import infer_types, read_declared, read_fields
from dipsift.sources.folders import scratch_folder, new_scratch_path
from dipsift.sources.tables import materialize_parquet, materialize_csv


def read_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw download records with the catalog's types; unparseable fields become null."""
    downloads_path = inputs.restore_downloads(
        spark, data_dir, new_scratch_path(spark, "downloads")
    )
    return inputs.with_packed_measures(
        read_declared(spark, downloads_path, EXPORT_SCHEMA).drop("index")
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each column in the raw downloads by scanning all records."""
    with scratch_folder(spark, "downloads") as scratch_dir:
        fields = read_fields(
            spark, inputs.restore_downloads(spark, data_dir, scratch_dir)
        )
        return materialize_parquet(
            infer_types(fields), new_scratch_path(spark, "inferred-types")
        )


def load_export_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw downloads into Parquet and count loaded and quarantined records per file."""
    with scratch_folder(spark, "downloads") as scratch_dir:
        downloads_path = inputs.restore_downloads(spark, data_dir, scratch_dir)
        result = load_downloads(
            spark, downloads_path, new_scratch_path(spark, "loaded")
        )
    loaded_df = result.accepted.select("source_file", lit("loaded").alias("outcome"))
    outcomes_df = loaded_df.union(result.quarantined.select("source_file", "defect"))
    return outcomes_df.groupBy(
        extract_file_id(col("source_file")).alias("file_id"), "outcome"
    ).agg(count("*").alias("n_records"))


def write_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as CSV files and read it back."""
    reloaded_df = materialize_csv(
        inputs.catalog(spark, data_dir), new_scratch_path(spark, "catalog-csv")
    )
    return inputs.with_packed_measures(reloaded_df)


def split_labels_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the non-candidate rows as separate feature and label tables, and summarize both."""
    tables = store_labels_apart(
        inputs.catalog(spark, data_dir), new_scratch_path(spark, "split")
    )
    features_summary, labels_summary = (
        summarize_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return features_summary.union(labels_summary)
