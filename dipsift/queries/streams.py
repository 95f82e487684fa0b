"""Streaming jobs that each process all available data from the start of their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dipsift.catalog import DELIVERY_SCHEMA, VETTING_SCHEMA
from dipsift.queries import inputs
from dipsift.sources.folders import new_scratch_path
from dipsift.sources.tables import table_path
from dipsift.streaming.deliveries import (
    clean_deliveries,
    merge_deliveries,
    score_deliveries,
    track_scaler,
)
from dipsift.streaming.feeds import read_feed
from dipsift.streaming.model_updates import update_classifier
from dipsift.streaming.vettings import count_verdicts, track_confusion, track_labels


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the training table by cleaning non-candidate deliveries."""
    return clean_deliveries(
        _read_delivery_stream(spark, data_dir),
        new_scratch_path(spark, "cleaned-deliveries"),
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deliveries with the latest model, deduplicating redelivered records."""
    model = inputs.newest_classifier(spark, data_dir)
    return score_deliveries(
        _read_delivery_stream(spark, data_dir), model, new_scratch_path(spark, "scores")
    )


def stream_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feature's running mean, stddev and constant flag over non-candidate deliveries."""
    return track_scaler(
        _read_delivery_stream(spark, data_dir), new_scratch_path(spark, "scaler")
    )


def upsert_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the catalog and return the cumulative table."""
    catalog_df = inputs.catalog(spark, data_dir)
    deliveries_df = _read_delivery_stream(spark, data_dir)
    return merge_deliveries(
        deliveries_df, catalog_df, new_scratch_path(spark, "cumulative")
    )


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train the latest model on deliveries and return its version history."""
    deliveries_df = _read_delivery_stream(spark, data_dir)
    models_df = inputs.load_saved_models_table(spark, data_dir)
    return update_classifier(
        deliveries_df, models_df, new_scratch_path(spark, "versions")
    ).select(
        "model_id",
        "parent_id",
        "month_start",
        "n_rows",
        "log_loss_before",
        "log_loss_after",
        "reg_param",
        "intercept",
        col("terms.feature").alias("feature_names"),
        col("terms.weight").alias("coefficients"),
    )


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running vetting counts by decision date and class."""
    return count_verdicts(
        _read_vetting_stream(spark, data_dir), new_scratch_path(spark, "verdict-counts")
    )


def stream_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest label for each object from the vetting stream."""
    return track_labels(
        _read_vetting_stream(spark, data_dir), new_scratch_path(spark, "labels")
    )


def stream_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a monthly confusion matrix of vetting labels vs. the latest model's predictions."""
    catalog_df = inputs.catalog(spark, data_dir)
    model = inputs.newest_classifier(spark, data_dir)
    vettings_df = _read_vetting_stream(spark, data_dir)
    return track_confusion(
        vettings_df, catalog_df, model, new_scratch_path(spark, "confusion")
    )


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table_stream(spark, data_dir, "koi_deliveries", DELIVERY_SCHEMA)


def _read_vetting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table_stream(spark, data_dir, "koi_vettings", VETTING_SCHEMA)


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return read_feed(spark, table_path(data_dir, name), schema)
