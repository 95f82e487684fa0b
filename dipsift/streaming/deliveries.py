"""Streaming jobs for the delivery feed of new and refitted objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from dipsift.catalog import CLASS_COLUMN, KEY_COLUMN, MEASURES, RADIUS_RATIO_COLUMN
from dipsift.classifier import Classifier
from dipsift.operators.cleaning import add_bounds, fill_missing_numeric, exclude_class
from dipsift.operators.columns import select_columns
from dipsift.operators.cumulative import (
    prepare_deliveries,
    latest_fits,
    upsert_objects,
    build_initial_snapshot,
)
from dipsift.operators.features import assemble_features
from dipsift.operators.scaling import (
    compute_feature_moments,
    merge_moments,
    build_scaler_table,
)
from dipsift.operators.scoring import score
from dipsift.sources.tables import store_once
from dipsift.streaming.feeds import run_available_now, for_each_batch
from dipsift.streaming.running_table import IncrementalTable, merge_stream


def clean_deliveries(deliveries: DataFrame, output_path: str) -> DataFrame:
    """Append labelled rows to a training table after zero-filling and adding radius-ratio bounds.

    Constant columns are kept because they may vary in later batches.
    """
    labelled_df = select_columns(
        exclude_class(deliveries), ["delivery_id", KEY_COLUMN, *MEASURES, CLASS_COLUMN]
    )
    cleaned_df = add_bounds(fill_missing_numeric(labelled_df), [RADIUS_RATIO_COLUMN])
    run_available_now(
        cleaned_df.writeStream.format("parquet").option("path", output_path),
        output_path,
    )
    return deliveries.sparkSession.read.schema(cleaned_df.schema).parquet(output_path)


def score_deliveries(
    deliveries: DataFrame, model: Classifier, output_path: str
) -> DataFrame:
    """Maintain one score per delivery, even when deliveries are late or duplicated.

    Deduplication happens in the stored table, so no streaming state grows with the delivery count.
    If several classifiers scored a delivery, the most recently saved classifier's score is kept.
    """
    scores = score(deliveries, model, keep=["delivery_id", KEY_COLUMN])
    saved_at = lit(model.saved_at and model.saved_at.isoformat()).cast("timestamp_ntz")
    timestamped_df = scores.withColumn("saved_at", saved_at)
    order_by = ["saved_at", "model_id", KEY_COLUMN, "probability", "prediction"]

    def deduplicate(frame: DataFrame) -> DataFrame:
        latest_df = frame.groupBy("delivery_id").agg(
            F.max(struct(*order_by)).alias("newest")
        )
        return latest_df.select("delivery_id", "newest.*")

    table = merge_stream(
        timestamped_df.select("delivery_id", *order_by), output_path, deduplicate
    )
    return table.read().select(scores.drop("margin").columns)


def track_scaler(deliveries: DataFrame, output_path: str) -> DataFrame:
    """Maintain each zero-filled measure's mean, stddev and constant flag over labelled rows."""
    features_df = assemble_features(exclude_class(deliveries), MEASURES).select(
        "features"
    )
    schema = compute_feature_moments(features_df).schema
    table = IncrementalTable(
        deliveries.sparkSession, output_path, schema, merge_moments
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(compute_feature_moments(batch_df), batch_id)

    for_each_batch(features_df, output_path, merge_batch)
    return build_scaler_table(table.read(), MEASURES).drop("feature_no")


def merge_deliveries(
    deliveries: DataFrame, catalog: DataFrame, output_path: str
) -> DataFrame:
    """Maintain the cumulative table by upserting each object's latest fit into the catalog.

    The first run stores the catalog as the initial snapshot. Batches are merged into a separate
    updates table, so they never rewrite the much larger snapshot. On read, an object's latest fit
    (ties broken by highest delivery id) replaces all of its snapshot rows.
    """
    snapshot = store_once(build_initial_snapshot(catalog), f"{output_path}/start")
    updates = merge_stream(prepare_deliveries(deliveries), output_path, latest_fits)
    return upsert_objects(
        snapshot, updates.read(), updates.unfolded().select(KEY_COLUMN)
    )
