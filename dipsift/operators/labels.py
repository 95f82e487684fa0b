"""Split, rejoin and update the catalog's class labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct

from dipsift.catalog import CLASS_COLUMN, KEY_COLUMN
from dipsift.operators.columns import select_columns
from dipsift.operators.joins import (
    MAX_BROADCAST_BYTES,
    ROWS_PER_TASK,
    lookup_join,
    estimate_row_bytes,
    salted_join,
)
from dipsift.sources.folders import checkpoint_frame


def split_labels(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into features (all columns but the class) and labels (key and class)."""
    return df.drop(CLASS_COLUMN), df.select(KEY_COLUMN, CLASS_COLUMN)


def attach_labels(
    features: DataFrame, labels: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Inner join on the key, returning the key, feature columns and label columns in that order.

    A key with j feature rows and k labels produces j*k rows.
    """
    return salted_join(features, labels, KEY_COLUMN, max_bytes=max_bytes)


def rejoin_labels(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Split off the labels and join them back, so k rows that share a key become k*k.

    A row with a unique key matches only its own label. Wide rows are therefore not shuffled if the
    labels of the duplicate keys are small enough to broadcast and none of those keys is hot.
    """
    keyed_df = df.filter(col(KEY_COLUMN).isNotNull())
    features, labels = split_labels(keyed_df)
    duplicate_keys = checkpoint_frame(
        labels.groupBy(KEY_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            F.sum(estimate_row_bytes(labels)).alias("n_bytes"),
        )
        .filter("n_rows > 1")
    )
    max_rows_per_key, n_bytes = duplicate_keys.agg(
        F.max("n_rows"), F.sum("n_bytes")
    ).first()
    if max_rows_per_key:
        if max_rows_per_key**2 > ROWS_PER_TASK or n_bytes > max_bytes:
            return attach_labels(features, labels, max_bytes)
        duplicates_df = labels.join(broadcast(duplicate_keys), KEY_COLUMN, "semi")
        lookup_df = broadcast(
            duplicates_df.select(KEY_COLUMN, struct(CLASS_COLUMN).alias("_partner"))
        )
        joined_class = coalesce("_partner", struct(CLASS_COLUMN))[CLASS_COLUMN]
        keyed_df = keyed_df.join(lookup_df, KEY_COLUMN, "left").withColumn(
            CLASS_COLUMN, joined_class
        )
    return select_columns(
        keyed_df, [KEY_COLUMN, *features.drop(KEY_COLUMN).columns, CLASS_COLUMN]
    )


def get_valid_vettings(vettings: DataFrame) -> DataFrame:
    """Return the vettings with a non-null key and class, each with `n_vettings` set to 1."""
    return vettings.filter(
        col(KEY_COLUMN).isNotNull() & col(CLASS_COLUMN).isNotNull()
    ).select(
        KEY_COLUMN,
        "vetting_id",
        CLASS_COLUMN,
        "decided_at",
        lit(1).cast("bigint").alias("n_vettings"),
    )


def current_verdicts(verdict_rows: DataFrame) -> DataFrame:
    """Return each object's latest verdict by `decided_at` (nulls are oldest), then `vetting_id`.

    The result has the same columns as `get_valid_vettings`, so previous results can be passed back
    in with new verdicts for incremental updates.
    """
    latest = F.max(struct("decided_at", "vetting_id", CLASS_COLUMN)).alias("latest")
    return (
        verdict_rows.groupBy(KEY_COLUMN)
        .agg(latest, F.sum("n_vettings").alias("n_vettings"))
        .select(
            KEY_COLUMN,
            "latest.vetting_id",
            f"latest.{CLASS_COLUMN}",
            "latest.decided_at",
            "n_vettings",
        )
    )


def relabel(catalog: DataFrame, vettings: DataFrame) -> DataFrame:
    """Update each catalog object's class to its latest verdict, if it has one.

    `old_disposition` holds the previous class and `vetting_id` identifies the applied verdict.
    Both are overwritten if the catalog was relabelled before.
    """
    catalog = catalog.drop("old_disposition", "vetting_id")
    verdicts_df = current_verdicts(get_valid_vettings(vettings)).select(
        KEY_COLUMN, "vetting_id", col(CLASS_COLUMN).alias("_verdict")
    )
    relabelled_df = lookup_join(catalog, verdicts_df, KEY_COLUMN, "left").withColumns(
        {
            "old_disposition": col(CLASS_COLUMN),
            CLASS_COLUMN: coalesce("_verdict", CLASS_COLUMN),
        }
    )
    return select_columns(
        relabelled_df, [*catalog.columns, "old_disposition", "vetting_id"]
    )


def count_class_changes(catalog: DataFrame, vettings: DataFrame) -> DataFrame:
    """Count rows changed by `relabel` per old and new class. High counts call for retraining."""
    relabelled_df = relabel(catalog.select(KEY_COLUMN, CLASS_COLUMN), vettings)
    changed_df = relabelled_df.filter(
        ~col(CLASS_COLUMN).eqNullSafe(col("old_disposition"))
    )
    return changed_df.groupBy("old_disposition", CLASS_COLUMN).agg(
        count("*").alias("n_rows")
    )
