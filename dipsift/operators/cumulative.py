"""Build the cumulative table by upserting each delivered object's latest fit into the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dipsift.catalog import CLASS_COLUMN, KEY_COLUMN, MEASURES, STAR_ID_COLUMN
from dipsift.operators.columns import select_columns
from dipsift.operators.joins import get_latest_per_key, lookup_join

CUMULATIVE_COLUMNS = (
    KEY_COLUMN,
    "delivery_id",
    STAR_ID_COLUMN,
    CLASS_COLUMN,
    *MEASURES,
)


def apply_deliveries(catalog: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the cumulative table from all deliveries in a single batch."""
    fits = prepare_deliveries(deliveries)
    return upsert_objects(
        build_initial_snapshot(catalog),
        latest_fits(fits),
        fits.select(KEY_COLUMN).distinct(),
    )


def build_initial_snapshot(catalog: DataFrame) -> DataFrame:
    """Build the cumulative table with no deliveries applied."""
    snapshot_df = catalog.withColumn("delivery_id", lit(None).cast("bigint"))
    return select_columns(snapshot_df, CUMULATIVE_COLUMNS)


def prepare_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries with a null key and select the cumulative columns plus `fitted_at`."""
    return deliveries.filter(col(KEY_COLUMN).isNotNull()).select(
        *CUMULATIVE_COLUMNS, "fitted_at"
    )


def latest_fits(fits: DataFrame) -> DataFrame:
    """Return each object's latest fit by `fitted_at` (nulls are oldest), then `delivery_id`."""
    return get_latest_per_key(fits, KEY_COLUMN, "fitted_at", "delivery_id")


def upsert_objects(
    target_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Upsert the latest fits, replacing all existing rows of each delivered object.

    `keys_df` is passed separately because deriving it from `updates_df` would repeat the ranking.
    """
    return lookup_join(target_df, keys_df, KEY_COLUMN, "anti").unionByName(
        updates_df.drop("fitted_at")
    )
