"""Cleaning job that transforms a raw catalog into the input table for the training job."""

from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dipsift.catalog import (
    METADATA_COLUMNS,
    CLASS_COLUMN,
    KEY_COLUMN,
    MEASURES,
    RADIUS_RATIO_COLUMN,
    get_measure_columns,
)
from dipsift.operators.cleaning import (
    add_bounds,
    drop_metadata_columns,
    drop_constant_columns,
    fill_missing_numeric,
    exclude_class,
)
from dipsift.operators.columns import select_columns
from dipsift.operators.labels import rejoin_labels
from dipsift.plans.inspection import COUNTED_COLUMN, InspectionReport, inspect_catalog
from dipsift.session import cached
from dipsift.sources.csv import read_trusted
from dipsift.sources.folders import require_disjoint_paths
from dipsift.sources.tables import read_table, require_format, write_table

REQUIRED_COLUMNS = (KEY_COLUMN, CLASS_COLUMN, *get_measure_columns(RADIUS_RATIO_COLUMN))


@dataclass(frozen=True)
class CleaningResult:
    """Input inspection report, dropped columns and the cleaned table read back from the output."""

    inspection: InspectionReport | None
    dropped_columns: list[str]
    cleaned: DataFrame

    def __str__(self) -> str:
        dropped_summary = f"Dropped columns: {', '.join(self.dropped_columns)}"
        return (
            f"{self.inspection}\n\n{dropped_summary}"
            if self.inspection
            else dropped_summary
        )


def clean(catalog: DataFrame, *, rejoin: bool = True) -> DataFrame:
    """Drop candidate rows, metadata columns and constant columns, and fill missing numeric values.

    Output columns are the key, the remaining columns in order, the class and the radius ratio
    bounds. With `rejoin`, each row is joined to every class recorded for its key, so k rows with the
    same key fan out to k*k; null keys have already been filled and all share key 0. Otherwise each
    row keeps its own class, which is equivalent for unique keys and avoids a shuffle.
    """
    _require_columns(catalog.columns, "absent")
    pruned_df = drop_constant_columns(drop_metadata_columns(exclude_class(catalog)))
    _require_columns(pruned_df.columns, "constant")
    filled_df = fill_missing_numeric(pruned_df)
    if rejoin:
        labelled_df = rejoin_labels(filled_df)
    else:
        labelled_df = select_columns(
            filled_df,
            [
                KEY_COLUMN,
                *filled_df.drop(KEY_COLUMN, CLASS_COLUMN).columns,
                CLASS_COLUMN,
            ],
        )
    return add_bounds(labelled_df, [RADIUS_RATIO_COLUMN])


def build_measure_table(catalog: DataFrame) -> DataFrame:
    """Build the minimal training input: key, class and zero-filled measures.

    The schema doesn't depend on the data, so models trained on it can be compared term by term.
    """
    return fill_missing_numeric(
        select_columns(exclude_class(catalog), [KEY_COLUMN, CLASS_COLUMN, *MEASURES])
    )


def run_cleaning(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    input_format: str = "csv",
    output_format: str = "csv",
    multiline: bool = False,
    single_file: bool = False,
    rejoin: bool = True,
    inspect: bool = True,
) -> CleaningResult:
    """Inspect and clean a catalog, overwriting any existing or partial output.

    Set `multiline` for CSV input with newlines inside quoted fields. `single_file` writes one CSV
    file from a single task, so leave it off unless a consumer requires it. The inspection writes
    its class counts to an output subdirectory that table readers ignore.
    """
    require_format(output_format, single_file=single_file)
    require_disjoint_paths(spark, input_path, output_path)
    catalog = read_table(spark, input_format, input_path, multiline=multiline)
    _require_columns(catalog.columns, "absent")

    # Most steps read few columns. Parquet supports column pruning; CSV is cached to avoid reparsing.
    projected_df = catalog.drop(
        *(name for name in METADATA_COLUMNS if name != COUNTED_COLUMN)
    )
    with cached(projected_df) if input_format == "csv" else nullcontext():
        cleaned_df = clean(projected_df, rejoin=rejoin)
        write_table(cleaned_df, output_format, output_path, single_file=single_file)
        counts_path = f"{output_path}/_inspection/classes"
        inspection = (
            inspect_catalog(catalog, counts_path, projected_df) if inspect else None
        )

    if output_format == "csv":
        may_contain_newlines = multiline or input_format != "csv"
        output_df = read_trusted(
            spark, output_path, cleaned_df.schema, multiline=may_contain_newlines
        )
    else:
        output_df = spark.read.schema(cleaned_df.schema).parquet(output_path)
    dropped_cols = [name for name in catalog.columns if name not in output_df.columns]
    return CleaningResult(inspection, dropped_cols, output_df)


def _require_columns(columns: Collection[str], reason: str) -> None:
    missing_cols = [name for name in REQUIRED_COLUMNS if name not in columns]
    if missing_cols:
        raise ValueError(
            f"cleaning needs columns that are {reason}: {', '.join(missing_cols)}"
        )
