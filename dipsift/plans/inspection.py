"""Profile the raw catalog before the cleaning job transforms it."""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    lit,
    nullif,
    struct,
)

from dipsift.catalog import CANDIDATE, CLASS_COLUMN
from dipsift.operators.cleaning import exclude_class
from dipsift.operators.profile import class_counts, column_summary_expr
from dipsift.sources.tables import materialize_parquet

PREVIEW_ROWS = 5

# Columns 10 to 19, shown separately because the full preview is too wide to read.
PREVIEW_COLUMN_SLICE = slice(9, 19)

# The class column is free text, so a corrupt file can contain any number of classes. All counts are
# saved; the printed report lists only the most frequent classes and the total number of classes.
MAX_CLASSES_PRINTED = 20

# Most fits assume a circular orbit, so check whether the eccentricity columns are informative.
COUNTED_COLUMN = "koi_eccen_err1"
DESCRIBED_COLUMN = "koi_eccen"


@dataclass(frozen=True)
class InspectionReport:
    """A catalog profile. Only `class_counts`, the saved table of all classes, is unbounded in size.

    `cardinalities` and `statistics` are computed over non-candidate rows.
    """

    n_rows: int
    schema: list[tuple[str, str]]
    first_rows: list[Row]
    class_counts: DataFrame
    class_counts_path: str
    n_classes: int
    commonest_classes: list[Row]
    cardinalities: dict[str, int]
    statistics: list[Row]

    def __str__(self) -> str:
        preview = _rows_to_pandas(self.first_rows)
        cardinalities = self.cardinalities.items()
        classes_title = (
            f"Commonest classes (all {self.n_classes} are in {self.class_counts_path})"
        )
        sections = {
            "First rows": preview,
            "Schema": pd.DataFrame(self.schema, columns=["column_name", "data_type"]),
            "Columns 10 to 19": preview.iloc[:, PREVIEW_COLUMN_SLICE],
            classes_title: _rows_to_pandas(self.commonest_classes),
            "Decided rows": pd.DataFrame(
                cardinalities, columns=["column_name", "n_distinct"]
            ),
            "Statistics of decided rows": _rows_to_pandas(self.statistics),
        }
        tables = (
            f"{title}:\n{table.to_string(index=False)}"
            for title, table in sections.items()
        )
        return "\n\n".join([f"{self.n_rows} rows, {len(self.schema)} columns", *tables])


def inspect_catalog(
    catalog: DataFrame, class_counts_path: str, cached_catalog: DataFrame | None = None
) -> InspectionReport:
    """Profile a catalog, omitting missing columns from the report.

    Both full scans read from `cached_catalog` if it is provided.
    """
    df = catalog if cached_catalog is None else cached_catalog
    class_counts_df = materialize_parquet(class_counts(df), class_counts_path)
    masked_counts_df = class_counts_df.withColumn(
        CLASS_COLUMN, nullif(col(CLASS_COLUMN).cast("string"), lit(CANDIDATE))
    )
    n_rows, n_classes, class_summary = masked_counts_df.agg(
        F.sum("n_rows"),
        count("*"),
        column_summary_expr(masked_counts_df, CLASS_COLUMN, weight="n_rows"),
    ).first()

    # Wrap the column in a struct so that null counts as a distinct value.
    distinct_count_exprs = {
        name: count_distinct(struct(name))
        for name in df.columns
        if name == COUNTED_COLUMN
    }
    summary_exprs = [
        column_summary_expr(df, name) for name in df.columns if name == DESCRIBED_COLUMN
    ]
    cardinalities, column_summaries = (
        exclude_class(df)
        .agg(array(*distinct_count_exprs.values()), array(*summary_exprs))
        .first()
    )
    return InspectionReport(
        n_rows=n_rows or 0,
        schema=catalog.dtypes,
        first_rows=catalog.take(PREVIEW_ROWS),
        class_counts=class_counts_df,
        class_counts_path=class_counts_path,
        n_classes=n_classes,
        commonest_classes=class_counts_df.orderBy(desc("n_rows"), CLASS_COLUMN).take(
            MAX_CLASSES_PRINTED
        ),
        cardinalities=dict(zip(distinct_count_exprs, cardinalities)),
        statistics=[class_summary, *column_summaries],
    )


def _rows_to_pandas(rows: list[Row]) -> pd.DataFrame:
    return pd.DataFrame([row.asDict() for row in rows], dtype=object)
