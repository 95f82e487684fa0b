"""Cleaning steps that prepare a raw catalog for training."""

from collections.abc import Iterable, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dipsift.catalog import METADATA_COLUMNS, CANDIDATE, get_bound_columns
from dipsift.functions.labels import has_class
from dipsift.functions.parsing import parse_finite_double
from dipsift.functions.sql import array_of, as_double, quoted, sum_of
from dipsift.literal import create_literal_df
from dipsift.operators.columns import text_columns

_PRECHECK_ROWS = 200


def exclude_class(df: DataFrame, class_name: str = CANDIDATE) -> DataFrame:
    """Drop rows whose class matches exactly, keeping null classes and other spellings."""
    return df.filter(~has_class(class_name))


def drop_metadata_columns(
    df: DataFrame, columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*columns)


def find_constant_columns(df: DataFrame) -> list[str]:
    """Return the columns with exactly one distinct value, in schema order.

    Null and NaN each count as a distinct value, and an empty DataFrame has no constant columns.
    A precheck on the first rows rules out most non-constant columns. Only the remaining candidates
    are fully scanned, in a single pass that computes just count, min and max.
    """
    hashes = array_of((f"xxhash64({quoted(name)})" for name in df.columns), "bigint")
    samples = zip(*(row[0] for row in df.select(hashes).take(_PRECHECK_ROWS)))
    candidates = [
        name for name, sample in zip(df.columns, samples) if len(set(sample)) == 1
    ]
    if not candidates:
        return []
    constant_checks = (
        f"count({name}) IN (0, count(*)) AND min({name}) <=> max({name})"
        for name in map(quoted, candidates)
    )
    return list(compress(candidates, df.selectExpr(*constant_checks).first()))


def drop_constant_columns(df: DataFrame, protect: Sequence[str] = ()) -> DataFrame:
    """Drop constant columns, except those in `protect`."""
    return df.drop(*find_constant_columns(df.drop(*protect)))


def report_column_status(
    df: DataFrame, drop_cols: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Report each column's cleaning status: 'listed' in `drop_cols`, 'constant' or 'kept'."""
    constant_cols = find_constant_columns(drop_metadata_columns(df, drop_cols))
    statuses = dict.fromkeys(drop_cols, "listed") | dict.fromkeys(
        constant_cols, "constant"
    )
    return create_literal_df(
        df.sparkSession,
        [
            (index, name, statuses.get(name, "kept"))
            for index, name in enumerate(df.columns)
        ],
        "column_no int, column_name string, verdict string",
    )


def fill_missing_numeric(df: DataFrame) -> DataFrame:
    """Fill null and NaN with zero in every numeric column, preserving its type."""
    return df.fillna(0)


def parse_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse manually entered strings as doubles, counting failures per row in `n_unreadable`."""
    n_non_null = expr(sum_of([f"int({quoted(name)} IS NOT NULL)" for name in columns]))
    parsed_cols = {name: expr(parse_finite_double(quoted(name))) for name in columns}
    parsed_df = df.withColumns({**parsed_cols, "n_unreadable": n_non_null})
    return parsed_df.withColumn("n_unreadable", col("n_unreadable") - n_non_null)


def add_bounds(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Append NAME_max and NAME_min for each measure: its value plus the upper or lower error.

    The lower error is already signed. A bound is null if either input is null or a string that
    cannot be parsed as a number.
    """
    string_cols = text_columns(df)

    def to_double_sql(name: str) -> str:
        return (
            parse_finite_double(quoted(name))
            if name in string_cols
            else as_double(name)
        )

    bounds = {
        bound: expr(f"{to_double_sql(value)} + {to_double_sql(error)}")
        for measure in measures
        for bound, (value, error) in get_bound_columns(measure).items()
    }
    return df.withColumns(bounds)
