"""Column selection and wide-to-long reshaping.

Statistics over many columns use `melt` followed by a single grouped aggregation. Partial
aggregation runs before the shuffle, so each task emits one row per column, and the query plan is
as small for a thousand columns as for ten.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.types import NumericType, StringType

from dipsift.functions.sql import array_of, as_double, quoted, text_literal
from dipsift.literal import create_literal_df


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by name, in the given order."""
    return df.selectExpr(*map(quoted, columns))


def slice_columns(df: DataFrame, start: int, stop: int) -> DataFrame:
    """Select columns by zero-based index, from `start` (inclusive) to `stop` (exclusive)."""
    return select_columns(df, df.columns[start:stop])


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def pack_columns(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Replace numeric columns by one trailing array of doubles, in which gaps keep their places."""
    return df.withColumn(output_col, array_of(map(as_double, columns))).drop(*columns)


def melt(
    df: DataFrame,
    values: Iterable[str],
    value_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the SQL expressions in `values` into rows of `keep`, `column_no` and `value`."""
    return melt_array(
        df.select(*keep, array_of(values, value_type).alias("_values")), "_values"
    )


def melt_array(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column into one row of `column_no` and `value` per element."""
    # With plain posexplode, Spark adds an empty-array filter that evaluates every array again.
    exploded_df = df.select(
        "*", posexplode_outer(array_col).alias("column_no", "value")
    )
    return exploded_df.drop(array_col).filter("column_no IS NOT NULL")


def lookup_column_name(columns: Sequence[str]) -> Column:
    """Map a melted row's `column_no` to its column name."""
    return array_of(map(text_literal, columns), "string")[col("column_no")]


def summarize_columns(
    df: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Melt all columns, of any type, and aggregate them by `column_no` using `summarize`.

    Columns of the same type are melted together, so values are compared without casting and each
    column is read once.
    """
    indices_by_type = defaultdict(list)
    for index, (_, type_name) in enumerate(df.dtypes):
        indices_by_type[type_name].append(index)
    columns = df.columns
    summaries = []
    for type_name, indices in indices_by_type.items():
        melted_df = melt(df, (quoted(columns[index]) for index in indices), type_name)
        schema_index = array_of(map(str, indices), "int")[col("column_no")]
        summaries.append(summarize(melted_df).withColumn("column_no", schema_index))
    return reduce(DataFrame.unionByName, summaries)


def complete_column_summary(
    summary_df: DataFrame,
    columns: Sequence[str],
    name_col: str = "column_name",
    counts: Sequence[str] = (),
) -> DataFrame:
    """Join column names to a summary keyed by `column_no`, adding rows for missing columns.

    Added rows have 0 in the `counts` columns and null for all other statistics.
    """
    schema = f"column_no int, {name_col} string"
    names_df = create_literal_df(summary_df.sparkSession, enumerate(columns), schema)
    return names_df.join(summary_df, "column_no", "left").fillna(0, list(counts))
