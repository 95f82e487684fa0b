"""Create DataFrames from small local results, such as a fitted model or a list of column names."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, via Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame from a mapping of DDL column definitions to values."""
    return create_literal_df(spark, [list(values.values())], ", ".join(values))
