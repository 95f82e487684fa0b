"""Read and write tables as Parquet or CSV."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dipsift.functions.sql import quoted, text_literal
from dipsift.session import get_shuffle_partitions
from dipsift.sources.csv import read_inferred, read_trusted, write_csv, write_single_csv
from dipsift.sources.folders import qualify_path, is_write_complete

FORMATS = ("csv", "parquet")

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


@dataclass(frozen=True)
class QuarantineResult:
    """The two outputs of `write_with_quarantine`, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or folder under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load the named Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def require_format(file_format: str, *, single_file: bool = False) -> None:
    """Validate that the format is in `FORMATS` and that `single_file` is only used with CSV."""
    if single_file and file_format != "csv":
        raise ValueError("only CSV can be written as a single file")
    if file_format not in FORMATS:
        raise ValueError(
            f"the format must be {' or '.join(FORMATS)}, not {file_format!r}"
        )


def read_table(
    spark: SparkSession,
    file_format: str,
    path: str,
    *,
    multiline: bool = False,
    trusted: bool = False,
) -> DataFrame:
    """Read a Parquet table, or CSV files with the schema inferred from all records.

    `multiline` and `trusted` apply only to CSV; see `read_fields` and `read_trusted`.
    """
    require_format(file_format)
    if file_format == "parquet":
        return spark.read.parquet(path)
    return (read_trusted if trusted else read_inferred)(
        spark, path, multiline=multiline
    )


def write_table(
    frame: DataFrame, file_format: str, path: str, *, single_file: bool = False
) -> None:
    """Write a table, overwriting any complete or partial output at `path`."""
    require_format(file_format, single_file=single_file)
    if file_format == "csv":
        (write_single_csv if single_file else write_csv)(frame, path)
    else:
        write_parquet(frame, path)


def write_parquet(frame: DataFrame, path: str) -> None:
    """Overwrite `path` with Parquet, always writing the marker that `is_write_complete` checks."""
    frame.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")


def materialize_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting existing output, and read it back."""
    write_parquet(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_once(frame: DataFrame, path: str) -> DataFrame:
    """Like `materialize_parquet`, but reuse the existing output if a previous write completed."""
    if not is_write_complete(frame.sparkSession, path):
        return materialize_parquet(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def bucketed_once(frame: DataFrame, key: str, path: str) -> Iterator[DataFrame]:
    """Like `store_once`, but bucket and sort by `key` so joins on it shuffle only the other side.

    Bucketing requires a catalog table, so one is registered for the duration of the block.
    """
    spark = frame.sparkSession
    table_name = f"dipsift_{uuid.uuid4().hex}"
    n_buckets = get_shuffle_partitions(spark)
    folder = qualify_path(spark, f"{path}/{n_buckets}-buckets")
    if is_write_complete(spark, folder):
        spark.sql(
            f"""CREATE TABLE {table_name} ({frame.schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {n_buckets} BUCKETS
            LOCATION {text_literal(folder)}"""
        )
    else:
        writer = (
            frame.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=folder, **_SUCCESS_MARKER_OPTIONS
        )
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as CSV, overwriting existing output, and read it back."""
    write_csv(frame, path)
    return read_trusted(frame.sparkSession, path, frame.schema, multiline=True)


def write_with_quarantine(
    frame: DataFrame, path: str, is_invalid: Column, diagnostic_columns: list[str]
) -> QuarantineResult:
    """Write valid rows to `path/status=accepted` and invalid rows to `path/status=quarantined`.

    A single partitioned write computes the input once, routes each row to exactly one output and
    overwrites both outputs on a rerun. `diagnostic_columns` are populated only for invalid rows.
    """
    routed_df = frame.withColumns(
        {
            "status": when(is_invalid, "quarantined").otherwise("accepted"),
            **{name: when(is_invalid, col(name)) for name in diagnostic_columns},
        }
    )
    writer = routed_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="status")
    stored_df = frame.sparkSession.read.schema(routed_df.schema).parquet(path)
    return QuarantineResult(
        accepted=stored_df.filter("status = 'accepted'").drop(
            "status", *diagnostic_columns
        ),
        quarantined=stored_df.filter("status = 'quarantined'").drop("status"),
    )
