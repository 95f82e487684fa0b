"""Shared helpers for staging tables, sampling, salting and temporary column names.

Materializing tables in shared storage truncates the lineage of multi-pass operators and protects
against executor loss. It also makes them safe join inputs: Spark knows their size, so it broadcasts
only small ones, and it can split skewed keys on the other side, which it does not do when joining
directly to an aggregate.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from dipsift.llm.arrays import rebatch_by_key
from dipsift.sources.folders import scratch_folder, new_scratch_path

Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame. Staged tables are deleted on exit."""
    with scratch_folder(spark, purpose) as staging_dir:
        table_ids = count()
        yield lambda frame: store_new(frame, f"{staging_dir}/{next(table_ids)}")


def write_shared_table(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame as a new table in shared storage, left in place for the caller."""
    return store_new(frame, new_scratch_path(frame.sparkSession, purpose))


def store_new(frame: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet and read it back. `path` must not already exist."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark the DataFrame as the build side of a shuffle hash join.

    Use this when joining full texts to a narrow table that grows with the corpus. At any size, it
    avoids both broadcasting the table and sorting the texts.
    """
    return df.hint("shuffle_hash")


def bounded_sample(rows: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample up to `max_rows` rows by the hash of `key`, independent of partitioning."""
    fraction = (1.2 * max_rows + 20) / max(rows.count(), 1)
    sample_key = uniform(col(key))
    return rows.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def uniform(*seeds: Column) -> Column:
    """Hash the seed columns to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def assign_salt(
    key: Column, group_size: Column, bucket_size: int, seed: Column | int = 0
) -> Column:
    """Return a salt that spreads a group's rows evenly over buckets of about `bucket_size`."""
    return pmod(xxhash64(key, lit(seed)), _count_salt_buckets(group_size, bucket_size))


def assign_tiles(
    group_col: str,
    key: str,
    left_count_col: str,
    right_count_col: str,
    bucket_size: int,
) -> tuple[Column, Column]:
    """Return a row's tile IDs for the left side and for the right side of its group.

    Both sides are salted into buckets, and each tile pairs a left bucket with a right bucket. Every
    left/right pair of rows shares exactly one tile, and tile size does not grow with group size.
    """

    def get_salt(count_col: str) -> Column:
        return assign_salt(col(key), col(count_col), bucket_size)

    def get_all_salts(count_col: str) -> Column:
        return sequence(
            lit(0).cast("bigint"), _count_salt_buckets(col(count_col), bucket_size) - 1
        )

    return (
        F.transform(
            get_all_salts(right_count_col),
            lambda salt: xxhash64(group_col, get_salt(left_count_col), salt),
        ),
        F.transform(
            get_all_salts(left_count_col),
            lambda salt: xxhash64(group_col, salt, get_salt(right_count_col)),
        ),
    )


def map_groups(
    rows: DataFrame, key: str, transform: Callable[[pa.RecordBatch], dict], fields: str
) -> DataFrame:
    """Repartition by a numeric key and apply `transform` to batches of complete groups.

    Groups must be bounded in size.
    """

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(pa.record_batch, map(transform, rebatch_by_key(batches, key)))

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(transform_batches, fields)
    )


def text_size(text: Column) -> Column:
    """Return a text's size in a training stream: UTF-8 bytes (0 if null) plus 1 for a separator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def get_unused_column_names(frame: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the DataFrame's columns."""
    existing_names = {name.lower() for name in frame.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    (struct_col,) = get_unused_column_names(frame, "fields")
    struct_df = frame.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def _count_salt_buckets(group_size: Column, bucket_size: int) -> Column:
    return greatest(ceil(group_size / bucket_size), lit(1))
