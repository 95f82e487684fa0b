"""Partition documents into shards of nearly equal byte size using histogram sort.

Each pass scans a narrow table of keys and sizes to count the exact bytes and rows between candidate
sort key boundaries (probes). New probes are added only where a splitter is still out of tolerance.
The documents are then shuffled once. Exact counts give each task the starting slot of its key
range, so an entire shard never has to pass through a single task.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from dipsift.llm.tables import get_unused_column_names, staging, text_size
from dipsift.operators.columns import select_columns
from dipsift.session import get_shuffle_partitions

PROBES_PER_INTERVAL = 32

# Number of low key bits taken from the ID hash; the high bits come from the text hash. Identical
# texts therefore sort together, but a splitter can still separate them.
_ID_BITS = 22


class Interval(NamedTuple):
    """Histogram bucket between adjacent probes: min key, max key, total bytes and row count."""

    low: int
    high: int
    size: int
    n_rows: int


def shard_documents(
    docs: DataFrame, n_shards: int, tolerance: float = 1e-4, seed: int = 0
) -> DataFrame:
    """Assign each document a `shard` and a `slot`, its contiguous zero-based index in the shard.

    Documents are ordered by a seeded hash and weighted by `text_size`. Each splitter deviates from
    its target by at most `tolerance` times the mean shard size or, failing that, half the size of
    the largest document. Identical texts stay in one shard unless their combined size exceeds that
    document's and they span a splitter.

    Null and empty texts have size 1. Rows with the same doc_id and text (including nulls) share a
    key, so they count as one large document and get consecutive slots. Small or empty inputs can
    leave shards empty.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("n_shards must be positive and tolerance must not be negative")
    spark = docs.sparkSession
    with staging(spark, "shard-keys") as stage:
        keys_df = stage(
            docs.select(
                _shuffle_key(seed).alias("key"), text_size(col("text")).alias("size")
            )
        )
        intervals = _refine_histogram(
            keys_df, n_shards, get_shuffle_partitions(spark), tolerance
        )
    first_keys, shards, first_slots = _plan_task_ranges(
        intervals, n_shards, get_shuffle_partitions(spark)
    )

    key_col, task_col = get_unused_column_names(docs, "key", "task")
    keyed_df = docs.withColumn(key_col, _shuffle_key(seed))
    assigned_df = keyed_df.withColumn(
        task_col, _bisect_right(first_keys[1:], col(key_col))
    )
    rank = (
        row_number().over(Window.partitionBy(task_col).orderBy(key_col, "doc_id")) - 1
    )
    return (
        assigned_df.repartitionById(len(shards), task_col)
        .withColumn("shard", get(_literal_array(shards), task_col).cast("int"))
        .withColumn("slot", get(_literal_array(first_slots), task_col) + rank)
        .drop(key_col, task_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write `shard_documents` output to a new path, partitioned by shard, and read it back."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")
    stored_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return select_columns(stored_df, sharded_df.columns)


def _shuffle_key(seed: int) -> Column:
    text_hash = xxhash64(coalesce(col("text"), lit("")), lit(seed))
    id_hash = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - _ID_BITS)
    return shiftleft(text_hash, _ID_BITS).bitwiseOR(id_hash)


def _refine_histogram(
    keys_df: DataFrame, n_shards: int, n_tasks: int, tolerance: float
) -> list[Interval]:
    """Refine the histogram until splitters are precise enough and each interval fits in a task.

    Each pass splits at most `n_shards + 2 * n_tasks` intervals, and 13 passes exhaust the key's
    bits, so the histogram size is bounded regardless of the data.
    """
    total_size, max_doc_size = keys_df.agg(F.sum("size"), F.max("size")).first()
    intervals = _build_histogram(keys_df, [])
    while intervals:
        byte_offsets = [0, *accumulate(interval.size for interval in intervals)]
        to_split = {
            idx
            for idx, interval in enumerate(intervals)
            if 2 * n_tasks * interval.size > total_size
        }
        for target in _compute_split_targets(total_size, n_shards):
            idx = bisect_right(byte_offsets, target) - 1
            low, high, size, _ = intervals[idx]
            is_small_group = (
                low >> _ID_BITS == high >> _ID_BITS and size <= max_doc_size
            )
            split_error = min(
                target - byte_offsets[idx], byte_offsets[idx + 1] - target
            )
            if split_error > tolerance * total_size / n_shards and not is_small_group:
                to_split.add(idx)
        probes = {
            probe for idx in to_split for probe in _get_probe_keys(intervals[idx])
        }
        if not probes:
            break
        intervals = _build_histogram(
            keys_df, sorted(probes | {interval.low for interval in intervals})
        )
    return intervals


def _get_probe_keys(interval: Interval) -> range:
    step = (interval.high - interval.low) // PROBES_PER_INTERVAL + 1
    return range(interval.low + step, interval.high + 1, step)


def _build_histogram(keys_df: DataFrame, probes: Sequence[int]) -> list[Interval]:
    histogram_df = keys_df.groupBy(
        _bisect_right(probes, col("key")).alias("interval")
    ).agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    return sorted(Interval(*row) for row in histogram_df.drop("interval").collect())


def _plan_task_ranges(
    intervals: list[Interval], n_shards: int, n_tasks: int
) -> tuple[list, list, list]:
    """Return the first key, shard ID and first slot of each task's key range."""
    if not intervals:
        return [0], [0], [0]
    byte_offsets = [0, *accumulate(interval.size for interval in intervals)]
    row_offsets = [0, *accumulate(interval.n_rows for interval in intervals)]

    def find_boundaries(n_parts: int) -> list[int]:
        return [
            0,
            *(
                _find_nearest_index(byte_offsets, target)
                for target in _compute_split_targets(byte_offsets[-1], n_parts)
            ),
        ]

    shard_starts = find_boundaries(n_shards)
    tasks_per_shard = -(-n_tasks // n_shards)
    task_starts = sorted(
        {*shard_starts, *find_boundaries(n_shards * tasks_per_shard)} - {len(intervals)}
    )
    shards = [bisect_right(shard_starts, start) - 1 for start in task_starts]
    slots = [
        row_offsets[idx] - row_offsets[shard_starts[shard]]
        for idx, shard in zip(task_starts, shards)
    ]
    return [intervals[idx].low for idx in task_starts], shards, slots


def _compute_split_targets(total_size: int, n_parts: int) -> list[float]:
    return [total_size * part / n_parts for part in range(1, n_parts)]


def _find_nearest_index(sorted_values: Sequence[int], target: float) -> int:
    upper_idx = bisect_left(sorted_values, target)
    return min(
        upper_idx - 1, upper_idx, key=lambda idx: abs(sorted_values[idx] - target)
    )


def _bisect_right(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the values less than or equal to `key` using binary search."""
    values_array = _literal_array(sorted_values)
    steps = array(
        *(lit(1 << bit) for bit in range(len(sorted_values).bit_length(), -1, -1))
    )

    def advance(count: Column, step: Column) -> Column:
        return when(get(values_array, count + step - 1) <= key, count + step).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance)


def _literal_array(values: Sequence[int]) -> Column:
    """Build a constant array from JSON to avoid one JVM call per element."""
    return from_json(lit(str(list(values))), "array<bigint>")
