"""Spark session utilities for wide-table tuning, caching and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Whole-stage codegen fuses a stage into one Java method. Above roughly 50 columns, that method is
# so large that the JVM JIT-compiles it late or never. Beyond these limits Spark falls back to small
# methods, which run several times faster. Operators with few columns still use whole-stage codegen.
WIDE_TABLE_DEFAULTS = {
    "spark.sql.codegen.maxFields": "30",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

MAX_CONCURRENT_JOBS = 8


def tune_for_wide_tables(spark: SparkSession) -> SparkSession:
    """Apply any `WIDE_TABLE_DEFAULTS` not already set on the session. Results are unaffected."""
    for key, value in WIDE_TABLE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    aqe_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_count or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed.

    A DataFrame that was already cached is not unpersisted on exit.
    """
    was_cached = frame.storageLevel != StorageLevel.NONE
    try:
        yield frame if was_cached else frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        if not was_cached:
            frame.unpersist()


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently to use idle cores, and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
