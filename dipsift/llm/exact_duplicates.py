"""Exact duplicate detection using an extendible hash index on shared storage.

The leading bits of a text's hash key select a directory slot, and each slot points to a bucket
covering a range of keys. While a bucket holds too many bytes of distinct keys, the directory
doubles and that bucket splits. Duplicates share a key and cannot be separated by a split, so a
bucket skewed by duplicates gets overflow pages instead. Each page is processed by one task, which
chains texts that collide on a key and distinguishes them by comparing their bytes.

All of this is DataFrame code that runs in the JVM, and the texts are shuffled once.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from dipsift.llm.tables import Stage, assign_salt, staging, store_new
from dipsift.session import get_shuffle_partitions
from dipsift.sources.folders import new_scratch_path

BUCKET_BYTES = 128 * 2**20

# Caps the broadcast directory at about a million narrow rows. Buckets that are still over capacity
# at this depth get more pages.
MAX_DEPTH = 20

# Per-entry overhead, excluding the text.
_ENTRY_BYTES = 64


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    # The pattern skips single spaces, which avoids a replacement for nearly every word.
    return regexp_replace(coalesce(text, lit("")), r"[ \t-\r]{2,}+|[\t-\r]", " ")


@dataclass(frozen=True)
class HashIndex:
    """A stored index: a `directory` of slots, and `pages` with one entry per document.

    An entry's address is (bucket, page, key, link), where `link` is its position in the key's
    collision chain. The first entry at each address stores the normalised text.
    """

    directory: DataFrame
    pages: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "HashIndex":
        """Load the index that `build_index` wrote to `path`."""
        return cls(
            spark.read.parquet(f"{path}/directory"), spark.read.parquet(f"{path}/pages")
        )

    def groups(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept and text_sha256 for each indexed row."""
        address_cols = ["bucket", "page", "key", "link"]
        overflow = self.pages.filter("overflows")
        heads = overflow.filter("text IS NOT NULL")
        group_totals = heads.groupBy("key", "text").agg(
            F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        address_totals = (
            heads.select(*address_cols, "text")
            .join(group_totals, ["key", "text"])
            .drop("text")
        )
        merged = overflow.drop("keep_id", "group_size").join(
            address_totals, address_cols
        )
        return (
            self.pages.filter("NOT overflows")
            .unionByName(merged)
            .withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        )


def find_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each row of `docs`.

    Texts of any length are duplicates if they are identical after `normalize_whitespace`; null
    equals empty. The smallest doc_id in each group is kept. Duplicate rows are each counted and get
    the same result. A row with a null ID is kept only if all IDs in its group are null. Other
    columns are ignored, and empty input gives empty output. The index is left in the shared folder;
    `options` are passed to `build_index`.
    """
    return build_index(
        docs, new_scratch_path(docs.sparkSession, "hash-index"), **options
    ).groups()


def build_index(
    docs: DataFrame, path: str, bucket_bytes: int = BUCKET_BYTES, key_bits: int = 64
) -> HashIndex:
    """Index all documents, writing to a new path that all executors can access.

    Buckets hold at most `bucket_bytes` of distinct keys, or less if that is needed to use the
    session's full parallelism. Fewer `key_bits` give longer collision chains but the same groups.
    """
    if bucket_bytes < 1 or not 1 <= key_bits <= 64:
        raise ValueError("bucket_bytes must be positive and key_bits from 1 to 64")
    entries = docs.select(
        "doc_id", normalize_whitespace(col("text")).alias("text")
    ).withColumn("key", xxhash64("text").bitwiseAND(lit(-(1 << (64 - key_bits)))))
    with staging(docs.sparkSession, "hash-loads") as stage:
        directory = store_new(
            _grow_directory(entries, bucket_bytes, stage), f"{path}/directory"
        )
    return HashIndex(
        directory, store_new(_fill_pages(entries, directory), f"{path}/pages")
    )


def _grow_directory(entries: DataFrame, bucket_bytes: int, stage: Stage) -> DataFrame:
    """Map each slot to its bucket, local depth and page count. A bucket's ID is its first slot."""
    spark = entries.sparkSession
    entry_size = octet_length("text").cast("bigint") + _ENTRY_BYTES
    key_sizes = stage(
        entries.groupBy("key").agg(
            F.max(entry_size).alias("once"), F.sum(entry_size).alias("all")
        )
    )
    distinct_bytes = key_sizes.agg(F.sum("once")).first()[0] or 1
    capacity = min(
        bucket_bytes, math.ceil(1.5 * distinct_bytes / get_shuffle_partitions(spark))
    )

    # Hash keys are uniformly distributed, so a range an eighth of the average required width only
    # exceeds capacity because of individual large texts, which further splits would not divide.
    max_depth = min(MAX_DEPTH, math.ceil(distinct_bytes / capacity).bit_length() + 3)
    loads = stage(_sum_bytes_by_prefix(key_sizes, max_depth))
    (max_overfull_depth,) = (
        loads.filter(col("once") > capacity).agg(F.max("depth")).first()
    )
    global_depth = (
        0 if max_overfull_depth is None else min(max_overfull_depth + 1, max_depth)
    )

    def build_load_struct(depth: int) -> Column:
        sums = [coalesce(name, lit(0)).alias(name) for name in ("once", "all")]
        return struct(lit(depth).alias("depth"), col("slot").alias("prefix"), *sums)

    def with_loads(slots: DataFrame, depth: int) -> DataFrame:
        depth_loads = loads.filter(col("depth") == depth).drop("depth")
        return slots.join(broadcast(depth_loads), "slot", "left")

    slots = with_loads(spark.range(0, 1, 1, 1).toDF("slot"), 0)
    slots = slots.select("slot", build_load_struct(0).alias("load"))
    for depth in range(1, global_depth + 1):
        doubled = slots.withColumn(
            "slot", expr("explode(array(2 * slot, 2 * slot + 1))")
        )
        new_load = when(
            col("load.once") > capacity, build_load_struct(depth)
        ).otherwise(col("load"))
        slots = with_loads(doubled, depth).select("slot", new_load.alias("load"))
    return slots.select(
        "slot",
        expr(f"shiftleft(load.prefix, {global_depth} - load.depth)").alias("bucket"),
        col("load.depth").alias("local_depth"),
        greatest(ceil(col("load.all") / (2 * capacity)), lit(1)).alias("n_pages"),
    )


def _sum_bytes_by_prefix(key_sizes: DataFrame, max_depth: int) -> DataFrame:
    """Sum bytes per key prefix of up to `max_depth` bits: `once` per key, and over `all` rows."""
    sums = [F.sum(name).alias(name) for name in ("once", "all")]
    leaf_sizes = key_sizes.groupBy(_slot(max_depth).alias("finest")).agg(*sums)
    exploded = leaf_sizes.withColumn("depth", explode(sequence(lit(0), lit(max_depth))))
    prefix = expr(f"shiftright(finest, {max_depth} - depth)")
    return exploded.groupBy("depth", prefix.alias("slot")).agg(*sums)


def _fill_pages(entries: DataFrame, directory: DataFrame) -> DataFrame:
    """Partition entries by page, then group identical texts within each key's collision chain."""
    depth, n_pages = (
        directory.filter("slot = bucket")
        .agg(F.max("local_depth"), F.sum("n_pages"))
        .first()
    )
    n_partitions = max(2**depth, n_pages)
    page = assign_salt(col("doc_id"), col("n_pages"), 1, spark_partition_id())
    partitioned = (
        entries.withColumn("slot", _slot(depth))
        .join(broadcast(directory), "slot", "left")
        .withColumn("page", page)
        .withColumn("owner", ((col("bucket") + col("page")) % n_partitions).cast("int"))
        .repartitionById(n_partitions, "owner")
    )
    chain_cols = ["owner", "bucket", "page", "key"]
    text_window = Window.partitionBy(*chain_cols, "text").orderBy(
        asc_nulls_last("doc_id")
    )
    full_text_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grouped = partitioned.withColumns(
        {
            "is_head": row_number().over(text_window) == 1,
            "keep_id": F.min("doc_id").over(full_text_window),
            "group_size": count("*").over(full_text_window),
        }
    )
    chain_window = Window.partitionBy(*chain_cols).orderBy(
        "text", asc_nulls_last("doc_id")
    )
    return grouped.select(
        "bucket",
        "page",
        "key",
        count_if("is_head").over(chain_window).alias("link"),
        (col("n_pages") > 1).alias("overflows"),
        "doc_id",
        "keep_id",
        "group_size",
        sha2("text", 256).alias("text_sha256"),
        when(col("is_head"), col("text")).alias("text"),
    )


def _slot(depth: int) -> Column:
    """Return the key's leading `depth` bits. Needs two shifts because a shift by 64 is a no-op."""
    return shiftright(shiftrightunsigned("key", 1), 63 - depth)
