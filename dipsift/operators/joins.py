"""Joins and per-key deduplication that stay parallel under data skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc_nulls_last,
    expr,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from dipsift.functions.sql import quoted, sum_of
from dipsift.operators.columns import text_columns
from dipsift.session import get_shuffle_partitions
from dipsift.sources.folders import checkpoint_frame

# Keys that produce more joined rows than this are salted across multiple tasks.
ROWS_PER_TASK = 200_000

MAX_BROADCAST_BYTES = 64 * 2**20

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_PIECES_PER_TASK = 16

# In a broadcast join, a key with at most this many matches cannot overload a task.
_MAX_SAFE_FANOUT = 16

_SALTS = ["_left_salt", "_right_salt"]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `rows` to a narrow lookup table that has at most a few rows per key.

    If its estimated size is at most `max_bytes`, the lookup table is broadcast to avoid a shuffle.
    Otherwise both sides are shuffled by `salted_join`.
    """
    if _estimate_total_bytes(lookup) <= max_bytes:
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    max_bytes: int = 0,
) -> DataFrame:
    """Return the same result as `left.join(right, key, how)`, salting hot keys to reduce skew.

    A scan of the join key finds hot keys, which produce more than `rows_per_task` rows. Each is
    salted on the side where it is more frequent, and its matches are replicated to every bucket.
    Adaptive query execution does not cover this: it detects skew from a join's input, not its
    output, and skips joins where one side comes directly from an aggregation. All other rows use
    a regular join, which broadcasts the right side if its estimated size is at most `max_bytes`.

    For 'left', 'semi' and 'anti' joins, only the left side is split into buckets.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how!r} join cannot be salted")
    can_broadcast = max_bytes > 0 and _estimate_total_bytes(right) <= max_bytes

    def join_unsalted(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(
            broadcast(right_df) if can_broadcast else right_df, key, how
        )

    counts_df = _count_rows_per_key(
        left, right, key, how, _MAX_SAFE_FANOUT if can_broadcast else 0
    )
    hot_keys = checkpoint_frame(_find_hot_keys(counts_df, key, how, rows_per_task))
    hot_key_bytes = _estimate_total_bytes(hot_keys)
    if not hot_key_bytes:
        return join_unsalted(left, right)
    if hot_key_bytes <= MAX_BROADCAST_BYTES:
        hot_keys = broadcast(hot_keys)

    # Null keys match nothing, but outer joins keep their rows, so null can be a hot key too.
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    unsalted_df = join_unsalted(
        left.join(hot_keys, is_hot, "anti"), right.join(hot_keys, is_hot, "anti")
    )
    salted_left = _salt_and_replicate(left.join(hot_keys, is_hot), key, "left", "right")
    salted_right = _salt_and_replicate(
        right.join(hot_keys, is_hot), key, "right", "left"
    )
    return unsalted_df.union(
        salted_left.join(salted_right, [key, *_SALTS], how).drop(*_SALTS)
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of a row of numeric, date and string columns."""
    string_sizes = [
        f"coalesce(octet_length({quoted(name)}), 0)" for name in text_columns(df)
    ]
    return expr(
        sum_of([f"{8 * (2 + len(df.columns) + len(string_sizes))}L", *string_sizes])
    )


def get_latest_per_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the latest row per key by `order_cols`, treating nulls as oldest.

    Spark also applies the rank filter before the shuffle, so each task emits one row per key.
    """
    rank_window = Window.partitionBy(key).orderBy(*map(desc_nulls_last, order_cols))
    ranked_df = df.withColumn("_place", row_number().over(rank_window))
    return ranked_df.filter("_place = 1").drop("_place")


def _estimate_total_bytes(df: DataFrame) -> int:
    (n_bytes,) = df.agg(F.sum(estimate_row_bytes(df))).first()
    return n_bytes or 0


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, key: str, how: str, safe_fanout: int
) -> DataFrame:
    """Count rows on each side for keys with more than `safe_fanout` rows on the right.

    `safe_fanout` is positive only when the right side can be broadcast. If it is 0, left and anti
    joins also count unmatched keys, since they keep those rows.
    """
    right_counts = (
        right.groupBy(key)
        .agg(count("*").alias("n_right"))
        .filter(f"n_right > {safe_fanout}")
    )
    n_left = count("*").alias("n_left")
    if safe_fanout:
        return (
            left.select(key)
            .join(broadcast(right_counts), key)
            .groupBy(key, "n_right")
            .agg(n_left)
        )
    left_counts = left.groupBy(key).agg(n_left)
    return left_counts.join(
        right_counts, key, "left" if how in ("left", "anti") else "inner"
    )


def _find_hot_keys(
    counts_df: DataFrame, key: str, how: str, rows_per_task: int
) -> DataFrame:
    """Return each hot key with its number of salt buckets on the left and right sides."""
    n_output_rows = expr("double(n_left) * coalesce(n_right, 1)")
    salt_right = lit(how == "inner") & (col("n_right") > col("n_left"))
    n_buckets = least(
        ceil(n_output_rows / rows_per_task),
        when(salt_right, col("n_right")).otherwise(col("n_left")),
        lit(_PIECES_PER_TASK * get_shuffle_partitions(counts_df.sparkSession)),
    )
    return counts_df.filter(n_output_rows > rows_per_task).select(
        col(key).alias("_hot_key"),
        when(salt_right, 1).otherwise(n_buckets).alias("_left_pieces"),
        when(salt_right, n_buckets).otherwise(1).alias("_right_pieces"),
    )


def _salt_and_replicate(
    rows: DataFrame, key: str, side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt bucket and replicate it for every bucket of the other side."""
    # The partition id separates exact duplicates. Unlike a random salt it doesn't depend on row
    # order, so a retried task assigns the same salts as the failed attempt.
    salt = pmod(xxhash64("*", spark_partition_id()), col(f"_{side}_pieces"))
    other_salts = expr(f"explode(sequence(0, _{other_side}_pieces - 1))")
    salted_df = (
        rows.withColumn(f"_{side}_salt", salt)
        .withColumn(f"_{other_side}_salt", other_salts)
        .drop("_hot_key", "_left_pieces", "_right_pieces")
    )
    # Small buckets can still produce many rows. Without an explicit repartition, Spark would undo
    # the salting by coalescing small partitions or broadcasting one side.
    return salted_df.repartition(
        get_shuffle_partitions(rows.sparkSession), key, *_SALTS
    )
