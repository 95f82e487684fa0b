"""Source mixing to target weights using Poisson resampling.

A source's sampling rate is the expected number of copies per document needed to reach its target
weight. Each document's copy count is drawn from a Poisson distribution with that mean, by inverse
transform sampling on a hash of the document. Documents are therefore sampled independently, a hot
source is never collected into one partition, and task retries or repartitioning produce the same
mixture in the same order.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from dipsift.literal import create_literal_df
from dipsift.llm.tables import (
    get_unused_column_names,
    write_shared_table,
    staging,
    text_size,
    uniform,
)
from dipsift.session import get_shuffle_partitions

# Above this many expected copies, a document's replication is split across multiple tasks.
COPIES_PER_TASK = 64


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the `size`, target mixture `share` and sampling `rate` of each `source`.

    The mixture is `epochs` times the input size, measured by `text_size`. Shares are proportional
    to `weights`, normalized over the sources that have documents; a source without a weight gets a
    share of 0. If `weights` is omitted, shares are proportional to size ** (1 / `temperature`),
    which flattens the distribution. Null is treated as a regular source.
    """
    numeric_args = [temperature, epochs, *(weights or {}).values()]
    if not temperature or not all(0 <= value < math.inf for value in numeric_args):
        raise ValueError(
            "temperature must be positive, and weights and epochs 0 or more"
        )
    spark = docs.sparkSession
    with staging(spark, "source-sizes") as stage:
        sizes = stage(
            docs.groupBy("source").agg(F.sum(text_size(col("text"))).alias("size"))
        )
        total_size, max_size = sizes.agg(F.sum("size"), F.max("size")).first()
        if weights is None:
            weighted = sizes.withColumn(
                "weight", (col("size") / max_size) ** (1 / temperature)
            )
        else:
            weights_df = create_literal_df(
                spark, weights.items(), "name string, weight double"
            )
            condition = col("source").cast("string").eqNullSafe(col("name"))
            weighted = sizes.join(weights_df, condition, "left")
        (weight_sum,) = weighted.agg(F.sum("weight")).first()
        share = coalesce(try_divide("weight", lit(weight_sum)), lit(0.0))
        rate = share * epochs * total_size / col("size")
        rates = weighted.select(
            "source", "size", share.alias("share"), rate.alias("rate")
        )
        return write_shared_table(rates, "source-rates")


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at the rates from `compute_source_rates` and shuffle them globally.

    `copy_no` is the zero-based index of each copy. `shuffle_key` lies between 0 and 1, and the
    output is sorted by it within and across partitions.

    Null ids and null, empty or long texts are sampled normally. Rows with the same doc_id and text
    get the same random draw, and each is replicated. Empty input or rates of 0 produce no rows.
    """
    source_col, rate_col, copies_col, salt_col = get_unused_column_names(
        docs, "source", "rate", "copies", "task"
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    rate_lookup = rates.select("source", "rate").toDF(source_col, rate_col)
    hash_cols = [lit(seed), col("doc_id"), col("text")]
    sampled = (
        docs.join(rate_lookup, col("source").eqNullSafe(col(source_col)))
        .withColumn(copies_col, poisson_quantile(uniform(*hash_cols), col(rate_col)))
        .drop(source_col)
    )

    replicated = _replicate(
        sampled.filter(col(rate_col) <= COPIES_PER_TASK), copies_col, lit(0), 1
    )
    (max_rate,) = rates.agg(F.max("rate")).first()
    if (max_rate or 0) > COPIES_PER_TASK:
        n_salts = min(n_partitions, math.ceil(max_rate / COPIES_PER_TASK))
        salts = explode(sequence(lit(0), lit(n_salts - 1)))
        salted = sampled.filter(col(rate_col) > COPIES_PER_TASK).withColumn(
            salt_col, salts
        )
        salted = salted.repartition(n_partitions, "doc_id", salt_col)
        replicated = replicated.union(
            _replicate(salted, copies_col, col(salt_col), n_salts).drop(salt_col)
        )

    # The keys are uniform, so equal-width range partitions give a global sort with no sampling pass.
    keyed = replicated.drop(rate_col).withColumn(
        "shuffle_key", uniform(*hash_cols, col("copy_no"))
    )
    shuffled = keyed.repartitionById(
        n_partitions, (col("shuffle_key") * n_partitions).cast("int")
    )
    return shuffled.sortWithinPartitions("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    Terms are computed in log space because the leading ones underflow for means of 745 or more.
    The tail probability beyond the largest count evaluated is below double-precision epsilon.
    """
    max_count = ceil(mean + 9 * sqrt(mean) + 12)

    def make_state(log_term: Column, total: Column, count: Column) -> Column:
        return struct(
            log_term.alias("log_term"), total.alias("total"), count.alias("count")
        )

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc["log_term"] + log(mean / count)
        updated = make_state(log_term, acc["total"] + exp(log_term), count)
        return when(acc["total"] <= 0, updated).otherwise(acc)

    initial = make_state(-mean, exp(-mean) - probability, lit(0).cast("bigint"))
    return aggregate(sequence(lit(1).cast("bigint"), max_count), initial, add_term)[
        "count"
    ]


def _replicate(df: DataFrame, copies_col: str, start: Column, step: int) -> DataFrame:
    """Explode each row into every `step`-th copy, beginning at copy index `start`."""
    indices = sequence(
        start.cast("bigint"), col(copies_col) - 1, lit(step).cast("bigint")
    )
    exploded = df.withColumn("copy_no", explode(when(start < col(copies_col), indices)))
    return exploded.drop(copies_col)
