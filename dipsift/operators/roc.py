"""Area under the ROC curve (AUC), computed for many curves at once.

Each input row has an integer `curve` ID, a `score` and a 0/1 `label`. A curve's AUC is the fraction
of positive-negative pairs in which the positive scores higher, with ties counting as half. It is
null if either label has no rows. The pairs are never materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    log1p,
    signum,
    try_divide,
)

from dipsift.literal import create_literal_df

AUC_SCHEMA = "curve bigint, n_positive bigint, n_negative bigint, auc double"

# Pair counts overflow 64 bits on large tables, and rounding in doubles would make equal AUCs differ.
_PAIR_COUNT_TYPE = "decimal(38, 0)"

# Bins per unit of log(1 + |score|). The full double range needs at most 1.5 million bins per curve.
_BINS_PER_UNIT = 1024


def exact_areas(scores: DataFrame) -> DataFrame:
    """Compute each curve's exact AUC and its positive and negative row counts.

    Rows are pre-aggregated by score, so a frequent value becomes one row. The distinct scores are
    then range-partitioned and sorted. Each task counts the pairs within its score range, and pairs
    across ranges are derived from the per-range totals.
    """
    score_ranges = (
        scores.groupBy("curve", "score")
        .agg(*_label_count_exprs())
        .repartitionByRange("curve", "score")
        .sortWithinPartitions("score")
        .mapInArrow(
            _summarize_score_range,
            f"curve bigint, start double, positives bigint, negatives bigint, points {_PAIR_COUNT_TYPE}",
        )
    )
    return _compute_auc_from_ranges(score_ranges)


def approx_areas(scores: DataFrame, max_error: float = 0.002) -> DataFrame:
    """Estimate each curve's AUC to within `max_error`, using a histogram instead of a sort.

    Only pairs in the same bin can be misordered, which bounds each curve's error. Falls back to the
    exact AUC for curves whose scores are so tightly clustered that the bound exceeds `max_error`.
    """
    score = col("score")
    bin_index = floor(signum(score) * log1p(F.abs(score)) * _BINS_PER_UNIT)
    bins = (
        scores.groupBy("curve", bin_index.alias("start"))
        .agg(*_label_count_exprs(), (F.min(score) < F.max(score)).alias("is_mixed"))
        .withColumn(
            "points", col("positives").cast(_PAIR_COUNT_TYPE) * col("negatives")
        )
    )
    ambiguous_pairs = expr("sum(if(is_mixed, double(points), 0)) AS doubtful_pairs")
    approx_rows, fallback_curves = [], []
    for row in _compute_auc_from_ranges(bins, ambiguous_pairs).collect():
        if row.doubtful_pairs / 2 <= max_error * row.n_positive * row.n_negative:
            approx_rows.append((row.curve, row.n_positive, row.n_negative, row.auc))
        else:
            fallback_curves.append(row.curve)
    auc_df = create_literal_df(scores.sparkSession, approx_rows, AUC_SCHEMA)
    if fallback_curves:
        return auc_df.unionByName(
            exact_areas(scores.filter(col("curve").isin(fallback_curves)))
        )
    return auc_df


def _label_count_exprs() -> list[Column]:
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def _compute_auc_from_ranges(score_ranges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute AUC from disjoint score ranges. A concordant pair adds 2 to `points`; a tie adds 1."""
    preceding_window = (
        Window.partitionBy("curve")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0))
    points = (
        col("points") + col("positives").cast(_PAIR_COUNT_TYPE) * negatives_below * 2
    )
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        score_ranges.withColumn("all_points", points)
        .groupBy("curve")
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            try_divide(F.sum("all_points").cast("double"), 2 * n_pairs).alias("auc"),
            *extra_aggs,
        )
    )


def _summarize_score_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of label counts, sorted by score, to one row per curve."""
    totals_by_curve = {}
    for batch in batches:
        curves, scores, all_positives, all_negatives = (
            array.to_numpy() for array in batch.columns
        )
        for curve in np.unique(curves).tolist():
            mask = curves == curve
            positives = all_positives[mask]
            negatives = all_negatives[mask]
            start, n_positive, n_negative, points = totals_by_curve.get(
                curve, (scores[mask][0], 0, 0, 0)
            )
            points_per_positive = 2 * (n_negative + negatives.cumsum()) - negatives
            n_positive += int(positives.sum())
            n_negative += int(negatives.sum())
            safe_dtype = np.int64 if 2 * n_positive * n_negative < 2**63 else object
            points += int(
                positives.astype(safe_dtype) @ points_per_positive.astype(safe_dtype)
            )
            totals_by_curve[curve] = (start, n_positive, n_negative, points)
    if totals_by_curve:
        starts, positives, negatives, points = zip(*totals_by_curve.values())
        yield pa.record_batch(
            {
                "curve": list(totals_by_curve),
                "start": starts,
                "positives": positives,
                "negatives": negatives,
                "points": pa.array(points, pa.decimal128(38)),
            }
        )
