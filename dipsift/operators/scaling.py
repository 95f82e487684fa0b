"""Feature standardization to zero mean and unit sample standard deviation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, inline, when

from dipsift.functions.sql import array_of, as_double, double_literal
from dipsift.operators.columns import (
    melt,
    melt_array,
    lookup_column_name,
    complete_column_summary,
)

# Detect constant features by min and max, so rounding error can't give them a nonzero stddev.
_STDDEV_EXPR = "if(min_value < max_value, sqrt(squares / (n_rows - 1)), 0D) AS stddev"


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and standard deviation. Constant features have stddev 0 and scale to 0."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    def __post_init__(self) -> None:
        invalid_features = [
            name
            for name, mean in zip(self.names, self.means)
            if not math.isfinite(mean)
        ]
        if invalid_features:
            raise ValueError(
                f"features hold null, NaN or infinite values: {', '.join(invalid_features)}"
            )


def compute_feature_moments(examples: DataFrame) -> DataFrame:
    """Compute row count, mean, sum of squared deviations, min and max per index in `features`."""
    long_df = melt_array(examples.select("features"), "features")
    return _aggregate_moments(
        long_df.withColumn("value", expr("coalesce(value, double('NaN'))"))
    )


def compute_sparse_vector_moments(vectors: DataFrame, vector_size: int) -> DataFrame:
    """Like `compute_feature_moments`, for sparse vectors stored as `positions` and `entries`.

    Only stored entries are scanned. Each position's implicit zeros are merged in as a single group.
    """
    entries = melt_array(vectors.select("positions", "entries"), "entries")
    position = coalesce(get("positions", "column_no"), col("column_no"))
    stored_moments = _aggregate_moments(entries.withColumn("column_no", position))
    positions = vectors.sparkSession.range(vector_size).selectExpr(
        "int(id) AS column_no"
    )
    partial_moments = expr(f"""array(
            struct(n_rows, mean, squares, min_value, max_value),
            struct({vectors.count()}L - coalesce(n_rows, 0) AS n_rows,
                   0D AS mean, 0D AS squares, 0D AS min_value, 0D AS max_value))""")
    with_zeros = positions.join(stored_moments, "column_no", "left").select(
        "column_no", inline(partial_moments)
    )
    return merge_moments(with_zeros.filter("n_rows > 0"))


def merge_moments(moments: DataFrame) -> DataFrame:
    """Merge a small number of partial `compute_feature_moments` results into overall moments."""
    feature_window = Window.partitionBy("column_no")
    joint_mean = F.sum(expr("n_rows * mean")).over(feature_window) / F.sum(
        "n_rows"
    ).over(feature_window)
    return (
        moments.withColumn("joint_mean", joint_mean)
        .groupBy("column_no")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("min(joint_mean) AS mean"),
            expr("sum(squares + n_rows * pow(mean - joint_mean, 2)) AS squares"),
            expr("min(min_value) AS min_value"),
            expr("max(max_value) AS max_value"),
        )
    )


def build_scaler_table(moments: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Convert moments to one row per feature with its mean, sample stddev and `is_constant` flag."""
    return complete_column_summary(
        moments, feature_names, "feature", counts=["n_rows"]
    ).selectExpr(
        "feature",
        "column_no AS feature_no",
        "n_rows",
        "mean",
        _STDDEV_EXPR,
        "coalesce(min_value = max_value, false) AS is_constant",
    )


def fit_scaler(examples: DataFrame, feature_names: Sequence[str]) -> Scaler:
    """Fit a scaler to the features. Raise ValueError if any contains null, NaN or infinity."""
    return build_scaler_from_moments(compute_feature_moments(examples), feature_names)


def build_scaler_from_moments(
    moments: DataFrame, feature_names: Sequence[str]
) -> Scaler:
    """Build a scaler from a moments DataFrame with one row per feature."""
    rows = moments.selectExpr("column_no", "mean", _STDDEV_EXPR).collect()
    _, means, stddevs = zip(*(sorted(rows) or [(0, 0.0, 0.0)] * len(feature_names)))
    return Scaler(tuple(feature_names), means, stddevs)


def standardize(examples: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace `features` with standardized `scaled_features`."""
    scaled_exprs = (
        (
            f"(features[{index}] - {double_literal(mean)}) / {double_literal(stddev)}"
            if stddev
            else "0D"
        )
        for index, (mean, stddev) in enumerate(zip(scaler.means, scaler.deviations))
    )
    return examples.withColumn("scaled_features", array_of(scaled_exprs)).drop(
        "features"
    )


def compute_drift_by_group(df: DataFrame, group_col: str, scaler: Scaler) -> DataFrame:
    """Compute the missing rate and standardized zero-filled mean per group and feature."""
    summary = (
        melt(df, map(as_double, scaler.names), keep=[group_col])
        .withColumn("value", expr("nanvl(value, NULL)"))
        .groupBy(group_col, "column_no")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(value IS NULL) / count(*) AS missing_share"),
            expr("avg(coalesce(value, 0D)) AS mean"),
        )
    )
    baseline_mean, baseline_stddev = (
        array_of(map(double_literal, values))[col("column_no")]
        for values in (scaler.means, scaler.deviations)
    )
    shift = when(
        baseline_stddev > 0, (col("mean") - baseline_mean) / baseline_stddev
    ).otherwise(0.0)
    feature = lookup_column_name(scaler.names).alias("feature")
    return summary.select(
        group_col, feature, "n_rows", "missing_share", shift.alias("mean_shift")
    )


def _aggregate_moments(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy("column_no").agg(
        expr("count(*) AS n_rows"),
        expr("avg(value) AS mean"),
        expr("var_pop(value) * count(*) AS squares"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
