"""Data profiling: shape, class counts, summary statistics, missing values and cardinality.

When comparing values, null and NaN each count as one distinct value, -0.0 equals 0 and strings
must match exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    row_number,
    struct,
    try_multiply,
    when,
)

from dipsift.catalog import (
    CANDIDATE,
    CLASS_COLUMN,
    CONFIRMED,
    FALSE_POSITIVE,
    KEY_COLUMN,
    STAR_ID_COLUMN,
)
from dipsift.functions.labels import has_class
from dipsift.functions.sql import (
    array_of,
    as_double,
    column,
    double_literal,
    quoted,
    sum_of,
    text_literal,
)
from dipsift.operators.columns import (
    melt,
    melt_array,
    lookup_column_name,
    numeric_columns,
    complete_column_summary,
    summarize_columns,
    text_columns,
)
from dipsift.operators.joins import lookup_join

# 2^14 HyperLogLog registers give a relative standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

# Maximum sketches per column merged in one task, regardless of the number of input partitions.
_MERGE_GROUPS = 4096


def first_rows(df: DataFrame, n_rows: int = 5, key: str = KEY_COLUMN) -> DataFrame:
    """Return the rows with the smallest keys, nulls first.

    The keys are found by reading only the key column, so predicate pushdown can skip most of a
    Parquet table when scanning the other columns.
    """
    smallest_keys = [value for (value,) in df.select(key).orderBy(key).take(n_rows)]
    key_filter = col(key).isin([value for value in smallest_keys if value is not None])
    return df.filter(key_filter | col(key).isNull()).orderBy(key).limit(n_rows)


def shape_and_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null count and the table's dimensions."""
    null_counts = array_of(
        (f"count(*) - count({quoted(name)})" for name in df.columns), "bigint"
    )
    totals = df.agg(count("*").alias("n_rows"), null_counts.alias("nulls"))
    return totals.select(
        "n_rows", posexplode("nulls").alias("column_no", "n_nulls")
    ).select(
        "column_no",
        lookup_column_name(df.columns).alias("column_name"),
        lookup_column_name([type_name for _, type_name in df.dtypes]).alias(
            "data_type"
        ),
        "n_nulls",
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
    )


def summarize_table(df: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct key count, column names and total null count."""
    nulls_in_row = sum_of([f"int({quoted(name)} IS NULL)" for name in df.columns])
    return df.agg(
        count("*").alias("n_rows"),
        F.count_distinct(KEY_COLUMN).alias("n_rowids"),
        lit(df.columns).alias("column_names"),
        expr(f"coalesce(sum({nulls_in_row}), 0)").alias("n_nulls"),
    )


def class_counts(df: DataFrame) -> DataFrame:
    """Count rows per class, treating null as its own class."""
    return df.groupBy(CLASS_COLUMN).agg(count("*").alias("n_rows"))


def count_classes_by_star(catalog: DataFrame) -> DataFrame:
    """Return row, object and per-class counts for each star.

    Rows are pre-aggregated by object to spread a skewed star ID across all tasks.
    """
    class_by_alias = {
        "n_confirmed": CONFIRMED,
        "n_false_positive": FALSE_POSITIVE,
        "n_candidate": CANDIDATE,
    }
    object_counts = catalog.groupBy(STAR_ID_COLUMN, KEY_COLUMN).agg(
        count("*").alias("n_rows"),
        *(
            count_if(has_class(name)).alias(alias)
            for alias, name in class_by_alias.items()
        ),
    )
    star_counts = object_counts.groupBy(STAR_ID_COLUMN).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_objects"),
        *(F.sum(alias).alias(alias) for alias in class_by_alias),
    )
    return star_counts.withColumn(
        "n_other", expr(f"n_rows - {sum_of(list(class_by_alias))}")
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max for the given columns.

    Nulls are ignored. NaN is counted, sorts highest and propagates to the mean and standard
    deviation. Non-numeric columns get a count and the min and max of their string values.
    """
    all_numeric_cols = set(numeric_columns(df))
    numeric_cols = [name for name in columns if name in all_numeric_cols]
    other_cols = [name for name in columns if name not in all_numeric_cols]
    numeric_stats = (
        melt(df, map(as_double, numeric_cols))
        .groupBy("column_no")
        .agg(*_summary_stat_exprs())
    )
    numeric_stats = complete_column_summary(
        numeric_stats, numeric_cols, counts=["n_values"]
    ).drop("column_no")
    # A grouped min/max on strings would require a sort; a global aggregate does not.
    text_stat_exprs = (
        f"struct({text_literal(name)}, count({value}), min(string({value})), max(string({value})))"
        for name, value in zip(other_cols, map(quoted, other_cols))
    )
    struct_type = (
        "struct<column_name string, n_values bigint, min_text string, max_text string>"
    )
    text_stats = df.agg(array_of(text_stat_exprs, struct_type).alias("rows")).select(
        inline("rows")
    )
    return numeric_stats.unionByName(text_stats, allowMissingColumns=True)


def column_summary_expr(df: DataFrame, name: str, weight: str = "1") -> Column:
    """Build one column's `describe` row as a single aggregate that can share a scan with others.

    For text that is pre-aggregated by value, `weight` names the count column.
    """
    if name in numeric_columns(df):
        n_values, *numeric_stats = _summary_stat_exprs(as_double(name))
        min_text = max_text = lit(None).cast("string")
    else:
        _, *numeric_stats = _summary_stat_exprs("double(NULL)")
        text = column(name).cast("string")
        n_values = coalesce(F.sum(when(text.isNotNull(), expr(weight))), lit(0))
        min_text, max_text = F.min(text), F.max(text)
    return struct(
        lit(name).alias("column_name"),
        n_values.alias("n_values"),
        *numeric_stats,
        min_text.alias("min_text"),
        max_text.alias("max_text"),
    )


def describe_by_group(
    df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute count, mean, sample stddev, min and max per group and feature, ignoring null and NaN."""
    long_df = melt(df, map(as_double, features), keep=[group_col])
    summary = (
        _nan_as_null(long_df)
        .groupBy(group_col, "column_no")
        .agg(*_summary_stat_exprs())
    )
    stat_cols = summary.columns[2:]
    return summary.select(
        group_col, lookup_column_name(features).alias("feature"), *stat_cols
    )


def count_missing_by_group(
    df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Count nulls, NaNs and true zeros per group and feature, which zero-filling would conflate."""
    counts = (
        melt(df, map(as_double, features), keep=[group_col])
        .groupBy(group_col, "column_no")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(value IS NULL) AS n_null"),
            expr("count_if(isnan(value)) AS n_nan"),
            expr("count_if(value = 0) AS n_zero"),
        )
    )
    return counts.select(
        group_col,
        lookup_column_name(features).alias("feature"),
        *counts.columns[2:],
        expr("(n_null + n_nan) / n_rows AS missing_share"),
    )


def cardinalities(df: DataFrame) -> DataFrame:
    """Compute the exact distinct count of each column."""

    def count_distinct(long_df: DataFrame) -> DataFrame:
        return (
            long_df.distinct().groupBy("column_no").agg(count("*").alias("n_distinct"))
        )

    counts = summarize_columns(df, count_distinct)
    return complete_column_summary(counts, df.columns, counts=["n_distinct"]).drop(
        "column_no"
    )


def approx_cardinalities(df: DataFrame) -> DataFrame:
    """Estimate the distinct count of each column, shuffling only HyperLogLog sketches."""
    hashes = [f"xxhash64({quoted(name)})" for name in df.columns]
    estimates = _build_partial_sketches(
        df, hashes, "hll_sketch_agg", _DISTINCT_SKETCH_BITS
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("value")).alias("n_distinct"),
    )
    summary = complete_column_summary(
        estimates, df.columns, counts=["n_rows", "n_distinct"]
    )
    return summary.drop("column_no")


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate each feature's percentiles to within 0.1% rank error, ignoring null and NaN."""
    value_exprs = [f"nanvl({as_double(name)}, NULL)" for name in features]
    sketches = _build_partial_sketches(
        df, value_exprs, "kll_sketch_agg_double", _QUANTILE_SKETCH_SIZE
    ).agg(kll_merge_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    n_values = kll_sketch_get_n_double("sketch")
    ranks = array_of(double_literal(percentile / 100) for percentile in percentiles)
    summary = sketches.select(
        "column_no",
        n_values.alias("n_values"),
        when(n_values > 0, kll_sketch_get_quantile_double("sketch", ranks)).alias(
            "quantiles"
        ),
    )
    return (
        complete_column_summary(summary, features, "feature", counts=["n_values"])
        .select("*", posexplode(lit(list(percentiles))).alias("pct_no", "pct"))
        .selectExpr("feature", "pct", "n_values", "quantiles[pct_no] AS quantile")
    )


def frequent_values(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each string column's most frequent values; ties sort nulls first, then by code point.

    Spark keeps only the `top_n` values per column in each task before the final ranking.
    """
    text_cols = text_columns(df)
    counts = (
        melt(df, map(quoted, text_cols), "string").groupBy("column_no", "value").count()
    )
    frequency_window = Window.partitionBy("column_no").orderBy(desc("count"), "value")
    ranked = counts.withColumn("place", row_number().over(frequency_window))
    return ranked.filter(col("place") <= top_n).select(
        lookup_column_name(text_cols).alias("column_name"),
        "place",
        col("value").alias("text_value"),
        col("count").alias("n_rows"),
    )


def audit_duplicate_keys(df: DataFrame) -> DataFrame:
    """Report each duplicate key's row, distinct row and class counts, and its self-join size.

    Duplicates are found from the key column alone; only their rows are compared on all columns.
    """
    duplicate_keys = (
        df.groupBy(KEY_COLUMN).count().filter("count > 1").select(KEY_COLUMN)
    )
    distinct_rows = (
        lookup_join(df, duplicate_keys, KEY_COLUMN, "semi")
        .groupBy(*map(column, df.columns))
        .agg(count("*").alias("_copies"))
    )
    key_class_counts = distinct_rows.groupBy(KEY_COLUMN, CLASS_COLUMN).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_versions")
    )
    key_counts = key_class_counts.groupBy(KEY_COLUMN).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_versions").alias("n_versions"),
        count("*").alias("n_classes"),
    )
    return key_counts.withColumn("n_joined", try_multiply("n_rows", "n_rows"))


def _build_partial_sketches(
    df: DataFrame, exprs: Sequence[str], agg_func: str, size: int
) -> GroupedData:
    """Build partial sketches of each SQL expression as `value`, grouped by `column_no` for merging.

    Sketches are large, so per-task sketches are first merged into at most `_MERGE_GROUPS` groups.
    """
    names = [f"value_{index}" for index in range(len(exprs))]
    sketches = array_of((f"{agg_func}({name}, {size})" for name in names), "binary")
    partial_sketches = (
        df.selectExpr(*exprs, f"spark_partition_id() % {_MERGE_GROUPS}")
        .toDF(*names, "merge_group")
        .groupBy("merge_group")
        .agg(count("*").alias("n_rows"), sketches.alias("sketches"))
    )
    return melt_array(partial_sketches, "sketches").groupBy("column_no")


def _nan_as_null(long_df: DataFrame) -> DataFrame:
    return long_df.withColumn("value", expr("nanvl(value, NULL)"))


def _summary_stat_exprs(value: str = "value") -> list[Column]:
    all_equal = f"count({value}) > 1 AND min({value}) = max({value}) AND NOT isnan(max({value}))"
    return [
        expr(f"count({value}) AS n_values"),
        expr(f"avg({value}) AS mean"),
        expr(f"if({all_equal}, 0D, stddev_samp({value})) AS stddev"),
        expr(f"min({value}) AS min_value"),
        expr(f"max({value}) AS max_value"),
    ]
