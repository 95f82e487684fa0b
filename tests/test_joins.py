"""Check that skew-aware joins match a plain join and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import count, count_distinct, expr, spark_partition_id

from dipsift.literal import create_literal_df
from dipsift.operators.joins import get_latest_per_key, lookup_join, salted_join
from dipsift.operators.labels import rejoin_labels, split_labels
from tests.support import assert_rows_equal, assert_same_table, get_physical_plan


def make_keyed_frame(spark, n_rows, key, value):
    return spark.range(n_rows, numPartitions=3).selectExpr(
        f"bigint({key}) AS rowid", value
    )


@pytest.fixture
def left(spark):
    key = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 40 END"
    return make_keyed_frame(spark, 300, key, "id % 50 AS measure")


@pytest.fixture
def right(spark):
    key = "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id % 50 END"
    return make_keyed_frame(
        spark, 240, key, "string(nullif(id % 7, 0)) AS koi_disposition"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(left, right, how):
    salted_df = salted_join(left, right, "rowid", how, rows_per_task=20)
    assert "salt" in get_physical_plan(salted_df)
    assert_same_table(salted_df, left.join(right, "rowid", how).toArrow())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_below_broadcast_threshold_matches_plain_join(left, right, how):
    salted_df = salted_join(
        left, right, "rowid", how, rows_per_task=20, max_bytes=10**6
    )
    assert_same_table(salted_df, left.join(right, "rowid", how).toArrow())


def test_salted_join_splits_thousands_of_hot_keys_across_partitions(spark):
    left = make_keyed_frame(spark, 80_000, "id % 2000", "id AS a")
    right = make_keyed_frame(spark, 2000, "id", "id AS b")
    joined_df = salted_join(left, right, "rowid", rows_per_task=2)
    grouped = joined_df.withColumn("task", spark_partition_id()).groupBy("rowid")
    key_stats_df = grouped.agg(count("*"), count_distinct("task") > 1)
    assert_rows_equal(key_stats_df, [(key, 40, True) for key in range(2000)])


def test_inner_join_does_not_salt_null_or_unmatched_keys(spark):
    left = make_keyed_frame(
        spark, 900, "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END", "id AS a"
    )
    right = make_keyed_frame(spark, 900, "if(id < 600, NULL, id)", "id AS b")
    joined_df = salted_join(left, right, "rowid", rows_per_task=20)
    assert "salt" not in get_physical_plan(joined_df)
    assert joined_df.count() == 100


def test_only_hot_keys_are_explicitly_repartitioned(left, right):
    plan = (
        salted_join(left, right, "rowid", rows_per_task=20)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    unsalted_plan, salted_plan = (
        plan.children().apply(index).toString() for index in (0, 1)
    )
    assert "Repartition" in salted_plan
    assert "Repartition" not in unsalted_plan


@pytest.mark.parametrize("n_left, n_right", [(30_000, 1), (1, 30_000), (200, 200)])
def test_salted_join_limits_partition_skew_for_hot_key(spark, n_left, n_right):
    left = make_keyed_frame(spark, n_left, "7", "id AS a")
    right = make_keyed_frame(spark, n_right, "7", "id AS b")
    joined_df = salted_join(left, right, "rowid", rows_per_task=200)
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_left * n_right
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_salted_join_rejects_outer_joins_that_would_duplicate_rows(left, right):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(left, right, "rowid", "full")


@pytest.mark.parametrize("max_bytes, is_broadcast", [(10**6, True), (100, False)])
def test_lookup_is_broadcast_only_if_small(
    configure, left, right, max_bytes, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = lookup_join(left, right, "rowid", "left", max_bytes)
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_table(joined_df, left.join(right, "rowid", "left").toArrow())


@pytest.mark.parametrize("max_bytes", [10**6, 1])
@pytest.mark.parametrize("key", ["id", "nullif(id % 90, 5)", "if(id % 3 = 0, 0, id)"])
def test_rejoin_labels_matches_split_and_join(spark, key, max_bytes):
    disposition = expr("string(nullif(id % 4, 0))")
    df = make_keyed_frame(spark, 120, key, "id").withColumn(
        "koi_disposition", disposition
    )
    features_df, labels_df = split_labels(df)
    assert_same_table(
        rejoin_labels(df, max_bytes), features_df.join(labels_df, "rowid").toArrow()
    )


def test_get_latest_per_key_treats_null_as_earliest(spark):
    rows = [(1, None, 9), (1, 5, 1), (1, 5, 2), (1, 5, 2), (2, None, 3), (None, 1, 1)]
    latest_df = get_latest_per_key(
        create_literal_df(spark, rows, "k int, at int, no int"), "k", "at", "no"
    )
    assert_rows_equal(latest_df, [(1, 5, 2), (2, None, 3), (None, 1, 1)])
