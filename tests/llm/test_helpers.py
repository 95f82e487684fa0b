"""Tests for the shingling, batching, sampling, tiling and connected components helpers."""

from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from dipsift.literal import create_literal_df
from dipsift.llm.arrays import slice_by_weight, rebatch_by_key
from dipsift.llm.components import connected_components, merge_labels
from dipsift.llm.tables import bounded_sample, staging, assign_tiles
from dipsift.llm.words import hashed_shingles, numbered_shingles, split_words
from tests.llm.brute_force import shingles, find_connected_components


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \t\n\v\f\r\x1c\xa0\0", max_size=30), min_size=2),
    st.integers(1, 5),
)
def test_shingle_overlap_on_sliced_array_matches_brute_force(texts, width):
    words = split_words(pa.array(texts).cast(pa.binary())[1:])
    expected = [shingles(text, width) for text in texts[1:]]
    for actual in (hashed_shingles(words, width), numbered_shingles(words, width)):
        for i, j in product(range(len(expected)), repeat=2):
            intersection = np.intersect1d(actual[i], actual[j], assume_unique=True)
            assert len(intersection) == len(expected[i] & expected[j])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_merge_labels_assigns_smallest_id_in_component(edges):
    labels = merge_labels(np.arange(20), *np.array(edges).T)
    assert dict(enumerate(labels)) == find_connected_components(range(20), edges)


def test_slices_cover_all_rows_and_end_after_an_oversized_row():
    assert slice_by_weight(np.array([0, 4, 4, 50, 1, 0]), 10) == [
        slice(0, 4),
        slice(4, 6),
    ]
    assert slice_by_weight(np.array([], int), 10) == []


def test_no_key_spans_two_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 4], [4])]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 3],
        [4, 4],
    ]


def test_connected_components_converges_quickly_on_path_and_star_graphs(spark):
    edges = [
        *pairwise(range(300)),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
    ]
    staged_dfs = []
    with staging(spark, "test") as stage:

        def spy_stage(df):
            staged_dfs.append(stage(df))
            return staged_dfs[-1]

        components_df = connected_components(
            create_literal_df(spark, edges, "a bigint, b bigint"), spy_stage
        )
        component_stats = (
            components_df.groupBy("component")
            .agg(F.min("vertex"), count("*"))
            .collect()
        )
    assert sorted(row[1:] for row in component_stats) == [
        (0, 300),
        (400, 201),
        (700, 1),
    ]
    assert len(staged_dfs) < 60
    assert not Path(components_df.inputFiles()[0].removeprefix("file:")).exists()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    dfs = (spark.range(5000, numPartitions=n) for n in (1, 7))
    first_sample, second_sample = (
        bounded_sample(df, 100, "id").collect() for df in dfs
    )
    assert len(first_sample) == 100
    assert first_sample == second_sample
    assert bounded_sample(spark.range(99), 100, "id").count() == 99


def test_each_left_right_pair_shares_exactly_one_bounded_tile(spark):
    df = spark.range(60).selectExpr(
        "id", "0 AS cell", "60 AS n_first", "60 AS n_second"
    )
    left, right = (
        df.select("id", explode(tiles).alias("tile")).toPandas()
        for tiles in assign_tiles("cell", "id", "n_first", "n_second", 10)
    )
    pairs = left.merge(right, on="tile")
    assert sorted(zip(pairs.id_x, pairs.id_y)) == list(product(range(60), repeat=2))
    assert left.tile.value_counts().max() <= 20
