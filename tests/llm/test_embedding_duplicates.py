"""Tests for embedding deduplication and the inverted multi-index, checked against brute force."""

import math

import numpy as np
import pytest

from dipsift.literal import create_literal_df
from dipsift.llm import embedding_duplicates
from dipsift.llm.embedding_duplicates import (
    CosineSearchConfig,
    find_embedding_duplicates,
)
from dipsift.llm.multi_index import MultiIndex, normalize_vectors
from tests.llm import brute_force
from tests.llm.made_up import with_clashing_columns
from tests.support import assert_rows_equal


def table(spark, rows, element_type="float"):
    return create_literal_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).coalesce(3)


def test_recall_holds_for_pairs_near_the_threshold(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(1500, 32))
    perturbed = originals + rng.normal(0, 0.47, originals.shape)
    vectors = np.vstack([originals, perturbed]).astype("f4")
    result = find_embedding_duplicates(
        table(spark, enumerate(vectors)), CosineSearchConfig(cell_rows=8)
    )
    actual = np.array([row.n_links for row in sorted(result.groups.collect())])
    expected = np.array(
        [n_links for _, n_links, _, _ in brute_force.embedding_duplicates(vectors)]
    )
    assert 1000 < expected.sum() < 2500
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()
    assert result.n_found_links >= 0.99 * result.n_true_links > 0
    assert result.index.n_probes < result.index.n_cells / 5


@pytest.mark.usefixtures("without_broadcasts")
def test_skewed_cell_is_tiled_without_double_counting_links(spark):
    rng = np.random.default_rng(1)
    background = rng.normal(size=(300, 24))
    cluster = background[0] + rng.normal(0, 0.25, (200, 24))
    vectors = np.vstack([background, cluster, np.tile(cluster[0], (100, 1))]).astype(
        "f4"
    )
    small_tile_config = CosineSearchConfig(recall=1.0, tile_rows=60)
    groups_df = find_embedding_duplicates(
        table(spark, enumerate(vectors)), small_tile_config
    ).groups
    assert_rows_equal(groups_df, brute_force.embedding_duplicates(vectors))


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    background = rng.normal(size=(1200, 24))
    tight_cluster = rng.normal(background[0], 0.05, (600, 24))
    loose_cluster = rng.normal(background[0], 0.4, (30, 24))
    vectors = np.vstack(
        [background, tight_cluster, loose_cluster, tight_cluster[:5]]
    ).astype("f4")
    captured_inputs = []
    original_map_groups = embedding_duplicates.map_groups

    def spy_map_groups(df, *args):
        captured_inputs.append(df.toPandas())
        return original_map_groups(df, *args)

    monkeypatch.setattr(embedding_duplicates, "map_groups", spy_map_groups)
    result = find_embedding_duplicates(
        table(spark, enumerate(vectors)), CosineSearchConfig(recall=1.0)
    )
    assert_rows_equal(result.groups, brute_force.embedding_duplicates(vectors))
    (tile_members,) = captured_inputs
    in_tight_cluster = (
        normalize_vectors(np.stack(tile_members.embedding))
        @ normalize_vectors(background)[0]
        > 0.99
    )
    assert (
        tile_members[in_tight_cluster].groupby("tile").is_resident.nunique().max() == 1
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0, 0, 0]),
        (21, [9.0, 3, 3, 1]),
        (22, [0, 0, 0, 1e300]),
        (23, [0, 0, 0, 1e-300]),
        (24, [1.0, 0]),
        (24, [1.0, 0]),
        (None, [2.0, 0.1]),
        (25, [-1.0, 0, 0, 0]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_rows], "double")
    )
    assert_rows_equal(
        find_embedding_duplicates(vectors_df).groups,
        [
            *(
                (vec_id, 0, vec_id, True)
                for vec_id in [*range(len(invalid_vectors)), 25]
            ),
            *[
                (20, 1, 20, True),
                (21, 1, 20, False),
                (22, 1, 22, True),
                (23, 1, 22, False),
            ],
            *[(24, 2, 24, True), (24, 2, 24, True), (None, 2, 24, False)],
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3.0])]])
def test_empty_or_single_row_input_has_no_links(spark, rows):
    groups_df = find_embedding_duplicates(table(spark, rows)).groups
    assert [dtype for _, dtype in groups_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_rows_equal(groups_df, [(1, 0, 1, True)] * len(rows))


@pytest.mark.parametrize("n_probes", [1, 4, 30, 49])
def test_cells_are_probed_in_order_of_distance(n_probes):
    rng = np.random.default_rng(2)
    left_codebook, right_codebook, vectors = (
        rng.normal(size=shape) for shape in [(7, 3), (7, 2), (50, 5)]
    )
    centroids = np.array(
        [[*left, *right] for left in left_codebook for right in right_codebook]
    )
    distances = np.linalg.norm(normalize_vectors(vectors)[:, None] - centroids, axis=2)
    probes = MultiIndex((left_codebook, right_codebook), n_probes).probes(vectors)
    assert (probes == distances.argsort(axis=1)[:, :n_probes]).all()
