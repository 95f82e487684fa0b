"""Tests for Chosen Path near-duplicate detection against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dipsift.llm import near_duplicates
from dipsift.llm.arrays import mix
from dipsift.llm.chosen_path import N_TOKENS, candidate_pairs, plan_trees, signature
from dipsift.llm.near_duplicates import (
    JaccardSearchConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_extras_pass_through,
    make_documents,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal


def apply_random_edits(rng, text: str, n_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = str(rng.random())
    return " ".join(tokens)


def make_number_text(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


@pytest.fixture
def texts(rng):
    """Build variants above and below the threshold, an edit chain, and texts sharing a passage."""
    original, passage, chain_text = (" ".join(words(rng, n)) for n in (120, 40, 100))
    corpus = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(150)]
    corpus += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(12)]
    corpus += [" ".join([passage, *words(rng, rng.randint(3, 60))]) for _ in range(200)]
    rng.shuffle(corpus)
    return dict(enumerate(corpus))


def test_duplicate_groups_match_brute_force(spark, texts):
    actual = find_near_duplicates(make_documents(spark, texts.items()))
    assert_rows_equal(actual, brute_force.near_duplicates(texts, 5))


@pytest.mark.usefixtures("without_broadcasts")
def test_splitting_nodes_and_blocks_preserves_duplicate_groups(
    spark, texts, monkeypatch
):
    max_group_sizes = []
    map_groups = near_duplicates.map_groups

    def map_groups_spy(df, key, *args):
        max_group_sizes.append(df.groupBy(key).count().agg(F.max("count")).first()[0])
        return map_groups(df, key, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    config = JaccardSearchConfig(
        shingle_words=4, max_depth=3, task_rows=20, block_bytes=12_000
    )
    actual = find_near_duplicates(make_documents(spark, texts.items()), config)
    assert_rows_equal(actual, brute_force.near_duplicates(texts, 4))
    assert max(max_group_sizes) < 75


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "É",
        "é",
        "a b c",
        "a b c d",
        "a\xa0b c",
    ]
    repetitive = ["ha " * 9, "ha " * 20]
    at_threshold = [
        make_number_text(0, 12),
        make_number_text(1, 13),
        make_number_text(100, 111),
        make_number_text(101, 112),
    ]
    long_texts = [
        make_number_text(0, 300_000),
        make_number_text(20_000, 320_000),
        make_number_text(0, 150_000),
    ]
    texts = dict(enumerate([*edge_cases, *repetitive, *at_threshold, *long_texts]))
    docs = with_clashing_columns(make_documents(spark, texts.items()))
    expected = brute_force.near_duplicates(texts, 4)
    assert [doc_id for doc_id, _, _, is_kept in expected if not is_kept] == [
        5,
        12,
        14,
        18,
    ]
    assert_rows_equal(
        find_near_duplicates(docs, JaccardSearchConfig(shingle_words=4)), expected
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text = make_number_text(0, 50)
    rows = [
        (3, text),
        (3, text),
        (None, f"{text} more"),
        (None, "alone"),
        (4, None),
        (4, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    assert_rows_equal(
        find_near_duplicates(docs).drop("n_shingles"),
        [*[(3, 3, True), (4, 4, True)] * 2, (None, 3, False), (None, None, True)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_extras_pass_through(deduplicated)
    assert_rows_equal(deduplicated.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0


def test_sketch_match_rate_estimates_jaccard_similarity(spark):
    starts = [(n, 1000 * n + offset) for n in range(300) for offset in (0, 10)]
    pairs = [(n, make_number_text(start, start + 90)) for n, start in starts]
    text_signature = signature(col("text"), 1, plan_trees(0.8, 0.999, 10))
    rows = sorted(
        make_documents(spark, pairs)
        .select("doc_id", text_signature["sketch"])
        .collect()
    )
    sketches = np.array([list(sketch) for _, sketch in rows])
    match_rates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(0.4 / np.sqrt(N_TOKENS), rel=0.2)


@pytest.mark.parametrize("recall", [0.7, 0.95])
def test_pairs_at_threshold_meet_target_recall_at_max_depth(recall):
    trees = plan_trees(0.8, recall, max_depth=6)
    n_pairs = 4000
    rng = np.random.default_rng(0)
    left_tokens = rng.integers(2**62, size=(n_pairs, N_TOKENS))
    tokens = np.vstack(
        [left_tokens, left_tokens + (rng.random(left_tokens.shape) > 0.8)]
    )
    rows = np.repeat(np.arange(2 * n_pairs), trees.n_trees)
    nodes = mix(rows % n_pairs, np.arange(len(rows)) % trees.n_trees)
    for _ in range(trees.max_depth):
        nodes, rows = trees.branch(nodes, rows, tokens)
    is_left = rows < n_pairs
    colliding_pairs = set(rows[is_left][np.isin(nodes[is_left], nodes[~is_left])])
    assert recall - 0.02 <= len(colliding_pairs) / n_pairs < 1 - (1 - recall) / 3


def test_task_splits_large_node_to_avoid_all_pairs_comparison():
    sketches = np.random.default_rng(1).integers(
        256, size=(3000, N_TOKENS), dtype=np.uint8
    )
    sketches[1, :170] = sketches[0, :170]
    single_node_columns = {
        name: np.ones(3000, int) for name in ("cell", "node", "depth")
    }
    batch = pa.record_batch(
        {
            **single_node_columns,
            "component": np.arange(3000),
            "sketch": list(map(bytes, sketches)),
        }
    )
    blocks = list(candidate_pairs(batch, plan_trees(0.5, 0.999, 10)))
    assert {pair for block in blocks for pair in zip(*block)} == {(0, 1)}
    assert len(blocks) < 100


@pytest.mark.parametrize(
    "arguments", [(0, 0.9, 3), (1.1, 0.9, 3), (0.8, 1, 3), (0.8, 0.9, 0)]
)
def test_plan_trees_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError, match="must"):
        plan_trees(*arguments)
