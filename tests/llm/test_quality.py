"""Tests for the quality classifier, its text statistics and its gradient-boosted trees."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from dipsift.literal import create_literal_df
from dipsift.llm import quality
from dipsift.llm.boosted_trees import Boosting, fit_forest
from dipsift.llm.quality import filter_by_quality, score_quality, train_quality_model
from dipsift.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.made_up import (
    assert_extras_pass_through,
    make_documents,
    make_junk_text,
    make_lines,
    make_prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def make_label_table(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture
def docs(spark, rng):
    return make_documents(
        spark,
        [(n, make_prose(rng) if n % 5 else make_junk_text(rng)) for n in range(600)],
    )


@pytest.fixture
def labels(spark):
    return make_label_table(spark, [(n, int(n % 5 > 0)) for n in range(300)])


def test_filter_keeps_prose_and_drops_junk_on_held_out_documents(docs, labels):
    filtered = filter_by_quality(
        docs.filter("doc_id >= 300"), train_quality_model(docs, labels)
    )
    assert sorted(row.doc_id for row in filtered.collect()) == [
        n for n in range(300, 600) if n % 5
    ]
    assert "Exchange" not in get_physical_plan(filtered)


def test_training_caps_sample_size_and_ignores_invalid_labels(
    spark, docs, labels, monkeypatch
):
    monkeypatch.setattr(
        quality,
        "fit_forest",
        lambda features, targets, _: (len(features), targets.sum()),
    )
    edge_case_labels = make_label_table(
        spark, [(None, 1), (301, None), (302, 7), (9999, 1), (1, 0), (2, 1)]
    )
    assert train_quality_model(docs.union(docs), labels.union(edge_case_labels)) == (
        300,
        239,
    )
    assert train_quality_model(docs, labels, max_examples=50)[0] == 50


def test_handles_edge_case_rows(spark, rng, docs, labels):
    model = train_quality_model(
        with_clashing_columns(docs), with_clashing_columns(labels)
    )
    long_text = "\n".join(make_lines(rng, 20_000))
    with_spam_suffix = long_text[:50_000] + " BUY!!" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, with_spam_suffix),
        (None, "\0"),
    ]
    scored = score_quality(with_clashing_columns(make_documents(spark, rows)), model)
    assert_extras_pass_through(scored, replaced=["score"])
    scores = [row.score for row in scored.collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores[2] == scores[3] > 0.7 > scores[4]
    assert score_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, n_kept", [([], 600), ([(1, 1)], 600), ([(0, 0), (5, 0)], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, docs, rows, n_kept):
    model = train_quality_model(docs, make_label_table(spark, rows))
    assert filter_by_quality(docs, model).count() == n_kept


def test_text_statistics_match_expected_values_regardless_of_batch():
    texts = pa.array([b"go \xff", b"", b"Go go on.\n\n#1\n#1", b"#1"])
    actual = compute_text_statistics(texts[1:])
    assert not actual[0].any()
    assert (actual[1] == compute_text_statistics(texts[2:3])[0]).all()
    assert np.isfinite(compute_text_statistics(texts)).all()
    stats_by_name = dict(zip(STATISTICS, actual[1], strict=True))
    expected = {
        "upper_case_share": 1 / 16,
        "symbol_share": 2 / 16,
        "log_words": math.log(6),
        "word_length_mean": 11 / 5,
        "distinct_word_share": 3 / 5,
        "top_word_share": 2 / 5,
        "stutter_share": 2 / 5,
        "finished_line_share": 1 / 3,
        "distinct_line_byte_share": 11 / 13,
    }
    assert {name: stats_by_name[name] for name in expected} == approx(expected)


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 1] > -0.2)).astype(float)
    forest = fit_forest(
        samples[:3000], labels[:3000], Boosting(n_trees=30, feature_share=1)
    )
    probabilities = forest.probabilities(samples[3000:])
    assert np.mean((probabilities > 0.5) == labels[3000:]) > 0.97

    def traverse_tree(sample, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if sample[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    margins = [
        forest.bias + sum(traverse_tree(sample, *tree) for tree in trees)
        for sample in samples[3000:3050]
    ]
    assert probabilities[:50] == approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )
