"""Tests for nearest-centroid language identification."""

import random

import numpy as np
import pytest
from pytest import approx

from dipsift.llm.language import identify_language, train_language_model
from tests.llm.made_up import (
    SYLLABLES,
    assert_extras_pass_through,
    make_documents,
    make_lines,
    make_prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def predict_languages(spark, model, texts):
    predictions_df = identify_language(make_documents(spark, enumerate(texts)), model)
    return [row[-3:] for row in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["south"] * 900 + ["north"] * 100 + ["east"] * 30
    rows = [
        (doc_id, make_prose(rng, language), language)
        for doc_id, language in enumerate(languages)
    ]
    edge_cases = [
        (None, make_prose(rng), None),
        (-1, None, "silent"),
        (-2, "123", "silent"),
        rows[0],
    ]
    return train_language_model(
        with_clashing_columns(make_documents(spark, rows + edge_cases)), 300
    )


def test_identifies_held_out_texts_including_rare_languages(spark, rng, model):
    languages = list(SYLLABLES) * 50
    predictions = predict_languages(
        spark, model, [make_prose(rng, language) for language in languages]
    )
    assert model.languages == ("east", "north", "south")
    assert [nearest for _, nearest, _ in predictions] == languages
    assert np.mean([language == nearest for language, nearest, _ in predictions]) > 0.85
    assert all(0.3 < similarity <= 1 for _, _, similarity in predictions)


def test_unseen_language_is_undetermined_but_reports_nearest(spark, model):
    foreign_texts = ["Καλημέρα κόσμε", "why buy fudge"]
    for language, nearest, similarity in predict_languages(spark, model, foreign_texts):
        assert (language, nearest in SYLLABLES) == ("und", True)
        assert similarity < 0.3


def test_multi_script_language_gets_a_centroid_per_script(spark, rng):
    docs_df = make_documents(
        spark,
        [(n, make_prose(rng, ["south", "east"][n % 2]), "both") for n in range(200)],
    )
    texts = ["\n".join(make_lines(rng, 30, language)) for language in ("south", "east")]
    single_centroid_scores, multi_centroid_scores = (
        [
            row[2]
            for row in predict_languages(
                spark, train_language_model(docs_df, n_clusters=n), texts
            )
        ]
        for n in (1, 4)
    )
    assert max(single_centroid_scores) < 0.8 < 0.9 < min(multi_centroid_scores)


def test_similarity_is_the_cosine_of_the_weighted_ngrams(spark):
    model = train_language_model(
        make_documents(spark, [(1, "ab", "first"), (2, "ab", "second")])
    )
    # The n-grams of 'a' are a, _a, a_ and _a_. Only the first two are among the seven seen in 'ab'.
    unseen_idf = 1 + np.log(3)
    assert predict_languages(spark, model, ["AB!", "a"]) == [
        ("first", "first", approx(1)),
        ("und", "first", approx(2 / np.sqrt(7 * (2 + 2 * unseen_idf**2)))),
    ]


def test_edge_case_rows(spark, rng, model):
    long_text = "\n".join(
        make_lines(rng, 500, "south") + make_lines(rng, 30_000, "north")
    )
    predictions = predict_languages(
        spark, model, [None, "", " 12 + 3! ", long_text, long_text]
    )
    assert predictions[:3] == [("und", "und", 0.0)] * 3
    assert predictions[3] == predictions[4]
    assert predictions[3][1] == "north"
    predictions_df = identify_language(
        with_clashing_columns(make_documents(spark, [(None, "ma")])), model
    )
    assert_extras_pass_through(predictions_df, replaced=["language"])
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_empty_input(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = train_language_model(make_documents(spark, []))
    assert predict_languages(spark, empty_model, ["mari"]) == [("und", "und", 0.0)]
