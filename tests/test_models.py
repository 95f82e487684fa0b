"""Tests for saving, loading and evaluating classifiers."""

from dataclasses import replace

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from dipsift.classifier import Classifier, Term
from dipsift.literal import create_literal_df
from dipsift.operators.evaluation import confusion_matrices, rank_models
from dipsift.sources import models
from dipsift.sources.models import (
    get_current_version_path,
    load_model,
    load_models,
    save_model,
)
from tests.support import assert_rows_equal

MODEL = Classifier(
    0.5, (Term("depth", 1.0, 2.0, -3.0), Term("mag", 0.0, 0.0, 0.0)), 0.01
)


def test_failed_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("a failure made up for the test")

    path = str(tmp_path)
    new_model = replace(MODEL, intercept=9.0)
    save_model(spark, MODEL, path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(models, "write_parquet", fail_write)
        save_model(spark, new_model, path)
    assert load_model(spark, path) == MODEL
    spark_model = LogisticRegressionModel.load(get_current_version_path(spark, path))
    assert (
        spark_model.intercept,
        list(spark_model.coefficients),
        spark_model.getRegParam(),
    ) == (0.5, [-3, 0], 0.01)

    save_model(spark, new_model, path)
    assert load_models(spark, path) == [replace(new_model, model_id=1)]


def test_identity_depends_on_parameters_not_model_id_or_term_order():
    assert (
        replace(MODEL, model_id=7, terms=MODEL.terms[::-1]).identity == MODEL.identity
    )
    assert replace(MODEL, intercept=0.25).identity != MODEL.identity


def test_evaluation_supports_more_than_1000_models(spark, tmp_path):
    # Threshold model n predicts 1 when depth > n. Only best_model ranks the two rows correctly.
    threshold_models = [
        Classifier(0.0, (Term("depth", n, 1.0, 1.0),), 0.0) for n in range(1000)
    ]
    best_model = Classifier(0.0, (Term("depth", 500, 1.0, -1.0),), 0.0)
    model_rows = [
        models.model_to_row(model, n)
        for n, model in enumerate([*threshold_models, best_model])
    ]
    create_literal_df(spark, model_rows, models.MODEL_SCHEMA).write.parquet(
        str(tmp_path / "models")
    )
    loaded_models = load_models(spark, str(tmp_path / "models"))
    catalog_rows = [("FALSE POSITIVE", -1.0), ("CONFIRMED", 600.0)]
    catalog_df = create_literal_df(
        spark, catalog_rows, "koi_disposition string, depth double"
    )

    accuracy_df = (
        confusion_matrices(catalog_df, loaded_models)
        .select("model_id", "accuracy")
        .distinct()
    )
    assert_rows_equal(
        accuracy_df, [*((n, 0.0 if n < 600 else 0.5) for n in range(1000)), (1000, 1.0)]
    )
    assert_rows_equal(
        rank_models(catalog_df, loaded_models).filter("chosen"),
        [(1000, None, 1.0, True)],
    )
