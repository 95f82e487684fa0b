"""Tests for the training job's input validation, model persistence and reporting."""

import logging
import math
import random

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pytest import approx

from dipsift.operators import logistic
from dipsift.operators.features import assemble_features
from dipsift.operators.partials import reduce_batches
from dipsift.operators.scaling import standardize
from dipsift.operators.scoring import score
from dipsift.plans.training import run_training
from dipsift.sources.grids import DEFAULT_PENALTIES, read_grid
from dipsift.sources.models import load_model, load_models


def write_input(folder, last_record="", header="rowid,koi_disposition,label,side.b"):
    """Write a synthetic cleaned CSV with feature names that mimic the job's internal columns."""
    rng = random.Random(5)
    records = (
        f"{rowid},{'FALSE POSITIVE' if rowid % 2 else 'CONFIRMED'},"
        f"{rng.gauss(3 * (rowid % 2), 1)},{rng.randrange(9)}"
        for rowid in range(400)
    )
    path = folder / "cleaned.csv"
    path.write_text("\n".join(["# a remark", header, *records, last_record]))
    return str(path)


def write_grid(folder, text):
    (folder / "grid.txt").write_text(text)
    return str(folder / "grid.txt")


def test_job_saves_reported_model_and_overwrites_on_rerun(spark, tmp_path):
    input_path = write_input(tmp_path, "400,,0.5,1")
    paths = {
        "model_path": str(tmp_path / "model"),
        "scores_path": str(tmp_path / "scores"),
    }
    run_training(spark, "csv", input_path, write_grid(tmp_path, "0"), **paths)
    report = run_training(
        spark, "csv", input_path, write_grid(tmp_path, "1;0.1;0.2"), **paths
    )

    assert report.validation_areas[0] == 0.5
    assert report.validation_areas[1] == report.validation_areas[2]
    assert report.model.reg_param == 0.1
    assert (report.n_rows, report.n_positive) == (401, 200)
    assert report.accuracy > 0.85
    assert "= 10^-1.0" in str(report)
    assert "the penalty file was accepted" in str(report)

    assert [model.model_id for model in load_models(spark, paths["model_path"])] == [1]
    assert load_model(spark, paths["model_path"]) == report.model
    raw_df = spark.read.csv(input_path, header=True, comment="#", inferSchema=True)
    expected_scores = dict(
        score(raw_df, report.model).select("rowid", "probability").collect()
    )
    saved_scores_df = spark.read.parquet(paths["scores_path"]).select(
        "rowid", "probability"
    )
    assert dict(saved_scores_df.collect()) == approx(expected_scores)

    scaled_df = standardize(
        assemble_features(raw_df, report.model.features),
        logistic.get_model_scaler(report.model),
    )
    vectors_df = scaled_df.withColumn("features", array_to_vector("scaled_features"))
    spark_ml_df = LogisticRegressionModel.load(report.model_folder).transform(
        vectors_df
    )
    assert {row.rowid: row.probability[1] for row in spark_ml_df.collect()} == approx(
        expected_scores
    )


def test_cache_eviction_before_each_pass_does_not_affect_result(
    spark, tmp_path, monkeypatch
):
    training_args = (
        spark,
        "csv",
        write_input(tmp_path),
        write_grid(tmp_path, "0.01;0.1"),
    )
    baseline = run_training(*training_args, model_path=str(tmp_path / "model"))
    jsc, evicted_ids = spark.sparkContext._jsc, []

    def evict_and_reduce(*args):
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_ids.append(rdd_id)
        return reduce_batches(*args)

    monkeypatch.setattr(logistic, "reduce_batches", evict_and_reduce)
    assert run_training(*training_args, model_path=str(tmp_path / "again")) == baseline
    assert evicted_ids
    assert not set(evicted_ids) & set(jsc.getPersistentRDDs())


@pytest.mark.parametrize(
    "value, complaint",
    [
        ("text", "numeric columns"),
        ("", "null"),
        ("NaN", "NaN"),
        ("Infinity", "infinite"),
    ],
)
def test_invalid_feature_raises_error_with_column_name(
    spark, tmp_path, value, complaint
):
    input_path = write_input(tmp_path, f"400,CONFIRMED,1.0,{value}")
    with pytest.raises(ValueError, match=f"{complaint}.*: side.b$"):
        run_training(spark, "csv", input_path, model_path=str(tmp_path / "model"))
    assert not (tmp_path / "model").exists()


def test_rejects_invalid_arguments(spark, tmp_path):
    input_path = write_input(tmp_path, header="rowid,class,a,b")
    model_path = str(tmp_path / "model")
    with pytest.raises(ValueError, match="csv or parquet"):
        run_training(spark, "json", input_path, model_path=model_path)
    with pytest.raises(ValueError, match="not negative"):
        run_training(
            spark,
            "csv",
            input_path,
            write_grid(tmp_path, "-3;-2"),
            model_path=model_path,
        )
    with pytest.raises(ValueError, match="overlaps"):
        run_training(spark, "csv", input_path, model_path=str(tmp_path))
    with pytest.raises(ValueError, match="overlaps"):
        run_training(
            spark, "csv", input_path, model_path=model_path, scores_path=model_path
        )
    with pytest.raises(ValueError, match="needs the column koi_disposition"):
        run_training(spark, "csv", input_path, model_path=model_path)


def test_read_grid_preserves_order_and_duplicates(spark, tmp_path):
    grid = read_grid(spark, write_grid(tmp_path, "0.5; 1e-3;+2.;0.5\r\n"))
    assert grid.penalties == (0.5, 0.001, 2.0, 0.5)


@pytest.mark.parametrize(
    "text, reason",
    [
        ("1;2\n3", "not exactly one line"),
        ("\n\n", "not exactly one line"),
        (";", "only semicolons"),
        ("", "not a decimal number"),
        ("0,5", "not a decimal number"),
        ("1;;2", "not a decimal number"),
        ("NaN", "not a decimal number"),
    ],
)
def test_invalid_penalty_file_falls_back_to_defaults_and_logs_reason(
    spark, tmp_path, caplog, text, reason
):
    with caplog.at_level(logging.WARNING, "dipsift"):
        assert (
            read_grid(spark, write_grid(tmp_path, text)).penalties == DEFAULT_PENALTIES
        )
    assert f"{reason}; using the defaults" in caplog.text


def test_default_penalties_are_log_spaced(spark):
    exponents = [math.log10(penalty) for penalty in read_grid(spark, None).penalties]
    assert exponents == approx([step / 2 for step in range(-12, 1)])
