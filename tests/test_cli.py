"""Tests for the command-line interface."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler

from dipsift.cli import TABLE_JOBS, main
from dipsift.functions.labels import label
from dipsift.operators.scoring import score
from dipsift.queries import files_sql, inputs, streams_sql
from dipsift.sources.models import load_model
from dipsift.sources.tables import materialize_parquet
from tests.support import assert_rows_equal, assert_same_table, run_sql


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["clean", "only-input"],
        ["train", "csv"],
        ["train", "json", "input"],
        ["train", "csv", "input", "grid", "surplus"],
        ["query", "unknown", "folder"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage: dipsift" in capsys.readouterr().err


def test_clean_train_score_and_stream_learn_end_to_end(
    spark, odd_dir, tmp_path, capsys
):
    catalog_path = f"{odd_dir}/koi_catalog.parquet"
    cleaned_path, model_path, scores_dir = (
        str(tmp_path / name) for name in ("cleaned", "model", "scores")
    )
    main(
        [
            "clean",
            catalog_path,
            cleaned_path,
            "--input-format",
            "parquet",
            "--output-format",
            "parquet",
        ]
    )
    (tmp_path / "grid.txt").write_text("1e-5")
    main(
        [
            "train",
            "parquet",
            cleaned_path,
            str(tmp_path / "grid.txt"),
            "--model",
            model_path,
        ]
    )
    main(["score", catalog_path, model_path, f"{scores_dir}/raw"])
    main(["score", cleaned_path, model_path, f"{scores_dir}/cleaned"])
    stdout = capsys.readouterr().out
    for heading in (
        "Columns 10 to 19",
        "Commonest classes",
        "Chosen penalty",
        "Accuracy",
    ):
        assert heading in stdout
    assert "koi_ror_max" in load_model(spark, model_path).features
    raw_scores = spark.read.parquet(f"{scores_dir}/raw").collect()
    assert len(raw_scores) == spark.read.parquet(catalog_path).count()
    assert set(spark.read.parquet(f"{scores_dir}/cleaned").collect()) < set(raw_scores)

    main(
        [
            "stream-learn",
            f"{odd_dir}/koi_deliveries.parquet",
            model_path,
            str(tmp_path / "updates"),
        ]
    )
    updated_model = load_model(spark, str(tmp_path / "updates" / "versions" / "*"))
    assert updated_model.features == load_model(spark, model_path).features


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("command", sorted(TABLE_JOBS.keys() - {"adopt-model"}))
def test_table_job_writes_output(odd_dir, tmp_path, command):
    job, sources = TABLE_JOBS[command]
    feed_table = (
        "koi_vettings" if job.__module__.endswith("vettings") else "koi_deliveries"
    )
    table_by_source = {"feed": feed_table, "model": "saved_models"}
    table_names = [
        table_by_source.get(source.name, f"koi_{source.name}") for source in sources
    ]
    main(
        [command, *(f"{odd_dir}/{name}.parquet" for name in table_names), str(tmp_path)]
    )
    assert list(tmp_path.rglob("*.parquet"))


def test_load_reports_loaded_and_quarantined_counts(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "load",
            inputs.restore_downloads(spark, odd_dir, str(tmp_path)),
            str(tmp_path / "loaded"),
        ]
    )
    counts = run_sql(odd_dir, files_sql.LOAD_EXPORT_VALIDATED).to_pandas()
    totals = counts.groupby(counts.outcome == "loaded").n_records.sum()
    assert (
        f"{totals[True]} records loaded, {totals[False]} quarantined"
        in capsys.readouterr().out
    )


def test_stream_exports_full_table(spark, odd_dir, tmp_path):
    state_path = str(tmp_path / "state")
    export_path = str(tmp_path / "export")
    main(
        [
            "stream-labels",
            f"{odd_dir}/koi_vettings.parquet",
            state_path,
            "--export",
            export_path,
        ]
    )
    expected = run_sql(odd_dir, streams_sql.STREAM_LATEST_LABELS)
    assert_same_table(spark.read.parquet(export_path), expected)


def test_imported_model_matches_spark_ml_pipeline_scores(spark, odd_dir, tmp_path):
    spark_ml_path, cleaned_path, model_path = (
        str(tmp_path / name) for name in ("fitted", "cleaned", "model")
    )
    feature_names = ["koi_period", "koi_longp", "koi_count"]
    source_df = inputs.load_decided_rows(spark, odd_dir).select(
        "rowid", *feature_names, "koi_disposition"
    )
    train_df = materialize_parquet(source_df.fillna(0), cleaned_path).withColumn(
        "label", label()
    )
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001, elasticNetParam=1.0, standardization=False),
    ]
    pipeline = Pipeline(stages=stages).fit(train_df)
    pipeline.stages[-1].save(spark_ml_path)

    main(["adopt-model", spark_ml_path, cleaned_path, model_path])
    expected = [
        (row.rowid, row.probability[1])
        for row in pipeline.transform(train_df).collect()
    ]
    assert_rows_equal(
        score(train_df, load_model(spark, model_path)).select("rowid", "probability"),
        expected,
    )


def test_exported_pipeline_matches_classifier_scores(spark, odd_dir, tmp_path):
    main(["export-model", f"{odd_dir}/saved_models.parquet", str(tmp_path)])
    catalog_df = inputs.catalog(spark, odd_dir)
    model = inputs.newest_classifier(spark, odd_dir)
    scored_df = PipelineModel.load(str(tmp_path)).transform(catalog_df.fillna(0))
    expected = [
        (row.rowid, row.probability[1], row.prediction) for row in scored_df.collect()
    ]
    assert_rows_equal(
        score(catalog_df, model).select("rowid", "probability", "prediction"), expected
    )


def test_query_prints_result_or_writes_parquet(spark, odd_dir, tmp_path, capsys):
    main(["query", "class_counts", odd_dir])
    assert "FALSE POSITIVE" in capsys.readouterr().out
    main(["query", "class_counts", odd_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).columns == ["koi_disposition", "n_rows"]
