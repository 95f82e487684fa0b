"""End-to-end cleaning, training and classification jobs that read and write files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from dipsift.catalog import CLASS_COLUMN, KEY_COLUMN
from dipsift.functions.sql import array_of, as_double
from dipsift.operators.columns import numeric_columns, slice_columns
from dipsift.plans.cleaning import CleaningResult, build_measure_table, run_cleaning
from dipsift.plans.models import classify_downloads, train_on_catalog
from dipsift.plans.refresh import refresh_model
from dipsift.plans.training import run_training
from dipsift.queries import inputs
from dipsift.sources.archive import extract_file_id
from dipsift.sources.folders import scratch_folder, new_scratch_path
from dipsift.sources.tables import load_table, table_path, write_table

logger = logging.getLogger(__name__)


def clean_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw CSV exports, write a single CSV file and return the cleaned rows."""
    output_path = new_scratch_path(spark, "cleaned-downloads")
    with scratch_folder(spark, "downloads") as scratch_dir:
        downloads_path = inputs.restore_downloads(spark, data_dir, scratch_dir)
        return _pack_cleaned_rows(
            run_cleaning(spark, downloads_path, output_path, single_file=True)
        )


def clean_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the typed catalog, write the Parquet training table and return the cleaned rows."""
    input_path = table_path(data_dir, "koi_catalog")
    output_path = new_scratch_path(spark, "cleaned-catalog")
    formats = {"input_format": "parquet", "output_format": "parquet"}
    return _pack_cleaned_rows(
        run_cleaning(spark, input_path, output_path, **formats, inspect=False)
    )


def train_job_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on catalog features staged as Parquet; return each row's split and prediction."""
    output_dir = new_scratch_path(spark, "training")
    model_path = f"{output_dir}/model"
    scores_path = f"{output_dir}/scores"
    with scratch_folder(spark, "training-input") as scratch_dir:
        input_path = _write_measures(spark, data_dir, "parquet", scratch_dir)
        report = run_training(
            spark, "parquet", input_path, model_path=model_path, scores_path=scores_path
        )
    logger.info("%s", report)
    scores_df = spark.read.parquet(scores_path).drop("margin")
    return scores_df.withColumn("reg_param", lit(report.model.reg_param))


def train_job_csv_user_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on catalog features staged as CSV with the latest penalty grid; return the report."""
    model_path = new_scratch_path(spark, "model")
    with scratch_folder(spark, "training-input") as scratch_dir:
        input_path = _write_measures(spark, data_dir, "csv", scratch_dir)
        grid_path = _write_latest_grid(spark, data_dir, scratch_dir)
        report = run_training(
            spark, "csv", input_path, grid_path, model_path=model_path, multiline=True
        )
    logger.info("%s", report)
    return report.as_table(spark)


def train_job_strict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a holdout by key, excluded from model and scaler fitting; return the report."""
    model_path = new_scratch_path(spark, "model")
    with scratch_folder(spark, "training-input") as scratch_dir:
        input_path = _write_measures(spark, data_dir, "parquet", scratch_dir)
        report = run_training(
            spark, "parquet", input_path, model_path=model_path, strict_holdout=True
        )
    logger.info("%s", report)
    return report.as_table(spark)


def export_to_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw CSV exports, train on only the cleaned CSV and return the report."""
    output_dir = new_scratch_path(spark, "downloads-to-model")
    cleaned_path = f"{output_dir}/cleaned"
    with scratch_folder(spark, "downloads") as scratch_dir:
        cleaning_result = run_cleaning(
            spark, inputs.restore_downloads(spark, data_dir, scratch_dir), cleaned_path
        )
    logger.info("%s", cleaning_result)
    report = run_training(spark, "csv", cleaned_path, model_path=f"{output_dir}/model")
    logger.info("%s", report)
    return report.as_table(spark)


def refresh_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries and vettings to the catalog, retrain and report any improvement."""
    deliveries_df = load_table(spark, data_dir, "koi_deliveries")
    vettings_df = load_table(spark, data_dir, "koi_vettings")
    catalog_df = inputs.catalog(spark, data_dir)
    models_df = inputs.load_saved_models_table(spark, data_dir)
    report = refresh_model(
        catalog_df,
        deliveries_df,
        vettings_df,
        models_df,
        new_scratch_path(spark, "refresh"),
    )
    logger.info("%s", report)
    return report.as_table(spark)


def classify_downloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the cleaned catalog, then classify the raw exports using only the saved files."""
    output_dir = new_scratch_path(spark, "classified-downloads")
    model = train_on_catalog(inputs.catalog(spark, data_dir), f"{output_dir}/model")
    with scratch_folder(spark, "downloads") as scratch_dir:
        downloads_path = inputs.restore_downloads(spark, data_dir, scratch_dir)
        result = classify_downloads(
            spark, f"{output_dir}/model", downloads_path, f"{output_dir}/records"
        )
    return result.accepted.select(
        extract_file_id(col("source_file")).alias("file_id"),
        KEY_COLUMN,
        CLASS_COLUMN,
        lit(len(model.features)).alias("n_features"),
        "probability",
        "prediction",
    )


def _write_latest_grid(spark: SparkSession, data_dir: str, folder: str) -> str | None:
    """Write the latest penalty grid under `folder`; return its path, or None if it has no file."""
    latest_text = max_by("file_text", struct("saved_at", "grid_id")).alias("file_text")
    grid_df = load_table(spark, data_dir, "grid_files").agg(latest_text).dropna()
    if grid_df.isEmpty():
        return None
    grid_df.write.text(f"{folder}/penalties")
    return f"{folder}/penalties"


def _write_measures(
    spark: SparkSession, data_dir: str, file_format: str, folder: str
) -> str:
    """Stage the catalog features under `folder` for the training job and return the path."""
    path = f"{folder}/measures"
    write_table(build_measure_table(inputs.catalog(spark, data_dir)), file_format, path)
    return path


def _pack_cleaned_rows(result: CleaningResult) -> DataFrame:
    """Pack the features into one array, since the columns retained by cleaning vary by dataset."""
    logger.info("%s", result)
    cleaned_df = result.cleaned
    feature_cols = numeric_columns(
        slice_columns(cleaned_df, 1, cleaned_df.columns.index(CLASS_COLUMN))
    )
    return cleaned_df.select(
        col(KEY_COLUMN).try_cast("bigint"),
        col(CLASS_COLUMN).cast("string"),
        "koi_ror_max",
        "koi_ror_min",
        lit(len(cleaned_df.columns)).alias("n_columns"),
        array_of(map(as_double, feature_cols)).alias("feature_values"),
    )
