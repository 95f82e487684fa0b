"""Classifier persistence: model tables with one row per classifier, and versioned model folders.

Each save adds a numbered version without modifying earlier ones. A version contains a Spark ML
logistic regression model and a single-row table that also stores the feature names and scaling
parameters. The table is written last, and the latest version with a complete table is the current
one, so a save that fails partway leaves the previous classifier in use.
"""

import math
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import callJavaFunc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit

from dipsift.classifier import Classifier, Term
from dipsift.literal import create_literal_df
from dipsift.sources.folders import (
    is_write_complete,
    numbered_subfolder_path,
    list_subfolder_numbers,
)
from dipsift.sources.tables import write_parquet

# Externally produced tables may lack the last two columns.
MODEL_SCHEMA = (
    "model_id bigint, saved_at timestamp_ntz, reg_param double, intercept double, "
    "terms array<struct<feature string, centre double, spread double, weight double>>, "
    "n_fitted bigint, curvature array<double>"
)

_TABLE_NAME = "classifier"


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the model table at `path`, using the current version if the path is versioned."""
    version_path = get_current_version_path(spark, path)
    return spark.read.schema(MODEL_SCHEMA).parquet(
        f"{version_path}/{_TABLE_NAME}" if version_path else path
    )


def get_current_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the latest complete version's path, if any, for `LogisticRegressionModel.load`."""
    folders = (
        numbered_subfolder_path(path, version)
        for version in reversed(list_subfolder_numbers(spark, path))
    )
    return next(
        (
            folder
            for folder in folders
            if is_write_complete(spark, f"{folder}/{_TABLE_NAME}")
        ),
        None,
    )


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load the latest classifier at `path`, as selected by `get_latest_model`."""
    return get_latest_model(read_models(spark, path))


def load_models(spark: SparkSession, path: str) -> list[Classifier]:
    """Load all classifiers in the model table at `path`, sorted by ascending model id."""
    rows = read_models(spark, path).withColumn("curvature", lit(None)).collect()
    if not rows:
        raise ValueError(f"{path} holds no classifier")
    return sorted(map(model_from_row, rows), key=lambda model: model.model_id)


def get_latest_model(models: DataFrame) -> Classifier:
    """Return the most recently saved classifier, breaking ties by highest model id."""
    row = models.orderBy(desc("saved_at"), desc("model_id")).first()
    if row is None:
        raise ValueError("the table holds no classifier")
    return model_from_row(row)


def get_next_model_id(models: DataFrame) -> int:
    """Return the highest model id plus one, or 0 if the table is empty."""
    return models.agg(coalesce(F.max("model_id") + 1, lit(0))).first()[0]


def model_from_row(row: Row) -> Classifier:
    """Deserialize a classifier from a model table row."""
    if row.terms is None:
        raise ValueError("this is not a table of classifiers")
    return Classifier(
        intercept=row.intercept,
        terms=tuple(Term(**term.asDict()) for term in row.terms),
        reg_param=row.reg_param,
        model_id=row.model_id,
        saved_at=row.saved_at,
        n_fitted=row.n_fitted,
        curvature=tuple(row.curvature or ()),
    )


def model_to_row(model: Classifier, model_id: int) -> tuple:
    """Serialize a classifier to a `MODEL_SCHEMA` tuple with the current UTC timestamp."""
    now = datetime.now(UTC).replace(tzinfo=None)
    terms = [term._asdict() for term in model.terms]
    return (
        model_id,
        now,
        model.reg_param,
        model.intercept,
        terms,
        model.n_fitted,
        model.curvature,
    )


def save_model(
    spark: SparkSession, model: Classifier, path: str, model_id: int | None = None
) -> None:
    """Save the classifier as the new current version. `model_id` defaults to the next id.

    The saved Spark ML model expects standardized features.
    """
    versions = list_subfolder_numbers(spark, path)
    if model_id is None:
        model_id = (
            get_next_model_id(read_models(spark, path))
            if get_current_version_path(spark, path)
            else 0
        )
    version_path = numbered_subfolder_path(path, max(versions, default=-1) + 1)
    lr_model = _build_spark_ml_model(spark, model.weights, model.intercept)
    l1_params = {
        lr_model.regParam: model.reg_param,
        lr_model.elasticNetParam: 1.0,
        lr_model.standardization: False,
    }
    lr_model.copy(l1_params).save(version_path)
    model_df = create_literal_df(spark, [model_to_row(model, model_id)], MODEL_SCHEMA)
    write_parquet(model_df, f"{version_path}/{_TABLE_NAME}")


def export_model(model: Classifier, path: str) -> None:
    """Export the classifier as a Spark ML pipeline that scores cleaned rows, overwriting `path`.

    Scaling is folded into the coefficients, so the pipeline takes unscaled features.
    """
    coefficients = [term.slope for term in model.terms]
    offset = math.fsum(term.slope * term.centre for term in model.terms)
    stages = [
        VectorAssembler(inputCols=model.features, outputCol="features"),
        _build_spark_ml_model(
            SparkSession.active(), coefficients, model.intercept - offset
        ),
    ]
    PipelineModel(stages).write().overwrite().save(path)


def _build_spark_ml_model(
    spark: SparkSession, weights: list[float], intercept: float
) -> LogisticRegressionModel:
    # PySpark can only fit or load this model, so use the JVM constructor to set its weights.
    constructor = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    args = ("dipsift", Vectors.dense(weights), float(intercept))
    return LogisticRegressionModel(callJavaFunc(spark.sparkContext, constructor, *args))
