"""Queries that assemble, scale and split model input from the catalog and stored vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from dipsift.catalog import CLASS_COLUMN, KEY_COLUMN, MEASURES, VECTOR_FEATURES
from dipsift.functions.vectors import count_nonzero
from dipsift.operators import scaling, splits
from dipsift.plans.tables import quarantine_incomplete
from dipsift.queries import inputs
from dipsift.sources.folders import new_scratch_path


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, binary label and zero-filled feature vector of each non-candidate row."""
    return inputs.load_examples(spark, data_dir)


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete non-candidate rows and return the missing features of each."""
    result = quarantine_incomplete(
        inputs.catalog(spark, data_dir), new_scratch_path(spark, "validated")
    )
    n_missing = size("missing_features").alias("n_missing")
    return result.quarantined.select(KEY_COLUMN, n_missing, "missing_features")


def densify_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored vectors in dense form, with their nonzero counts."""
    n_nonzero = count_nonzero(col("entries")).alias("n_nonzero")
    return inputs.load_dense_vectors(spark, data_dir).select(
        "vector_id", "features", n_nonzero
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample stddev of each zero-filled measure over non-candidate rows."""
    moments = scaling.compute_feature_moments(inputs.load_examples(spark, data_dir))
    return scaling.build_scaler_table(moments, MEASURES).drop("is_constant")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the non-candidate rows with a scaler fitted on all of them."""
    examples = inputs.load_examples(spark, data_dir)
    return scaling.standardize(examples, scaling.fit_scaler(examples, MEASURES))


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the stored vectors, including implicit zeros in the statistics."""
    vectors = inputs.load_dense_vectors(spark, data_dir)
    moments = scaling.compute_sparse_vector_moments(vectors, len(VECTOR_FEATURES))
    scaler = scaling.build_scaler_from_moments(moments, VECTOR_FEATURES)
    return scaling.standardize(vectors.select("vector_id", "features"), scaler)


def standardize_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the non-candidate rows using only training statistics, to avoid data leakage."""
    examples = splits.hash_split(inputs.load_examples(spark, data_dir).drop("label"))
    scaler = scaling.fit_scaler(
        splits.filter_by_split(examples, splits.TRAIN), MEASURES
    )
    return scaling.standardize(splits.collapse_to_train_test(examples), scaler)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each non-candidate row to 'train' (90%) or 'test'."""
    df = inputs.load_decided_rows(spark, data_dir).select(KEY_COLUMN, CLASS_COLUMN)
    return splits.collapse_to_train_test(splits.random_split(df))


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split non-candidate rows into 'fit', 'validation' and 'test' by a deterministic key hash."""
    return splits.hash_split(
        inputs.load_decided_rows(spark, data_dir).select(KEY_COLUMN, CLASS_COLUMN)
    )
