"""Input loaders and output helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from dipsift.catalog import MEASURES, VECTOR_FEATURES
from dipsift.classifier import Classifier
from dipsift.operators.cleaning import exclude_class
from dipsift.operators.columns import pack_columns
from dipsift.operators.features import assemble_features, densify
from dipsift.sources.archive import restore_files
from dipsift.sources.models import load_model, load_models, read_models
from dipsift.sources.tables import load_table, table_path


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full catalog."""
    return load_table(spark, data_dir, "koi_catalog")


def load_decided_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-candidate catalog rows, keeping null classes and duplicates."""
    return exclude_class(catalog(spark, data_dir))


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key, label and zero-filled feature vector of each non-candidate row."""
    return assemble_features(load_decided_rows(spark, data_dir), MEASURES)


def load_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored vectors for all classes, with a dense `features` column."""
    return densify(load_table(spark, data_dir, "koi_vectors"), len(VECTOR_FEATURES))


def load_saved_models_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved classifiers as a DataFrame with one row per model."""
    return read_models(spark, table_path(data_dir, "saved_models"))


def newest_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """Load the most recently saved classifier."""
    return load_model(spark, table_path(data_dir, "saved_models"))


def load_classifiers(spark: SparkSession, data_dir: str) -> list[Classifier]:
    """Load all saved classifiers."""
    return load_models(spark, table_path(data_dir, "saved_models"))


def restore_downloads(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Restore the archived CSV downloads as files under `output_dir` and return their directory."""
    path = f"{output_dir}/downloads"
    restore_files(load_table(spark, data_dir, "koi_export_lines"), path)
    return path


def with_packed_measures(df: DataFrame) -> DataFrame:
    """Pack the measure columns into the `measure_values` array column."""
    return pack_columns(df, MEASURES, "measure_values")
