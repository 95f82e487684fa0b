"""Check that each exact query matches the schema and rows of its DuckDB reference SQL."""

import pytest

from dipsift.queries import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    files,
    files_sql,
    jobs,
    jobs_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_same_table, run_sql

EXPECTED = {
    jobs.clean_export_job: jobs_sql.CLEAN_EXPORT_JOB,
    jobs.clean_catalog_job: jobs_sql.CLEAN_CATALOG_JOB,
    files.read_export_csv: files_sql.READ_EXPORT_CSV,
    files.infer_export_schema: files_sql.INFER_EXPORT_SCHEMA,
    files.load_export_validated: files_sql.LOAD_EXPORT_VALIDATED,
    files.write_catalog_csv: files_sql.WRITE_CATALOG_CSV,
    files.split_labels_features: files_sql.SPLIT_LABELS_FEATURES,
    profiling.shape_and_schema: profiling_sql.SHAPE_AND_SCHEMA,
    profiling.column_slice: profiling_sql.COLUMN_SLICE,
    profiling.class_counts: profiling_sql.CLASS_COUNTS,
    profiling.describe_columns: profiling_sql.DESCRIBE_COLUMNS,
    profiling.column_cardinality: profiling_sql.COLUMN_CARDINALITY,
    profiling.constant_columns: profiling_sql.CONSTANT_COLUMNS,
    profiling.missing_values: profiling_sql.MISSING_VALUES,
    profiling.frequent_values: profiling_sql.FREQUENT_VALUES,
    profiling.repeated_key_audit: profiling_sql.REPEATED_KEY_AUDIT,
    profiling.class_feature_summary: profiling_sql.CLASS_FEATURE_SUMMARY,
    profiling.star_class_counts: profiling_sql.STAR_CLASS_COUNTS,
    profiling.flag_leakage: profiling_sql.FLAG_LEAKAGE,
    profiling.feature_auc: profiling_sql.FEATURE_AUC,
    profiling.feature_correlations: profiling_sql.FEATURE_CORRELATIONS,
    profiling.delivery_drift: profiling_sql.DELIVERY_DRIFT,
    cleaning.exclude_class: cleaning_sql.EXCLUDE_CLASS,
    cleaning.fill_numeric: cleaning_sql.FILL_NUMERIC,
    cleaning.error_bounds: cleaning_sql.ERROR_BOUNDS,
    cleaning.text_bounds: cleaning_sql.TEXT_BOUNDS,
    cleaning.join_labels: cleaning_sql.JOIN_LABELS,
    cleaning.relabel_catalog: cleaning_sql.RELABEL_CATALOG,
    cleaning.class_changes: cleaning_sql.CLASS_CHANGES,
    features.assemble_features: features_sql.ASSEMBLE_FEATURES,
    features.validate_features: features_sql.VALIDATE_FEATURES,
    features.densify_vectors: features_sql.DENSIFY_VECTORS,
    features.fit_scaler: features_sql.FIT_SCALER,
    features.standardize_features: features_sql.STANDARDIZE_FEATURES,
    features.standardize_vectors: features_sql.STANDARDIZE_VECTORS,
    features.standardize_on_train: features_sql.STANDARDIZE_ON_TRAIN,
    features.hash_split: features_sql.HASH_SPLIT,
    training.penalty_grid: training_sql.PENALTY_GRID,
    training.penalty_file_outcomes: training_sql.PENALTY_FILE_OUTCOMES,
    scoring.score_catalog: scoring_sql.SCORE_CATALOG,
    scoring.explain_scores: scoring_sql.EXPLAIN_SCORES,
    scoring.exchange_models: scoring_sql.EXCHANGE_MODELS,
    scoring.top_candidates: scoring_sql.TOP_CANDIDATES,
    scoring.confusion_matrix: scoring_sql.CONFUSION_MATRIX,
    scoring.accuracy_by_release: scoring_sql.ACCURACY_BY_RELEASE,
    scoring.model_auc: scoring_sql.MODEL_AUC,
    scoring.best_model: scoring_sql.BEST_MODEL,
    scoring.model_report: scoring_sql.MODEL_REPORT,
    scoring.threshold_sweep: scoring_sql.THRESHOLD_SWEEP,
    scoring.model_calibration: scoring_sql.MODEL_CALIBRATION,
    scoring.model_optimality: scoring_sql.MODEL_OPTIMALITY,
    streams.stream_clean: streams_sql.STREAM_CLEAN,
    streams.stream_score: streams_sql.STREAM_SCORE,
    streams.stream_scaler: streams_sql.STREAM_SCALER,
    streams.upsert_deliveries: streams_sql.UPSERT_DELIVERIES,
    streams.stream_class_counts: streams_sql.STREAM_CLASS_COUNTS,
    streams.stream_latest_labels: streams_sql.STREAM_LATEST_LABELS,
    streams.stream_confusion: streams_sql.STREAM_CONFUSION,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql_and_preserves_session_config(spark, data_dir, query):
    original_conf = spark.conf.getAll
    assert_same_table(query(spark, data_dir), run_sql(data_dir, EXPECTED[query]))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_same_table(query(spark, odd_dir), run_sql(odd_dir, EXPECTED[query]))
