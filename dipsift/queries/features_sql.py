"""DuckDB reference queries for the exact results of `dipsift.queries.features`."""

from dipsift.catalog import VECTOR_FEATURES
from dipsift.queries.inputs_sql import (
    DECIDED_ROWS,
    STDDEV_EXPR,
    FILLED_MEASURES,
    LABEL_EXPR,
    RAW_MEASURES,
    unpivot_measures_sql,
    hash_fraction_sql,
)


def _build_standardize_sql(
    examples_sql: str, keep: str, fitted_on: str = "true"
) -> str:
    return f"""
        WITH examples AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({examples_sql})),
             placed AS (
                 SELECT row_no, {keep}, generate_subscripts(features, 1) AS place,
                        unnest(features) AS value
                 FROM examples),
             scaler AS (
                 SELECT place, favg(value) AS centre, {STDDEV_EXPR} AS spread
                 FROM placed WHERE {fitted_on} GROUP BY place)
        SELECT {keep}, list(
            coalesce((value - centre) / nullif(spread, 0), 0) ORDER BY place) AS scaled_features
        FROM placed LEFT JOIN scaler USING (place)
        GROUP BY row_no, {keep}"""


ASSEMBLE_FEATURES = (
    f"SELECT rowid, {LABEL_EXPR}, {FILLED_MEASURES} AS features FROM {DECIDED_ROWS}"
)

VALIDATE_FEATURES = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {DECIDED_ROWS}),
         gaps AS (
             SELECT *, value IS NULL OR isnan(value) AS is_missing
             FROM {unpivot_measures_sql("numbered", RAW_MEASURES, "row_no, rowid")}
             QUALIFY is_missing AND NOT bool_and(is_missing) OVER (PARTITION BY feature))
    SELECT rowid, count(*)::INTEGER AS n_missing,
           list(feature ORDER BY feature_no) AS missing_features
    FROM gaps
    GROUP BY row_no, rowid"""

DENSIFY_VECTORS = f"""
    SELECT *, len(list_filter(features, lambda value: value <> 0))::INTEGER AS n_nonzero
    FROM (
        SELECT vector_id, list_transform(range({len(VECTOR_FEATURES)}), lambda place: coalesce(
            entries[if(positions IS NULL, place + 1, list_position(positions, place))], 0)
        ) AS features
        FROM koi_vectors)"""

FIT_SCALER = f"""
    SELECT feature, feature_no, count(*) AS n_rows, favg(value) AS mean, {STDDEV_EXPR} AS stddev
    FROM {unpivot_measures_sql(DECIDED_ROWS, FILLED_MEASURES)}
    GROUP BY ALL"""

STANDARDIZE_FEATURES = _build_standardize_sql(ASSEMBLE_FEATURES, "rowid, label")

STANDARDIZE_VECTORS = _build_standardize_sql(DENSIFY_VECTORS, "vector_id")

STANDARDIZE_ON_TRAIN = _build_standardize_sql(
    f"""
    SELECT rowid, if({hash_fraction_sql(12345)} < 0.9, 'train', 'test') AS side, {FILLED_MEASURES} AS features
    FROM {DECIDED_ROWS}""",
    keep="rowid, side",
    fitted_on="side = 'train'",
)

HASH_SPLIT = f"""
    SELECT rowid, koi_disposition,
           CASE WHEN {hash_fraction_sql(12345)} >= 0.9 THEN 'test'
                WHEN {hash_fraction_sql(123456)} < 0.7 THEN 'fit'
                ELSE 'validation' END AS side
    FROM {DECIDED_ROWS}"""
