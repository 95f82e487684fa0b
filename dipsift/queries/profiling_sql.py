"""DuckDB SQL equivalents of the exact queries in `dipsift.queries.profiling`."""

from dipsift.catalog import METADATA_COLUMNS, CATALOG_SCHEMA, FLAG_COLUMNS
from dipsift.queries.inputs_sql import (
    CONFUSION_COUNTS,
    DECIDED_ROWS,
    STDDEV_EXPR,
    FILLED_MEASURES,
    LABEL_EXPR,
    RAW_MEASURES,
    unpivot_measures_sql,
    filled,
    roc_auc_sql,
    union_all,
)

SHAPE_AND_SCHEMA = union_all(f"""
    SELECT {column_index} AS column_no, '{field.name}' AS column_name,
           '{field.dataType.simpleString()}' AS data_type,
           count(*) FILTER ({field.name} IS NULL) AS n_nulls,
           count(*) AS n_rows, {len(CATALOG_SCHEMA)} AS n_columns
    FROM koi_catalog""" for column_index, field in enumerate(CATALOG_SCHEMA))

COLUMN_SLICE = """
    SELECT koi_fpflag_ss, koi_fpflag_co, koi_fpflag_ec, koi_disp_prov, koi_comment, koi_fittype,
           koi_limbdark_mod, koi_parm_prov, koi_tce_delivname, koi_trans_mod
    FROM koi_catalog"""

CLASS_COUNTS = (
    "SELECT koi_disposition, count(*) AS n_rows FROM koi_catalog GROUP BY ALL"
)

DESCRIBE_COLUMNS = f"""
    SELECT feature AS column_name, count(value) AS n_values, avg(value) AS mean,
           CASE WHEN count(value) < 2 THEN NULL
                WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE
                ELSE stddev_samp(value) FILTER (NOT isnan(value)) END AS stddev,
           min(value) AS min_value, max(value) AS max_value,
           NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
    FROM {unpivot_measures_sql(DECIDED_ROWS, RAW_MEASURES)}
    GROUP BY feature
    UNION ALL
    SELECT 'koi_disposition', count(koi_disposition), NULL, NULL, NULL, NULL,
           min(koi_disposition), max(koi_disposition)
    FROM {DECIDED_ROWS}"""

COLUMN_CARDINALITY = union_all(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_distinct
    FROM (SELECT DISTINCT {name} FROM {DECIDED_ROWS})"""
    for name in CATALOG_SCHEMA.names
)

CONSTANT_COLUMNS = f"""
    SELECT list_position({CATALOG_SCHEMA.names}, column_name) - 1 AS column_no, column_name,
           CASE WHEN column_name IN {METADATA_COLUMNS} THEN 'listed'
                WHEN n_distinct = 1 THEN 'constant'
                ELSE 'kept' END AS verdict
    FROM ({COLUMN_CARDINALITY})"""

MISSING_VALUES = f"""
    SELECT koi_disposition, feature, count(*) AS n_rows,
           count(*) FILTER (value IS NULL) AS n_null,
           count(*) FILTER (isnan(value)) AS n_nan,
           count(*) FILTER (value = 0) AS n_zero,
           (n_null + n_nan) / n_rows AS missing_share
    FROM {unpivot_measures_sql("koi_catalog", RAW_MEASURES)}
    GROUP BY koi_disposition, feature"""

FREQUENT_VALUES = union_all(
    f"""
    SELECT '{field.name}' AS column_name,
           row_number() OVER (ORDER BY count(*) DESC, {field.name} NULLS FIRST)::INTEGER AS place,
           {field.name} AS text_value, count(*) AS n_rows
    FROM koi_catalog
    GROUP BY {field.name}
    QUALIFY place <= 10"""
    for field in CATALOG_SCHEMA
    if field.dataType.simpleString() == "string"
)

REPEATED_KEY_AUDIT = f"""
    SELECT rowid, count(*) AS n_rows, count(DISTINCT decided) AS n_versions,
           count(DISTINCT [koi_disposition]) AS n_classes, n_rows * n_rows AS n_joined
    FROM {DECIDED_ROWS} AS decided
    GROUP BY rowid
    HAVING n_rows > 1"""

CLASS_FEATURE_SUMMARY = f"""
    SELECT koi_disposition, feature, count(number) AS n_values, avg(number) AS mean,
           stddev_samp(number) AS stddev, min(number) AS min_value, max(number) AS max_value
    FROM (SELECT *, nullif(value, 'NaN') AS number FROM {unpivot_measures_sql("koi_catalog", RAW_MEASURES)})
    GROUP BY ALL"""

STAR_CLASS_COUNTS = """
    SELECT kepid, count(*) AS n_rows, count(DISTINCT rowid) AS n_objects,
           count(*) FILTER (koi_disposition = 'CONFIRMED') AS n_confirmed,
           count(*) FILTER (koi_disposition = 'FALSE POSITIVE') AS n_false_positive,
           count(*) FILTER (koi_disposition = 'CANDIDATE') AS n_candidate,
           n_rows - n_confirmed - n_false_positive - n_candidate AS n_other
    FROM koi_catalog
    GROUP BY kepid"""

FLAG_LEAKAGE = union_all(
    f"""
    SELECT '{flag_name}' AS flag_name, {CONFUSION_COUNTS}, (tn + tp) / nullif(count(*), 0) AS accuracy
    FROM (SELECT {LABEL_EXPR}, coalesce(1 IN ({flag_cols}), false) AS predicted FROM {DECIDED_ROWS})"""
    for flag_name, flag_cols in [
        *zip(FLAG_COLUMNS, FLAG_COLUMNS),
        ("any", ", ".join(FLAG_COLUMNS)),
    ]
)

FEATURE_AUC = f"FROM {roc_auc_sql(unpivot_measures_sql(DECIDED_ROWS, FILLED_MEASURES, LABEL_EXPR), 'feature', 'value')}"

FEATURE_CORRELATIONS = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {DECIDED_ROWS}),
         measured AS {unpivot_measures_sql("numbered", FILLED_MEASURES, "row_no")}
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM measured a JOIN measured b ON a.row_no = b.row_no AND a.feature_no < b.feature_no
    GROUP BY ALL"""

DELIVERY_DRIFT = f"""
    WITH scaler AS (
        SELECT feature, avg(value) AS centre, {STDDEV_EXPR} AS spread
        FROM {unpivot_measures_sql(DECIDED_ROWS, FILLED_MEASURES)}
        GROUP BY feature)
    SELECT koi_tce_delivname, feature, count(*) AS n_rows,
           count(*) FILTER (value IS NULL OR isnan(value)) / count(*) AS missing_share,
           coalesce((avg({filled("value")}) - centre) / nullif(spread, 0), 0) AS mean_shift
    FROM {unpivot_measures_sql("koi_deliveries", RAW_MEASURES, "koi_tce_delivname")}
    LEFT JOIN scaler USING (feature)
    GROUP BY koi_tce_delivname, feature, centre, spread"""
