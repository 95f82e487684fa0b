"""DuckDB SQL fragments shared by the `*_sql` modules. Each table is a view of the same name."""

from collections.abc import Iterable

from dipsift.catalog import CATALOG_SCHEMA, EXPORT_SCHEMA, MEASURES

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def comma_join(items: Iterable[str]) -> str:
    """Join the items into a comma-separated string."""
    return ", ".join(items)


def union_all(queries: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(queries)


def filled(value: str) -> str:
    """Build an expression that replaces null and NaN with 0."""
    return f"CASE WHEN {value} IS NULL OR isnan({value}) THEN 0 ELSE {value} END"


def decided_rows_sql(table: str) -> str:
    """Build a subquery that filters out CANDIDATE rows."""
    return f"(SELECT * FROM {table} WHERE koi_disposition IS DISTINCT FROM 'CANDIDATE')"


def hash_fraction_sql(seed: int) -> str:
    """Build an expression that hashes the seed and row key to a number in [0, 1)."""
    return f"('0x' || md5('{seed}:' || rowid)[:8])::BIGINT / 4294967296"


def unpivot_measures_sql(
    table: str, values_expr: str, id_cols: str = "koi_disposition"
) -> str:
    """Build a subquery that unpivots a list of feature values into one row per feature."""
    return f"""(
        SELECT {id_cols}, unnest(range({len(MEASURES)}))::INTEGER AS feature_no,
               unnest({MEASURE_NAMES}) AS feature, unnest({values_expr}) AS value
        FROM {table})"""


def roc_auc_sql(table: str, group_col: str, score_col: str) -> str:
    """Build a subquery for ROC AUC per group, using the sum of the positive rows' average ranks."""
    return f"""(
        SELECT {group_col}, count(*) FILTER (label = 1) AS n_positive,
               count(*) FILTER (label = 0) AS n_negative,
               (sum(label * average_rank) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_col} ORDER BY {score_col})
                      + (count(*) OVER (PARTITION BY {group_col}, {score_col}) - 1) / 2 AS average_rank
            FROM {table})
        GROUP BY {group_col})"""


def parse_field_sql(field_expr: str, type_name: str) -> str:
    """Build an expression that casts a CSV field to the given type, or to null if invalid."""
    type_patterns = {
        "int": "[+-]?[0-9]+",
        "bigint": "[+-]?[0-9]+",
        "double": f"{DECIMAL_PATTERN}|NaN",
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }
    if type_name == "string":
        return field_expr
    matches_pattern = f"regexp_full_match({field_expr}, '{type_patterns[type_name]}')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({field_expr} AS {type_name}) END"


DECIDED_ROWS = decided_rows_sql("koi_catalog")
LABEL_EXPR = "(koi_disposition IS NOT DISTINCT FROM 'FALSE POSITIVE')::DOUBLE AS label"

LEADING_COLUMNS = [name for name in CATALOG_SCHEMA.names if name not in MEASURES]
MEASURE_NAMES = str(list(MEASURES))
RAW_MEASURES = f"[{comma_join(MEASURES)}]::DOUBLE[]"
FILLED_MEASURES = f"[{comma_join(map(filled, MEASURES))}]::DOUBLE[]"

# Sample standard deviation of `value`; exactly 0 with fewer than two distinct values.
STDDEV_EXPR = "CASE WHEN count(DISTINCT value) > 1 THEN stddev_samp(value) ELSE 0 END"

LATEST_VERDICTS = """(
    SELECT rowid, vetting_id, koi_disposition, decided_at,
           count(*) OVER (PARTITION BY rowid) AS n_vettings
    FROM koi_vettings
    WHERE rowid IS NOT NULL AND koi_disposition IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rowid ORDER BY decided_at DESC NULLS LAST, vetting_id DESC) = 1)"""

# Parse each CSV export record into a list of unquoted fields. Empty fields become null.
CSV_RECORDS = """(
    SELECT file_id, line_id, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM koi_export_lines
    WHERE line_text <> '' AND line_text NOT LIKE '#%'
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id))"""

RECORD_FIELDS = f"""(
    SELECT line_id, unnest(range({len(EXPORT_SCHEMA)}))::INTEGER AS column_no,
           unnest({EXPORT_SCHEMA.names}) AS column_name,
           unnest(fields[:{len(EXPORT_SCHEMA)}]) AS field
    FROM {CSV_RECORDS})"""

LATEST_MODEL = (
    "(SELECT m FROM saved_models m ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)
ALL_MODELS = "unnest((SELECT list(m) FROM saved_models m))"

# Standardized feature value for a model term, evaluated on a row of `scored_rows_sql`.
SCALED_TERM = f"""CASE WHEN term.spread = 0 THEN 0 ELSE
    (measures[list_position({MEASURE_NAMES}, term.feature)] - term.centre) / term.spread END"""


def scored_rows_sql(table: str, model_expr: str = LATEST_MODEL) -> str:
    """Build a subquery that adds the label and a model's margin, probability and prediction."""
    return f"""(
        SELECT *, model.model_id AS model_id, {LABEL_EXPR},
               model.intercept + coalesce(list_sum(
                   list_transform(model.terms, lambda term: term.weight * {SCALED_TERM})), 0
               ) AS margin,
               1 / (1 + exp(least(-margin, 709))) AS probability,
               (margin > 0)::DOUBLE AS prediction
        FROM (SELECT *, {FILLED_MEASURES} AS measures, {model_expr} AS model FROM {table}))"""


CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND NOT predicted) AS tn,
    count(*) FILTER (label = 0 AND predicted) AS fp,
    count(*) FILTER (label = 1 AND NOT predicted) AS fn,
    count(*) FILTER (label = 1 AND predicted) AS tp"""
