"""DuckDB SQL equivalents of the cleaning jobs in `dipsift.queries.jobs`."""

from dipsift.catalog import METADATA_COLUMNS, CATALOG_SCHEMA
from dipsift.queries.files_sql import INFER_EXPORT_SCHEMA
from dipsift.queries.inputs_sql import RECORD_FIELDS, filled, comma_join


def _build_cleaning_sql(fields_sql: str) -> str:
    """Build the cleaning query for long-format input: one text `field` per `row_no` and column."""
    return f"""
        WITH fields AS MATERIALIZED ({fields_sql}),
             undecided AS (
                 FROM fields WHERE column_name = 'koi_disposition' AND field = 'CANDIDATE'),
             typed AS (
                 SELECT *, if(is_numeric, try_cast(field AS DOUBLE), NULL) AS number,
                        if(is_numeric, NULL, field) AS text, {filled("number")} AS value
                 FROM fields ANTI JOIN undecided USING (row_no)
                 WHERE column_name NOT IN {METADATA_COLUMNS}),
             varied AS (
                 SELECT column_name FROM typed
                 GROUP BY column_name HAVING count(DISTINCT (number, text)) > 1),
             cleaned AS (
                 SELECT coalesce(max(field) FILTER (column_name = 'rowid'), '0')::BIGINT AS rowid,
                        max(field) FILTER (column_name = 'koi_disposition') AS koi_disposition,
                        sum(value) FILTER (column_name IN ('koi_ror', 'koi_ror_err1')) AS high,
                        sum(value) FILTER (column_name IN ('koi_ror', 'koi_ror_err2')) AS low,
                        count(*)::INTEGER + 2 AS n_columns,
                        list(value ORDER BY column_no)
                            FILTER (is_numeric AND column_name <> 'rowid') AS feature_values
                 FROM typed JOIN varied USING (column_name)
                 GROUP BY row_no)
        SELECT f.rowid, l.koi_disposition, f.high AS koi_ror_max, f.low AS koi_ror_min,
               f.n_columns, f.feature_values
        FROM cleaned f JOIN cleaned l ON f.rowid = l.rowid"""


CLEAN_EXPORT_JOB = _build_cleaning_sql(f"""
    SELECT line_id AS row_no, column_no, column_name, field,
           inferred_type IN ('int', 'bigint', 'double') AS is_numeric
    FROM {RECORD_FIELDS} JOIN ({INFER_EXPORT_SCHEMA}) USING (column_no, column_name)""")

_IS_NUMERIC = [
    field.dataType.simpleString() not in ("string", "date") for field in CATALOG_SCHEMA
]

CLEAN_CATALOG_JOB = _build_cleaning_sql(f"""
    SELECT row_no, unnest(range({len(CATALOG_SCHEMA)})) AS column_no,
           unnest({CATALOG_SCHEMA.names}) AS column_name, unnest({_IS_NUMERIC}) AS is_numeric,
           unnest([{comma_join(f"{name}::VARCHAR" for name in CATALOG_SCHEMA.names)}]) AS field
    FROM (SELECT *, row_number() OVER () AS row_no FROM koi_catalog)""")
