"""DuckDB reference queries for `dipsift.queries.files`."""

from dipsift.catalog import (
    CATALOG_SCHEMA,
    CLASS_COLUMN,
    EXPORT_SCHEMA,
    KEY_COLUMN,
    MEASURES,
)
from dipsift.queries.inputs_sql import (
    DECIDED_ROWS,
    LEADING_COLUMNS,
    RAW_MEASURES,
    RECORD_FIELDS,
    CSV_RECORDS,
    comma_join,
    parse_field_sql,
    union_all,
)

_TYPED_FIELDS = comma_join(
    f'{parse_field_sql(f"fields[{position}]", field.dataType.simpleString())} AS "{field.name}"'
    for position, field in enumerate(EXPORT_SCHEMA, start=1)
)

READ_EXPORT_CSV = f"""
    SELECT {comma_join(LEADING_COLUMNS)}, {RAW_MEASURES} AS measure_values
    FROM (SELECT {_TYPED_FIELDS} FROM {CSV_RECORDS})"""

INFER_EXPORT_SCHEMA = f"""
    SELECT column_no, column_name,
           CASE count(field) WHEN 0 THEN 'string'
                WHEN count({parse_field_sql("field", "int")}) THEN 'int'
                WHEN count({parse_field_sql("field", "bigint")}) THEN 'bigint'
                WHEN count({parse_field_sql("field", "double")}) THEN 'double'
                WHEN count({parse_field_sql("field", "date")}) THEN 'date'
                ELSE 'string' END AS inferred_type,
           count(field) AS n_values
    FROM {RECORD_FIELDS}
    GROUP BY ALL"""

_NON_NULL_COUNT = " + ".join(
    f'("{name}" IS NOT NULL)::INTEGER' for name in EXPORT_SCHEMA.names
)

LOAD_EXPORT_VALIDATED = f"""
    SELECT file_id,
           CASE WHEN len(fields) <> {len(EXPORT_SCHEMA)} THEN 'field_count'
                WHEN fields[2] IS NULL THEN 'no_rowid'
                WHEN list_count(fields) > {_NON_NULL_COUNT} THEN 'bad_value'
                ELSE 'loaded' END AS outcome,
           count(*) AS n_records
    FROM (SELECT *, {_TYPED_FIELDS} FROM {CSV_RECORDS})
    GROUP BY ALL"""

_EMPTY_TEXT_AS_NULL = comma_join(
    f"nullif({field.name}, '') AS {field.name}"
    for field in CATALOG_SCHEMA
    if field.dataType.simpleString() == "string"
)

WRITE_CATALOG_CSV = f"""
    SELECT * EXCLUDE ({comma_join(MEASURES)}) REPLACE ({_EMPTY_TEXT_AS_NULL}),
           {RAW_MEASURES} AS measure_values
    FROM koi_catalog"""

SPLIT_LABELS_FEATURES = union_all(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS n_rows, count(DISTINCT rowid) AS n_rowids,
           {column_names} AS column_names,
           {" + ".join(f"count(*) FILTER ({name} IS NULL)" for name in column_names)} AS n_nulls
    FROM {DECIDED_ROWS}"""
    for table_name, column_names in [
        ("labels", [KEY_COLUMN, CLASS_COLUMN]),
        ("features", [name for name in CATALOG_SCHEMA.names if name != CLASS_COLUMN]),
    ]
)
