"""DuckDB reference queries for `dipsift.queries.cleaning`."""

from dipsift.catalog import (
    METADATA_COLUMNS,
    CATALOG_SCHEMA,
    FLAG_COLUMNS,
    MEASURES,
    MEASURES_WITH_ERRORS,
)
from dipsift.queries.inputs_sql import (
    LATEST_VERDICTS,
    DECIDED_ROWS,
    DECIMAL_PATTERN,
    FILLED_MEASURES,
    filled,
    comma_join,
)

EXCLUDE_CLASS = f"""
    SELECT {comma_join(name for name in CATALOG_SCHEMA.names if name not in METADATA_COLUMNS)}
    FROM {DECIDED_ROWS}"""

_OTHER_NUMERIC_COLUMNS = ("rowid", "kepid", *FLAG_COLUMNS, "koi_eccen_err1")

FILL_NUMERIC = f"""
    SELECT * EXCLUDE ({comma_join(MEASURES)})
             REPLACE ({comma_join(f"{filled(name)} AS {name}" for name in _OTHER_NUMERIC_COLUMNS)}),
           {FILLED_MEASURES} AS measure_values
    FROM koi_catalog"""

_BOUNDS_TEMPLATE = "{0} + {0}_err1 AS {0}_max, {0} + {0}_err2 AS {0}_min"

ERROR_BOUNDS = f"SELECT rowid, {comma_join(map(_BOUNDS_TEMPLATE.format, MEASURES_WITH_ERRORS))} FROM koi_catalog"

TEXT_BOUNDS = f"""
    SELECT vetting_id, numbers[1] AS koi_ror,
           numbers[1] + numbers[2] AS koi_ror_max, numbers[1] + numbers[3] AS koi_ror_min,
           (list_count(texts) - list_count(numbers))::INTEGER AS n_unreadable
    FROM (
        SELECT vetting_id, [koi_ror, koi_ror_err1, koi_ror_err2] AS texts,
               list_transform(texts, lambda text:
                   CASE WHEN regexp_full_match(trim(text, ' '), '{DECIMAL_PATTERN}')
                             AND isfinite(try_cast(text AS DOUBLE))
                        THEN try_cast(text AS DOUBLE) END) AS numbers
        FROM koi_vettings)"""

JOIN_LABELS = f"""
    SELECT c.rowid, {comma_join(f"c.{name}" for name in MEASURES)}, v.vetting_id, v.koi_disposition
    FROM koi_catalog c JOIN koi_vettings v ON c.rowid = v.rowid"""

RELABEL_CATALOG = f"""
    SELECT c.rowid, c.koi_disposition AS old_disposition,
           coalesce(v.koi_disposition, c.koi_disposition) AS koi_disposition, v.vetting_id
    FROM koi_catalog c LEFT JOIN {LATEST_VERDICTS} v ON c.rowid = v.rowid"""

CLASS_CHANGES = f"""
    SELECT old_disposition, koi_disposition, count(*) AS n_rows
    FROM ({RELABEL_CATALOG})
    WHERE old_disposition IS DISTINCT FROM koi_disposition
    GROUP BY ALL"""
