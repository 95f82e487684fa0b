"""DuckDB SQL for the final output of the streaming jobs in `dipsift.queries.streams`."""

from dipsift.catalog import MEASURES
from dipsift.queries.inputs_sql import (
    LATEST_VERDICTS,
    STDDEV_EXPR,
    FILLED_MEASURES,
    unpivot_measures_sql,
    decided_rows_sql,
    filled,
    comma_join,
    scored_rows_sql,
)

STREAM_CLEAN = f"""
    SELECT *, koi_ror + koi_ror_err1 AS koi_ror_max, koi_ror + koi_ror_err2 AS koi_ror_min
    FROM (
        SELECT delivery_id, coalesce(rowid, 0) AS rowid,
               {comma_join(f"{filled(name)} AS {name}" for name in MEASURES)}, koi_disposition
        FROM {decided_rows_sql("koi_deliveries")})"""

STREAM_SCORE = f"""
    SELECT DISTINCT delivery_id, rowid, model_id, probability, prediction
    FROM {scored_rows_sql("koi_deliveries")}"""

STREAM_SCALER = f"""
    SELECT feature, count(*) AS n_rows, favg(value) AS mean, {STDDEV_EXPR} AS stddev,
           count(DISTINCT value) = 1 AS is_constant
    FROM {unpivot_measures_sql(decided_rows_sql("koi_deliveries"), FILLED_MEASURES)}
    GROUP BY feature"""

UPSERT_DELIVERIES = f"""
    SELECT rowid, delivery_id, kepid, koi_disposition, {comma_join(MEASURES)}
    FROM koi_deliveries
    WHERE rowid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rowid ORDER BY fitted_at DESC NULLS LAST, delivery_id DESC) = 1
    UNION ALL
    SELECT rowid, NULL, kepid, koi_disposition, {comma_join(MEASURES)}
    FROM koi_catalog c
    WHERE NOT EXISTS (FROM koi_deliveries d WHERE d.rowid = c.rowid)"""

STREAM_CLASS_COUNTS = """
    SELECT decided_at::DATE AS decided_on, koi_disposition, count(*) AS n_vettings
    FROM koi_vettings
    GROUP BY ALL"""

STREAM_LATEST_LABELS = f"FROM {LATEST_VERDICTS}"

STREAM_CONFUSION = f"""
    SELECT date_trunc('month', v.received_at)::DATE AS month_start,
           (v.koi_disposition = 'FALSE POSITIVE')::DOUBLE AS label, c.prediction,
           count(*) AS n_pairs
    FROM koi_vettings v JOIN {scored_rows_sql("koi_catalog")} c ON v.rowid = c.rowid
    WHERE v.koi_disposition IN ('CONFIRMED', 'FALSE POSITIVE')
    GROUP BY 1, 2, 3"""
