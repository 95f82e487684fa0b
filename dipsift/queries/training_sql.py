"""DuckDB SQL equivalents of the queries in `dipsift.queries.training`, excluding model fits."""

from dipsift.queries.inputs_sql import DECIMAL_PATTERN

PENALTY_GRID = f"""
    WITH files AS (
             SELECT grid_id, list_transform(
                 string_split(rtrim(rtrim(file_text, chr(10)), ';'), ';'),
                 lambda field: trim(field, ' ' || chr(9) || chr(13))) AS fields
             FROM grid_files),
         grids AS (
             SELECT grid_id,
                    list_bool_and(list_transform(
                        fields, lambda field: regexp_full_match(field, '{DECIMAL_PATTERN}')
                    )) IS NOT TRUE AS is_default,
                    if(is_default,
                       list_transform(range(13), lambda step: pow(10, step / 2 - 6)),
                       try_cast(fields AS DOUBLE[])) AS grid
             FROM files)
    SELECT grid_id, generate_subscripts(grid, 1)::INTEGER - 1 AS grid_no,
           unnest(grid) AS reg_param, is_default, unnest(grid) >= 0 AS is_allowed
    FROM grids"""

PENALTY_FILE_OUTCOMES = rf"""
    SELECT grid_id,
           CASE WHEN file_text IS NULL THEN 'no_file'
                WHEN regexp_matches(file_text, '^\n+$|\n[^\n]') THEN 'line_count'
                WHEN regexp_full_match(file_text, ';+\n*') THEN 'no_values'
                WHEN is_default THEN 'bad_number'
                ELSE 'accepted' END AS outcome,
           count(*)::INTEGER AS n_penalties
    FROM grid_files JOIN ({PENALTY_GRID}) USING (grid_id)
    GROUP BY ALL"""
