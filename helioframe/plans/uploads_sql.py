"""DuckDB SQL reference queries for the jobs in `uploads`."""

from helioframe.columns import COORDINATES, MEASURES
from helioframe.plans.fragments_sql import (
    format_columns,
    finite_or_null,
    local_time,
    nearest_hour,
)
from helioframe.sources.sheets import SHEET_SPELLINGS

_NUMERIC_COLUMNS = (*COORDINATES, *MEASURES)


def _cell_sql(column: str) -> str:
    return f"nullif(trim(cells[list_position(header, '{SHEET_SPELLINGS.get(column, column)}')], ' '), '')"


def _parse_number_sql(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return finite_or_null(
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"
    )


SHEETS = r"""
SELECT *, string_split(lines[1], ',') AS header
FROM (SELECT * EXCLUDE (csv_text), [l FOR l IN regexp_split_to_array(csv_text, '\r?\n') IF l != ''] AS lines
    FROM sheet_files)"""

DATA_LINES = f"""
SELECT *, string_split(line, ',') AS cells
FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM ({SHEETS}))
WHERE line_no > 0"""

SHEET_STATUSES = f"""
WITH counts AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (len(cells) != len(header)) AS n_malformed
    FROM ({DATA_LINES}) GROUP BY file_id
)
SELECT file_id, site_id, feed,
    CASE WHEN header IS NULL THEN 'empty'
        WHEN feed NOT IN ('wx', 'pv') THEN 'unknown_feed'
        WHEN feed = 'pv' AND len(header) != 2 THEN 'wrong_width'
        WHEN feed = 'wx' AND NOT list_contains(header, 'dt_iso') THEN 'no_time_column'
        WHEN feed = 'wx' AND NOT list_has_all(header, ['lat', 'lon']) THEN 'no_coordinates'
        WHEN feed = 'wx' AND NOT list_has_all(header, ['Dhi', 'Dni', 'Ghi', 'clouds_all']) THEN 'no_irradiance'
        ELSE 'ok' END AS status,
    coalesce(len(header), 0)::INT AS n_columns, coalesce(n_lines, 0) AS n_lines, coalesce(n_malformed, 0) AS n_malformed
FROM ({SHEETS}) LEFT JOIN counts USING (file_id)"""

WEATHER_SHEET_LINES = f"""
SELECT file_id, line_no, site_id, {_cell_sql("dt_iso")} AS dt_iso,
    {", ".join(f"{_parse_number_sql(_cell_sql(name))} AS {name}" for name in _NUMERIC_COLUMNS)},
    {_cell_sql("weather_description")} AS weather_description
FROM ({DATA_LINES}) WHERE feed = 'wx' AND len(cells) = len(header)"""

OUTPUT_SHEET_LINES = f"""
SELECT file_id, line_no, site_id, {local_time("cells[1]", 600)} AS date_time, {_parse_number_sql("trim(cells[2], ' ')")} AS kwp
FROM ({DATA_LINES}) WHERE feed = 'pv' AND len(header) = 2 AND len(cells) = 2"""

SHEET_HOURS = f"""
WITH weather AS (
    SELECT * REPLACE (coalesce(rain_1h, 0) AS rain_1h), {nearest_hour("local_time")} AS ts
    FROM (SELECT *, {local_time("dt_iso")} AS local_time FROM ({WEATHER_SHEET_LINES}))
    QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY file_id, line_no) = 1
), meter AS (
    SELECT *, {nearest_hour("date_time")} AS ts FROM ({OUTPUT_SHEET_LINES})
    QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY file_id, line_no) = 1
)
SELECT site_id, ts, w.file_id AS wx_file_id, w.line_no AS wx_line_no, m.file_id AS pv_file_id, m.line_no AS pv_line_no,
    {format_columns("{0}::FLOAT AS {0}", _NUMERIC_COLUMNS)}, weather_description, kwp::FLOAT AS kwp
FROM weather w JOIN meter m USING (site_id, ts)"""

TIME_COLUMNS = f"""
WITH all_cells AS (
    SELECT file_id, site_id, feed, sheet_name, unnest(header) AS column_name, unnest(cells) AS cell,
        unnest(range(len(header))) + 1 AS column_no
    FROM ({DATA_LINES}) WHERE len(cells) = len(header)
), ratios AS (
    SELECT file_id, site_id, feed, sheet_name, column_no, column_name,
        regexp_matches(column_name, '[dD][aA][tT][eE]|[tT][iI][mM][eE]|[dD][tT]_[iI][sS][oO]') AS named,
        avg(({local_time("cell")} IS NOT NULL)::INT) AS valid_ratio
    FROM all_cells GROUP BY ALL
), candidates AS (
    SELECT * FROM ratios QUALIFY named = bool_or(named) OVER (PARTITION BY file_id)
), winners AS (
    SELECT * FROM candidates WHERE valid_ratio > 0.5
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY valid_ratio DESC, column_no) = 1
), offers AS (
    SELECT f.file_id, w.file_id AS source_file_id, column_no::INT AS column_no, column_name, valid_ratio
    FROM sheet_files f JOIN winners w USING (site_id, sheet_name)
    WHERE w.file_id = f.file_id OR f.feed = 'pv' AND w.feed = 'wx'
    QUALIFY row_number() OVER (PARTITION BY f.file_id ORDER BY w.file_id != f.file_id, w.file_id) = 1
)
SELECT file_id, source_file_id, column_no, column_name, valid_ratio FROM sheet_files LEFT JOIN offers USING (file_id)"""
