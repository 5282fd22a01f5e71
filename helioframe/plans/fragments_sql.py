"""SQL expression helpers shared by the DuckDB reference queries."""

from collections.abc import Iterable

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z| ?[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))?( UTC)?"


def format_columns(template: str, names: Iterable[str]) -> str:
    """Substitute each column name for `{0}` in `template`, and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN {expr} END"


def local_time(text: str, naive_offset_minutes: int = 0) -> str:
    """Build SQL that parses a timestamp string to UTC+10, or null if it is invalid.

    Timestamps without a time zone are assumed to be `naive_offset_minutes` ahead of UTC.
    """
    text = f"trim({text}, ' ')"
    sign, hours, minutes = (
        rf"regexp_extract({text}[20:], '([+-])(\d\d):?(\d\d)', {group})"
        for group in (1, 2, 3)
    )
    offset = f"""CASE
        WHEN {sign} != '' THEN try_cast({sign} || {hours} AS INT) * 60 + try_cast({sign} || {minutes} AS INT)
        WHEN regexp_matches({text}, 'Z|UTC') THEN 0 ELSE {naive_offset_minutes} END"""
    return rf"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text}[:4] BETWEEN '1678' AND '2261'
        THEN try_cast(regexp_extract({text}, '^.{{19}}(\.\d+)?') AS TIMESTAMP) + to_minutes(600 - {offset}) END"""


def nearest_hour(timestamp: str) -> str:
    remainder = f"{timestamp} - date_trunc('hour', {timestamp})"
    rounds_up = f"{remainder} > INTERVAL 30 MINUTE OR {remainder} = INTERVAL 30 MINUTE AND hour({timestamp}) % 2 = 1"
    return f"date_trunc('hour', {timestamp}) + to_hours(({rounds_up})::INT)"


def mase(mae: str, naive_mae: str) -> str:
    return f"CASE WHEN {naive_mae} > 0 THEN {mae} / {naive_mae} ELSE 'inf'::DOUBLE END"
