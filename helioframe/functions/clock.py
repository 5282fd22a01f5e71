"""Timestamp expressions for local time at a fixed UTC offset.

Arithmetic uses "clock micros": microseconds since 1970-01-01 00:00 in that local time. These are
plain integers, so results are independent of daylight saving time and the session time zone.
A `str` argument is a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from helioframe.settings import UTC_OFFSET_HOURS

HOUR_MICROS = 3_600_000_000

# Accepted timestamp format: date and time, with optional fractional seconds, zone offset and "UTC" suffix.
TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z| ?[+-]\d\d:?\d\d)?(?: UTC)?\z"
FIRST_YEAR, LAST_YEAR = 1678, 2261
# Timestamp column detection: the name pattern, and the fraction of parseable values a column must exceed.
TIME_NAME_PATTERN = "(?i)date|time|dt_iso"
MIN_READABLE_SHARE = 0.5

# Common UTC suffixes on whole-second timestamps. These skip Spark's time zone lookup, the slowest part of parsing.
_UTC_SUFFIXES = ("+00:00", " +0000 UTC", "Z", ".000Z")
_WALL_CLOCK_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_micros_sql(local_ts: str) -> str:
    return f"(({local_ts} - {_EPOCH}) div {_MICROSECOND})"


def to_micros(local_ts: str, shift_hours: int = 0) -> Column:
    """Convert a `timestamp_ntz` to clock micros, shifted forward by `shift_hours`."""
    return F.expr(f"{_to_micros_sql(local_ts)} + {shift_hours * HOUR_MICROS}")


def from_micros(micros: str) -> Column:
    """Convert clock micros to a `timestamp_ntz`."""
    return F.expr(f"{_EPOCH} + {_MICROSECOND} * ({micros})")


def instant_to_micros(instant: str, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Convert a time-zone-aware `timestamp` to clock micros."""
    return F.expr(f"unix_micros({instant}) + {offset_hours * HOUR_MICROS}")


def parse_micros(
    text: str, offset_hours: int = UTC_OFFSET_HOURS, naive_is_local: bool = False
) -> Column:
    """Parse a timestamp string to clock micros, returning null if it is invalid.

    Strings without a time zone are treated as UTC, or as local time if `naive_is_local` is set. The format
    is validated first because Spark's cast is lenient and would parse "1017" as a year.
    """
    text = f"trim({text})"
    suffix = f"substring({text}, {_WALL_CLOCK_LENGTH + 1})"
    utc_suffixes = _UTC_SUFFIXES if naive_is_local else (*_UTC_SUFFIXES, "")
    as_utc = _to_micros_sql(
        f"try_cast(left({text}, {_WALL_CLOCK_LENGTH}) AS timestamp_ntz)"
    )

    default_zone = (
        f"if(endswith({text}, ' UTC'), 'Z', '{offset_hours:+03d}:00')"
        if naive_is_local
        else "'Z'"
    )
    zoned = f"concat(substring_index({text}, ' UTC', 1), if({suffix} RLIKE '[Z+-]', '', {default_zone}))"
    as_zoned = f"unix_micros(try_cast({zoned} AS timestamp_ltz))"

    well_formed = f"{text} >= '{FIRST_YEAR}' AND {text} < '{LAST_YEAR + 1}' AND {text} RLIKE r'{TIME_PATTERN}'"
    utc_micros = f"if({suffix} IN {utc_suffixes}, {as_utc}, {as_zoned})"
    return F.expr(
        f"if({well_formed}, {utc_micros} + {offset_hours * HOUR_MICROS}, NULL)"
    )


def round_to_hour(micros: str) -> Column:
    """Round a column of clock micros to the nearest hour, as `timestamp_ntz`. Ties round to the even hour."""
    past_even_hour = f"pmod({micros}, {2 * HOUR_MICROS})"
    hours_to_add = f"int({past_even_hour} > {HOUR_MICROS // 2}) + int({past_even_hour} >= {3 * HOUR_MICROS // 2})"
    return from_micros(
        f"{micros} - {past_even_hour} + ({hours_to_add}) * {HOUR_MICROS}"
    )


def hours_between(start: str, end: str) -> Column:
    """Return the number of whole hours between two `timestamp_ntz` columns."""
    return F.expr(f"({end} - {start}) div INTERVAL 1 HOUR")
