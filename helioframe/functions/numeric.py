"""Null-safe numeric expressions. A `str` argument is a column name or a SQL expression."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and exponent. Spark's cast alone also accepts "1f", "NaN" and hex.
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(value: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.expr(f"abs(double({value})) < double('inf')")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinities with null, preserving the data type."""
    return F.expr(f"if(abs(double({value})) < double('inf'), {value}, NULL)")


def clip(value: str, low: float, high: float = float("inf")) -> Column:
    """Clip the value to [low, high]. Unlike `greatest` and `least`, this preserves nulls."""
    low_sql = f"double('{low}')"
    high_sql = f"double('{high}')"
    return F.expr(
        f"CASE WHEN ({value}) < {low_sql} THEN {low_sql} WHEN ({value}) > {high_sql} THEN {high_sql} ELSE {value} END"
    )


def parse_decimal(text: str) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid and infinity on overflow."""
    return F.expr(f"if({text} RLIKE r'{DECIMAL_PATTERN}', double({text}), NULL)")


def typed_array(values: Iterable[str], element_type: str = "double") -> Column:
    """Build an array of the given values, each cast to `element_type`."""
    return F.expr(f"array({', '.join(f'{element_type}({value})' for value in values)})")


def one_hot(index: str, size: str) -> Column:
    """One-hot encode a 0-based `index` as an array of length `size`. A null index yields all zeros."""
    encoded = f"concat(array_repeat(0, {index}), array(1), array_repeat(0, {size} - {index} - 1))"
    return F.expr(
        f"if({index} IS NULL, array_repeat(0, zeroifnull({size})), {encoded})"
    )


def name_at(names: Iterable[str], index: str) -> Column:
    """Look up a name by 0-based index, so a job can group by small integers and add labels afterwards."""
    return F.expr(f"array({', '.join(repr(name) for name in names)})[{index}]")
