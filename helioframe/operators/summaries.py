"""Per-column summaries of raw rows. Each is a single aggregation that is partially computed before the shuffle."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from helioframe.columns import COORDINATES, MEASURES, SITE_KEY

# ID, location and timestamp columns, which are not weather features.
NON_FEATURE_COLUMNS = (
    "site_id",
    "reading_id",
    "wx_reading_id",
    "pv_reading_id",
    *COORDINATES,
    "dt_iso",
    "date_time",
)
PREVIEW_ROWS = 5
MAX_CLASSES = 30


def feature_columns(
    rows: DataFrame, exclude: Collection[str] = NON_FEATURE_COLUMNS
) -> tuple[list[str], list[str]]:
    """Return the numeric and the categorical feature column names, selected by data type."""
    fields = [field for field in rows.schema if field.name not in exclude]
    numeric = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    categorical = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    return numeric, categorical


def _per_column_agg_expr(
    rows: DataFrame,
    columns: Sequence[str],
    label: str,
    predicate: str,
    aggs: Mapping[str, str],
) -> str:
    """Build a SQL expression that computes `aggs` for each column and returns them as an array of structs.

    `{x}` in `aggs` and `predicate` is a placeholder for the column. Floating-point values that fail `predicate`
    are treated as null. Only the aggregated results are exploded into rows, never the input.
    """
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]

    def build_struct(name: str) -> str:
        x = (
            f"if({predicate.format(x=f'`{name}`')}, `{name}`, NULL)"
            if name in float_columns
            else f"`{name}`"
        )
        fields = (
            f"{template.format(x=x)} AS {alias}" for alias, template in aggs.items()
        )
        return f"struct({name!r} AS {label}, {', '.join(fields)})"

    return f"array({', '.join(map(build_struct, columns))})"


def summarize(
    rows: DataFrame,
    counted: Sequence[str] = (),
    measured: Sequence[str] = (),
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Compute `missing` counts for `counted` columns and `statistics` for `measured` columns in one aggregation.

    Both are arrays with one entry per column, which `explode_summary` turns into rows. `n_rows` is the group's
    row count.
    """
    missing = {"n_rows": "count(1)", "n_missing": "count(1) - count({x})"}
    statistics = {
        "n_values": "count({x})",
        "n_missing": "count(1) - count({x})",
        "mean_value": "avg({x})",
        "std_value": "if(count({x}) > 1 AND min({x}) = max({x}), 0, stddev_samp({x}))",
        "min_value": "double(min({x}))",
        "max_value": "double(max({x}))",
    }
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.expr(
            _per_column_agg_expr(
                rows, counted, "column_name", "NOT isnan({x})", missing
            )
        ).alias("missing"),
        F.expr(
            _per_column_agg_expr(
                rows, measured, "measure", "abs({x}) < double('inf')", statistics
            )
        ).alias("statistics"),
    )


def explode_summary(summary: DataFrame, array_column: str) -> DataFrame:
    """Explode the `missing` or `statistics` array from `summarize` into one row per group and column."""
    return summary.selectExpr(
        "* EXCEPT (n_rows, missing, statistics)", f"inline_outer({array_column})"
    )


def get_first_readings(
    readings: DataFrame, n_rows: int = PREVIEW_ROWS, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Return each group's first `n_rows` raw rows by `reading_id`, with a one-based `row_no`."""
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy("reading_id"))
    return readings.withColumn("row_no", row_no).filter(F.col("row_no") <= n_rows)


def missing_counts(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Count total rows and null or NaN values per group and column."""
    return explode_summary(summarize(rows, counted=columns, keys=keys), "missing")


def measure_statistics(
    rows: DataFrame, columns: Sequence[str] = MEASURES, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column's finite values.

    Also supports streaming DataFrames.
    """
    return explode_summary(summarize(rows, measured=columns, keys=keys), "statistics")


def category_frequencies(
    rows: DataFrame,
    column: str,
    max_classes: int = MAX_CLASSES,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Compute the count, percentage and rank of each non-null value of `column` per group.

    A group with more than `max_classes` distinct values is treated as free text and dropped. The top
    `max_classes + 1` values are enough to detect this, so no task has to collect a whole high-cardinality group.
    """
    counts = (
        rows.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("n_rows"))
    )
    window = Window.partitionBy(*keys)
    ranked = counts.withColumn(
        "place", F.row_number().over(window.orderBy(F.desc("n_rows"), column))
    )
    stats = {
        "pct": 100.0 * F.col("n_rows") / F.sum("n_rows").over(window),
        "n_classes": F.count("*").over(window),
    }
    return (
        ranked.filter(F.col("place") <= max_classes + 1)
        .withColumns(stats)
        .filter(F.col("n_classes") <= max_classes)
        .select(*keys, column, "n_rows", "pct", "place")
    )
