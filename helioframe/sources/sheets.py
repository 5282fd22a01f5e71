"""Parse and validate uploaded workbook sheets, read by `sheet_pieces` as CSV chunks that each have a header.

Lines end with LF or CRLF, and empty lines are ignored. The first line is the header. Cells are split on every
comma; quoting is not supported. A data line is malformed if its cell count differs from the header's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helioframe.columns import COORDINATES, MEASURES, SKY_MEASURES
from helioframe.functions import clock
from helioframe.functions.numeric import finite_or_null, parse_decimal
from helioframe.settings import UTC_OFFSET_HOURS
from helioframe.sources import sheet_pieces
from helioframe.sources.storage import materialize
from helioframe.sources.tables import SHEET_FILES

WEATHER_LINES_SCHEMA = """file_id bigint, line_no bigint, site_id bigint, dt_iso string, lat double, lon double,
    temp_k double, dew_point double, pressure double, humidity double, wind_speed double, wind_deg double,
    rain_1h double, clouds_all double, dhi double, dni double, ghi double, weather_description string"""
OUTPUT_LINES_SCHEMA = "file_id bigint, line_no bigint, site_id bigint, date_time timestamp_ntz, kwp double"

# Weather columns whose sheet header differs from the table column name.
SHEET_SPELLINGS = {"temp_k": "temp", "dhi": "Dhi", "dni": "Dni", "ghi": "Ghi"}
OUTPUT_SHEET_WIDTH = 2
# Statuses of files from which no hourly readings can be loaded.
REJECTED_STATUSES = ("empty", "unknown_feed", "wrong_width", "no_time_column")

_LINE_KEY = ("file_id", "line_no", "site_id")


def read_sheets(
    spark: SparkSession, tables_dir: str, sheet_dir: str | None = None
) -> DataFrame:
    """Read sheet chunks from `sheet_dir` if given, otherwise from the `sheet_files` table."""
    if sheet_dir is not None:
        return sheet_pieces.read_folder(spark, sheet_dir)
    return sheet_pieces.as_single_chunks(SHEET_FILES.read(spark, tables_dir))


def _parse_header(files: DataFrame) -> DataFrame:
    lines = files.withColumn("lines", F.array_remove(F.split("csv_text", "\r?\n"), ""))
    return lines.withColumn("header", F.split(F.get("lines", 0), ","))


def _explode_data_lines(sheets: DataFrame) -> DataFrame:
    """Explode the output of `_parse_header` into one row per data line, with `line_no`, `line` and `cells`."""
    lines = sheets.select(
        "*", F.posexplode_outer("lines").alias("line_no", "line")
    ).filter("line_no > 0")
    return lines.withColumns(
        {"line_no": F.expr("lines_before + line_no"), "cells": F.split("line", ",")}
    )


def _well_formed_lines(sheets: DataFrame) -> DataFrame:
    return _explode_data_lines(sheets).filter("size(cells) = size(header)")


def _has_missing_columns(*columns: str) -> Column:
    header_names = F.lit([SHEET_SPELLINGS.get(name, name) for name in columns])
    return F.size(F.array_except(header_names, "header")) > 0


def check_sheets(files: DataFrame) -> DataFrame:
    """Return each file's `status` (`ok` or its first failed check) and its column, line and malformed line counts."""
    status = (
        F.when(F.col("header").isNull(), "empty")
        .when(~F.col("feed").isin("wx", "pv"), "unknown_feed")
        .when(
            F.col("feed") == "pv",
            F.when(F.size("header") == OUTPUT_SHEET_WIDTH, "ok").otherwise(
                "wrong_width"
            ),
        )
        .when(_has_missing_columns("dt_iso"), "no_time_column")
        .when(_has_missing_columns(*COORDINATES), "no_coordinates")
        .when(_has_missing_columns(*SKY_MEASURES), "no_irradiance")
        .otherwise("ok")
    )
    malformed = "filter(lines, line -> size(split(line, ',')) != size(header))"
    group_keys = "file_id", "site_id", "feed", "status", "n_columns"
    return (
        _parse_header(files)
        .withColumns(
            {
                "status": status,
                "n_columns": F.expr("if(header IS NULL, 0, size(header))"),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(if(header IS NULL, 0, size(lines) - 1)) AS n_lines"),
            F.expr(f"sum(if(header IS NULL, 0, size({malformed}))) AS n_malformed"),
        )
    )


def malformed_lines(files: DataFrame) -> DataFrame:
    """Return the text of every malformed line, with its file and line number."""
    return (
        _explode_data_lines(_parse_header(files))
        .filter("size(cells) != size(header)")
        .select(*_LINE_KEY, "feed", "line")
    )


def weather_lines(files: DataFrame, further_measures: Sequence[str] = ()) -> DataFrame:
    """Parse the well-formed lines of all weather sheets into typed rows, appending any `further_measures` columns.

    Columns are resolved by header name, once per chunk. Missing columns and unparseable numbers become null.
    """
    extra_columns = {f"further_{i}": name for i, name in enumerate(further_measures)}
    numeric_columns = (*COORDINATES, *MEASURES, *extra_columns)
    columns = ("dt_iso", *numeric_columns, "weather_description")
    header_names = F.lit(
        [(SHEET_SPELLINGS | extra_columns).get(name, name) for name in columns]
    )
    column_indices = F.transform(
        header_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    lines = _well_formed_lines(
        _parse_header(files.filter("feed = 'wx'")).withColumn("places", column_indices)
    )
    cells = (
        f"trim(get(cells, get(places, {i}))) AS {name}"
        for i, name in enumerate(columns)
    )
    typed = lines.selectExpr(*_LINE_KEY, *cells).withColumns(
        {
            name: (
                parse_decimal(name)
                if name in numeric_columns
                else F.expr(f"nullif({name}, '')")
            )
            for name in columns
        }
    )
    schema = StructType.fromDDL(
        ", ".join([WEATHER_LINES_SCHEMA, *(f"{name} double" for name in extra_columns)])
    )
    cleaned = typed.withColumns(
        {name: finite_or_null(name) for name in numeric_columns}
    ).to(schema)
    return cleaned.toDF(*map(extra_columns.get, schema.names, schema.names))


def output_lines(files: DataFrame, offset_hours: int = UTC_OFFSET_HOURS) -> DataFrame:
    """Parse the well-formed lines of all two-column output sheets as `date_time` and `kwp`, ignoring header names."""
    sheets = _parse_header(files.filter("feed = 'pv'"))
    lines = _well_formed_lines(sheets).filter(F.size("cells") == OUTPUT_SHEET_WIDTH)
    micros = clock.parse_micros("get(cells, 0)", offset_hours, naive_is_local=True)
    parsed = lines.withColumns(
        {"micros": micros, "kwp": parse_decimal("trim(get(cells, 1))")}
    )
    typed = parsed.withColumns(
        {"date_time": clock.from_micros("micros"), "kwp": finite_or_null("kwp")}
    )
    return typed.to(StructType.fromDDL(OUTPUT_LINES_SCHEMA))


def as_feeds(
    files: DataFrame,
    offset_hours: int = UTC_OFFSET_HOURS,
    further_measures: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Convert the sheets to raw weather and output feeds, using the file ID and line number as `reading_id`."""
    feed_columns = (
        "* EXCEPT (file_id, line_no)",
        "struct(file_id, line_no) AS reading_id",
    )
    weather = weather_lines(files, further_measures)
    output = output_lines(files, offset_hours)
    return weather.selectExpr(*feed_columns), output.selectExpr(*feed_columns)


def _detect_time_columns(files: DataFrame) -> DataFrame:
    """Select each file's candidate column with the highest ratio of parseable timestamps, if any qualifies."""
    all_columns = "sequence(1, size(header))"
    name_matches = f"filter({all_columns}, i -> element_at(header, i) RLIKE '{clock.TIME_NAME_PATTERN}')"
    sheets = _parse_header(files).withColumn(
        "candidates",
        F.expr(f"if(size({name_matches}) > 0, {name_matches}, {all_columns})"),
    )
    cells = _well_formed_lines(sheets).withColumn(
        "column_no", F.explode_outer("candidates")
    )
    is_parseable = clock.parse_micros("element_at(cells, column_no)").isNotNull()
    file_key = ("file_id", "site_id", "feed", "sheet_name")
    valid_ratios = cells.groupBy(
        *file_key, "column_no", F.expr("element_at(header, column_no) AS column_name")
    ).agg(F.avg(is_parseable.cast("double")).alias("valid_ratio"))
    candidate_struct = (
        "struct(file_id AS source_file_id, column_no, column_name, valid_ratio)"
    )
    return (
        valid_ratios.filter(F.col("valid_ratio") > clock.MIN_READABLE_SHARE)
        .groupBy(*file_key)
        .agg(
            F.expr(
                f"max_by({candidate_struct}, struct(valid_ratio, -column_no)) AS own"
            )
        )
    )


def find_time_columns(files: DataFrame) -> DataFrame:
    """Find each file's time column. Output sheets without one fall back to their period's first weather sheet."""
    detected = materialize(_detect_time_columns(files), "time-columns")
    weather_fallback = (
        detected.filter("feed = 'wx'")
        .groupBy("site_id", "sheet_name")
        .agg(F.min_by("own", "file_id").alias("borrowed"))
    )
    return (
        files.filter("is_first")
        .join(detected.select("file_id", "own"), "file_id", "left")
        .join(weather_fallback, ["site_id", "sheet_name"], "left")
        .selectExpr(
            "file_id", "coalesce(own, if(feed = 'pv', borrowed, NULL)) AS found"
        )
        .select("file_id", "found.*")
    )
