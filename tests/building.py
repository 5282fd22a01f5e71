"""Helpers for building small test DataFrames and input tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from helioframe.sources import tables

TABLES = [table for table in vars(tables).values() if isinstance(table, tables.Table)]
MIDNIGHT = datetime(2024, 1, 1)


def hour(offset: float) -> datetime:
    return MIDNIGHT + timedelta(hours=offset)


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def make_hourly_output(
    spark: SparkSession, *series: Sequence[float | None], kind: str = "double"
) -> DataFrame:
    """Create consecutive hourly PV output rows, one site per series, with site IDs starting at 0."""
    rows = [
        (site_id, hour(i), value)
        for site_id, values in enumerate(series)
        for i, value in enumerate(values)
    ]
    return make_df(spark, f"site_id bigint, ts timestamp_ntz, kwp {kind}", rows[::-1])


def make_feeds(
    kwp: Sequence[float | None],
    site_id: int = 1,
    offset_hours: int = 10,
    **weather: Sequence,
) -> dict:
    """Build one site's raw weather and PV feeds, with hourly readings from midnight and the given weather columns."""
    rows = [
        {"reading_id": site_id * 10**6 + i, "site_id": site_id, "received_at": hour(i)}
        for i in range(len(kwp))
    ]
    weather["dt_iso"] = [str(hour(i - offset_hours)) for i in range(len(kwp))]
    return {
        "weather_readings": [
            row | {name: series[i] for name, series in weather.items()}
            for i, row in enumerate(rows)
        ],
        "pv_readings": [
            row | {"date_time": hour(i), "kwp": kwp[i]} for i, row in enumerate(rows)
        ],
    }


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table.name, []), schema),
            table.path(str(output_dir)),
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    sorted_rows = sorted(
        df.select(*columns).collect(),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]
