"""Support for raw feeds with custom time column names and arbitrary numeric measures."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from helioframe.columns import (
    COORDINATES,
    SKY_MEASURES,
    TARGET,
    quoted,
    require_columns,
)
from helioframe.measures import Measures
from helioframe.sources.storage import scan_feed

# The columns whose type is the same in every layout.
_DECLARED_SCHEMA = "reading_id bigint, site_id bigint, weather_description string"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a feed, using declared types for the IDs and weather class and inferring the rest."""
    declared_fields = {
        field.name: field for field in StructType.fromDDL(_DECLARED_SCHEMA)
    }
    inferred_schema = spark.read.parquet(path).schema
    return scan_feed(
        spark,
        path,
        StructType(
            [declared_fields.get(field.name, field) for field in inferred_schema]
        ),
    )


@dataclass(frozen=True)
class FeedLayout:
    """Time column names for the weather and output feeds. Each column may hold strings or timestamps."""

    weather_time: str = "dt_iso"
    output_time: str = "date_time"

    def conform(
        self, weather: DataFrame, output: DataFrame, measures: Measures
    ) -> tuple[DataFrame, DataFrame]:
        """Conform both feeds to the schemas the operators expect.

        Raises `MissingColumnsError` before any data is read if a required column is missing. The weather class
        and any standard measures not used to derive features are optional and default to null.
        """
        ids = "reading_id", "site_id"
        required_columns = (
            *ids,
            self.weather_time,
            *COORDINATES,
            *SKY_MEASURES,
            *measures.aliases,
        )
        require_columns(weather, required_columns, "the weather feed")
        require_columns(output, (*ids, self.output_time, TARGET), "the output feed")
        column_mapping = dict(zip(measures.names, measures.columns)) | {
            self.weather_time: "dt_iso"
        }
        renamed = (
            f"{quoted(name)} AS {alias}"
            for name, alias in column_mapping.items()
            if name in weather.columns
        )
        description = (
            "weather_description"
            if "weather_description" in weather.columns
            else "string(NULL)"
        )
        weather = weather.selectExpr(
            *ids, *COORDINATES, *renamed, f"{description} AS weather_description"
        )
        return Measures().aliased(weather), output.selectExpr(
            *ids, f"{quoted(self.output_time)} AS date_time", TARGET
        )


STANDARD_LAYOUT = FeedLayout()
