"""Schema handling for weather feeds with an arbitrary set of measure columns."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from helioframe.columns import (
    COORDINATES,
    CYCLICAL,
    MEASURES,
    MODEL_KEY,
    PHYSICAL,
    SPLIT_BOUNDS,
    SPLIT_KEY,
    TARGET,
)

_NON_MEASURE_COLUMNS = ("reading_id", "site_id", *COORDINATES)
# Names of the non-measure columns in prepared tables.
_RESERVED_COLUMNS = (
    *(*MODEL_KEY, "split", "ts", "pos", *SPLIT_BOUNDS, *CYCLICAL, *PHYSICAL, TARGET),
    *(
        "weather_description",
        "weather_class",
        "class_no",
        "n_classes",
        "class_flags",
        "scalers",
    ),
)
_ALIAS_PATTERN = re.compile(r"measure_\d+")


def get_extra_measure_columns(df: DataFrame) -> list[str]:
    """Return the aliased non-standard measure columns, which operators pass through with the standard ones."""
    return [name for name in df.columns if _ALIAS_PATTERN.fullmatch(name)]


@dataclass(frozen=True)
class Measures:
    """The `names` of a feed's measure columns, in model input order.

    Stored tables and results use these names. Within a job, each non-standard measure gets an internal alias, so
    its name can contain any character and cannot collide with an intermediate column.
    """

    names: tuple[str, ...] = MEASURES

    def __post_init__(self) -> None:
        if conflicts := [
            name for name in self.names if name.lower() in _RESERVED_COLUMNS
        ]:
            raise ValueError(
                f"prepared tables have columns of their own called {', '.join(conflicts)}; rename these"
            )

    @classmethod
    def of(cls, weather_df: DataFrame) -> "Measures":
        """Infer the measures of a raw weather feed: all numeric columns except IDs and coordinates, in schema order."""
        numeric_columns = (
            field.name
            for field in weather_df.schema
            if isinstance(field.dataType, NumericType)
        )
        return cls(
            tuple(name for name in numeric_columns if name not in _NON_MEASURE_COLUMNS)
        )

    @property
    def aliases(self) -> dict[str, str]:
        return {
            name: f"measure_{index}"
            for index, name in enumerate(self.names)
            if name not in MEASURES
        }

    @property
    def columns(self) -> tuple[str, ...]:
        """The internal column name of each measure."""
        return tuple(map(self.aliases.get, self.names, self.names))

    @property
    def scaled(self) -> tuple[str, ...]:
        """The internal names of all scaled columns, with the target last."""
        return *self.columns, *CYCLICAL, *PHYSICAL, TARGET

    @property
    def channels(self) -> tuple[str, ...]:
        """The original names of the `scaled` columns, as used by scalers and models."""
        return *self.names, *CYCLICAL, *PHYSICAL, TARGET

    @property
    def prepared(self) -> tuple[str, ...]:
        """The internal column names of a prepared table, in model order."""
        return (
            *SPLIT_KEY,
            "ts",
            "pos",
            *self.columns,
            *CYCLICAL,
            "class_flags",
            *PHYSICAL,
            TARGET,
        )

    def aliased(self, df: DataFrame) -> DataFrame:
        """Rename measures to their internal names and add null columns for missing standard measures."""
        renamed_df = (
            df.toDF(*map(self.aliases.get, df.columns, df.columns))
            if self.aliases
            else df
        )
        missing_columns = {
            name: F.lit(None).cast("float")
            for name in MEASURES
            if name not in renamed_df.columns
        }
        return (
            renamed_df.withColumns(missing_columns) if missing_columns else renamed_df
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Drop standard measures that are not in `names` and restore the original column names."""
        if self == STANDARD_MEASURES:
            return df
        pruned_df = df.drop(*(name for name in MEASURES if name not in self.names))
        alias_to_name = {alias: name for name, alias in self.aliases.items()}
        return pruned_df.toDF(
            *map(alias_to_name.get, pruned_df.columns, pruned_df.columns)
        )


STANDARD_MEASURES = Measures()
