"""Input source for training and scoring jobs, which read hourly data from the raw feeds or a prepared dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from helioframe.columns import require_columns
from helioframe.measures import STANDARD_MEASURES, Measures
from helioframe.operators import alignment, features, model_input
from helioframe.operators.encoding import RARE_CLASSES
from helioframe.settings import UTC_OFFSET_HOURS
from helioframe.sources.folds import PreparedStore
from helioframe.sources.layout import STANDARD_LAYOUT, FeedLayout, read_feed
from helioframe.sources.tables import OUTPUT, WEATHER


@dataclass(frozen=True)
class InputSource:
    """Configures where a job reads its hourly data from.

    If `prepared_dir` is set, the job reads the prepared dataset saved there and never opens the raw feeds.
    Otherwise it aligns the feeds in `tables_dir` on their `weather_time` and `output_time` columns, in local time
    (UTC + `offset_hours`). `rare_classes` lists the weather classes that are mapped to `other`.
    """

    prepared_dir: str | None = None
    offset_hours: int = UTC_OFFSET_HOURS
    rare_classes: tuple[str, ...] = RARE_CLASSES
    weather_time: str = STANDARD_LAYOUT.weather_time
    output_time: str = STANDARD_LAYOUT.output_time

    @property
    def layout(self) -> FeedLayout:
        return FeedLayout(self.weather_time, self.output_time)

    def measures(self, spark: SparkSession, tables_dir: str) -> Measures:
        """Return all measures available in the prepared dataset or the weather feed."""
        if self.prepared_dir is not None:
            return PreparedStore.open(spark, self.prepared_dir).measures
        return Measures.of(read_feed(spark, WEATHER.path(tables_dir)))

    def _feeds(
        self, spark: SparkSession, tables_dir: str, measures: Measures
    ) -> tuple[DataFrame, DataFrame]:
        return self.layout.conform(
            *(read_feed(spark, table.path(tables_dir)) for table in (WEATHER, OUTPUT)),
            measures,
        )

    def _hours_and_latitudes(
        self, spark: SparkSession, tables_dir: str, measures: Measures
    ) -> tuple[DataFrame, DataFrame]:
        if self.prepared_dir is None:
            weather, output = self._feeds(spark, tables_dir, measures)
            return alignment.aligned_hours(
                weather, output, self.offset_hours
            ), features.site_latitudes(weather)
        store = PreparedStore.open(spark, self.prepared_dir)
        hourly_df = store.hours().drop(
            *(store.measures.aliases.keys() - measures.aliases.keys())
        )
        require_columns(
            hourly_df, measures.aliases, f"the preparation in {self.prepared_dir}"
        )
        return measures.aliased(hourly_df), store.sites()

    def hours(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        """Return the aligned hourly data with the standard measures."""
        return self._hours_and_latitudes(spark, tables_dir, STANDARD_MEASURES)[0]

    def numbered_inputs(
        self,
        spark: SparkSession,
        tables_dir: str,
        measures: Measures = STANDARD_MEASURES,
    ) -> DataFrame:
        """Apply `model_input.build_indexed_inputs` to the hourly data, with `measures` under their internal aliases."""
        return model_input.build_indexed_inputs(
            *self._hours_and_latitudes(spark, tables_dir, measures), self.rare_classes
        )

    def sites(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        """Return every `site_id` in either feed or in the prepared dataset, including sites with no aligned hours."""
        if self.prepared_dir is not None:
            return (
                PreparedStore.open(spark, self.prepared_dir).sites().select("site_id")
            )
        weather, output = self._feeds(spark, tables_dir, STANDARD_MEASURES)
        return weather.select("site_id").union(output.select("site_id")).distinct()


RAW_FEEDS = InputSource()
