"""Input tables and their declared schemas. All timestamps are local time at a fixed UTC offset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from helioframe.columns import MEASURES, SKY_MEASURES, require_columns
from helioframe.sources.storage import scan_feed


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as `<name>.parquet` (a file or a directory) in a tables directory.

    Columns in `optional` are read as null if missing from the stored table. Tables with `is_feed` set hold
    readings, which expand significantly in memory and are therefore read in smaller partitions.
    """

    name: str
    schema: str
    optional: tuple[str, ...] = ()
    is_feed: bool = False

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    def path(self, tables_dir: str) -> str:
        return f"{tables_dir}/{self.file_name}"

    def read(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        """Read the table from `tables_dir`."""
        return self.read_path(spark, self.path(tables_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from an explicit path.

        Reading with a declared schema silently fills missing columns with nulls, so the stored schema is
        checked for required columns first.
        """
        df = (
            scan_feed(spark, path, self.schema)
            if self.is_feed
            else spark.read.schema(self.schema).parquet(path)
        )
        required = [name for name in df.columns if name not in self.optional]
        require_columns(spark.read.parquet(path), required, f"{self.name} at {path}")
        return df


WEATHER = Table(
    "weather_readings",
    """reading_id bigint, site_id bigint, received_at timestamp_ntz, dt_iso string, lat double, lon double,
    temp_k double, dew_point double, pressure bigint, humidity bigint, wind_speed double, wind_deg bigint,
    rain_1h double, clouds_all bigint, dhi bigint, dni bigint, ghi bigint, weather_description string""",
    optional=(
        "received_at",
        "weather_description",
        *(name for name in MEASURES if name not in SKY_MEASURES),
    ),
    is_feed=True,
)
OUTPUT = Table(
    "pv_readings",
    "reading_id bigint, site_id bigint, received_at timestamp_ntz, date_time timestamp_ntz, kwp double",
    optional=("received_at",),
    is_feed=True,
)
SHEET_FILES = Table(
    "sheet_files",
    "file_id bigint, site_id bigint, feed string, sheet_name string, csv_text string",
)
FORECASTS = Table(
    "forecasts",
    "forecast_id bigint, site_id bigint, model_name string, fold int, first_hour timestamp_ntz, y_pred array<float>",
)
SAVED_MODELS = Table(
    "saved_models",
    "model_id bigint, site_id bigint, split_mode string, fold int, keep_best boolean, saved_at timestamp_ntz",
    optional=("keep_best", "saved_at"),
)
SAVED_SCALERS = Table(
    "saved_scalers",
    """model_id bigint, feature string, scaling_mode string,
    mean_value double, std_value double, min_value double, max_value double""",
)
MODEL_WEIGHTS = Table(
    "model_weights",
    "model_id bigint, step int, channel string, hist_row int, weight double",
)
EPOCH_LOG = Table(
    "epoch_log",
    "model_id bigint, epoch_no int, train_loss double, val_loss double, val_rmse double, val_mase double",
)
EXPERIMENTS = Table(
    "experiments",
    """experiment_id bigint, split_mode string, train_ratio double, val_ratio double, n_splits int, val_size int,
    history_hours int, horizon_hours int, stride int, batch_size int, scaling_mode string, remark string""",
    optional=("val_size", "remark"),
)
SAVED_PREPARATIONS = Table(
    "saved_preparations",
    """site_id bigint, split_mode string, fold int, vocabulary array<string>,
    scalers array<struct<feature: string, centre: double, span: double>>""",
)
CONV_NETWORKS = Table(
    "conv_networks",
    """run_id bigint, split_mode string, fold int, channels array<string>,
    blocks array<struct<w1: array<float>, b1: array<float>, w2: array<float>, b2: array<float>, skip: array<float>>>,
    head_w array<float>, head_b array<float>, kernel_size int""",
    optional=("kernel_size",),
)
USER_MODELS = Table(
    "user_models",
    "user_model_id bigint, site_id bigint, split_mode string, fold int, channels array<string>, onnx binary",
)


def read_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw weather and output feeds."""
    return WEATHER.read(spark, tables_dir), OUTPUT.read(spark, tables_dir)
