"""Single-pass approximate statistics using mergeable sketches, whose size does not grow with the number of readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import HOUR_KEY, MEASURES, TARGET
from helioframe.functions.numeric import is_finite, name_at, typed_array
from helioframe.operators import alignment
from helioframe.operators.distributions import QUARTILES, filter_valid_output

TAIL_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quartile is at most 1/500.
QUARTILE_ACCURACY = 500
# A KLL sketch of this size has a rank error within 0.02% at 99% confidence.
TAIL_SKETCH_SIZE = 16_384
# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
DISTINCT_COUNT_BITS = 14

_MERGE_BUCKETS = 512


def hour_of_day_quartiles(
    output: DataFrame, accuracy: int = QUARTILE_ACCURACY
) -> DataFrame:
    """Compute approximate quartiles of raw output per site and hour of day, with the exact value count."""
    quartiles = F.percentile_approx(TARGET, list(QUARTILES.values()), accuracy)
    return (
        filter_valid_output(output)
        .groupBy("site_id", F.hour("date_time").alias("hour_of_day"))
        .agg(F.count("*").alias("n_values"), quartiles.alias("quartiles"))
        .selectExpr(
            "* EXCEPT (quartiles)",
            *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
        )
    )


def fleet_percentiles(
    df: DataFrame,
    columns: Sequence[str] = MEASURES,
    percentiles: Sequence[int] = TAIL_PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of each column's finite values across all sites."""
    sketch = f"kll_merge_agg_double(sketch, {TAIL_SKETCH_SIZE})"
    ranks = ", ".join(f"{pct / 100}D" for pct in percentiles)
    # Merge sketches in two stages, so no single task has to merge a sketch from every upstream task.
    return (
        df.select(F.posexplode_outer(typed_array(columns)).alias("column_no", "value"))
        .filter(is_finite("value"))
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("column_no", "lane")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("value", TAIL_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("column_no")
        .agg(
            F.sum("n").alias("n_values"),
            F.expr(
                f"kll_sketch_get_quantile_double({sketch}, array({ranks})) AS found"
            ),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("i", "pct"))
        .select(
            name_at(columns, "column_no").alias("measure"),
            "pct",
            "n_values",
            F.expr("found[i] AS estimate"),
        )
    )


def monthly_coverage(weather: DataFrame, output: DataFrame) -> DataFrame:
    """Count the rows with a parseable timestamp and estimate their distinct sites and site-hours per feed and month."""
    site_sketch = F.hll_sketch_agg("site_id", DISTINCT_COUNT_BITS)
    site_hour_sketch = F.hll_sketch_agg(F.xxhash64(*HOUR_KEY), DISTINCT_COUNT_BITS)
    return (
        alignment.union_feed_timestamps(weather, output)
        .groupBy("feed", F.expr("trunc(date(ts), 'month') AS month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(site_sketch).alias("approx_sites"),
            F.hll_sketch_estimate(site_hour_sketch).alias("approx_site_hours"),
        )
    )
