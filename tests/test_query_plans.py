"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from helioframe.measures import STANDARD_MEASURES
from helioframe.operators import model_input, scaling
from helioframe.plans import backtests, datasets, enrichment, feeds, profile, temporal
from helioframe.settings import CROSS_VALIDATION
from helioframe.sources.tables import read_feeds

JVM_ONLY_JOBS = [
    feeds.aligned_hours,
    feeds.label_series,
    feeds.feed_quality_report,
    profile.feature_ranking,
    profile.daily_profile,
    temporal.residual_events,
    enrichment.engineered_feature_ranking,
    datasets.plan_experiments,
    datasets.training_samples,
    backtests.cv_summary,
    backtests.model_comparison,
]
# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def prepared_folds(spark, tables_dir):
    indexed_df = model_input.from_feeds(*read_feeds(spark, tables_dir))
    return model_input.prepare_folds(indexed_df, CROSS_VALIDATION).select(
        *STANDARD_MEASURES.prepared
    )


def folds_as_stored(spark, tables_dir):
    prepared_df = model_input.prepare_folds(
        model_input.from_feeds(*read_feeds(spark, tables_dir)), CROSS_VALIDATION
    )
    return prepared_df.select(
        "class_no", *STANDARD_MEASURES.scaled, scaling.first_row_scalers()
    )


@pytest.fixture
def large_scale(spark):
    """Return a session with automatic broadcast joins and AQE disabled to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def plan_of(large_scale, awkward_dir, capsys):
    def get_physical_plan(job):
        job(large_scale, awkward_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("job", JVM_ONLY_JOBS)
def test_plan_has_no_single_partition_cartesian_broadcast_or_python_nodes(plan_of, job):
    assert not re.findall(
        "SinglePartition|Cartesian|Broadcast|Python|InArrow", plan_of(job)
    )


def test_alignment_shuffles_each_feed_once_after_partial_deduplication(plan_of):
    plan = plan_of(feeds.aligned_hours)
    assert (
        len(re.findall(r"Exchange hashpartitioning\(site_id#\w+, ts#", plan))
        == plan.count("Exchange")
        == 2
    )
    assert len(re.findall("WindowGroupLimit.*Partial", plan)) == 2


def test_split_prunes_columns_and_parses_timestamps_once(plan_of):
    plan = plan_of(datasets.expanding_cv_split)
    assert "ReadSchema: struct<reading_id:bigint,site_id:bigint,dt_iso:string>" in plan
    assert len([line for line in plan.splitlines() if "RLIKE" in line]) == 1


@pytest.mark.parametrize(
    "job",
    [
        datasets.training_samples,
        datasets.window_index,
        temporal.seasonal_decompose,
        backtests.cv_summary,
    ],
)
def test_time_ordered_windows_are_not_partitioned_by_site_only(plan_of, job):
    assert not re.findall(
        r"windowspecdefinition\(site_id#\w+, (?:ts|pos)#\w+ (?:ASC|DESC)", plan_of(job)
    )


def test_indexing_and_scaling_share_one_shuffle(plan_of):
    plan = plan_of(datasets.scale_minmax)
    final_stage, upstream_stage = plan.split("Exchange")[:2]
    assert final_stage.count("SortMergeJoin") == 2
    assert re.match(
        r" hashpartitioning\(site_id#\w+, segment#.*REPARTITION_BY_COL", upstream_stage
    )
    assert len(re.findall(r"- Exchange .*REPARTITION_BY_COL", plan)) == 1


def test_encoding_and_scaling_preserve_segment_partitioning(plan_of):
    final_stage, upstream_stage = plan_of(prepared_folds).split("Exchange")[:2]
    assert final_stage.count("SortMergeJoin") == 3
    assert re.match(
        r" hashpartitioning\(site_id#\w+, segment#.*REPARTITION_BY_COL", upstream_stage
    )


@pytest.mark.parametrize("job", [prepared_folds, datasets.one_hot_classes])
def test_class_encoding_avoids_range_join(plan_of, job):
    assert not re.findall(r"Join.*class\w*#\d+ [<>]=", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        datasets.training_samples,
        temporal.seasonal_decompose,
        temporal.informative_lags,
        feeds.feed_quality_report,
        backtests.forecast_mase,
    ],
)
def test_reused_pv_readings_are_scanned_once(plan_of, job):
    assert len(re.findall(r"FileScan parquet \[[^]]*date_time", plan_of(job))) == 1


@pytest.mark.parametrize("job", [datasets.training_samples, datasets.forecast_windows])
def test_sample_building_adds_no_shuffle_after_repartition(plan_of, job):
    assert "REPARTITION_BY_NUM" in plan_of(job).split("Exchange")[1].splitlines()[0]


@pytest.mark.parametrize(
    "job", [datasets.training_samples, prepared_folds, folds_as_stored]
)
def test_codegen_for_wide_rows_stays_below_jit_limit(
    large_scale, awkward_dir, capsys, job
):
    job(large_scale, awkward_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )
