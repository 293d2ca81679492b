"""Physical plans keep the shape that lets the jobs scale."""

import os

import pytest

from tickflow.plans import batch, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [
    batch.daily_stats, batch.hourly_stats, batch.hourly_stats_all, batch.last_week_view, batch.last_day_view,
    batch.latest_ticks_view, batch.series_inventory, reports.quote_quality_report, reports.currency_ticks,
    
])
def test_no_python_in_decoding_statistics_and_views(spark, root, job):
    assert "EvalPython" not in plan_of(job(spark, root))


@pytest.mark.parametrize("job", [batch.daily_stats, batch.hourly_stats_all, batch.hourly_stats])
def test_statistics_are_one_aggregate_without_joins(spark, root, job):
    plan = plan_of(job(spark, root))
    assert "Join" not in plan
    assert "partial_avg" in plan


def test_scan_reads_only_needed_columns(spark, root):
    plan = plan_of(batch.daily_stats(spark, root))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "shard_key" not in scan and "archive_key" not in scan and "data" in scan


def test_recent_views_use_partial_top_k(spark, root):
    plan = plan_of(batch.last_week_view(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_row_windows_shuffle_by_block_not_by_asset_alone(spark, root):
    plan = plan_of(batch.rolling_features(spark, root))
    window_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(asset" in line and "_blk" in line]
    assert window_exchanges
