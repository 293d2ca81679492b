"""Each query that has reference SQL returns the same rows as DuckDB running it."""

import os

import duckdb
import pytest

from tickflow.plans import batch, history, ingest, reports, streams
from tickflow.plans.sql import all_sql

from .helpers import assert_rows_match, spark_rows

QUERIES = {
    "normalize_quote_lake": batch.normalize_quote_lake,
    "daily_stats": batch.daily_stats,
    "daily_stats_with_repeats": batch.daily_stats_with_repeats,
    "hourly_stats_all": batch.hourly_stats_all,
    "hourly_stats": batch.hourly_stats,
    "series_inventory": batch.series_inventory,
    "latest_quote_per_asset": batch.latest_quote_per_asset,
    "window_summary": batch.window_summary,
    "latest_ticks_view": batch.latest_ticks_view,
    "tick_gap_report": batch.tick_gap_report,
    "tick_repeat_report": reports.tick_repeat_report,
    "quote_quality_report": reports.quote_quality_report,
    "late_arrival_report": reports.late_arrival_report,
    "poll_error_summary": reports.poll_error_summary,
    "hourly_stats_with_repeats": batch.hourly_stats_with_repeats,
    "rolling_features": batch.rolling_features,
    "last_day_view": batch.last_day_view,
    "last_week_view": batch.last_week_view,
    "rolling_time_mean": batch.rolling_time_mean,
    "currency_ticks": reports.currency_ticks,
    "latest_rate_per_currency": reports.latest_rate_per_currency,
    "usd_quote_extract": reports.usd_quote_extract,
    "quote_time_parse": reports.quote_time_parse,
    "tick_log_ingest": ingest.tick_log_ingest,
    "projection_table": reports.projection_table,
    "forecast_actual_pairs": reports.forecast_actual_pairs,
    "poll_response_ingest": ingest.poll_response_ingest,
    "merge_log_and_quote_ticks": ingest.merge_log_and_quote_ticks,
    "multi_currency_daily_stats": reports.multi_currency_daily_stats,
    "high_low_view": batch.high_low_view,
    "training_arrays": batch.training_arrays,
    "history_windows": batch.history_windows,
    "rolling_features_literal": batch.rolling_features_literal,
    "projection_republish_report": reports.projection_republish_report,
    "forecast_accuracy_report": reports.forecast_accuracy_report,
    "rolling_join_literal": batch.rolling_join_literal,
    "tick_log_export": ingest.tick_log_export,
    "normalize_late_dates": batch.normalize_late_dates,
    "incremental_view_refresh": batch.incremental_view_refresh,
    "stream_latest_window": streams.stream_latest_window,
    "stream_hourly_stats": streams.stream_hourly_stats,
    "stream_daily_stats": streams.stream_daily_stats,
    "stream_quote_quarantine": streams.stream_quote_quarantine,
    "stream_raw_archive": streams.stream_raw_archive,
    "stream_replay_warmup": streams.stream_replay_warmup,
    "publish_batch_views": batch.publish_batch_views,
    "read_published_view": batch.read_published_view,
    "projection_data_audit": reports.projection_data_audit,
    "poll_backfill": ingest.poll_backfill,
    "relational_quote_tables": ingest.relational_quote_tables,
    "publish_chart_pages": batch.publish_chart_pages,
    "quote_revision_history": history.quote_revision_history,
    "regular_minute_series": history.regular_minute_series,
    "poller_outage_report": reports.poller_outage_report,
}

TABLES = ["quote_records", "poll_responses", "tick_log", "projection_log", "kernel_grid"]


def duck_rows(root: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(root, t)}.parquet')")
    return con.execute(sql).fetchall()


def test_every_reference_query_is_checked():
    assert set(all_sql()) <= set(QUERIES)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, sf, name):
    root = os.path.join(data_root, sf)
    got = spark_rows(QUERIES[name](spark, root))
    want = duck_rows(root, all_sql()[name])
    assert_rows_match(got, want)
