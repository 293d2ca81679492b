"""Batch jobs over the quote records: normalize, summarize and publish.

Every function takes the session and the folder holding the input tables and
returns a DataFrame.  Jobs with write steps write under the session's shared
folder (``spark.checkpoint.dir``) unless given an output path, and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import rollups as R
from ..operators import ticks as T
from ..operators import windows as W
from ..session import run_dir
from ..sources import sinks
from ..sources.tick_table import TickTable
from . import common

ROLLING_PRECEDING = 30
WEEK_ROWS = 10_080
DAY_ROWS = 1_440
LIVE_WINDOW = 60


def normalize_quote_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Turn every raw quote record into the deduplicated USD tick table.

    Writes ``<out>/ticks`` (partitioned by date, replaced whole on each run)
    and ``<out>/rejects`` (records giving no tick, with reason and payload),
    then returns the tick table as written.
    """
    out = out or run_dir(spark, "tick_table")
    decoded = common.decoded_once(common.records(spark, root), "data", ["record_seq", "arrived_at"])
    good = decoded.where(F.col("reason").isNull())
    table = TickTable(spark, os.path.join(out, "ticks")).replace(T.distinct_ticks(good))
    sinks.write_rejects(
        decoded.where(F.col("reason").isNotNull()).select("record_seq", "arrived_at", "reason", "payload"),
        os.path.join(out, "rejects"),
    )
    return table.ticks()


DEFAULT_LATE_CUTOFF = dt.datetime(2025, 4, 14, tzinfo=dt.timezone.utc)


def _records_around(spark: SparkSession, root: str, cutoff: dt.datetime, table: str | None) -> tuple[TickTable, DataFrame]:
    """The tick table as of the cut-off, and the distinct ticks of the records that arrived later.

    Without ``table`` one is first built from the records that had arrived by then.
    """
    cut = F.lit(cutoff).cast("timestamp")
    records = common.records(spark, root)
    stored = TickTable(spark, table or os.path.join(run_dir(spark, "tick_table"), "ticks"))
    if table is None:
        stored = stored.replace(T.usd_ticks(records.where(F.col("arrived_at") <= cut)))
    return stored, common.staged(T.usd_ticks(records.where(F.col("arrived_at") > cut)), "late-ticks")


def normalize_late_dates(
    spark: SparkSession,
    root: str,
    cutoff: dt.datetime = DEFAULT_LATE_CUTOFF,
    table: str | None = None,
) -> DataFrame:
    """Merge the records that arrived after ``cutoff`` into the tick table.

    Only those records are decoded, and only the dates that get new ticks are written again.
    Readers see a date's old or new version, never a mix, and a second run changes nothing.
    ``table`` is an existing tick table; when omitted, one is first built from the records that
    had arrived by the cut-off.  Returns all ticks of the dates that late records touch.
    """
    stored, late = _records_around(spark, root, cutoff, table)
    merged = stored.merge(common.staged(stored.unknown(late), "new-ticks"))
    touched = [r["date"] for r in late.select(F.to_date("ts").alias("date")).distinct().collect()]
    return merged.ticks(touched).select("asset", "ts", "rate", "seq", "date")


DEFAULT_LAST_RUN = dt.datetime(2025, 4, 14, 1, tzinfo=dt.timezone.utc)


def incremental_view_refresh(
    spark: SparkSession,
    root: str,
    cutoff: dt.datetime = DEFAULT_LAST_RUN,
    table: str | None = None,
    views: str | None = None,
) -> DataFrame:
    """Bring the tick table and the published views up to date, and report each daily figure that changed.

    Records that arrived after ``cutoff``, the time of the last run, are merged into the tick
    table, and the daily, hourly, last-day and last-week views are published from it under
    ``views``.  The report has one row per asset and date with new ticks, with the figures
    before and after.  Ticks that were known and came again change nothing.
    """
    before, late = _records_around(spark, root, cutoff, table)
    unknown = common.staged(before.unknown(late), "new-ticks")
    after = before.merge(unknown)
    sinks.publish_views(spark, _batch_views(spark, root, after.path), views or run_dir(spark, "views"))

    def figures(state: TickTable, when: str) -> DataFrame:
        names = {"n_ticks": "n", "mean_rate": "mean", "max_rate": "max", "min_rate": "min"}
        return state.days().select("asset", "date", *[F.col(c).alias(f"{name}_{when}") for c, name in names.items()])

    changed = unknown.where(~F.col("known")).select("asset", F.to_date("ts").alias("date")).distinct()
    both = changed.join(figures(after, "after"), ["asset", "date"]).join(figures(before, "before"), ["asset", "date"], "left")
    pairs = [f"{name}_{when}" for name in ("mean", "max", "min") for when in ("before", "after")]
    return both.select("asset", "date", F.coalesce("n_before", F.lit(0)).alias("n_before"), "n_after", *pairs)


def daily_stats(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Mean, high and low USD rate per asset and day over distinct ticks.

    With ``table``, here and in the jobs below, the ticks come from that tick table, and
    ``root`` is not read.
    """
    if table:
        return TickTable(spark, table).days().select("asset", "date", "mean_rate", "max_rate", "min_rate")
    return R.daily_stats(common.ticks(spark, root))


def daily_stats_with_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics where every tick-giving record counts, repeats included."""
    return R.daily_stats(common.tick_records(spark, root), count_as="n_records")


def hourly_stats_all(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Statistics per asset and clock hour over the whole history."""
    return R.hourly_stats_all(common.ticks(spark, root, table))


def hourly_stats(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Statistics of each asset's 24 newest non-empty hours."""
    return R.hourly_stats(common.newest_ticks(spark, root, table, R.NEWEST_HOURS, "n_hours"))


def hourly_stats_with_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The 24 newest hours per asset with repeated records weighting the statistics."""
    rows = common.tick_records(spark, root)
    return R.hourly_stats(rows, count_as="n_records").select(
        "asset", "date", "hour", "n_records", "mean_rate", "max_rate", "min_rate"
    )


def _recent_with_rolling_mean(ticks: DataFrame, k: int) -> DataFrame:
    """Each asset's newest ``k`` ticks with the 31-tick rolling mean of full history.

    Only the newest ``k + 30`` ticks can enter those frames, so the top-k cut
    comes first and the window runs on at most ``k + 30`` rows per asset.
    """
    recent = W.newest_rows(ticks, k + ROLLING_PRECEDING, ["asset"], ["ts", "rate"], rank="_rank")
    w = Window.partitionBy("asset").orderBy("ts", "rate").rowsBetween(-ROLLING_PRECEDING, 0)
    return (
        recent.withColumn("rolling_mean", F.avg("rate").over(w))
        .where(F.col("_rank") <= k)
        .select("asset", "ts", "rate", "rolling_mean")
    )


def last_week_view(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Each asset's newest 10,080 ticks with the rolling mean over full history."""
    return _recent_with_rolling_mean(common.newest_ticks(spark, root, table, WEEK_ROWS + ROLLING_PRECEDING), WEEK_ROWS)


def last_day_view(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Each asset's newest 1,440 ticks with the rolling mean over full history."""
    return _recent_with_rolling_mean(common.newest_ticks(spark, root, table, DAY_ROWS + ROLLING_PRECEDING), DAY_ROWS)


def latest_ticks(ticks: DataFrame, k: int = LIVE_WINDOW) -> DataFrame:
    """Each asset's newest ``k`` ticks numbered 0, -1, -2, ... back from the newest."""
    return W.newest_rows(ticks, k, ["asset"], ["ts", "rate"], rank="_rank").select(
        "asset", (1 - F.col("_rank")).cast("int").alias("position"), "ts", "rate"
    )


def latest_ticks_view(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Each asset's newest 60 distinct ticks, numbered back from the newest."""
    return latest_ticks(common.newest_ticks(spark, root, table, LIVE_WINDOW))


def training_window(ticks: DataFrame, k: int = LIVE_WINDOW) -> DataFrame:
    """Each asset's newest ``k`` ticks as arrays, oldest first: ``asset, as_of, n, ts_list, rates``."""
    recent = W.newest_rows(ticks, k, ["asset"], ["ts", "rate"])
    window = F.sort_array(F.collect_list(F.struct("ts", "rate")))
    return (
        recent.groupBy("asset")
        .agg(window.alias("_w"))
        .select(
            "asset",
            F.element_at("_w", -1)["ts"].alias("as_of"),
            F.size("_w").cast("int").alias("n"),
            F.transform("_w", lambda x: x["ts"]).alias("ts_list"),
            F.transform("_w", lambda x: x["rate"]).alias("rates"),
        )
    )


def training_arrays(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Each asset's newest 60 rates as a dense array, oldest first."""
    return training_window(common.newest_ticks(spark, root, table, LIVE_WINDOW)).select("asset", "as_of", "n", "rates")


def window_summary(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Size (at most 60) and newest time of each asset's current window."""
    return (
        common.newest_ticks(spark, root, table, LIVE_WINDOW)
        .groupBy("asset")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("as_of"))
        .select("asset", F.least(F.col("_n"), F.lit(LIVE_WINDOW)).cast("int").alias("n"), "as_of")
    )


def high_low_view(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Daily and hourly statistics indexed by periods before now, for charting."""
    daily = daily_stats(spark, root, table).select(
        F.lit("day").alias("grain"), "asset", "date", F.lit(None).cast("int").alias("hour"),
        "mean_rate", "max_rate", "min_rate",
    )
    hourly = hourly_stats(spark, root, table).select(
        F.lit("hour").alias("grain"), "asset", "date", "hour", "mean_rate", "max_rate", "min_rate"
    )
    both = daily.unionByName(hourly)
    numbered = R.periods_back(both, ["date", "hour"], keys=["grain", "asset"])
    return numbered.select("grain", "asset", "period", "date", "hour", "mean_rate", "max_rate", "min_rate")


def rolling_features_of(ticks: DataFrame, keys: list[str], order: list[str], block_rows: int = W.DEFAULT_BLOCK_ROWS,
                        keep_position: bool = False) -> DataFrame:
    """31-tick rolling mean and sample std, and the next tick's rate, per key."""

    def columns(w: Window) -> dict:
        frame = w.rowsBetween(-ROLLING_PRECEDING, 0)
        return {
            "rolling_mean": F.avg("rate").over(frame),
            "rolling_std": F.stddev_samp("rate").over(frame),
            "target": F.lead("rate", 1).over(w),
        }

    return W.rolling_rows(ticks, keys, order, ROLLING_PRECEDING, 1, columns, block_rows, keep_position=keep_position)


def rolling_features(spark: SparkSession, root: str, block_rows: int = W.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per tick: rolling mean and std of the last 31 ticks and the next rate."""
    out = rolling_features_of(common.ticks(spark, root), ["asset"], ["ts", "rate"], block_rows)
    return out.select("asset", "ts", "rate", "rolling_mean", "rolling_std", "target")


def rolling_features_literal_of(rows: DataFrame, block_rows: int = W.DEFAULT_BLOCK_ROWS) -> DataFrame:
    with_parts = rows.withColumns({"day": F.dayofmonth("ts"), "hour": F.hour("ts")})
    out = rolling_features_of(with_parts, ["asset", "day", "hour"], ["ts", "rate", "record_seq"], block_rows)
    return out.select("asset", "ts", "day", "hour", "rate", "rolling_mean", "rolling_std", "target")


def rolling_features_literal(spark: SparkSession, root: str, block_rows: int = W.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The literal feature table: repeats kept, sequences per asset, day of month and hour."""
    return rolling_features_literal_of(common.tick_records(spark, root), block_rows)


def rolling_join_literal(spark: SparkSession, root: str) -> DataFrame:
    """Rolling means attached to rates by joining on (asset, ts), repeats multiplying rows."""
    rows = common.staged(common.tick_records(spark, root), "tick_records")
    left = rows.select("asset", "ts", "rate")
    right = rolling_features_literal_of(rows).select("asset", "ts", "rolling_mean")
    return left.join(right, ["asset", "ts"]).select("asset", "ts", "rate", "rolling_mean")


THIRTY_MINUTES = 30 * 60 * 1_000_000


def rolling_time_mean(spark: SparkSession, root: str, block_micros: int = W.DAY_MICROS) -> DataFrame:
    """Per tick, the mean rate over the preceding 30 minutes of elapsed time."""

    def columns(w: Window) -> dict:
        return {"time_mean": F.avg("rate").over(w), "n_in_frame": F.count(F.lit(1)).over(w)}

    out = W.rolling_time(common.ticks(spark, root), ["asset"], "ts", THIRTY_MINUTES, columns, block_micros)
    return out.select("asset", "ts", "rate", "time_mean", "n_in_frame")


def history_windows_of(ticks: DataFrame, size: int = LIVE_WINDOW, block_rows: int = W.DEFAULT_BLOCK_ROWS) -> DataFrame:
    def columns(w: Window) -> dict:
        return {"rates": F.collect_list("rate").over(w.rowsBetween(-(size - 1), 0))}

    out = W.rolling_rows(ticks, ["asset"], ["ts", "rate"], size - 1, 0, columns, block_rows, keep_position=True)
    return out.where(F.col(W.POS) >= size - 1).select(
        "asset", F.col("ts").alias("end_ts"), F.col("rate").alias("end_rate"), "rates"
    )


def history_windows(spark: SparkSession, root: str, block_rows: int = W.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every sliding window of 60 consecutive ticks per asset, oldest rate first."""
    return history_windows_of(common.ticks(spark, root), LIVE_WINDOW, block_rows)


def tick_gap_report(spark: SparkSession, root: str, min_gap_seconds: int = 300, block_rows: int = W.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Gaps longer than five minutes between consecutive distinct tick times."""
    times = common.ticks(spark, root).select("asset", "ts").distinct()

    def columns(w: Window) -> dict:
        return {"gap_start": F.lag("ts", 1).over(w)}

    out = W.rolling_rows(times, ["asset"], ["ts"], 1, 0, columns, block_rows)
    gap = F.unix_micros("ts") - F.unix_micros("gap_start")
    return out.where(gap > min_gap_seconds * 1_000_000).select(
        "asset", "gap_start", F.col("ts").alias("gap_end"), F.floor(gap / 1_000_000).cast("bigint").alias("gap_seconds")
    )


def latest_quote_per_asset(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The newest USD tick of each asset (largest ts, then largest rate)."""
    newest = F.max(F.struct("ts", "rate", "seq")).alias("_t")
    return common.newest_ticks(spark, root, table, 1).groupBy("asset").agg(newest).select("asset", "_t.ts", "_t.rate", "_t.seq")


def series_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per asset: first and last tick, tick count and days covered."""
    return (
        T.with_calendar(common.ticks(spark, root))
        .groupBy("asset")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("n_ticks"),
            F.count_distinct("date").alias("n_days"),
        )
    )


def _stored(spark: SparkSession, root: str) -> str:
    """A new tick table of the records, for jobs that compute several views."""
    path = os.path.join(run_dir(spark, "tick_table"), "ticks")
    return TickTable(spark, path).replace(common.ticks(spark, root)).path


def _batch_views(spark: SparkSession, root: str, table: str) -> dict[str, DataFrame]:
    """The views of the nightly job, from a tick table."""
    views = {"daily": daily_stats, "hourly": hourly_stats, "last_week": last_week_view, "last_day": last_day_view}
    return {name: view(spark, root, table) for name, view in views.items()}


def publish_batch_views(spark: SparkSession, root: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Publish the daily, hourly, last-week and last-day views; return a manifest.

    Each view is written whole into a new run folder and the run becomes
    visible only once all four are written.  The manifest counts the rows
    each view holds per asset, read from what was published.
    """
    out = out or run_dir(spark, "views")
    run_id = sinks.publish_views(spark, _batch_views(spark, root, table or _stored(spark, root)), out)
    manifest = None
    for name in ["daily", "hourly", "last_week", "last_day"]:
        counts = (
            sinks.read_view(spark, out, name, run_id)
            .groupBy("asset")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("view"), "asset", "n_rows")
        )
        manifest = counts if manifest is None else manifest.unionByName(counts)
    return manifest


def chart_lines(view: DataFrame, ts: Column, lines: dict[str, str]) -> DataFrame:
    """One row per asset and line with all its points, oldest first.

    ``lines`` maps a line's name to its column.  Points at the same time are ordered by
    the first line's value, so the lines of a page run in step.
    """
    row = F.struct(ts.alias("ts"), *lines.values())

    def points(column: str) -> Column:
        return F.transform("_rows", lambda r: F.struct(r["ts"].alias("ts"), r[column].alias("value")))

    drawn = [F.struct(F.lit(name).alias("line"), points(column).alias("points")) for name, column in lines.items()]
    return view.groupBy("asset").agg(F.sort_array(F.collect_list(row)).alias("_rows")).select("asset", F.inline(F.array(*drawn)))


def publish_chart_pages(spark: SparkSession, root: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Publish the ready-to-plot lines of every charting page, so that a web server only draws them.

    Each page is written whole into a new run folder, and the run becomes visible once all
    pages are written.  An asset's points are at most one per day, or the size of a view.
    """
    out = out or run_dir(spark, "chart_pages")
    table = table or _stored(spark, root)
    day = F.col("date").cast("timestamp")
    statistics = {"mean": "mean_rate", "max": "max_rate", "min": "min_rate"}
    recent = {"rate": "rate", "rolling_mean": "rolling_mean"}
    pages = {
        "daily": chart_lines(daily_stats(spark, root, table), day, statistics),
        "hourly": chart_lines(hourly_stats(spark, root, table), F.timestamp_add("HOUR", F.col("hour"), day), statistics),
        "last_day": chart_lines(last_day_view(spark, root, table), F.col("ts"), recent),
        "last_week": chart_lines(last_week_view(spark, root, table), F.col("ts"), recent),
        "latest": chart_lines(latest_ticks_view(spark, root, table), F.col("ts"), {"rate": "rate"}),
    }
    run_id = sinks.publish_views(spark, pages, out)
    read = [sinks.read_view(spark, out, page, run_id).select(F.lit(page).alias("page"), "asset", "line", "points") for page in pages]
    return reduce(DataFrame.unionByName, read)


def read_published_view(spark: SparkSession, root: str, view: str = "daily", views_root: str | None = None) -> DataFrame:
    """Load a published view by name and register it as a temporary view for SQL.

    Without ``views_root`` the views are first published from ``root``.
    """
    if views_root is None:
        views_root = run_dir(spark, "views")
        publish_batch_views(spark, root, views_root)
    df = sinks.read_view(spark, views_root, view)
    df.createOrReplaceTempView(view)
    return spark.table(view)
