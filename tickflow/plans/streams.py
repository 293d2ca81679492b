"""Streaming jobs over the quote stream.

Each job reads the quote records as a stream, runs until everything
available is processed (``availableNow``), and returns the final result read
back from its sink.  Outputs and checkpoints live under ``out`` (default: a
new folder in the session's shared folder); running again with the same
``out`` resumes from the checkpoint.
"""

from __future__ import annotations

import math
import os
import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import gp
from ..functions.quotes import payload_text
from ..operators import ticks as T
from ..session import run_dir
from ..sources import tables
from ..streaming import core as S

LIVE_WINDOW = 60
HORIZONS = (1, 5, 10)


def _paths(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    out = out or run_dir(spark, name)
    return out, os.path.join(out, "_checkpoint")


def _source(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return S.quote_stream(spark, tables.table_path(root, "quote_records"), max_files)


def _read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stream_latest_window(spark: SparkSession, root: str, max_files: int | None = None, out: str | None = None, k: int = LIVE_WINDOW) -> DataFrame:
    """Keep each asset's newest ``k`` distinct ticks by event time from the stream.

    No watermark: a late tick counts whenever it ranks among the newest ``k``.
    State is bounded to ``k`` ticks per asset and lives in the checkpoint.
    """
    out, checkpoint = _paths(spark, "stream_latest_window", out)
    windows = S.window_updates(T.tick_records(_source(spark, root, max_files)), k)
    sink = S.LatestRows(spark, os.path.join(out, "windows"), ["asset"], S.WINDOW_OUT)
    S.run_to_end(windows, checkpoint, sink.write, output_mode="update")
    return S.window_positions(sink.read())


HOURS = "asset string, date date, hour int, n_ticks bigint, sum_rate double, max_rate double, min_rate double"


def _stream_hours(spark: SparkSession, root: str, name: str, out: str | None, max_files: int | None, late_delay: str | None) -> DataFrame:
    """Count, sum, high and low per asset and hour, kept current while quotes stream in.

    Distinct ticks are stored in folders by day.  A batch reads those of its own days, adds the
    ticks they lack, and computes the figures of just these assets and hours again.  So
    every late tick counts, however late, and the stream keeps no state.  With ``late_delay``,
    ticks that much older than the newest one are ignored.
    """
    out, checkpoint = _paths(spark, name, out)
    ticks = T.tick_records(_source(spark, root, max_files)).select("asset", "ts", "rate")
    if late_delay:
        ticks = ticks.withWatermark("ts", late_delay).dropDuplicates(["asset", "ts", "rate"])
    store, sink = os.path.join(out, "ticks"), S.LatestRows(spark, os.path.join(out, "stats"), ["asset", "date", "hour"], HOURS)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        batch = df.distinct().withColumn("period", F.date_format("ts", S.DAY)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            earlier = S.earlier_in_periods(batch, store, "asset string, ts timestamp, rate double", batch_id).distinct()
            new = batch.join(earlier, ["asset", "ts", "rate", "period"], "left_anti")
            hour, columns = F.date_trunc("hour", "ts").alias("hour"), ["asset", "ts", "rate"]
            touched = earlier.select(*columns, hour).join(new.select("asset", hour).distinct(), ["asset", "hour"], "left_semi")
            every = T.with_calendar(touched.select(*columns).unionByName(new.select(*columns)))
            figures = [F.count(F.lit(1)).alias("n_ticks"), F.sum("rate").alias("sum_rate"), F.max("rate").alias("max_rate"), F.min("rate").alias("min_rate")]
            sink.write(every.groupBy("asset", "date", "hour").agg(*figures), batch_id)
            S.add_by_period(new, store, batch_id, "asset")
        finally:
            batch.unpersist()

    S.run_to_end(ticks, checkpoint, per_batch)
    return sink.read()


def stream_hourly_stats(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None,
                        late_delay: str | None = None) -> DataFrame:
    """Hourly mean, high and low per asset kept current as quotes stream in, late ticks included."""
    hours = _stream_hours(spark, root, "stream_hourly_stats", out, max_files, late_delay)
    mean = (F.col("sum_rate") / F.col("n_ticks")).alias("mean_rate")
    return hours.select("asset", "date", "hour", "n_ticks", mean, "max_rate", "min_rate")


def stream_daily_stats(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None,
                       late_delay: str | None = None) -> DataFrame:
    """Daily mean, high and low per asset kept current as quotes stream in, late ticks included."""
    hours = _stream_hours(spark, root, "stream_daily_stats", out, max_files, late_delay)
    mean = (F.sum("sum_rate") / F.sum("n_ticks")).alias("mean_rate")
    return hours.groupBy("asset", "date").agg(mean, F.max("max_rate").alias("max_rate"), F.min("min_rate").alias("min_rate"))


def archive_rows(records: DataFrame) -> DataFrame:
    """Archive layout of records: arrival year, month, day and hour, and the payload line."""
    t = F.col("arrived_at")
    return records.select(
        "record_seq",
        F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"), F.hour(t).alias("hour"),
        payload_text(F.col("data")).alias("line"),
    )


ARCHIVE_FOLDERS = ["year", "month", "day", "hour"]


def _once_each(spark: SparkSession, root: str, name: str, out: str | None, max_files: int | None,
               write: Callable[[DataFrame, str, int], None]) -> str:
    """Run ``write(records, out, batch_id)`` over the stream, with every record in exactly one batch."""
    out, checkpoint = _paths(spark, name, out)
    seen = os.path.join(out, "seen")

    def per_batch(df: DataFrame, batch_id: int) -> None:
        records = S.unseen(df, seen, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(records, out, batch_id)
            S.mark_seen(records, seen, batch_id)
        finally:
            records.unpersist()

    records = S.quote_stream(spark, tables.table_path(root, "quote_records"), max_files, deal=False)
    S.run_to_end(records.select("record_seq", "arrived_at", "data"), checkpoint, per_batch)
    return out


def ticks_and_rejects(records: DataFrame) -> DataFrame:
    """Each record's tick, or the reason why it gives none; only rejects keep their text."""
    text = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    return T.decode_records(records).select("record_seq", "arrived_at", "asset", "ts", "usd_rate", "reason", text)


def _write_ticks_and_rejects(records: DataFrame, out: str, batch_id: int) -> None:
    """Decode a batch once and write its ticks and its rejects."""
    decoded = ticks_and_rejects(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ticks = decoded.where(F.col("reason").isNull()).select("asset", "ts", F.col("usd_rate").alias("rate"), "record_seq")
        S.write_batch(ticks, os.path.join(out, "ticks"), batch_id)
        rejects = decoded.where(F.col("reason").isNotNull()).select("record_seq", "arrived_at", "reason", "payload")
        S.write_batch(rejects, os.path.join(out, "rejects"), batch_id)
    finally:
        decoded.unpersist()


def stream_quote_quarantine(spark: SparkSession, root: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Route records giving no USD tick to ``<out>/rejects`` with a reason, and the others to ``<out>/ticks``."""
    out = _once_each(spark, root, "stream_quote_quarantine", out, max_files, _write_ticks_and_rejects)
    return _read_batches(spark, os.path.join(out, "rejects")).select("record_seq", "arrived_at", "reason", "payload")


def _write_archive(records: DataFrame, out: str, batch_id: int) -> None:
    """Write a batch's lines; its records come by arrival hour, so each task writes few folders and busy hours are split."""
    S.write_batch(archive_rows(records).drop("record_seq"), os.path.join(out, "archive"), batch_id, ARCHIVE_FOLDERS, fmt="text")


def stream_raw_archive(spark: SparkSession, root: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Archive every record once as a JSON line, in folders by arrival year, month, day and hour.

    Each micro-batch writes text files, compressed with gzip, under ``archive/batch_id=N/year=/month=/day=/hour=``
    and beside them an index that tells each record's line by its digest; both are replaced
    on replay.  Only a payload with line breaks inside, which a text file can't keep in one
    line, is also held in the index.
    """
    broken = F.col("line").rlike("[\\r\\n]")

    def write(records: DataFrame, out: str, batch_id: int) -> None:
        _write_archive(records, out, batch_id)
        entry = [F.md5("line").alias("digest"), F.when(broken, F.col("line")).alias("whole")]
        S.write_batch(archive_rows(records).select("record_seq", *ARCHIVE_FOLDERS, *entry), os.path.join(out, "index"), batch_id)

    out = _once_each(spark, root, "stream_raw_archive", out, max_files, write)
    index = _read_batches(spark, os.path.join(out, "index"))
    lines = spark.read.text(os.path.join(out, "archive")).withColumn("digest", F.md5("value"))
    # Dealt before they are grouped, lines are sorted once, in parts of bounded size.
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.repartition(max(usual, index.count() // tables.ROWS_PER_TASK), *ARCHIVE_FOLDERS, "digest")
    lines = lines.groupBy(*ARCHIVE_FOLDERS, "digest").agg(F.min("value").alias("value"))
    return index.join(lines, [*ARCHIVE_FOLDERS, "digest"], "left").select(
        "record_seq", *ARCHIVE_FOLDERS, F.coalesce("whole", "value").alias("line")
    )


def stream_fanout(spark: SparkSession, root: str, max_files: int | None = None, out: str | None = None) -> DataFrame:
    """Send each micro-batch to both the raw archive and the live tick path, each once per batch.

    Returns, per batch, how many records were archived and how many ticks
    reached the tick path.
    """

    def write(records: DataFrame, out: str, batch_id: int) -> None:
        _write_archive(records, out, batch_id)
        S.write_batch(T.tick_records(records), os.path.join(out, "ticks"), batch_id)

    out = _once_each(spark, root, "stream_fanout", out, max_files, write)
    archived = spark.read.text(os.path.join(out, "archive")).groupBy("batch_id").agg(F.count(F.lit(1)).alias("archived_records"))
    ticks = spark.read.parquet(os.path.join(out, "ticks")).groupBy("batch_id").agg(F.count(F.lit(1)).alias("live_ticks"))
    return archived.join(ticks, "batch_id", "full").select(
        "batch_id", F.coalesce("archived_records", F.lit(0)).alias("archived_records"),
        F.coalesce("live_ticks", F.lit(0)).alias("live_ticks"),
    )


def stream_dedup(spark: SparkSession, root: str, max_files: int | None = None, out: str | None = None, delay: str = "3 days") -> DataFrame:
    """Drop repeated (asset, ts, rate) ticks across micro-batches.

    The event-time watermark (``delay`` behind the newest tick time) bounds
    the state: keys older than the watermark are forgotten and ticks arriving
    later than that are dropped.  A quote dated after its arrival counts as of its
    arrival, so a wrong date in the future does not make later ticks look late.
    """
    out, checkpoint = _paths(spark, "stream_dedup", out)
    ticks = T.tick_records(_source(spark, root, max_files), keep=["record_seq", "arrived_at"])
    ticks = ticks.withColumn("as_of", F.least("ts", "arrived_at")).withWatermark("as_of", delay)
    ticks = ticks.dropDuplicatesWithinWatermark(["asset", "ts", "rate"]).select("asset", "ts", "rate", "record_seq")
    sink = os.path.join(out, "ticks")
    S.run_to_end(ticks, checkpoint, lambda df, b: S.write_batch(df, sink, b))
    return _read_batches(spark, sink).select("asset", "ts", "rate", "record_seq")


def _since_default(spark: SparkSession, root: str):
    newest = tables.quote_records(spark, root).agg(F.max("arrived_at").alias("m")).first()["m"]
    return newest - pd.Timedelta(hours=1) if newest is not None else None


def _check_start(spark: SparkSession, path: str, since) -> None:
    """Remember the first start of a warm-up; a restart cannot go back before it."""
    starts = spark.createDataFrame([(since,)], "since timestamp")
    try:
        first = spark.read.schema("since timestamp").parquet(path).agg(F.min("since").alias("m"))
        if not first.join(starts, F.col("m") > F.col("since")).isEmpty():
            raise ValueError("this stream started later than the given time; use a new output folder")
    except AnalysisException:  # the first start
        starts.coalesce(1).write.parquet(path)


def stream_replay_warmup(spark: SparkSession, root: str, max_files: int | None = None, since=None, out: str | None = None, k: int = LIVE_WINDOW) -> DataFrame:
    """Warm the live window from the last hour of quote time, then continue live.

    The stream starts at the earliest records and keeps ticks with
    ``ts >= since`` (default: the newest arrival minus one hour).  A restart
    resumes from the checkpoint and may have a later ``since``, not an earlier one.
    """
    since = since if since is not None else _since_default(spark, root)
    out, checkpoint = _paths(spark, "stream_replay_warmup", out)
    _check_start(spark, os.path.join(out, "since"), since)
    recent = F.col("ts") >= F.lit(since).cast("timestamp")
    sink = S.LatestRows(spark, os.path.join(out, "windows"), ["asset"], S.WINDOW_OUT)
    ticks = T.tick_records(_source(spark, root, max_files)).where(recent)
    S.run_to_end(S.window_updates(ticks, k), checkpoint, sink.write, output_mode="update")
    return S.window_positions(sink.read()).where(recent)


MOST_CYCLES = 10
CYCLE = "started string, records bigint, ticks bigint, rejects bigint, duration_ms bigint"


def stream_cycle_progress(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None,
                          interval: str | None = None, cycles: int | None = None) -> DataFrame:
    """Run the quote stream in cycles and report each one.

    By default it processes all available input and stops.  A cycle takes ``max_files``
    files: by default one, or more when that would take over ``MOST_CYCLES`` cycles.  With
    ``interval`` (e.g. ``"1 minute"``) it runs on that processing-time trigger
    and stops after ``cycles`` cycles.  Each cycle writes its ticks and then a
    report: records read, ticks and rejects, counted while the ticks are written.
    A cycle succeeded when every record it read was accounted for.
    """
    out, checkpoint = _paths(spark, "stream_cycle_progress", out)
    reports, done = os.path.join(out, "cycles"), []

    def write(df: DataFrame, batch_id: int) -> None:
        began, counts = time.time(), Observation()
        decoded = T.decode_records(df).observe(
            counts,
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("reason").isNull()).alias("ticks"),
            F.count_if(F.col("reason").isNotNull()).alias("rejects"),
        )
        ticks = decoded.where(F.col("reason").isNull()).select("asset", "ts", F.col("usd_rate").alias("rate"), "record_seq")
        S.write_batch(ticks, os.path.join(out, "ticks"), batch_id)
        found, started = counts.get, time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(began))
        row = (started, found["records"], found["ticks"], found["rejects"], int(1000 * (time.time() - began)))
        S.write_batch(df.sparkSession.createDataFrame([row], CYCLE).coalesce(1), reports, batch_id)
        done.append(batch_id)

    if max_files is None:
        max_files = math.ceil(len(tables.quote_records(spark, root).inputFiles()) / MOST_CYCLES)
    stream = _source(spark, root, max_files)
    if interval:
        q = S.run(stream, checkpoint, write, processing_time=interval)
        while q.isActive and len(done) < (cycles or 1):
            q.awaitTermination(1)
        q.stop()
    else:
        S.run_to_end(stream, checkpoint, write)
    return spark.read.schema(f"batch_id bigint, {CYCLE}").parquet(reports).select(
        "batch_id", "started", "records", "ticks", "rejects", "duration_ms",
        (F.col("records") == F.col("ticks") + F.col("rejects")).alias("succeeded"),
    )


TICK = "asset string, ts timestamp, rate double, record_seq bigint"
FORECAST_ROW = (
    "asset string, as_of bigint, n int, horizon int, length_scale double, alpha double, "
    "forecast double, ts array<bigint>, rate array<double>"
)


def tuned_projections(windows: DataFrame, noise: float = 0.01, min_ticks: int = 3, finest: float = 1 / 128) -> DataFrame:
    """Each window with the projections of the kernel tuned on it, one row per horizon.

    Windows of equal size are tuned together, so those that meet at the same kernel setting
    share its matrix factors.
    """

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, own in batch.groupby(batch["rate"].map(len)):
                values = np.stack(own["rate"])[:, ::-1].astype(float)
                settings, at = np.unique(10.0 ** gp.tune_many(values, noise, finest), axis=0, return_inverse=True)
                targets = np.array([n - 1 + h for h in HORIZONS], dtype=float)
                for number, (length_scale, alpha) in enumerate(settings):
                    rows = at.ravel() == number
                    weights = gp.weights_at(np.arange(n, dtype=float), targets, length_scale, alpha, noise)
                    found = own[rows].assign(n=n, length_scale=length_scale, alpha=alpha, horizon=[list(HORIZONS)] * rows.sum())
                    found["as_of"] = found["ts"].map(lambda ts: ts[0])
                    found["forecast"] = list(gp.forecast(values[rows], weights))
                    yield found.explode(["horizon", "forecast"])[[c.split()[0] for c in FORECAST_ROW.split(", ")]]

    # Tuning is heavy for its few bytes, so the windows are dealt to all cores.
    spark = windows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return windows.where(F.size("rate") >= min_ticks).repartition(tasks, "asset").mapInPandas(project, FORECAST_ROW)


def stream_forecast_service(spark: SparkSession, root: str, max_files: int | None = None, out: str | None = None, k: int = LIVE_WINDOW) -> DataFrame:
    """Keep each asset's newest 60 distinct ticks and publish tuned 1-, 5-, 10-tick projections.

    The quote stream is decoded once, into ticks and rejects.  A second stream
    follows the ticks; a batch written again changes nothing, since windows hold
    distinct ticks.  The state holds only the windows.  Each micro-batch tunes its updated
    windows together and writes them with their projections under its batch id; assets without
    new records keep their last result, so the final answer is each asset's newest batch.
    """
    out = _once_each(spark, root, "stream_forecast_service", out, max_files, _write_ticks_and_rejects)
    ticks = S.batch_stream(spark, os.path.join(out, "ticks"), TICK, max_files)
    sink = S.LatestRows(spark, os.path.join(out, "projections"), ["asset"], FORECAST_ROW)
    S.run_to_end(S.window_updates(ticks, k), os.path.join(out, "_projections_checkpoint"),
                 lambda windows, batch_id: sink.write(tuned_projections(windows), batch_id), output_mode="update")
    final = sink.read()
    window = F.transform(F.arrays_zip("ts", "rate"), lambda p: F.struct(F.timestamp_micros(p["ts"]).alias("ts"), p["rate"].alias("rate")))
    return final.select(
        "asset", F.timestamp_micros("as_of").alias("as_of"), "n", "horizon", "length_scale", "alpha", "forecast",
        window.alias("window"),
    )
