"""Hand-built micro-batches: repeats, late rows, watermark drops and bounded windows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tickflow.functions.quotes import encode_quote
from tickflow.plans import streams

# Made-up micro-batches for the test, as (minute offset from 2024-01-04 00:00, rate).
BATCHES = [
    [(0, 1.0), (1, 2.0)],
    [(1, 2.0), (180, 3.0)],
    [(181, 4.0)],
    [(150, 5.0), (2, 6.0)],
]
T0 = dt.datetime(2024, 1, 4)


def stream_root(spark, batches=BATCHES) -> str:
    root = tempfile.mkdtemp(prefix="tickflow-edge-")
    folder = os.path.join(root, "quote_records.parquet")
    os.makedirs(folder)
    seq = 0
    for b, rows in enumerate(batches):
        data = []
        for minute, rate in rows:
            seq += 1
            data.append((seq, T0 + dt.timedelta(minutes=minute), rate, T0 + dt.timedelta(hours=4 + b)))
        df = spark.createDataFrame(data, "record_seq bigint, ts timestamp, rate double, arrived_at timestamp")
        staging = os.path.join(root, f"staging-{b}")
        df.select(
            "record_seq", F.lit("EDGE").alias("shard_key"), "arrived_at", F.lit("raw/x").alias("archive_key"),
            encode_quote(F.lit("EDGE"), F.col("ts"), F.col("rate")).alias("data"),
        ).coalesce(1).write.parquet(staging)
        part = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
        target = os.path.join(folder, f"batch-{b}.parquet")
        os.rename(os.path.join(staging, part), target)
        os.utime(target, (1_700_000_000 + b, 1_700_000_000 + b))
    return root


def test_dedup_with_watermark_drops_only_too_late_rows(spark, scratch_dir):
    root = stream_root(spark)
    got = streams.stream_dedup(spark, root, max_files=1, out=os.path.join(scratch_dir, "dedup"), delay="1 hour")
    assert sorted(r.rate for r in got.collect()) == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_dedup_survives_a_quote_dated_in_the_future(spark, scratch_dir):
    root = stream_root(spark, [[(0, 1.0)], [(1_000_000, 2.0)], [(250, 3.0)], [(250, 3.0), (350, 4.0)]])
    got = streams.stream_dedup(spark, root, max_files=1, out=os.path.join(scratch_dir, "future"), delay="3 hours")
    assert sorted(r.rate for r in got.collect()) == [1.0, 2.0, 3.0, 4.0]


def test_latest_window_without_watermark_keeps_late_rows(spark, scratch_dir):
    root = stream_root(spark)
    got = streams.stream_latest_window(spark, root, max_files=1, out=os.path.join(scratch_dir, "win"), k=4)
    rows = sorted(got.collect(), key=lambda r: -r.position)
    assert [(r.position, r.rate) for r in rows] == [(0, 4.0), (-1, 3.0), (-2, 5.0), (-3, 6.0)]


def test_cycle_progress_counts_every_record(spark, scratch_dir):
    root = stream_root(spark)
    got = streams.stream_cycle_progress(spark, root, out=os.path.join(scratch_dir, "cyc"), max_files=1)
    rows = got.where("records > 0").collect()
    assert len(rows) == len(BATCHES)
    assert sum(r.records for r in rows) == sum(len(b) for b in BATCHES)
    assert all(r.succeeded and r.rejects == 0 for r in rows)


def test_fanout_writes_each_sink_once_per_batch(spark, scratch_dir):
    root = stream_root(spark)
    got = streams.stream_fanout(spark, root, max_files=1, out=os.path.join(scratch_dir, "fan"))
    rows = got.collect()
    assert len(rows) == len(BATCHES)
    assert sum(r.archived_records for r in rows) == sum(len(b) for b in BATCHES)
    assert all(r.archived_records == r.live_ticks for r in rows)


def test_replay_warmup_keeps_only_recent_quote_times(spark, scratch_dir):
    root = stream_root(spark)
    since = dt.datetime(2024, 1, 4, 2, 0, tzinfo=dt.timezone.utc)
    got = streams.stream_replay_warmup(spark, root, max_files=1, since=since, out=os.path.join(scratch_dir, "warm"))
    assert sorted(r.rate for r in got.collect()) == [3.0, 4.0, 5.0]


def test_hourly_stats_with_watermark_bound_ignore_too_late_ticks(spark, scratch_dir):
    root = stream_root(spark)
    got = streams.stream_hourly_stats(spark, root, out=os.path.join(scratch_dir, "hw"), max_files=1, late_delay="1 hour")
    rows = {(r.hour, r.n_ticks, r.min_rate, r.max_rate) for r in got.collect()}
    assert rows == {(0, 2, 1.0, 2.0), (3, 2, 3.0, 4.0), (2, 1, 5.0, 5.0)}
    got = streams.stream_hourly_stats(spark, root, out=os.path.join(scratch_dir, "hn"), max_files=1)
    rows = {(r.hour, r.n_ticks, r.min_rate, r.max_rate) for r in got.collect()}
    assert rows == {(0, 3, 1.0, 6.0), (3, 2, 3.0, 4.0), (2, 1, 5.0, 5.0)}


def test_cycle_progress_on_a_processing_time_trigger_stops_after_its_cycles(spark, scratch_dir):
    root = stream_root(spark)
    got = streams.stream_cycle_progress(
        spark, root, out=os.path.join(scratch_dir, "timed"), max_files=1, interval="1 second", cycles=2
    )
    rows = got.collect()
    assert len(rows) >= 2
    assert all(r.succeeded for r in rows)
