"""What streams keep outside their state: folders of seen rows by hour or day, and snapshots of the newest rows."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tickflow.plans import streams
from tickflow.sources import tables
from tickflow.streaming import core as S

from .helpers import spark_rows
from .test_stream_edges import stream_root


def records(spark, rows):
    """Records from (record_seq, arrival hour), made up for the test."""
    full = [(seq, f"2025-03-01 {hour:02d}:30:00") for seq, hour in rows]
    return spark.createDataFrame(full, "record_seq long, arrived_at string").withColumn("arrived_at", F.col("arrived_at").cast("timestamp"))


def test_a_batch_opens_only_the_folders_of_its_own_hours(spark, scratch_dir):
    seen = os.path.join(scratch_dir, "seen")
    S.mark_seen(S.unseen(records(spark, [(i, i % 20) for i in range(100)]), seen, 0), seen, 0)
    batch = records(spark, [(3, 3), (200, 3), (4, 4), (4, 4), (300, 22)])
    new = S.unseen(batch, seen, 1)
    assert sorted(r["record_seq"] for r in new.collect()) == [200, 300]
    opened = S.earlier_in_periods(new, seen, "record_seq bigint", 1)
    assert set(re.findall(r"period=(\d+)", " ".join(opened.inputFiles()))) == {"2025030103"}
    S.mark_seen(new, seen, 1)
    # Run again after a failure, the batch finds the same records as new.
    assert sorted(r["record_seq"] for r in S.unseen(batch, seen, 1).collect()) == [200, 300]
    assert S.unseen(batch, seen, 2).count() == 0


def test_a_busy_hour_is_written_by_several_tasks(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with partitions of full size
    try:
        busy = records(spark, [(i, 5) for i in range(5000)]).withColumn("period", F.lit("2025030105"))
        S.mark_seen(busy, scratch_dir, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(S.earlier_in_periods(busy, scratch_dir, "record_seq bigint", 1).inputFiles()) == 8


def newest(spark, path):
    return S.LatestRows(spark, path, ["asset"], "asset string, n int", every=3)


def test_files_read_do_not_grow_with_the_number_of_batches(spark, scratch_dir):
    path, counts = os.path.join(scratch_dir, "rows"), []
    for batch in range(20):
        rows = spark.createDataFrame([(f"A{batch % 4}", batch)], "asset string, n int").coalesce(1)
        newest(spark, path).write(rows, batch)
        found = newest(spark, path).read()
        assert {r["asset"]: r["n"] for r in found.collect()} == {f"A{b % 4}": b for b in range(max(0, batch - 3), batch + 1)}
        counts.append(len(found.inputFiles()))
    assert newest(spark, path).newest_block() == 6
    assert max(counts[10:]) <= max(counts[3:10]) <= 3 + spark.sparkContext.defaultParallelism


def test_a_stop_while_folding_loses_nothing(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "rows")
    for batch in range(3):
        newest(spark, path).write(spark.createDataFrame([("A", batch), (f"B{batch}", batch)], "asset string, n int"), batch)
    before = sorted(spark_rows(newest(spark, path).read()))
    later = spark.createDataFrame([("A", 3)], "asset string, n int")
    stopping = newest(spark, path)

    def stop(*_):
        raise RuntimeError("made-up stop for the test")

    monkeypatch.setattr(stopping, "spark", type("Stopped", (), {"read": spark.read, "range": stop, "createDataFrame": spark.createDataFrame})())
    with pytest.raises(RuntimeError):
        stopping.write(later, 3)
    assert os.path.exists(f"{path}_snapshots")
    assert sorted(spark_rows(newest(spark, path).read())) == before
    newest(spark, path).write(later, 3)
    assert {r["asset"]: r["n"] for r in newest(spark, path).read().collect()} == {"A": 3, "B0": 0, "B1": 1, "B2": 2}


def test_streamed_statistics_keep_no_state(spark, scratch_dir):
    out = os.path.join(scratch_dir, "hours")
    streams.stream_hourly_stats(spark, stream_root(spark), out=out, max_files=1)
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))


def test_archived_payload_with_line_breaks_comes_back_whole(spark, scratch_dir):
    """The payloads are invented; one holds line breaks."""
    texts = ["one line", 'first\r\nsecond\nthird', "one line", ""]
    rows = [(i, "A", "raw/x", bytearray(f"{t}\n".encode())) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "record_seq long, shard_key string, archive_key string, data binary")
    table.withColumn("arrived_at", F.lit("2025-03-01 10:00:00").cast("timestamp")).write.parquet(f"{scratch_dir}/quote_records.parquet")
    found = streams.stream_raw_archive(spark, scratch_dir, out=os.path.join(scratch_dir, "out")).collect()
    assert {r["record_seq"]: r["line"] for r in found} == dict(enumerate(texts))


def test_records_of_a_large_batch_are_dealt_to_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    rows = spark.range(300).selectExpr("id % 200 AS record_seq", "timestamp_seconds(id % 200 * 60) AS arrived_at", "binary('x') AS data")
    found = S.unseen(rows, os.path.join(scratch_dir, "seen"), 0)
    assert found.count() == 200
    assert found.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_dealt_partitions_are_not_merged_by_their_compressed_size(spark, monkeypatch):
    """Texts made up for the test; they compress to almost nothing."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(tables, "ROWS_WORTH_A_TASK", 1000)
    rows = spark.range(6000).selectExpr("id", "repeat('a', 1000) AS text")
    sizes = tables.by_range(rows, 6000, "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 6
    assert max(r["count"] for r in sizes) < 2000


def test_many_files_are_read_in_a_bounded_number_of_cycles(spark, scratch_dir):
    """Records made up for the test; none gives a tick."""
    rows = "id AS record_seq", "'A' AS shard_key", "timestamp_seconds(id) AS arrived_at", "'a' AS archive_key", "binary('{}') AS data"
    spark.range(0, 24, 1, 12).selectExpr(*rows).write.parquet(os.path.join(scratch_dir, "in", "quote_records.parquet"))
    cycles = streams.stream_cycle_progress(spark, os.path.join(scratch_dir, "in"), out=os.path.join(scratch_dir, "out")).collect()
    assert len(cycles) <= streams.MOST_CYCLES
    assert sum(c.records for c in cycles) == 24


def test_archived_text_is_compressed(spark, scratch_dir):
    S.write_batch(spark.createDataFrame([("a line",)], "line string"), scratch_dir, 0, fmt="text")
    archived = spark.read.text(S.batch_folder(scratch_dir, 0))
    assert [r.value for r in archived.collect()] == ["a line"]
    assert all(name.endswith(".gz") for name in archived.inputFiles())


def test_streams_carry_only_the_columns_they_write(spark, scratch_dir):
    """Other columns of the records would be shuffled and stored for nothing."""
    found = []
    streams._once_each(spark, stream_root(spark), "columns", scratch_dir, None, lambda records, out, batch_id: found.append(records.columns))
    assert set(map(tuple, found)) == {("record_seq", "arrived_at", "data", "period")}


def test_only_rejects_keep_their_text(spark):
    """Payloads made up for the test."""
    good = '{"time":{"updated":"Mar 4, 2025 00:58:00 UTC"},"asset":"A","bpi":{"USD":{"rate_float":2.5}}}'
    rows = spark.createDataFrame([(1, good), (2, "no quote")], "record_seq long, data string").withColumn("arrived_at", F.lit(None).cast("timestamp"))
    found = {r.record_seq: (r.usd_rate, r.reason, r.payload) for r in streams.ticks_and_rejects(rows).collect()}
    assert found == {1: (2.5, None, None), 2: (None, "not_json", "no quote")}
