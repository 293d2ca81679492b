"""Blocked window operators agree with plain per-asset windows and with brute force."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickflow.operators import windows as W
from tickflow.plans import batch

from .helpers import assert_rows_match, spark_rows

T0 = dt.datetime(2025, 3, 10)


def make_ticks(spark, n_per_asset=(250, 40, 1, 0), seed=7):
    """Small made-up tick table: a big asset, a small one, a single tick, ties on ts and multi-day gaps."""
    rng = random.Random(seed)
    rows = []
    for a, n in zip(["BIG", "SMALL", "ONE", "NONE"], n_per_asset):
        t = T0
        for i in range(n):
            step = rng.choice([0, 30, 60, 60, 60, 400, 90_000])
            t = t + dt.timedelta(seconds=step)
            rows.append((a, t, round(rng.uniform(90, 110), 4), i))
    return spark.createDataFrame(rows, "asset string, ts timestamp, rate double, seq bigint").dropDuplicates(
        ["asset", "ts", "rate"]
    )


@pytest.mark.parametrize("block_rows", [7, 31, 1000])
def test_rolling_features_blocked_equal_plain(spark, block_rows):
    ticks = make_ticks(spark)
    got = batch.rolling_features_of(ticks, ["asset"], ["ts", "rate"], block_rows).select(
        "asset", "ts", "rate", "rolling_mean", "rolling_std", "target"
    )
    w = Window.partitionBy("asset").orderBy("ts", "rate")
    frame = w.rowsBetween(-30, 0)
    want = ticks.select(
        "asset", "ts", "rate",
        F.avg("rate").over(frame), F.stddev_samp("rate").over(frame), F.lead("rate", 1).over(w),
    )
    assert_rows_match(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("block_rows", [5, 59, 10_000])
def test_history_windows_blocked_equal_plain(spark, block_rows):
    ticks = make_ticks(spark)
    got = batch.history_windows_of(ticks, 60, block_rows)
    w = Window.partitionBy("asset").orderBy("ts", "rate")
    want = (
        ticks.select(
            "asset", F.col("ts").alias("end_ts"), F.col("rate").alias("end_rate"),
            F.collect_list("rate").over(w.rowsBetween(-59, 0)).alias("rates"),
            F.row_number().over(w).alias("rn"),
        )
        .where("rn >= 60")
        .drop("rn")
    )
    assert_rows_match(spark_rows(got), spark_rows(want))


def test_position_counts_every_row_once(spark):
    ticks = make_ticks(spark)
    got = W.with_position(ticks, ["asset"], ["ts", "rate"], with_count=True)
    rows = got.select("asset", W.POS, W.COUNT).collect()
    by_asset, counts = {}, {}
    for r in rows:
        by_asset.setdefault(r["asset"], []).append(r[W.POS])
        counts[r["asset"]] = r[W.COUNT]
    for asset, positions in by_asset.items():
        assert sorted(positions) == list(range(len(positions)))
        assert counts[asset] == len(positions)


@pytest.mark.parametrize("block_micros", [3_600 * 1_000_000, W.DAY_MICROS])
def test_rolling_time_equals_brute_force(spark, block_micros):
    ticks = make_ticks(spark)
    reach = 30 * 60 * 1_000_000

    def columns(w):
        return {"time_mean": F.avg("rate").over(w), "n": F.count(F.lit(1)).over(w)}

    got = W.rolling_time(ticks, ["asset"], "ts", reach, columns, block_micros).select("asset", "ts", "rate", "time_mean", "n")
    data = [(r.asset, r.ts, r.rate) for r in ticks.collect()]
    want = []
    for a, t, r in data:
        frame = [x for b, s, x in data if b == a and t - dt.timedelta(minutes=30) < s <= t]
        want.append((a, t, r, sum(frame) / len(frame), len(frame)))
    assert_rows_match(spark_rows(got), want)


def test_next_at_or_after_equals_brute_force(spark):
    ticks = make_ticks(spark)
    rng = random.Random(3)
    data = [(r.asset, r.ts, r.rate) for r in ticks.collect()]
    probes = []
    for i in range(120):
        a = rng.choice(["BIG", "SMALL", "ONE", "NONE"])
        t = T0 + dt.timedelta(seconds=rng.randint(-3600, 40 * 86_400))
        probes.append((i, a, t))
    # probes that land exactly on tick times, including times with two rates
    for i, (a, t, _) in enumerate(data[:20]):
        probes.append((1000 + i, a, t))
    left = spark.createDataFrame(probes, "id int, asset string, target timestamp")
    got = W.next_at_or_after(left, ticks, ["asset"], "target", "ts", "rate").select(
        "id", "match_time", "match_value"
    )
    want = []
    for i, a, t in probes:
        later = sorted((s, x) for b, s, x in data if b == a and s >= t)
        want.append((i, later[0][0], later[0][1]) if later else (i, None, None))
    assert_rows_match(spark_rows(got), want)


def busy_hour(spark, n=4000):
    """Made-up ticks, nearly all of them within one hour, some at one instant."""
    rng = random.Random(9)
    seconds = [rng.randint(0, 3599) for _ in range(n)] + [1800] * 50 + [rng.randint(-90_000, 90_000) for _ in range(60)]
    rows = [("BIG" if i % 9 else "SMALL", T0 + dt.timedelta(seconds=s), float(i)) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "asset string, ts timestamp, rate double")


def test_no_block_of_a_busy_hour_is_too_large(spark):
    ticks = busy_hour(spark)
    time = F.unix_micros("ts")
    blocks = W.cut_by_rows(ticks, ["asset"], time, W.DAY_MICROS, 100).select("asset", "_b", time.alias("t")).toPandas()
    sizes = blocks.groupby(["asset", "_b"]).size()
    assert len(blocks) == ticks.count() and sizes.max() <= 150
    for _, own in blocks.sort_values("t").groupby("asset"):
        assert own["_b"].is_monotonic_increasing and own.groupby("t")["_b"].nunique().max() == 1


@pytest.mark.parametrize("at", ["first", "last"])
def test_cuts_end_when_one_instant_holds_most_rows(spark, at):
    seconds = [0 if at == "first" else 900] * 500 + list(range(900))
    rows = [("A", T0 + dt.timedelta(seconds=s), float(i)) for i, s in enumerate(seconds)]
    ticks = spark.createDataFrame(rows, "asset string, ts timestamp, rate double")
    blocks = W.cut_by_rows(ticks, ["asset"], F.unix_micros("ts"), W.DAY_MICROS, 50).groupBy("_b").agg(F.count_distinct("ts").alias("times"), F.count("ts").alias("n"))
    assert all(r["n"] <= 75 or r["times"] == 1 for r in blocks.collect())


def test_busy_hours_give_the_same_answers_in_small_blocks(spark):
    ticks = busy_hour(spark)
    reach = 5 * 60 * 1_000_000

    def columns(w):
        return {"mean": F.avg("rate").over(w), "n": F.count(F.lit(1)).over(w)}

    whole, cut = (W.rolling_time(ticks, ["asset"], "ts", reach, columns, block_rows=rows) for rows in (10**9, 100))
    assert_rows_match(spark_rows(cut), spark_rows(whole))
    probes = ticks.select("asset", (F.col("ts") + F.expr("interval 7 seconds")).alias("target"))
    whole, cut = (W.next_at_or_after(probes, ticks, ["asset"], "target", "ts", "rate", block_rows=rows) for rows in (10**9, 100))
    assert_rows_match(spark_rows(cut), spark_rows(whole))
    whole, cut = (W.totals_until(probes, ticks, ["asset"], "target", "ts", "rate", block_rows=rows) for rows in (10**9, 100))
    assert_rows_match(spark_rows(cut), spark_rows(whole))
    order = ["ts", "rate"]
    whole, cut = (W.with_position(ticks, ["asset"], order, chunk_rows=rows) for rows in (10**9, 100))
    assert_rows_match(spark_rows(cut.select(*ticks.columns, W.POS)), spark_rows(whole.select(*ticks.columns, W.POS)))


def test_newest_rows_is_partial_top_k(spark):
    ticks = make_ticks(spark)
    plan = W.newest_rows(ticks, 60, ["asset"], ["ts", "rate"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_rolling_mean_matches_literal_fixture(spark):
    """Repeats kept and windows restarting per (day of month, hour), as the literal feature table."""
    rows = [
        ("A", dt.datetime(2024, 1, 4, 0, 58), 10.0, 1),
        ("A", dt.datetime(2024, 1, 4, 0, 59), 20.0, 2),
        ("A", dt.datetime(2024, 1, 4, 0, 59), 20.0, 3),
        ("A", dt.datetime(2024, 1, 4, 1, 0), 30.0, 4),
        ("A", dt.datetime(2024, 2, 4, 0, 0), 40.0, 5),
        ("A", dt.datetime(2024, 2, 4, 0, 2), 60.0, 6),
    ]
    df = spark.createDataFrame(rows, "asset string, ts timestamp, rate double, record_seq bigint")
    got = sorted(
        (r.rate, round(r.rolling_mean, 4), None if r.rolling_std is None else round(r.rolling_std, 4), r.target)
        for r in batch.rolling_features_literal_of(df, block_rows=2).collect()
    )
    want = sorted([
        (10.0, 10.0, None, 20.0), (20.0, 15.0, 7.0711, 20.0), (20.0, 16.6667, 5.7735, 40.0),
        (30.0, 30.0, None, None), (40.0, 22.5, 12.5831, 60.0), (60.0, 30.0, 20.0, None),
    ])
    assert got == want
    assert math.isclose(got[0][1], 10.0)


def test_hot_asset_is_split_into_bounded_blocks(spark):
    """One asset with half of all rows still yields groups of at most block size plus overlap."""
    rows = [("HOT", T0 + dt.timedelta(seconds=7 * i), 100.0 + (i % 13)) for i in range(3000)]
    rows += [(f"A{k}", T0 + dt.timedelta(seconds=60 * i), 50.0 + i) for k in range(10) for i in range(300)]
    ticks = spark.createDataFrame(rows, "asset string, ts timestamp, rate double")
    block = 250
    blocked = W.row_blocks(W.with_position(ticks, ["asset"], ["ts", "rate"]), 30, 1, block)
    sizes = {(r.asset, r[W.BLOCK]): r["count"] for r in blocked.groupBy("asset", W.BLOCK).count().collect()}
    assert max(sizes.values()) <= block + 31
    assert len([k for k in sizes if k[0] == "HOT"]) >= 3000 // block
    got = batch.rolling_features_of(ticks, ["asset"], ["ts", "rate"], block).select(
        "asset", "ts", "rate", "rolling_mean", "rolling_std", "target"
    )
    w = Window.partitionBy("asset").orderBy("ts", "rate")
    want = ticks.select(
        "asset", "ts", "rate", F.avg("rate").over(w.rowsBetween(-30, 0)),
        F.stddev_samp("rate").over(w.rowsBetween(-30, 0)), F.lead("rate", 1).over(w),
    )
    assert_rows_match(spark_rows(got), spark_rows(want))


def test_rolling_join_reads_decoded_rows(spark, data_root):
    """Both sides of the join use the stored rows, so no record is decoded a second time."""
    joined = batch.rolling_join_literal(spark, f"{data_root}/sf0.001")
    assert "parseJson" not in joined._jdf.queryExecution().executedPlan().toString()
