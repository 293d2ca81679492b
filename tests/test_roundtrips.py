"""Round trips: quotes encode and decode, tick logs export and read back, archives re-ingest."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tickflow.functions.quotes import encode_quote
from tickflow.operators import rollups as R
from tickflow.operators import ticks as T
from tickflow.plans import batch, common, ingest, streams

from .helpers import assert_rows_match, spark_rows


def test_encoded_quotes_decode_to_the_same_ticks(spark, data_root):
    ticks = common.ticks(spark, os.path.join(data_root, "sf0.001")).select("asset", "ts", "rate", "seq")
    records = ticks.select(
        F.col("seq").alias("record_seq"), F.lit(dt.datetime(2025, 5, 1)).cast("timestamp").alias("arrived_at"),
        encode_quote(F.col("asset"), F.col("ts"), F.col("rate")).alias("data"),
    )
    back = T.distinct_ticks(T.tick_records(records)).select("asset", "ts", "rate", "seq")
    assert_rows_match(spark_rows(back), spark_rows(ticks), rel=0)


def test_single_digit_days_and_edge_rates_round_trip(spark):
    rows = [("A", dt.datetime(2025, 2, 4, 0, 40), 1017.185), ("B", dt.datetime(2025, 12, 31, 23, 59, 59), 2.0),
            ("C", dt.datetime(2025, 3, 1), 12345678.5), ("D", dt.datetime(2025, 3, 1), 0.000123)]
    df = spark.createDataFrame(rows, "asset string, ts timestamp, rate double")
    records = df.select(F.lit(1).cast("bigint").alias("record_seq"), F.col("ts").alias("arrived_at"),
                        encode_quote(F.col("asset"), F.col("ts"), F.col("rate")).alias("data"))
    back = T.tick_records(records).select("asset", "ts", "rate")
    assert_rows_match(spark_rows(back), spark_rows(df), rel=0)


def test_fused_and_joined_statistics_agree(spark, data_root):
    ticks = T.with_calendar(common.ticks(spark, os.path.join(data_root, "odd")))
    fused = R.daily_stats(ticks).select("asset", "date", "mean_rate", "max_rate", "min_rate")
    joined = R.joined_stats(ticks, ["asset", "date"]).select("asset", "date", "mean_rate", "max_rate", "min_rate")
    assert_rows_match(spark_rows(fused), spark_rows(joined))


def test_tick_log_export_reads_back(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "logs")
    exported = ingest.tick_log_export(spark, root, out)
    back = ingest.read_tick_logs(spark, out)
    assert_rows_match(spark_rows(back), spark_rows(exported.select("asset", "ts", "rate")), rel=0)
    header = spark.read.text(out).where(~F.col("value").rlike(r"^\d{4}-\d{2}-\d{2} ")).count()
    assert header == 0


def test_archive_reingest_gives_the_tick_table(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch_dir, "archive-run")
    streams.stream_raw_archive(spark, root, out=out)
    again = ingest.archive_ticks(spark, os.path.join(out, "archive")).select("asset", "ts", "rate")
    want = common.ticks(spark, root).select("asset", "ts", "rate")
    assert_rows_match(spark_rows(again), spark_rows(want), rel=0)


def test_chronological_orders_oldest_first(spark, data_root):
    view = batch.high_low_view(spark, os.path.join(data_root, "sf0.001")).where("grain = 'day'")
    rows = R.chronological(view).select("asset", "period").collect()
    for a, b in zip(rows, rows[1:]):
        assert (a.asset, a.period) <= (b.asset, b.period)
