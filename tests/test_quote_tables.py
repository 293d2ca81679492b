"""Normalised quote tables, polls that fill gaps in the stream, and the next-tick model."""

import os

import numpy as np
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tickflow.functions.quotes import json_string
from tickflow.operators import ticks as T
from tickflow.plans import common, ingest

from .helpers import assert_rows_match, spark_rows


def test_joined_tables_give_back_every_rate(spark, data_root, scratch_dir):
    for sf in ("sf0.001", "odd"):
        root, out = os.path.join(data_root, sf), os.path.join(scratch_dir, sf)
        ingest.relational_quote_tables(spark, root, out)
        quotes, rates, currencies, notices = (spark.read.parquet(os.path.join(out, t)) for t in ingest.QUOTE_TABLES)
        columns = ["asset", "ts", "source", "disclaimer", "currency", "rate"]
        joined = rates.join(quotes, "quote_id").join(currencies, "currency").join(notices, "notice_id", "left").select(columns)
        entries = T.currency_entries(common.records(spark, root)).withColumns(
            {name: json_string(F.col("_v"), f"$.{name}") for name in ("source", "disclaimer")}
        )
        assert_rows_match(spark_rows(joined), spark_rows(entries.select(columns).distinct()))
        assert quotes.join(notices, "notice_id", "left_anti").where("notice_id IS NOT NULL").isEmpty()


def test_texts_of_quotes_are_grouped_without_sorting(spark, data_root, scratch_dir, monkeypatch):
    """An aggregated text would make Spark sort all rows, so only the few names of currencies may need it."""
    plans, write = [], DataFrameWriter.parquet

    def kept(writer, path, *args, **kwargs):
        plans.append((os.path.basename(path), writer._df._jdf.queryExecution().sparkPlan().toString()))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", kept)
    ingest.relational_quote_tables(spark, os.path.join(data_root, "sf0.001"), scratch_dir)
    made = {name: plan for name, plan in plans if name in ingest.QUOTE_TABLES}
    assert made.keys() == set(ingest.QUOTE_TABLES)
    assert not [name for name in ("quotes", "rates", "notices") if "SortAggregate" in made[name]]
    first = [line for line in made["currencies"].splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in first and "SortAggregate" not in first


def test_backfilled_stream_misses_nothing(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    missed = ingest.poll_backfill(spark, root, os.path.join(scratch_dir, "out"))
    ticks = T.tick_records(missed, "payload", ["poll_id"]).select("asset", "ts", "rate", "poll_id")
    assert_rows_match(spark_rows(ticks), spark_rows(missed.drop("payload")))
    for folder in ("stream", "archive"):
        assert_rows_match(
            spark_rows(ingest.archive_ticks(spark, os.path.join(scratch_dir, "out", folder)).select("asset", "ts", "rate")),
            spark_rows(missed.select("asset", "ts", "rate")),
        )
    records = common.records(spark, root)
    sent = missed.select(
        (-F.col("poll_id")).alias("record_seq"), F.lit("").alias("shard_key"), F.col("ts").alias("arrived_at"),
        F.lit("").alias("archive_key"), F.col("payload").alias("data"),
    )
    filled = os.path.join(scratch_dir, "filled")
    records.unionByName(sent).write.parquet(os.path.join(filled, "quote_records.parquet"))
    spark.read.parquet(os.path.join(root, "poll_responses.parquet")).write.parquet(os.path.join(filled, "poll_responses.parquet"))
    assert ingest.poll_backfill(spark, filled).isEmpty()
