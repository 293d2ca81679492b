"""What was known when, and the ticks as a regular series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import common

MINUTE_MICROS = 60 * 1_000_000


def revisions(arrivals: DataFrame) -> DataFrame:
    """Versions of the rate of each ``(asset, ts)``, from ticks with the time each record arrived.

    Only a rate's first arrival counts, so a rate that is delivered again stays replaced.
    """
    first = arrivals.groupBy("asset", "ts", "rate").agg(F.min("arrived_at").alias("known_from"))
    versions = Window.partitionBy("asset", "ts").orderBy("known_from", "rate")
    return first.select(
        "asset", "ts", "rate",
        F.row_number().over(versions).alias("version"),
        "known_from",
        F.lead("known_from").over(versions).alias("replaced_at"),
    )


def quote_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every rate that a quote time has carried, with when it became known and when it was replaced."""
    return revisions(common.tick_records(spark, root, keep=["arrived_at"]))


def known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The one rate per ``(asset, ts)`` that counted at ``moment``, from the revision history."""
    at = F.lit(moment)
    current = (F.col("known_from") <= at) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > at))
    return history.where(current).select("asset", "ts", "rate")


def minute_series(ticks: DataFrame, reach_seconds: int = 300) -> DataFrame:
    """The newest tick of each asset at every whole minute, unless it is older than ``reach_seconds``.

    Of the ticks that reach the same first minute only the newest can count, so they are
    reduced before each is copied to the minutes it reaches.  Work is shared out by minute,
    so no task holds a whole asset.
    """
    time = F.unix_micros("ts")
    newest = F.max(F.struct("ts", "rate")).alias("_tick")
    reached = ticks.groupBy("asset", F.ceil(time / MINUTE_MICROS).alias("_first")).agg(newest).select("asset", "_first", "_tick.*")
    last = F.floor((time + reach_seconds * 1_000_000) / MINUTE_MICROS)
    # A reach of under a minute may end before the next whole minute.
    minutes = reached.where(F.col("_first") <= last).select("asset", "ts", "rate", F.explode(F.sequence("_first", last)).alias("_minute"))
    return (
        minutes.groupBy("asset", "_minute")
        .agg(newest)
        .select("asset", F.timestamp_seconds(F.col("_minute") * 60).alias("minute"), "_tick.rate", F.col("_tick.ts").alias("tick_ts"))
    )


def regular_minute_series(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One row per asset and minute with the newest rate of the last five minutes; longer gaps stay gaps."""
    return minute_series(common.ticks(spark, root, table))
