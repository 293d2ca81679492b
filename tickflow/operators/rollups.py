"""Daily and hourly mean / high / low per asset.

Each view is one ``groupBy().agg()``: mean, max and min come from the same
partial aggregation, so there is one shuffle and no join between separate
aggregates.  Means are unweighted over the rows given: pass distinct ticks for
the standard views, or every tick-giving record for the literal views where
repeats keep their weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ticks import with_calendar


NEWEST_HOURS = 24


def _stats(rate: str = "rate"):
    return [
        F.avg(rate).alias("mean_rate"),
        F.max(rate).alias("max_rate"),
        F.min(rate).alias("min_rate"),
    ]


def daily_stats(ticks: DataFrame, keys: list[str] | None = None, count_as: str | None = None) -> DataFrame:
    """One row per ``(*keys, date)``; ``count_as`` names an optional row count."""
    keys = keys if keys is not None else ["asset"]
    counted = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    return (
        with_calendar(ticks)
        .groupBy(*keys, "date")
        .agg(*counted, *_stats())
    )


def hourly_stats_all(ticks: DataFrame, keys: list[str] | None = None, count_as: str = "n_ticks") -> DataFrame:
    """One row per ``(*keys, date, hour)`` with a row count and the statistics."""
    keys = keys if keys is not None else ["asset"]
    return (
        with_calendar(ticks)
        .groupBy(*keys, "date", "hour")
        .agg(F.count(F.lit(1)).alias(count_as), *_stats())
    )


def newest_hours(hourly: DataFrame, k: int = NEWEST_HOURS, keys: list[str] | None = None) -> DataFrame:
    """The ``k`` newest non-empty hours per asset, by date then hour descending."""
    keys = keys if keys is not None else ["asset"]
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc(), F.col("hour").desc())
    return hourly.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def hourly_stats(ticks: DataFrame, k: int = NEWEST_HOURS, keys: list[str] | None = None, count_as: str | None = None) -> DataFrame:
    """Statistics of each asset's ``k`` newest non-empty hours."""
    hourly = hourly_stats_all(ticks, keys, count_as or "_n")
    out = newest_hours(hourly, k, keys)
    return out if count_as else out.drop("_n")


def periods_back(df: DataFrame, order: list[str], keys: list[str] | None = None, name: str = "period") -> DataFrame:
    """Number rows 0 for the newest, then -1, -2, ... within each key."""
    keys = keys if keys is not None else ["asset"]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn(name, (1 - F.row_number().over(w)).cast("int"))


def joined_stats(ticks: DataFrame, keys: list[str], rate: str = "rate") -> DataFrame:
    """Mean, max and min as three separate aggregates joined on ``keys``.

    This is the literal form of the views (one aggregate per statistic, then
    inner equi-joins).  It returns the same rows as one ``agg`` but costs
    three aggregations and two joins, so the views use the fused form; this
    one is kept to check that the two agree.
    """
    mean = ticks.groupBy(*keys).agg(F.avg(rate).alias("mean_rate"))
    high = ticks.groupBy(*keys).agg(F.max(rate).alias("max_rate"))
    low = ticks.groupBy(*keys).agg(F.min(rate).alias("min_rate"))
    return mean.join(high, keys).join(low, keys)


def chronological(df: DataFrame, keys: list[str] | None = None, period: str = "period") -> DataFrame:
    """Order a periods-back view oldest first within each key, for charting."""
    keys = keys if keys is not None else ["asset"]
    return df.orderBy(*keys, period)
