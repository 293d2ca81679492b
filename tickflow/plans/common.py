"""Inputs shared by the jobs: decoded records and the USD tick set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ticks as T
from ..session import run_dir
from ..sources import tables
from ..sources.tick_table import TickTable


def staged(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet to the shared folder.

    Use it for rows that several writes or passes read: the work before them runs
    once, each reader gets only its columns, and a lost executor costs a re-read.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def decoded_once(records: DataFrame, payload: str, keep: list[str]) -> DataFrame:
    """Records decoded a single time: ``keep``, ``asset, ts, rate``, and for rejects ``reason, payload``."""
    rejected = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    decoded = T.decode_records(records, payload, keep)
    return staged(decoded.select(*keep, "asset", "ts", F.col("usd_rate").alias("rate"), "reason", rejected), "decoded")


def records(spark: SparkSession, root: str) -> DataFrame:
    """The raw quote records, spread over the cluster for decoding."""
    return tables.spread(tables.quote_records(spark, root), "record_seq")


def tick_records(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """Every record giving a USD tick, repeats kept."""
    return T.tick_records(records(spark, root), keep=keep)


def ticks(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Distinct USD ticks ``asset, ts, rate, seq``: from the tick table at ``table``, or else decoded from the records."""
    if table:
        return TickTable(spark, table).ticks().select("asset", "ts", "rate", "seq")
    return T.usd_ticks(records(spark, root))


def newest_ticks(spark: SparkSession, root: str, table: str | None, k: int, counted: str = "n_ticks") -> DataFrame:
    """Ticks that include every asset's newest ``k``, or with ``n_hours`` those of its newest ``k`` hours.

    From a tick table only the dates that can hold them are read.  A busy asset needs few
    dates, so an asset's older rows in dates that only quieter assets need are dropped early.
    """
    if not table:
        return ticks(spark, root)
    stored = TickTable(spark, table)
    days = staged(stored.days_holding_newest(k, counted), "newest-days")
    rows = stored.ticks(r["date"] for r in days.select("date").distinct().collect())
    return rows.join(days, ["asset", "date"], "left_semi").select("asset", "ts", "rate", "seq")
