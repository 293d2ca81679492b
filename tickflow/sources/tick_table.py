"""The stored tick table: versions of dates, so that readers never see a half-written one.

Each write adds new folders and then one row to ``_versions``, which makes the written dates
current.  Until then, and after a failed write, readers see the table as it was.  A table
opened once keeps showing the versions of that moment.

    ticks/version=V/date=D/   the ticks of a date, sorted by asset and time
    days/version=V/           count, hours with ticks, mean, high and low per asset and date
    _versions/block=B/        version, the dates it replaced, and whether it replaced the whole table

The first write of a block repeats what is current, so a table opens by one block of at most
``FOLD_AFTER`` writes, however many came before.

The day summaries answer daily statistics directly.  They also tell which dates can hold
an asset's newest rows, so recent-history views open only those.

One job may write at a time.  Folders of replaced dates stay until the deployment's
retention removes them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.ticks import distinct_ticks, with_calendar
from ..session import configure
from .sinks import newest_begun, new_run_id

TICK_COLUMNS = ["asset", "ts", "rate", "seq", "date", "month", "day", "hour"]
DAYS = "asset string, date date, n_ticks bigint, n_hours int, mean_rate double, max_rate double, min_rate double, version string"
VERSIONS = "version string, dates array<date>, whole boolean"
FOLD_AFTER = 50


class TickTable:
    """The table at ``path`` as it is now; a folder without one is an empty table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = configure(spark), path
        self.versions: dict[dt.date, str] = {}
        self.block = newest_begun(lambda block: not self._log(block).isEmpty())
        for row in self._log(self.block).orderBy("version").collect():
            if row["whole"]:
                self.versions = {}
            self.versions.update(dict.fromkeys(row["dates"], row["version"]))

    def _log_folder(self, block: int) -> str:
        return os.path.join(self.path, "_versions", f"block={block}")

    def _log(self, block: int) -> DataFrame:
        try:
            return self.spark.read.schema(VERSIONS).parquet(self._log_folder(block))
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], VERSIONS)

    def _make_current(self, version: str, dates: list[dt.date], whole: bool) -> None:
        """Add a write to the log, as one file, so that readers see all of it or nothing."""
        rows, block = [(version, dates, whole)], self.block
        if len(self._log(block).inputFiles()) >= FOLD_AFTER:
            block += 1
            held: dict[str, list[dt.date]] = {}
            for date, earlier in self.versions.items():
                held.setdefault(earlier, []).append(date)
            rows = [(earlier, held[earlier], False) for earlier in sorted(held)] + rows
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(self._log_folder(block))

    def ticks(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """The ticks of all dates, or of those given; no other date's folder is opened."""
        wanted = sorted(self.versions if dates is None else self.versions.keys() & set(dates))
        if not wanted:
            return self.spark.createDataFrame([], schemas.TICK_TABLE)
        root = os.path.join(self.path, "ticks")
        folders = [os.path.join(root, f"version={self.versions[d]}", f"date={d}") for d in wanted]
        reader = self.spark.read.schema(f"{schemas.TICK_TABLE}, version string").option("basePath", root)
        return reader.parquet(*folders).select(*TICK_COLUMNS)

    def days(self) -> DataFrame:
        """One row per asset and date: ``n_ticks``, ``n_hours`` and the mean, high and low rate."""
        if not self.versions:
            return self.spark.createDataFrame([], DAYS).drop("version")
        root = os.path.join(self.path, "days")
        folders = [os.path.join(root, f"version={v}") for v in sorted(set(self.versions.values()))]
        current = self.spark.createDataFrame(sorted(self.versions.items()), "date date, version string")
        days = self.spark.read.schema(DAYS).option("basePath", root).parquet(*folders)
        return days.join(F.broadcast(current), ["date", "version"], "left_semi").drop("version")

    def days_holding_newest(self, k: int, counted: str = "n_ticks") -> DataFrame:
        """The (asset, date) pairs that can hold an asset's newest ``k`` ticks, or with ``n_hours`` its newest hours."""
        newer = Window.partitionBy("asset").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
        before = self.days().withColumn("_newer", F.coalesce(F.sum(counted).over(newer), F.lit(0)))
        return before.where(F.col("_newer") < k).select("asset", "date")

    def replace(self, ticks: DataFrame, whole: bool = True) -> TickTable:
        """Write distinct ticks as the new content of the table, or of just the dates they have.

        Rows are range-partitioned on (date, asset, ts), so each task writes a contiguous slice,
        and a busy date spreads over several tasks.
        """
        version = new_run_id()
        folder = os.path.join(self.path, "ticks", f"version={version}")
        (
            with_calendar(ticks)
            .select(*TICK_COLUMNS)
            .repartitionByRange("date", "asset", "ts")
            .sortWithinPartitions("date", "asset", "ts", "rate")
            .write.partitionBy("date")
            .parquet(folder)
        )
        written = self.spark.read.schema(schemas.TICK_TABLE).parquet(folder)
        days = written.groupBy("asset", "date").agg(
            F.count(F.lit(1)).alias("n_ticks"),
            F.expr("bit_count(bit_or(shiftleft(1, hour)))").alias("n_hours"),
            F.avg("rate").alias("mean_rate"),
            F.max("rate").alias("max_rate"),
            F.min("rate").alias("min_rate"),
        )
        folder = os.path.join(self.path, "days", f"version={version}")
        days.write.parquet(folder)
        dates = [r["date"] for r in self.spark.read.schema(DAYS).parquet(folder).select("date").distinct().collect()]
        self._make_current(version, dates, whole)
        return TickTable(self.spark, self.path)

    def unknown(self, ticks: DataFrame) -> DataFrame:
        """The given ticks that the table lacks, or holds with a larger ``seq``; ``known`` tells the two apart."""
        dates = [r["date"] for r in ticks.select(F.to_date("ts").alias("date")).distinct().collect()]
        stored = self.ticks(dates).select("asset", "ts", "rate", F.col("seq").alias("_stored"))
        joined = ticks.join(stored, ["asset", "ts", "rate"], "left").withColumn("known", F.col("_stored").isNotNull())
        return joined.where(~F.col("known") | (F.col("seq") < F.col("_stored"))).drop("_stored")

    def merge(self, unknown: DataFrame) -> TickTable:
        """Add what ``unknown`` returned: only the dates it touches are read and written again."""
        dates = [r["date"] for r in unknown.select(F.to_date("ts").alias("date")).distinct().collect()]
        if not dates:
            return self
        both = self.ticks(dates).select("asset", "ts", "rate", "seq").unionByName(unknown.select("asset", "ts", "rate", "seq"))
        return self.replace(distinct_ticks(both, seq="seq"), whole=False)
