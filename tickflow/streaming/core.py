"""Structured Streaming building blocks: the quote stream, sinks keyed by batch, per-asset window state.

The stream source here is the file source over folders of quote-record
Parquet files; any streaming DataFrame with the quote-record columns works in
its place.  Sinks are ``foreachBatch`` writers that overwrite a folder named
after the micro-batch id, so a batch replayed after a failure replaces its own
output instead of adding to it, and the checkpoint makes a restarted query
resume after the last committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schemas
from ..session import configure
from ..sources.sinks import newest_begun
from ..sources.tables import GZIP_TEXT, by_range, spread


def _exact_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (the file source needs a pattern or a folder)."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def quote_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, deal: bool = True) -> DataFrame:
    """Stream of quote records from Parquet files at ``path`` (a file or a folder).

    Without ``deal`` the records stay as they are read, for jobs that deal them out themselves.
    """
    configure(spark)
    reader = spark.readStream.schema(schemas.QUOTE_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(_exact_glob(path))
    return spread(records, "record_seq") if deal else records


def batch_folder(out: str, batch_id: int) -> str:
    return os.path.join(out, f"batch_id={batch_id}")


def write_batch(df: DataFrame, out: str, batch_id: int, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Replace the output of one micro-batch (idempotent on replay)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "text":
        writer = writer.options(**GZIP_TEXT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_folder(out, batch_id))


def batch_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """The rows that another stream's ``write_batch`` has written and goes on writing."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


HOUR, DAY = "yyyyMMddHH", "yyyyMMdd"


def add_by_period(rows: DataFrame, path: str, batch_id: int, order: str) -> None:
    """Add a batch's rows to the folders of their ``period``; a busy period is written by several tasks."""
    dealt = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).repartitionByRange("period", order)
    dealt.write.mode("append").partitionBy("period").parquet(path)


def earlier_in_periods(rows: DataFrame, path: str, schema: str, batch_id: int) -> DataFrame:
    """What earlier batches added in the periods of these rows; the folders of other periods are not opened.

    A batch that is run again adds its rows again, so readers count equal rows once.
    """
    full = f"{schema}, batch_id bigint, period string"
    periods = sorted(r["period"] for r in rows.select("period").distinct().collect()) if batch_id else []
    folders = os.path.join(path, "period={" + ",".join(periods) + "}")
    try:
        found = rows.sparkSession.read.schema(full).option("basePath", path).parquet(folders)
    except AnalysisException:  # none of these periods has a folder
        found = rows.sparkSession.createDataFrame([], full)
    return found.where(F.col("batch_id") < batch_id).drop("batch_id")


def unseen(batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The batch's records that no earlier batch has handled, once each, with their arrival hour as ``period``.

    Copies of a record share ``arrived_at``, so only the earlier records of the arrival
    hours in this batch are read, whatever order the records come in.  The batch then
    adds its own records under ``seen`` with ``mark_seen``.

    The payloads move once: the records are dealt by arrival hour and number, which brings
    copies together and is the order in which an archive is written.
    """
    records = batch.withColumn("period", F.date_format("arrived_at", HOUR))
    if batch_id:
        records = records.join(earlier_in_periods(records, seen, "record_seq bigint", batch_id), ["record_seq", "period"], "left_anti")
    return by_range(records, batch.count(), "period", "record_seq").dropDuplicates(["period", "record_seq"])


def mark_seen(records: DataFrame, seen: str, batch_id: int) -> None:
    """Remember the batch's records by arrival hour; ``unseen`` has dealt them by it, so they are written as they lie."""
    rows = records.select("record_seq", "period", F.lit(batch_id).cast("bigint").alias("batch_id"))
    rows.write.mode("append").partitionBy("period").parquet(seen)


def run(
    stream: DataFrame,
    checkpoint: str,
    per_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` writer and a checkpoint.

    By default it processes everything available and stops; with
    ``processing_time`` it runs on that trigger until stopped.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def run_to_end(*args, **kwargs) -> StreamingQuery:
    q = run(*args, **kwargs)
    q.awaitTermination()
    return q


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each key from the newest micro-batch that wrote that key."""
    newest = batches.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return batches.join(newest, [*keys, "batch_id"], "left_semi")


class LatestRows:
    """The newest rows of every key that a stream has written.

    Batches are written in blocks of ``every``.  The first batch of a block folds all
    earlier ones into a snapshot of each key's newest rows, so readers open one snapshot and
    one block, however long the stream has run.  A snapshot counts from when its ``done`` row is
    written: after a stop before that, the previous snapshot and its block still hold everything,
    and the batch that runs again makes the new one.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, every: int = 50):
        self.spark, self.path, self.keys, self.every = spark, path, keys, every
        self.schema = f"{schema}, batch_id bigint"

    def _snapshot(self, block: int, part: str) -> str:
        return os.path.join(f"{self.path}_snapshots", f"block={block}", part)

    def _read(self, path: str, base: str) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).option("basePath", base).parquet(path)
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], self.schema)

    def _begun(self, block: int) -> bool:
        """Whether the block's snapshot is complete; the first block needs none."""
        try:
            return block == 0 or not self.spark.read.schema("id bigint").parquet(self._snapshot(block, "done")).isEmpty()
        except AnalysisException:
            return False

    def newest_block(self) -> int:
        return newest_begun(self._begun)

    def read(self, block: int | None = None) -> DataFrame:
        block = self.newest_block() if block is None else block
        own = os.path.join(self.path, f"block={block}")
        rows = self._read(own, own)
        if block:
            folded = self._snapshot(block, "rows")
            rows = rows.unionByName(self._read(folded, folded))
        return latest_per_key(rows, self.keys)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the output of one micro-batch (idempotent on replay)."""
        block = batch_id // self.every
        if not self._begun(block):
            self.read(block - 1).write.mode("overwrite").parquet(self._snapshot(block, "rows"))
            self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(self._snapshot(block, "done"))
        write_batch(rows, os.path.join(self.path, f"block={block}"), batch_id)


WINDOW_STATE = "ts array<bigint>, rate array<double>"
WINDOW_OUT = "asset string, ts array<bigint>, rate array<double>"


def to_micros(ts: pd.Series) -> list[int]:
    """Timestamps as microseconds since the epoch, whatever their pandas resolution or zone."""
    delta = pd.to_datetime(ts, utc=True) - pd.Timestamp(0, tz="UTC")
    return (delta // pd.Timedelta(microseconds=1)).astype("int64").tolist()


def merge_window(state: GroupState, chunks: Iterator[pd.DataFrame], k: int) -> tuple[list, list]:
    """Merge new ticks into the kept window: distinct, newest ``k`` by (ts, rate)."""
    if state.exists:
        old_ts, old_rate = state.get
        pairs = set(zip(old_ts, old_rate))
    else:
        pairs = set()
    for chunk in chunks:
        pairs.update(zip(to_micros(chunk["ts"]), chunk["rate"].astype(float).tolist()))
    kept = sorted(pairs, reverse=True)[:k]
    return [p[0] for p in kept], [p[1] for p in kept]


def partial_newest(ticks: DataFrame, k: int = 60) -> DataFrame:
    """Keep, within each input partition, only each asset's newest ``k`` distinct ticks.

    The newest ``k`` ticks of an asset overall are always among the newest
    ``k`` of some partition, so this exact map-side reduction bounds what a
    hot asset sends through the state shuffle to ``k`` rows per partition.
    """

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch])
            kept = rows.drop_duplicates().sort_values(["ts", "rate"]).groupby("asset", sort=False).tail(k)
        if kept is not None:
            yield kept

    return ticks.select("asset", "ts", "rate").mapInPandas(reduce, "asset string, ts timestamp, rate double")


def window_updates(ticks: DataFrame, k: int = 60) -> DataFrame:
    """Per asset, its newest ``k`` distinct ticks, emitted whenever the asset gets rows.

    State holds at most ``k`` ``(ts, rate)`` pairs per asset; a late tick
    counts when it ranks among the newest ``k`` by time.  Output arrays are
    newest first, times in microseconds.
    """

    def update(key, chunks, state: GroupState):
        ts, rate = merge_window(state, chunks, k)
        state.update((ts, rate))
        yield pd.DataFrame({"asset": [key[0]], "ts": [ts], "rate": [rate]})

    return partial_newest(ticks, k).groupBy("asset").applyInPandasWithState(
        update, WINDOW_OUT, WINDOW_STATE, "update", GroupStateTimeout.NoTimeout
    )


def window_positions(windows: DataFrame) -> DataFrame:
    """Explode window arrays (newest first) into ``asset, position, ts, rate`` rows."""
    return windows.select("asset", F.posexplode(F.arrays_zip("ts", "rate")).alias("_i", "_p")).select(
        "asset",
        (-F.col("_i")).cast("int").alias("position"),
        F.timestamp_micros(F.col("_p.ts")).alias("ts"),
        F.col("_p.rate").alias("rate"),
    )
