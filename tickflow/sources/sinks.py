"""Writers for rejects, tick logs and published views.

Every writer is a distributed ``DataFrameWriter`` call; nothing is collected
to the driver.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Replace the reject output (records that gave no tick, with payloads)."""
    rejects.write.mode("overwrite").parquet(path)


def write_tick_logs(lines: DataFrame, path: str) -> None:
    """Append ``line`` texts under one folder per asset (``asset=CODE``), no header.

    ``lines`` needs ``asset``, ``ts`` and ``line``.  Rows are range-partitioned
    on (asset, ts): each task writes a contiguous, time-ordered slice, so files
    number about one per task, and a large asset still spreads over many tasks.
    """
    (
        lines.repartitionByRange("asset", "ts")
        .sortWithinPartitions("asset", "ts")
        .select("asset", "line")
        .write.mode("append")
        .partitionBy("asset")
        .text(path)
    )


def newest_begun(begun: Callable[[int], bool]) -> int:
    """The last of the blocks 0, 1, ... that a growing store has begun, found by doubling and then halving a range."""
    low, high = 0, 1
    while begun(high):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if begun(middle) else (low, middle)
    return low


def new_run_id() -> str:
    """Sortable id of one publishing run: UTC time, then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ") + "-" + uuid.uuid4().hex[:8]


def publish_views(spark: SparkSession, views: dict[str, DataFrame], root: str) -> str:
    """Write each view whole under a new run folder, then record the run.

    Readers only see runs listed in ``<root>/_runs``, which is appended after
    every view has been written, so a failed run is never visible and a
    reader never mixes views of two runs.  Returns the run id.
    """
    run_id = new_run_id()
    for name, df in views.items():
        df.write.mode("overwrite").parquet(os.path.join(root, run_id, name))
    spark.createDataFrame(
        [(run_id, sorted(views))], "run_id string, views array<string>"
    ).coalesce(1).write.mode("append").parquet(os.path.join(root, "_runs"))
    return run_id


def latest_run(spark: SparkSession, root: str) -> str:
    """Id of the newest complete publishing run under ``root``."""
    runs = spark.read.schema("run_id string, views array<string>").parquet(os.path.join(root, "_runs"))
    row = runs.agg(F.max("run_id").alias("run_id")).first()
    if row is None or row["run_id"] is None:
        raise FileNotFoundError(f"no published run under {root}")
    return row["run_id"]


def read_view(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """Load a published view by name from the newest (or the given) run."""
    run_id = run_id or latest_run(spark, root)
    return spark.read.parquet(os.path.join(root, run_id, name))
