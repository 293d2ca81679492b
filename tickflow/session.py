"""Session settings the operators rely on, and the shared work folder.

All calendar columns (date, hour, day of month) are UTC, so the session time
zone is pinned to UTC.  Per-asset top-k views keep up to 10,080 rows per
asset; raising ``spark.sql.optimizer.windowGroupLimitThreshold`` above that
lets Catalyst plan them as a partial top-k before the shuffle, so a hot asset
ships at most k rows per map task instead of its whole history.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.errors.exceptions.base import SparkNoSuchElementException
from pyspark.sql import SparkSession

# Largest per-asset top-k used by the views (a "week" of minute ticks) plus
# the 30-row look-back of the rolling mean.
TOP_K_LIMIT = 10_080 + 30

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Deals records to this many partitions before they are decoded; without it they are decoded as read.
DECODE_PARTITIONS = "spark.tickflow.decodePartitions"

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    The operators that run Python on executors (pandas UDFs and stateful
    stream functions) import it there.  The package is zipped and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    target = os.path.join(tempfile.mkdtemp(prefix="tickflow-code-"), "tickflow.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the library depends on; returns the same session."""
    ship_package(spark)
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    current = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if current < TOP_K_LIMIT:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(TOP_K_LIMIT))
    return spark


def decode_partitions(spark: SparkSession) -> int | None:
    """The number of partitions in which to decode records, if the session sets one."""
    try:
        return int(spark.conf.get(DECODE_PARTITIONS))
    except SparkNoSuchElementException:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session with neither set gets a fresh private folder,
    which is then recorded in the session so later calls agree.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="tickflow-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint folder at the shared folder when it has none."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a named job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
