"""Readers for the input tables, each with a declared schema.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of files).  The
schema is declared rather than inferred so a scan never samples the data and
only the referenced columns are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import configure, decode_partitions


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table by name with its declared schema."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Deal the rows of a scan over the partitions that ``spark.tickflow.decodePartitions`` asks for.

    Decoding JSON is the costliest step of the ingest jobs, and a table stored as one large
    row group would otherwise be decoded by one task.  Without the setting, which suits
    tables of many files, nothing is moved.  With ``key`` (a near-unique id) rows are
    hashed on it, which stays deterministic on retry without the local sort that a
    round-robin deal needs.
    """
    partitions = decode_partitions(df.sparkSession)
    if not partitions:
        return df
    return df.repartition(partitions, key) if key else df.repartition(partitions)


# Quote texts take about a kilobyte a row while they are sorted.
ROWS_PER_TASK = 100_000
ROWS_WORTH_A_TASK = 10_000

# Quote texts repeat themselves, so the fastest level already makes them many times smaller.
GZIP_TEXT = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def by_range(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Deal rows to tasks by ranges of ``keys``, about ``ROWS_PER_TASK`` to each at most.

    The number of partitions is always given.  Without it Spark merges partitions up to a size
    that it measures on compressed rows, and quote texts are many times larger in memory.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(1, min(usual, n_rows // ROWS_WORTH_A_TASK), n_rows // ROWS_PER_TASK)
    return df.repartitionByRange(partitions, *keys)


def quote_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_records")


def poll_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poll_responses")


def tick_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_log")


def projection_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "projection_log")


def kernel_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kernel_grid")


def archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw archive of JSON lines in nested folders (``raw/YYYY/MM/DD/HH``)."""
    configure(spark)
    return (
        spark.read.schema(schemas.ARCHIVE_LINES)
        .option("recursiveFileLookup", "true")
        .text(path)
    )
