"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import configure, ensure_checkpoint_dir

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder; any store that Spark can read will do."""
    return configure(spark).read.parquet(f"{sf_dir}/documents.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the cluster's shared checkpoint folder.

    Use it for small derived tables that several jobs read: a lost executor then
    costs a re-read instead of a second pass over the texts.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int, limit: int = 100_000) -> DataFrame:
    """Mark a table of ``rows`` small rows to be sent to every task, unless it has more than ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def whole_text(column: str) -> Column:
    """The text, with null counting as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def free_name(columns: Iterable[str], wanted: str) -> str:
    """A column name that does not clash with the given ones, in any letter case."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def only_rows(docs: DataFrame, wanted: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One whole row of ``docs`` for every (doc_id, text_key) in ``wanted``.

    ``text_key`` is the text's 64-bit hash.  Rows that repeat both are reduced to one.
    """
    key = free_name(docs.columns, "text_key")
    rows = docs.withColumn(key, F.xxhash64(whole_text(text_column)))
    repeated = saved(rows.groupBy(F.col(id_column).alias("doc_id"), F.col(key).alias("text_key")).count().where("count > 1"))

    def joined(keys: DataFrame) -> DataFrame:
        return rows.join(keys, rows[id_column].eqNullSafe(keys["doc_id"]) & (rows[key] == keys["text_key"]), "left_semi")

    if repeated.isEmpty():
        return joined(wanted).drop(key)
    same = wanted["doc_id"].eqNullSafe(repeated["doc_id"]) & (wanted["text_key"] == repeated["text_key"])
    once = joined(wanted.join(repeated, same, "left_anti"))
    return once.unionByName(joined(wanted.join(repeated, same, "left_semi")).dropDuplicates([id_column, key])).drop(key)
