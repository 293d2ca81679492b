"""Exact deduplication with an extendible-hash index on shared files.

A text's 64-bit hash is its key, and a bucket owns a range of keys.  The directory starts
with 32 buckets and doubles while a bucket holds more distinct texts than fit one task.
Every row goes to the task that owns its bucket.  There the texts of one key form a chain
and are compared byte by byte, so two texts with one hash stay apart.  The task writes one
entry for each distinct text, and the index files hold the entries in bucket order.

A text with very many copies would fill its bucket's task.  Such keys are known from the
counts, and their rows are merged where they are read.

Defined results: null counts as the empty text.  Of equal texts the row with the
largest id stays; null ids come last.  Repeated rows (same id, same text) count
in the group's size and are returned once.  Extra columns are ignored or, in
``keep_distinct``, carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import broadcast_if_small, read_documents, saved, whole_text
from tickflow.session import run_dir

FIRST_DEPTH, MAX_DEPTH = 5, 20


def split_buckets(cells: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int]]:
    """The bucket of every directory slot, as (slot, first slot of its bucket).

    ``cells`` counts the texts per slot of a directory of ``2 ** depth`` slots.
    An overfull bucket is halved until it fits or owns a single slot.
    """
    done, todo = [], [(0, 1 << depth)]
    while todo:
        start, width = todo.pop()
        if width > 1 and sum(cells.get(i, 0) for i in range(start, start + width)) > capacity:
            todo += [(start, width // 2), (start + width // 2, width // 2)]
        else:
            done += [(slot, start) for slot in range(start, start + width)]
    return done


def slot_of(key: str, depth: int) -> Column:
    """The first ``depth`` bits of the key."""
    return F.shiftrightunsigned(F.col(key), 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The directory (slot, bucket) for a table of distinct ``key`` values, and its depth.

    It has at most ``2 ** MAX_DEPTH`` slots, so it can be sent to every task.  Beyond
    ``capacity`` texts for each of them, the buckets grow with the table.
    """
    total, depth = keys.count(), FIRST_DEPTH
    while depth < MAX_DEPTH and total > capacity << max(0, depth - 2):
        depth += 1
    cells = {r["slot"]: r["count"] for r in keys.groupBy(slot_of("key", depth).alias("slot")).count().collect()}
    first = 1 << (depth - FIRST_DEPTH)
    slots = []
    for start in range(0, 1 << depth, first):
        own = {slot - start: cells[slot] for slot in range(start, start + first) if slot in cells}
        slots += [(start + slot, start + bucket) for slot, bucket in split_buckets(own, depth - FIRST_DEPTH, capacity)]
    return keys.sparkSession.createDataFrame(slots, "slot long, bucket long"), depth


def write_index(rows: DataFrame, counts: DataFrame, capacity: int, many: int = 1000) -> DataFrame:
    """Write one entry per distinct text to shared files and return the entries.

    ``rows`` has key, text, id and row (what to keep of it), and ``counts`` the number of rows for
    each key.  An entry has the row with the largest id, and ``n``, the number of rows.  Keys
    with more than ``many`` rows are merged before they are sent to their bucket.
    """
    spark = rows.sparkSession
    directory, depth = build_directory(counts, capacity)

    def merged(same: DataFrame, *keys: str) -> DataFrame:
        return same.groupBy(*keys, "key", "text").agg(F.max_by("row", F.struct("id")).alias("row"), F.max("id").alias("id"), F.sum("n").alias("n"))

    often = saved(counts.where(F.col("count") > many).select("key"))
    often = broadcast_if_small(often, often.count())
    rows = rows.withColumn("n", F.lit(1).cast("long"))
    ready = rows.join(often, "key", "left_anti").unionByName(merged(rows.join(often, "key", "left_semi")), allowMissingColumns=True)
    owned = ready.withColumn("slot", slot_of("key", depth)).join(F.broadcast(directory), "slot").drop("slot").repartition("bucket")
    path = run_dir(spark, "text-index")
    # Rows already lie with their bucket, so comparing them moves no text again.
    merged(owned, "bucket").sortWithinPartitions("bucket", "key").write.parquet(path)
    return spark.read.parquet(path)


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = 20_000) -> DataFrame:
    """For every document the one that stays in its place: keep_id, group_size, kept, text_sha256."""
    text, doc_id = whole_text(text_column), F.col(id_column)
    digests = saved(docs.select(doc_id.alias("doc_id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("sha")))
    rows = docs.select(F.xxhash64(text).alias("key"), text.alias("text"), doc_id.alias("id"), F.lit(True).alias("row"))
    index = write_index(rows, saved(digests.groupBy("key").count()), capacity).select("key", "id", "n", F.sha2("text", 256).alias("sha"))
    return digests.distinct().join(index, ["key", "sha"]).select(
        "doc_id",
        F.col("id").alias("keep_id"),
        F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def keep_distinct(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = 20_000) -> DataFrame:
    """One whole row per distinct text, with all its columns; the largest id stays."""
    text = whole_text(text_column)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    rows = docs.select(F.xxhash64(text).alias("key"), text.alias("text"), F.col(id_column).alias("id"), whole.alias("row"))
    index = write_index(rows, saved(rows.groupBy("key").count()), capacity)
    return index.select(*[F.col("text" if c == text_column else f"row.`{c}`").alias(c) for c in docs.columns])


def deduplicate_exactly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact-copy groups of every document; of equal texts the largest doc_id stays."""
    return exact_groups(read_documents(spark, sf_dir).select("doc_id", "text"))
