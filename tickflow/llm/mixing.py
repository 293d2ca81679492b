"""Mixes sources to target weights with a low-discrepancy schedule.

The words of each source, with its documents in shuffled order, are cut into blocks
of equal length.  The schedule is a row of slots.  Slot k looks up the k-th multiple
of the golden ratio, modulo one, in the sources' cumulative weights.  The r-th slot of
a source takes its r-th block, and starts over once all blocks are used.  So any
stretch of the mix has nearly the target weights.

A source takes exactly its target, rounded to whole words: its last slot may be short,
and the few slots that the points leave out come at the end.

Defined results: null texts have no words and are never taken; a null source is a
source of its own and comes last.  Repeated rows are separate documents.  Extra
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickflow.llm.common import free_name, read_documents, saved, whole_text

GOLDEN = (5**0.5 - 1) / 2
WEIGHTS = (5.0, 2.0, 1.0)
CHUNK = 1 << 16


@dataclass(frozen=True)
class Source:
    """A source with its words in the corpus and in the mix."""

    name: str | None
    size: int
    target: float

    @property
    def quota(self) -> int:
        return round(self.target)

    def blocks(self, block_words: int) -> int:
        return -(-self.size // block_words)

    def slots(self, block_words: int) -> int:
        passes, rest = divmod(self.quota, max(1, self.size))
        return passes * self.blocks(block_words) + -(-rest // block_words)


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``most`` times a source's size goes to the others."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        rest = total - sum(targets[i] for i in range(len(sizes)) if i not in free)
        weight = sum(weights[i] for i in free)
        for i in free:
            targets[i] = rest * weights[i] / weight
        over = {i for i in free if targets[i] > most * sizes[i]}
        if not over:
            break
        for i in over:
            targets[i] = float(most * sizes[i])
        free -= over
    return targets


def word_count(text: Column) -> Column:
    """The number of words in every whole text."""

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(t.split()) for t in texts], dtype="int64")

    return count(text.cast("binary"))


def measure(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """One small row per document: row, doc_id, text_key, source and size in words."""
    text = whole_text(text_column)
    return saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("doc_id"),
            F.xxhash64(text).alias("text_key"),
            F.col(source_column).cast("string").alias("source"),
            word_count(text).alias("size"),
        )
    )


def plan_sources(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> list[Source]:
    """Sources in code point order, null last, with their targets."""
    found = [(r["source"], r["size"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    found.sort(key=lambda s: (s[0] is None, (s[0] or "").encode()))
    own = [weights[i % len(weights)] for i in range(len(found))]
    targets = share_out([n for _, n in found], own, share * sum(n for _, n in found), most)
    return [Source(name, size, target) for (name, size), target in zip(found, targets)]


def schedule(spark: SparkSession, sources: list[Source], block_words: int) -> DataFrame:
    """The slots of the mix in order: slot, source_no, and first and last word of the block taken."""
    needed = np.array([s.slots(block_words) for s in sources])
    edges = np.cumsum(needed) / max(1, needed.sum())

    @pandas_udf("int")
    def source_at(slot: pd.Series) -> pd.Series:
        points = (slot.to_numpy() + 1) * GOLDEN % 1.0
        return pd.Series(np.minimum(np.searchsorted(edges, points, "right"), len(edges) - 1), dtype="int32")

    total = int(needed.sum())
    slots = saved(spark.range(total).select(F.col("id").alias("slot"), source_at("id").alias("source_no")))
    slots = slots.withColumn("chunk", F.floor(F.col("slot") / CHUNK))
    sizes = slots.groupBy("source_no", "chunk").count()
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("source_no", "chunk").orderBy("slot")
    ranked = slots.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["source_no", "chunk"])
    ranked = ranked.select("slot", "source_no", (F.col("rank") + F.col("before")).alias("rank"))

    given = {r["source_no"]: r["n"] for r in sizes.groupBy("source_no").agg(F.sum("count").alias("n")).collect()}
    short = [(i, given.get(i, 0), int(n) - 1) for i, n in enumerate(needed) if given.get(i, 0) < n]
    missing = spark.createDataFrame(short, "source_no int, first long, last long").select(
        "source_no", F.explode(F.sequence("first", "last")).alias("rank")
    )
    ranked = ranked.unionByName(missing.select(F.lit(total).cast("long").alias("slot"), "source_no", "rank"))

    rows = [(i, s.size, s.quota, s.blocks(block_words)) for i, s in enumerate(sources)]
    limits = spark.createDataFrame(rows, "source_no int, words long, quota long, blocks long").where("quota > 0")
    taken = ranked.join(limits, "source_no").selectExpr(
        "slot", "source_no", "words", "quota", "rank div blocks AS pass", f"(rank % blocks) * {block_words} AS first"
    )
    last = F.least(F.col("first") + block_words, "words", F.col("quota") - F.col("pass") * F.col("words"))
    return taken.select("slot", "source_no", "first", last.alias("last")).where("first < last")


def shuffled(sizes: DataFrame, sources: list[Source], seed: int) -> DataFrame:
    """Each document's first and last word in its source's shuffled order.

    Documents are ordered within segments of the hash range, and the segments' totals
    are added up, so no task orders a whole source.
    """
    names = [(i, s.name) for i, s in enumerate(sources)]
    numbers = F.broadcast(sizes.sparkSession.createDataFrame(names, "source_no int, name string"))
    segments = max(1, sizes.count() // 5_000)
    order = F.xxhash64("doc_id", "text_key", F.lit(seed))
    dealt = sizes.join(numbers, F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "source_no", "size", order.alias("order"), F.pmod(order, F.lit(segments)).alias("segment")
    )
    totals = dealt.groupBy("source_no", "segment").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source_no").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0))).drop("total")
    upto = Window.partitionBy("source_no", "segment").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("upto", F.sum("size").over(upto)).join(offsets, ["source_no", "segment"])
    end = F.col("upto") + F.col("before")
    return placed.select("row", "source_no", (end - F.col("size")).alias("start"), end.alias("end"))


def mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 1024,
    seed: int = 11,
) -> DataFrame:
    """How much of each document the mix takes, and the slot at which it first appears."""
    spark = docs.sparkSession
    sizes = measure(docs, id_column, text_column, source_column)
    sources = plan_sources(sizes, weights, share, most)
    slots = schedule(spark, sources, block_words)
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))
    pieces = shuffled(sizes, sources, seed).where("end > start").withColumn("block", F.explode(blocks))
    pieces = pieces.withColumn("first", F.col("block") * block_words)
    words = F.least("end", "last") - F.greatest("start", "first")
    taken = (
        pieces.join(slots, ["source_no", "first"])
        .select("row", "slot", words.alias("words"))
        .where("words > 0")
        .groupBy("row")
        .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    )
    rows = [(s.name, s.size, s.target) for s in sources]
    targets = F.broadcast(spark.createDataFrame(rows, "name string, source_size long, target double"))
    return (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("name")))
        .join(taken, "row", "left")
        .select("doc_id", "text_key", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")
    )


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2, 1 in turn and no text is used more than twice."""
    return mix(read_documents(spark, sf_dir).select("doc_id", "text", "source")).drop("text_key")


def repeat_by_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The whole rows, each as often as the mix takes it: not at all, once or twice.

    A document at the edge of its source's share is taken wholly or not at all,
    whichever is nearer.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    wanted = mix(docs, id_column, text_column, source_column).where("size > 0").groupBy("doc_id", "text_key")
    wanted = saved(wanted.agg(F.max(copies).alias("copies")).where("copies > 0"))
    key, times = free_name(docs.columns, "text_key"), free_name(docs.columns, "copy")
    rows = docs.withColumn(key, F.xxhash64(whole_text(text_column)))
    same = rows[id_column].eqNullSafe(wanted["doc_id"]) & (rows[key] == wanted["text_key"])
    joined = rows.join(wanted, same).withColumn(times, F.explode(F.sequence(F.lit(1), wanted["copies"])))
    return joined.select(*[rows[c] for c in docs.columns])
