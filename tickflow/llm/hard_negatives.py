"""Mines hard negatives: rows of other labels that an anchor finds almost as near as its positives.

An anchor's positives are its nearest rows of the same label by inner product.  For each
positive, the negatives are the nearest rows of other labels within a window of scores,
given as percentages of the positive's score.

All candidate rows are written once, by label and along a Hilbert curve, as Parquet
blocks of 2,048 neighbouring rows.  A zone map keeps each block's smallest and
largest value in every dimension.  Interval arithmetic on it bounds the scores that a block
can give an anchor, and only blocks that can reach one of the windows are read.  A task
also skips blocks that can't improve on what it has already found for an anchor.

Anchors are sent to the tasks in waves of neighbouring anchors, so the candidates are never
shuffled, and no task or broadcast grows with the number of anchors.

Scores are exact: a component x counts as floor(256 * x).  Ties go to the smaller id.

Defined results: rows without an id, a label or a vector (null or empty), or with null or
non-finite components, take no part.  A row never pairs with one of its own id.  Rows that
repeat count as rows of their own.  Extra columns are ignored, and an empty table gives an
empty result.  Ids must be whole numbers and vectors of one length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickflow.llm.common import broadcast_if_small
from tickflow.llm.vector_codes import matrix_of, quantized
from tickflow.session import run_dir

SCALE = 256
BLOCK_BITS = 11
NOTHING = -np.iinfo(np.int64).max
FOUND = "anchor long, anchor_id long, positive_id long, positive_score long, id long, score long"


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of every cell along a Hilbert curve; rows hold coordinates of ``bits`` bits."""
    x = cells.T.copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for row in x:
            upper = row >> bit & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ row) & below)
            row ^= swapped
            x[0] ^= np.where(upper, below, swapped)
    for before, row in zip(x, x[1:]):
        row ^= before
    turned = np.zeros(len(cells), np.int64)
    for bit in range(1, bits):
        turned ^= (x[-1] >> bit & 1) * ((1 << bit) - 1)
    place = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for row in x ^ turned:
            place = place << 1 | row >> bit & 1
    return place


def write_blocks(rows: DataFrame, task_rows: int, curve_dims: int = 8, bits: int = 7) -> DataFrame:
    """The rows on shared storage in curve order, with their ``part``, ``block`` and ``row`` numbers.

    The curve runs through the dimensions that vary most.
    """
    spread = rows.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(
        F.variance("x").alias("variance"), F.min("x").alias("low"), F.max("x").alias("high"), F.count("x").alias("n")
    )
    ranges = spread.orderBy(F.desc("variance"), "at").limit(curve_dims).collect()
    at, low, high = (np.array([r[name] for r in ranges], np.int64) for name in ("at", "low", "high"))

    @pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        return pd.Series(hilbert(((np.stack(vectors)[:, at] - low) << bits) // (high - low + 1), bits))

    order = ["label", "curve", "vec_id"]
    parts = 1 + max((r["n"] for r in ranges), default=0) // task_rows
    dealt = rows.withColumn("curve", place("v")).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    path = run_dir(rows.sparkSession, "vector-blocks")
    # These ids number the rows of every partition from a multiple of 2 ** 33.
    numbered = dealt.drop("curve").withColumn("row", F.monotonically_increasing_id())
    numbered.withColumns({"block": F.shiftright("row", BLOCK_BITS), "part": F.shiftright("row", 33)}).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def zone_maps(blocks: DataFrame) -> DataFrame:
    """The smallest and largest value in every dimension for each block, and for each label in it."""
    values = blocks.select("block", "label", F.posexplode("v").alias("at", "x"))
    bounds = values.groupBy("block", "label", "at").agg(F.min("x").alias("low"), F.max("x").alias("high"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "low", "high")))
    zones = bounds.groupBy("block", "label").agg(ordered.alias("zone"))
    return zones.select("block", "label", F.col("zone.low").alias("low"), F.col("zone.high").alias("high"))


@dataclass
class Wave:
    """Anchors and the score windows in which each looks for its ``wanted`` nearest rows."""

    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    wanted: int
    low: np.ndarray
    high: np.ndarray
    positive_ids: np.ndarray
    positive_scores: np.ndarray

    def __post_init__(self) -> None:
        self.above, self.below = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)

    def reach(self, some: slice, low: np.ndarray, high: np.ndarray, labels: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Whether each anchor may find rows, scored ``least`` or more, in each zone."""
        most = self.above[some] @ high.T + self.below[some] @ low.T
        fewest = self.above[some] @ low.T + self.below[some] @ high.T
        inside = (most[:, None] >= least[some, :, None]) & (fewest[:, None] <= self.high[some, :, None])
        return inside.any(1) & ((self.labels[some, None] == labels) == self.same_label)


def slices(n: int, size: int = 1000) -> Iterator[slice]:
    return (slice(at, at + size) for at in range(0, n, size))


def nearest(wave: Wave, some: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids, by anchor and window, of the wanted rows among those of one block."""
    order = np.argsort(ids, kind="stable")
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    scores = (wave.vectors[some] @ vectors.T).astype(np.int64)
    allowed = ((wave.labels[some, None] == labels) == wave.same_label) & (wave.ids[some, None] != ids)
    # One number orders by score, then by the smaller id.
    ranked = np.where(allowed, (scores << BLOCK_BITS) + np.arange(len(ids))[::-1], NOTHING)
    best = []
    for low, high in zip(wave.low[some].T, wave.high[some].T):
        inside = np.where((scores >= low[:, None]) & (scores <= high[:, None]), ranked, NOTHING)
        if len(ids) > wave.wanted:
            inside = np.partition(inside, -wave.wanted, 1)[:, -wave.wanted :]
        best.append(np.pad(inside, ((0, 0), (wave.wanted - inside.shape[1], 0)), constant_values=NOTHING))
    best = np.stack(best, 1)
    return np.where(best == NOTHING, NOTHING, best >> BLOCK_BITS), ids[len(ids) - 1 - np.where(best == NOTHING, 0, best & (1 << BLOCK_BITS) - 1)]


def search(blocks: DataFrame, zones: DataFrame, wave: Wave) -> DataFrame:
    """The nearest rows in every window of every anchor, from the blocks that can hold them."""
    sent = blocks.sparkSession.sparkContext.broadcast(wave)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wave = sent.value
        for batch in batches:
            low, high = matrix_of(batch["low"]).astype(float), matrix_of(batch["high"]).astype(float)
            labels, needed = batch["label"].to_numpy(zero_copy_only=False), np.zeros(len(batch), bool)
            for some in slices(len(wave.ids)):
                needed[~needed] = wave.reach(some, low[~needed], high[~needed], labels[~needed], wave.low).any(0)
            yield pa.RecordBatch.from_arrays([batch["block"].filter(pa.array(needed))], ["block"])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wave = sent.value
        shape = (*wave.low.shape, wave.wanted)
        scores, found = np.full(shape, NOTHING), np.zeros(shape, np.int64)
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), matrix_of(batch["v"]).astype(float)
            labels, block = batch["label"].to_numpy(zero_copy_only=False), batch["block"].to_numpy()
            for own in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(block)) + 1) if len(batch) else []:
                low, high = vectors[own].min(0, keepdims=True), vectors[own].max(0, keepdims=True)
                mixed, least = np.unique(labels[own]), np.maximum(wave.low, scores.min(2))
                for some in slices(len(wave.ids)):
                    open_ = np.zeros(len(wave.ids[some]), bool)
                    for label in mixed:
                        open_ |= wave.reach(some, low, high, np.array([label]), least)[:, 0]
                    open_ = some.start + np.flatnonzero(open_)
                    if len(open_):
                        new = nearest(wave, open_, ids[own], labels[own], vectors[own])
                        both = [np.concatenate([old[open_], more], 2) for old, more in zip((scores, found), new)]
                        order = np.lexsort((both[1], -both[0]), axis=2)[:, :, : wave.wanted]
                        scores[open_], found[open_] = (np.take_along_axis(b, order, 2) for b in both)
        anchor, window, place = np.nonzero(scores != NOTHING)
        columns = [wave.rows[anchor], wave.ids[anchor], wave.positive_ids[anchor, window], wave.positive_scores[anchor, window]]
        columns += [found[anchor, window, place], scores[anchor, window, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in FOUND.split(", ")])

    chosen = zones.mapInArrow(choose, "block long").distinct()
    read = blocks.join(broadcast_if_small(chosen, zones.count()), "block", "left_semi")
    found = read.select("vec_id", "label", "v", "block").mapInArrow(scan, FOUND)
    order = Window.partitionBy("anchor", "positive_id", "positive_score").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wave.wanted)


def plan_waves(anchors: DataFrame, limit: int) -> list[tuple[int, int]]:
    """Ranges of rows, both ends included, that hold up to ``limit`` anchors each."""
    waves, size = [], limit
    parts = anchors.groupBy("part").agg(F.count("row").alias("n"), F.min("row").alias("first"), F.max("row").alias("last"))
    for part in parts.orderBy("part").collect():
        # So many rows hold no more anchors than that, whichever of them are anchors.
        end, n = part["last"] + 1, min(part["n"], limit)
        rows = limit if part["n"] > limit else end - part["first"]
        for first in range(part["first"], end, rows):
            if size + n > limit:
                waves.append((first, first))
                size = 0
            waves[-1] = (waves[-1][0], min(first + rows, end) - 1)
            size += n
    return waves


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    wave_anchors: int = 50_000,
    wave_values: int = 4_000_000,
    task_rows: int = 16_384,
) -> DataFrame:
    """Rows of (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` tells which rows of ``vectors`` to mine for, and ``window`` gives the lowest and
    highest score of a negative in per cent of the positive's.  A wave has up to ``wave_anchors``
    anchors, or fewer of long vectors, so that it has up to ``wave_values`` components.
    """
    columns = [F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"), is_anchor.alias("anchor")]
    usable = quantized(vectors, vector_column, SCALE, *columns).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    blocks = write_blocks(usable, task_rows)
    path = run_dir(vectors.sparkSession, "hard-negatives")
    zones_path = run_dir(vectors.sparkSession, "zone-maps")
    zone_maps(blocks).write.parquet(zones_path)
    zones, anchors = vectors.sparkSession.read.parquet(zones_path), blocks.where("anchor")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    width = (blocks.select(F.size("v")).first() or [1])[0]
    waves = plan_waves(anchors, max(1, min(wave_anchors, wave_values // width)))
    written = []
    for first, last in waves:
        own = anchors.where(F.col("row").between(first, last)).select("row", "vec_id", "label", "v").toArrow()
        if not len(own):
            continue
        ids, every = own["vec_id"].to_numpy(), np.zeros((len(own), 1), np.int64)
        base = own["row"].to_numpy(), ids, own["label"].to_numpy(), matrix_of(own["v"]).astype(float)
        if base[3].shape[1] * np.abs(base[3]).max() ** 2 >= 1 << 51:
            raise ValueError("vector components are too large for exact scores")
        near = search(blocks, zones, Wave(*base, True, positives, every + NOTHING, every - NOTHING, every, every))
        near = near.select("anchor", "rank", "id", "score").toArrow()
        at = np.argsort(base[0])[np.searchsorted(np.sort(base[0]), near["anchor"].to_numpy())], near["rank"].to_numpy() - 1
        positive_ids, scores, low, high = (np.full((len(own), positives), fill) for fill in (0, 0, 1, 0))
        positive_ids[at], scores[at] = near["id"].to_numpy(), near["score"].to_numpy()
        low[at], high[at] = -(-scores[at] * window[0] // 100), scores[at] * window[1] // 100
        found = search(blocks, zones, Wave(*base, False, negatives, low, high, positive_ids, scores))
        result = found.select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        written.append(f"{path}/wave={len(written)}")
        result.write.parquet(written[-1])
    spark = vectors.sparkSession
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
