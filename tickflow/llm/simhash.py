"""Near-duplicate detection on 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``radius`` bits are linked, and linked groups
are found exactly.  The search uses the generalised pigeonhole principle:

1. Bits that correlate over the corpus are grouped into partitions.
2. Each partition gets its own threshold (-1 leaves it out).  If the thresholds
   plus one add up to ``radius + 1``, every link lies within the threshold of some
   partition.  Dynamic programming picks the thresholds with the fewest candidates,
   estimated from how often each partition value occurs.
3. Fingerprints that share a partition value, or a value within the threshold, meet
   in a bucket, where all bits are compared.

Only distinct fingerprints enter the buckets, and a bucket returns a spanning forest
of its links, never all pairs.  A bucket with too many fingerprints for one task is
split by its other bits, again by the pigeonhole principle, so no link is lost.

Defined results: a text without words, or null, has fingerprint 0 and is linked like
any other.  Null ids belong to their group but never name it.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_digest

from tickflow.llm.common import only_rows, read_documents, saved, whole_text

BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACE = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a whole text's word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends)]
    hashes = b"".join([xxh64_digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1 :] or ends[-1:])])
    places = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + _BYTE_PLACE
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones > len(places)).tobytes(), "big", signed=True)


def fingerprint_of(text_column: str, shingle_words: int = 3) -> Column:
    """The fingerprint of every whole text."""

    @pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(whole_text(text_column).cast("binary"))


def bits_at(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The value of the chosen bits, packed into one number."""
    value = np.zeros(len(fingerprints), np.int64)
    for place, bit in enumerate(bits):
        value |= (fingerprints >> bit & 1) << place
    return value


def group_bits(fingerprints: DataFrame, parts: int) -> list[list[int]]:
    """Partition the bits so that bits which vary together share a partition."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["fp"].to_numpy()
            signs = ((values[:, None] >> np.arange(BITS) & 1) * 2 - 1).astype(np.float32)
            total += signs.T @ signs
        row, column = np.indices((BITS, BITS), np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.ravel())], ["a", "b", "n"])

    sums = fingerprints.mapInArrow(products, "a int, b int, n double").groupBy("a", "b").agg(F.sum("n").alias("n"))
    together = np.zeros((BITS, BITS))
    for row in sums.collect():
        together[row["a"], row["b"]] = abs(row["n"])
    np.fill_diagonal(together, 0)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        order = sorted(free)
        group = [max(order, key=lambda bit: together[bit, order].max())]
        free.remove(group[0])
        while len(group) < len(range(part, BITS, parts)):
            group.append(max(sorted(free), key=lambda bit: together[bit, group].sum()))
            free.remove(group[-1])
        groups.append(group)
    return groups


def near_values(width: int, distance: int) -> np.ndarray:
    """The bit masks that turn a value into all those at most ``distance`` bits away."""
    chosen = (c for k in range(distance + 1) for c in combinations(range(width), k))
    return np.array([sum(1 << bit for bit in c) for c in chosen], np.int64)


def allocate(counts: list[np.ndarray], radius: int) -> list[int]:
    """Thresholds, -1 or more per partition, that give the fewest candidate pairs.

    ``counts[i][v]`` is how many fingerprints have value ``v`` in partition ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for count in counts:
        width = len(count).bit_length() - 1
        values, cost = np.arange(len(count)), [0.0]
        for distance in range(radius + 1):
            masks = near_values(width, distance)
            pairs = sum(float(count @ count[values ^ mask]) for mask in masks)
            cost.append(pairs + float(count.sum()) * len(masks))
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for more, price in enumerate(cost[: radius + 2 - spent]):
                if total + price < step.get(spent + more, (np.inf,))[0]:
                    step[spent + more] = (total + price, [*chosen, more - 1])
        best = step
    return best[radius + 1][1]


def probe(fingerprints: DataFrame, groups: list[list[int]], radius: int) -> DataFrame:
    """Rows of (key, path, fp): the buckets in which each fingerprint looks for links."""
    width = [len(g) for g in groups]

    def values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, bits in enumerate(groups):
                value = bits_at(batch["fp"].to_numpy(), bits)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(value), part)), pa.array(value)], ["part", "value"])

    counts = [np.zeros(1 << w) for w in width]
    for row in fingerprints.mapInArrow(values, "part long, value long").groupBy("part", "value").count().collect():
        counts[row["part"]][row["value"]] = row["count"]
    masks = [near_values(w, t) if t >= 0 else [] for w, t in zip(width, allocate(counts, radius))]

    def buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch["fp"].to_numpy()
            for part, bits in enumerate(groups):
                for mask in masks[part]:
                    key = (bits_at(fps, bits) ^ mask) * len(groups) + part
                    yield bucket_rows(key, str(part), fps)

    return fingerprints.mapInArrow(buckets, "key long, path string, fp long")


def bucket_rows(key: np.ndarray, path: str, fps: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array([path] * len(fps)), pa.array(fps)], ["key", "path", "fp"])


def open_bits(groups: list[list[int]], path: str, radius: int) -> list[list[int]]:
    """The next partitions of a bucket: its bits that no step of the path has fixed yet."""
    for step in path.split("."):
        rest = [bit for i, group in enumerate(groups) if i != int(step) for bit in group]
        groups = [rest[i :: radius + 1] for i in range(radius + 1)]
    return groups


def split_buckets(buckets: DataFrame, groups: list[list[int]], radius: int) -> DataFrame:
    """Deal the fingerprints of overfull buckets to smaller ones that agree in more bits.

    Two linked fingerprints agree in at least one of ``radius + 1`` new partitions.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, fps = batch["key"].to_numpy(), batch["fp"].to_numpy()
            paths = np.array(batch["path"].to_pylist())
            for path in np.unique(paths):
                own = paths == path
                for part, bits in enumerate(open_bits(groups, path, radius)):
                    value = bits_at(fps[own], bits) * (radius + 1) + part + 1
                    mixed = (keys[own] ^ value * np.int64(0x1E3779B97F4A7C15)) * np.int64(0x3F58476D1CE4E5B9)
                    yield bucket_rows(mixed ^ mixed >> 31, f"{path}.{part}", fps[own])

    return buckets.mapInArrow(deal, "key long, path string, fp long")


def forest(fps: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected within one bucket, one per fingerprint at most."""
    left = np.unique(fps)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= radius
            if near.any():
                reached += list(left[near])
                yield from ((int(at), int(found)) for found in left[near])
                left = left[~near]


def links(fingerprints: DataFrame, radius: int = 3, bucket_limit: int = 5000) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all groups within ``radius`` bits."""
    # Partitions of 16 bits or fewer keep the counts of their values small.
    groups = group_bits(fingerprints, max(radius + 1, 4))
    buckets, done = saved(probe(fingerprints, groups, radius)), []
    for _ in range(BITS):
        large = saved(buckets.groupBy("key").count().where(F.col("count") > bucket_limit).select("key"))
        if large.isEmpty() or not open_bits(groups, buckets.first()["path"], radius)[-1]:
            break
        done.append(buckets.join(large, "key", "left_anti"))
        buckets = saved(split_buckets(buckets.join(large, "key", "left_semi"), groups, radius))
    for part in done:
        buckets = buckets.unionByName(part)

    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty(0, np.int64), np.empty(0, np.int64)

        def found(upto: int) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(keys[:upto])) + 1
            pairs = [p for own in np.split(fps[:upto], edges) if len(own) > 1 for p in forest(own, radius)]
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            fps = np.concatenate([fps, batch["fp"].to_numpy()])
            if len(keys):
                ended = int(np.searchsorted(keys, keys[-1]))
                yield found(ended)
                keys, fps = keys[ended:], fps[ended:]
        yield found(len(keys))

    dealt = buckets.select("key", "fp").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(connect, "a long, b long").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """The smallest member (root) of every node's connected group, by alternating stars.

    Every step hangs a node's larger, then its smaller neighbours under the smallest
    one, until only stars are left.  Neighbour lists are never gathered.
    """
    edges = saved(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = saved(small.where("a > b").distinct())
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("fp"), F.col("b").alias("root"))
        mark = now


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", radius: int = 3, shingle_words: int = 3) -> DataFrame:
    """Per row: doc_id, text_key, fp, the group's ``root`` and component_id, the smallest id that links can reach.

    The root is a fingerprint, so it tells groups apart even where ids are null or repeated.
    """
    prints = saved(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.xxhash64(whole_text(text_column)).alias("text_key"),
            fingerprint_of(text_column, shingle_words).alias("fp"),
        )
    )
    classes = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    roots = components(links(classes.select("fp"), radius))
    rooted = classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fp", "root", "component_id"), "fp")


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_groups(read_documents(spark, sf_dir).select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The whole rows, one for each near-duplicate group: the one with the smallest id."""
    groups = near_groups(docs, id_column, text_column)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row"))
    return only_rows(docs, saved(first.select("row.doc_id", "row.text_key")), id_column, text_column)
