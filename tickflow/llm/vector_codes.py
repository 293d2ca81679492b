"""Compresses vectors to short codes: product quantisation, with cover trees for the k-means steps.

Every vector is cut into parts, and each part is replaced by the number of the nearest
entry in that part's codebook.  Lloyd's rounds improve the codebooks: assign every part
to its nearest entry, then move each entry to the mean of its parts.

All arithmetic is on integers, so reruns and other partitionings agree to the last digit.
Each task builds one cover tree for each part of the vectors it reads, and the trees are saved
once.  A node covers all its points within a radius, and its children halve it.  If one
entry is nearer to the centre than any other by more than twice the radius, it is the
nearest for the whole subtree, whose sum follows from two cumulative sums.  Only the
points of leaves that stay ambiguous are compared one by one.

Defined results: rows without a vector (null or empty), or with null or non-finite
components, are left out.  With fewer rows than entries the codebooks are smaller.
Repeated rows count as often as they occur.  Extra columns are ignored, and an
empty table gives an empty result.  Vectors must have one length, a multiple of the
number of parts, and components below 65,536; others raise an error.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import broadcast_if_small, saved
from tickflow.session import configure

SCALE = 4096
FLOAT_EXACT, INT_EXACT = 1 << 23, 1 << 28


def quantized(vectors: DataFrame, vector_column: str, scale: int, *columns) -> DataFrame:
    """The given columns and ``v``, the vector with components floor(scale * x); rows without a usable vector go."""
    vector = F.col(vector_column)
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(vector.isNotNull() & usable).select(
        *columns, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")
    )


def matrix_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix; lists of different lengths raise an error."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def expand(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    n = ends - starts
    return np.repeat(starts - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())


def squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances from every point to every entry, exact for components that ``CoverTree`` accepts."""
    small = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) < FLOAT_EXACT
    points, entries = points.astype(float if small else int), entries.astype(float if small else int)
    apart = (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)
    return apart.astype(np.int64)


class CoverTree:
    """Points in an order in which every node is a range, with the nodes of all levels.

    Children of a node with radius r cover their points within r / 2, and their centres
    are more than r / 2 apart.  A node with at most ``leaf`` points is not divided.
    """

    def __init__(self, points: np.ndarray, leaf: int = 32):
        if np.abs(points).max(initial=0) >= INT_EXACT:
            raise ValueError("vector components are too large to be compared exactly")
        self.order = np.arange(len(points))
        levels, first = [], 1
        start, end, centre = np.array([0]), np.array([len(points)]), np.array([0])
        while len(start):
            inside, node = expand(start, end), np.repeat(np.arange(len(start)), end - start)
            apart = self.distances(points, self.order[inside], centre[node])
            radius = np.maximum.reduceat(apart, np.r_[0, np.cumsum(end - start)[:-1]])
            divided = (radius > 0) & (end - start > leaf)
            chosen = divided[node]
            inside, node, apart = inside[chosen], node[chosen], apart[chosen]
            child, centres = self.cover(points, self.order[inside], node, apart, centre, radius / 2)
            sorting = np.argsort(child, kind="stable")
            self.order[inside] = self.order[inside[sorting]]
            sizes = np.bincount(child, minlength=len(centres))
            # Children are numbered by node, so they fill the places of their nodes in order.
            begins = inside[np.cumsum(sizes) - sizes] if len(sizes) else np.empty(0, int)
            children = np.bincount(node[sorting][np.cumsum(sizes) - sizes], minlength=len(start)) if len(sizes) else np.zeros(len(start), int)
            last = first + np.cumsum(children)
            levels.append((start, end, centre, radius, last - children, last))
            first += len(centres)
            start, end, centre = begins, begins + sizes, centres
        self.start, self.end, centre, self.radius, self.first, self.last = map(np.concatenate, zip(*levels))
        self.centres, self.points = points[centre], points[self.order]
        self.sums = np.r_[np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, 0)]

    @staticmethod
    def distances(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(((points[a] - points[b]).astype(float) ** 2).sum(1))

    def cover(self, points, members, node, apart, centre, reach) -> tuple[np.ndarray, np.ndarray]:
        """The child of every member, numbered by node, and the centres of the children.

        The node's centre takes the members within reach.  The first member left is the
        next centre, and so on, for all nodes at once.
        """
        turn, chosen = np.zeros(len(members), int), np.zeros(len(members), int)
        chosen[:] = centre[node]
        left, number = np.flatnonzero(apart > reach[node]), 0
        while len(left):
            number += 1
            new = np.flatnonzero(np.diff(node[left], prepend=-1))
            nearest = np.repeat(members[left[new]], np.diff(np.r_[new, len(left)]))
            turn[left], chosen[left] = number, nearest
            left = left[self.distances(points, members[left], nearest) > reach[node[left]]]
        _, at, child = np.unique(node * (number + 1) + turn, return_index=True, return_inverse=True)
        return child, chosen[at]

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges (start, end) of points with their nearest entry; the lower number wins a tie."""
        found, open_ = [], np.array([0])
        while len(open_):
            apart = squares(self.centres[open_], entries)
            nearest = apart.argmin(1)
            ways = np.sort(np.c_[np.sqrt(apart), np.full(len(open_), np.inf)], 1)
            # The small share left out of the second distance covers rounding.
            sure = (self.radius[open_] == 0) | (ways[:, 0] + 2 * self.radius[open_] < ways[:, 1] * (1 - 1e-9))
            found.append((self.start[open_[sure]], self.end[open_[sure]], nearest[sure]))
            open_ = open_[~sure]
            leaves = self.first[open_] == self.last[open_]
            single = expand(self.start[open_[leaves]], self.end[open_[leaves]])
            found.append((single, single + 1, squares(self.points[single], entries).argmin(1)))
            open_ = expand(self.first[open_[~leaves]], self.last[open_[~leaves]])
        return tuple(map(np.concatenate, zip(*found)))

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For every entry the sum of its points' components, and last their number."""
        start, end, entry = self.assign(entries)
        total = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        np.add.at(total, entry, np.c_[self.sums[end] - self.sums[start], end - start])
        return total

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point, in the points' first order, and the squared distance to it."""
        start, end, entry = self.assign(entries)
        code = np.empty(len(self.order), np.int64)
        code[self.order[expand(start, end)]] = np.repeat(entry, end - start)
        points = np.empty_like(self.points)
        points[self.order] = self.points
        return code, ((points - entries[code]) ** 2).sum(1)


def plant(vectors: DataFrame, parts: int, tree_rows: int, tree_values: int = 4_000_000) -> DataFrame:
    """Saved rows of (ids, labels, trees): cover trees, one for each part, over about ``tree_rows`` vectors.

    Long vectors come in fewer rows, so that these hold about ``tree_values`` components.
    """

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def finish() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            trees = [CoverTree(part) for part in np.split(matrix_of(table["v"]), parts, axis=1)]
            one = [pa.ListArray.from_arrays([0, len(table)], table[c].combine_chunks()) for c in ("vec_id", "label")]
            return pa.RecordBatch.from_arrays([*one, pa.array([pickle.dumps(trees)], pa.binary())], ["ids", "labels", "trees"])

        for batch in filter(len, batches):
            rows = max(1, min(tree_rows, tree_values // len(batch["v"][0])))
            for start in range(0, len(batch), rows):
                waiting.append(batch.slice(start, rows))
                if sum(map(len, waiting)) >= rows:
                    yield finish()
                    waiting = []
        if waiting:
            yield finish()

    kinds = [vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")]
    return saved(vectors.mapInArrow(build, f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, trees binary"))


def next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of the parts nearest to it, rounded down; unused entries stay."""

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for planted in batch["trees"]:
                total = np.stack([t.totals(c) for t, c in zip(pickle.loads(planted.as_py()), codebooks)])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for row in trees.mapInArrow(totals, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums.flat[row["cell"]] = row["total"]
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def compress(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    tree_rows: int = 20_000,
) -> tuple[DataFrame, np.ndarray]:
    """Rows of (vec_id, label, code, error), and the codebooks as integers by part, entry and position.

    The codebooks start as the parts of the ``entries`` vectors with the smallest ids.
    """
    usable = quantized(vectors, vector_column, SCALE, F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).collect()
    width = len(first[0]["v"]) // parts if first else 0
    codebooks = np.array([r["v"] for r in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    trees = plant(usable, parts, tree_rows)
    for _ in range(rounds):
        codebooks = next_codebooks(trees, codebooks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, planted in zip(batch["ids"], batch["labels"], batch["trees"]):
                codes, errors = zip(*(t.codes(c) for t, c in zip(pickle.loads(planted.as_py()), codebooks)))
                text = np.stack(codes, 1).astype(np.uint8).tobytes().hex()
                code = pa.array([text[at : at + 2 * parts] for at in range(0, len(text), 2 * parts)])
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, code, pa.array(sum(errors))], ["vec_id", "label", "code", "error"])

    kinds = [usable.schema[c].dataType.simpleString() for c in ("vec_id", "label")]
    return trees.mapInArrow(encode, f"vec_id {kinds[0]}, label {kinds[1]}, code string, error long"), codebooks


def compress_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every embedding, the summed error of its label, and a digest of the codebooks."""
    codes, codebooks = compress(configure(spark).read.parquet(f"{sf_dir}/embeddings.parquet"))
    codes = saved(codes)
    sums = saved(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(broadcast_if_small(sums, sums.count()), F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
