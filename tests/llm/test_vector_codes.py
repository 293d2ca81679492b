import hashlib
import math
import os

import numpy as np
import pytest

from tickflow.llm import vector_codes

COLUMNS = "vec_id long, embedding array<float>, label int, v int, ids int, trees string"


def plain(rows, rounds=6, entries=16, parts=8):
    """Product quantisation by its definition: every part is compared with every entry."""
    rows = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = np.array([[math.floor(4096 * float(np.float32(x))) for x in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    start = sorted(range(len(rows)), key=lambda i: rows[i][0])[:entries]
    books = [vectors[start, p].copy() for p in range(parts)]

    def assign():
        apart = [((vectors[:, p, None] - books[p][None]) ** 2).sum(2) for p in range(parts)]
        return [a.argmin(1) for a in apart], sum(a.min(1) for a in apart)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for entry in set(codes[p].tolist()):
                own = vectors[codes[p] == entry, p]
                books[p][entry] = own.sum(0) // len(own)
    codes, errors = assign()
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    sums = {}
    for r, e in zip(rows, errors.tolist()):
        sums[r[2]] = sums.get(r[2], 0) + e
    return sorted((r[0], "".join(f"{c[i]:02x}" for c in codes), int(errors[i]), sums[r[2]], digest) for i, r in enumerate(rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_match_plain_quantisation(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    assert sorted(map(tuple, vector_codes.compress_embeddings(spark, path).collect())) == plain(rows)


def test_awkward_vectors(spark, scratch_dir):
    dice = np.random.default_rng(3)
    rows = [(i, dice.normal(size=16).tolist(), i % 3) for i in range(200)]
    rows += [(i, rows[7][1], None) for i in range(200, 500)]
    rows += [(i, [float(i % 2)] * 16, 1) for i in range(500, 600)]
    rows += [(600, None, 1), (601, [], 1), (602, [None] + [1.0] * 15, 2), (603, [float("nan")] * 16, 2), (604, [float("-inf")] * 16, 2)]
    rows += [(605, [3000.0] * 16, 2), (5, rows[5][1], 2)]
    table = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], COLUMNS)
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert sorted(map(tuple, vector_codes.compress_embeddings(spark, scratch_dir).collect())) == plain(rows)


def test_few_and_no_vectors(spark):
    few = [(i, [float(i)] * 8, None) for i in (3, 1, 2)]
    codes, books = vector_codes.compress(spark.createDataFrame([(*r, 1, 2, "x") for r in few], COLUMNS))
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == [(1, "00" * 8, 0), (2, "01" * 8, 0), (3, "02" * 8, 0)]
    assert books.shape == (8, 3, 1)
    assert vector_codes.compress(spark.createDataFrame([], COLUMNS))[0].collect() == []


def test_trees_decide_whole_subtrees():
    """Far groups of points are assigned without looking at each point."""
    dice = np.random.default_rng(1)
    points = np.concatenate([dice.integers(0, 50, (1000, 4)) + far for far in (0, 10_000, 50_000)])
    tree = vector_codes.CoverTree(points)
    entries = np.array([[0] * 4, [10_000] * 4, [50_000] * 4])
    start, end, entry = tree.assign(entries)
    assert len(start) < 20 and (end - start).sum() == len(points)
    code, error = tree.codes(entries)
    assert (code == np.repeat([0, 1, 2], 1000)).all() and (error == ((points - entries[code]) ** 2).sum(1)).all()
    for a, b, first, last, radius, centre in zip(tree.start, tree.end, tree.first, tree.last, tree.radius, tree.centres):
        assert np.sqrt(((tree.points[a:b] - centre) ** 2).sum(1)).max() <= radius + 1e-9
        assert first == last or (tree.start[first], tree.end[last - 1]) == (a, b)
