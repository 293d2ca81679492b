import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, v int, block int, row string"


def plain(rows, every=50):
    """Positives and negatives of every anchor from the full list of its scores."""
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = np.array([[math.floor(256 * float(np.float32(x))) for x in r[1]] for r in rows], np.int64)
    out = []
    for anchor, label, scores in ((r[0], r[2], vectors @ v) for r, v in zip(rows, vectors) if r[0] % every == 0):
        near = sorted((-int(s), r[0], r[2] == label) for s, r in zip(scores, rows) if r[0] != anchor)
        for p, positive in [(-s, i) for s, i, same in near if same][:5]:
            fit = [(-s, i) for s, i, same in near if not same and 50 * p <= -100 * s <= 95 * p][:3]
            out += [(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"wave_anchors": 3, "task_rows": 100}])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_match_a_plain_search(spark, data_root, folder, limits):
    vectors = spark.read.parquet(os.path.join(data_root, folder, "embeddings.parquet"))
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in vectors.collect()]
    found = hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0, **limits)
    assert sorted(map(tuple, found.collect())) == plain(rows) != []


def test_awkward_vectors(spark):
    dice = np.random.default_rng(4)
    rows = [(i, (dice.normal(size=6) + (i % 4 == 0)).tolist(), i % 4) for i in range(3000)]
    rows += [(i, rows[50][1], i % 2) for i in range(3000, 6000)]
    rows += [(None, rows[0][1], 1), (7000, None, 1), (7050, [], 1), (7100, rows[0][1], None), (7150, [None] * 6, 2), (7200, [float("nan")] * 6, 2)]
    rows += [(7250, [0.0] * 6, 1), (7300, [-1.0] * 6, 9)]
    table = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], COLUMNS)
    assert sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 50 == 0).collect())) == plain(rows)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []


def test_far_blocks_are_not_read(spark):
    """Zone maps leave out the blocks whose scores are outside every window."""
    far = [(i, [100.0 * (i % 8 == k) for k in range(8)], i % 8 // 4) for i in range(0, 40_000)]
    table = spark.createDataFrame([(*r, 1, 2, "x") for r in far], COLUMNS)
    blocks = hard_negatives.write_blocks(
        hard_negatives.quantized(table, "embedding", 256, F.col("vec_id"), F.col("label"), F.lit(True).alias("anchor")), 5000
    )
    zones = hard_negatives.zone_maps(blocks)
    own = blocks.where("vec_id = 8").toArrow()
    vector = hard_negatives.matrix_of(own["v"]).astype(float)
    window = np.array([[1]]), np.array([[1 << 40]])
    none = np.zeros((1, 1), np.int64)
    wave = hard_negatives.Wave(own["row"].to_numpy(), np.array([8]), np.array([0]), vector, True, 3, *window, none, none)
    low, high, labels = (zones.toArrow()[c] for c in ("low", "high", "label"))
    bounds = hard_negatives.matrix_of(low).astype(float), hard_negatives.matrix_of(high).astype(float)
    reached = wave.reach(slice(0, 1), *bounds, labels.to_numpy(), wave.low)
    assert 0 < reached.sum() < zones.count() / 3


def test_waves_stay_within_their_limit(spark):
    """A part with many anchors is searched in several waves, and small parts share one."""
    sizes = {0: 2, 1: 3, 2: 25, 3: 4, 4: 1}
    rows = [(part, (part << 33) + n) for part, size in sizes.items() for n in range(size)]
    waves = hard_negatives.plan_waves(spark.createDataFrame(rows, "part long, row long"), 10)
    held = [[row for _, row in rows if first <= row <= last] for first, last in waves]
    assert sum(held, []) == [row for _, row in rows]
    assert max(map(len, held)) <= 10 and len(held) <= 6


def test_long_vectors_come_in_smaller_waves(spark):
    dice = np.random.default_rng(5)
    rows = [(i, dice.normal(size=40).tolist(), i % 3) for i in range(600)]
    table = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], COLUMNS)
    assert sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 5 == 0, wave_values=2000).collect())) == plain(rows, 5)


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.indices((1 << bits,) * dims).reshape(dims, -1).T
        place = hard_negatives.hilbert(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()
