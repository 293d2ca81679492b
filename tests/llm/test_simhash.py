import os
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import awkward, table
from tickflow.llm import simhash
from tickflow.llm.common import read_documents


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(fps, radius=3):
    """The smallest index that links can reach, for every fingerprint."""
    label = list(range(len(fps)))
    near = [np.flatnonzero(np.bitwise_count(fps ^ f) <= radius) for f in fps]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            least = min(label[j] for j in others)
            if least < label[i]:
                label[i], changed = least, True
    return label


def test_documents_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.find_near_duplicates(spark, folder).collect()}
    rows = sorted(tuple(r) for r in read_documents(spark, folder).select("doc_id", "text").collect())
    fps = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    groups = plain_groups(fps)
    assert found == {i: (f"{f:016x}", rows[g][0]) for (i, _), f, g in zip(rows, fps.tolist(), groups)}


@pytest.mark.parametrize("bucket_limit", [5000, 4])
def test_links_connect_what_brute_force_connects(spark, bucket_limit):
    """Clusters around a few centres, with some bits that never vary."""
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 40, 6, np.int64)
    flips = (np.int64(1) << rng.integers(0, 63, (400, 5))) * (rng.random((400, 5)) < 0.7)
    fps = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ centres[rng.integers(0, 6, 400)])
    df = spark.createDataFrame([(int(f),) for f in fps], "fp long")
    pairs = simhash.links(df, 3, bucket_limit)
    roots = {r["fp"]: r["root"] for r in simhash.components(pairs).collect()}
    found = [roots.get(int(f), int(f)) for f in fps]
    want = [int(fps[g]) for g in plain_groups(fps.view(np.uint64))]
    assert found == want


def test_thresholds_cover_the_radius():
    rng = np.random.default_rng(1)
    skewed = np.zeros(1 << 8)
    skewed[3] = 5000.0
    counts = [rng.multinomial(5000, np.ones(256) / 256).astype(float) for _ in range(3)] + [skewed]
    thresholds = simhash.allocate(counts, 3)
    assert sum(t + 1 for t in thresholds) == 4 and thresholds[3] == -1


def test_awkward_rows(spark):
    rows = simhash.near_groups(table(spark, awkward())).collect()
    assert len(rows) == len(awkward())
    groups = {(r["doc_id"], r["component_id"]) for r in rows}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (None, 4)} <= groups
    assert all(r["fp"] == np.int64(np.uint64(plain_fingerprint(t))) for r in rows for i, t, *_ in awkward() if i == r["doc_id"] and i)


def test_one_whole_row_of_each_group_stays(spark):
    docs = table(spark, [*awkward(), awkward()[3], awkward()[3]])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=str)
    assert ids.count(4) == 1 and ids.count(1) == 1 and 5 not in ids and 6 not in ids


@pytest.mark.parametrize("ids", [lambda i: None, lambda i: 7, lambda i: i])
def test_ids_do_not_decide_what_stays(spark, ids):
    texts = ["the old mill", "a quiet garden by the river", "open water", None, "the old mill", "99 red balloons go by"]
    kept = simhash.keep_one_per_group(table(spark, [(ids(i), t) for i, t in enumerate(texts)]))
    assert sorted(str(r["text"]) for r in kept.collect()) == sorted({str(t) for t in texts})


@pytest.mark.parametrize("radius", [0, 1, 5])
def test_other_radii(spark, radius):
    rng = np.random.default_rng(2)
    flips = (np.int64(1) << rng.integers(0, 63, (300, 4))) * (rng.random((300, 4)) < 0.6)
    fps = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ rng.integers(0, 1 << 62, 5, np.int64)[rng.integers(0, 5, 300)])
    pairs = simhash.links(spark.createDataFrame([(int(f),) for f in fps], "fp long"), radius)
    roots = {r["fp"]: r["root"] for r in simhash.components(pairs).collect()}
    assert [roots.get(int(f), int(f)) for f in fps] == [int(fps[g]) for g in plain_groups(fps.view(np.uint64), radius)]


def test_empty_table(spark):
    assert simhash.near_groups(table(spark, [])).count() == 0
    assert simhash.keep_one_per_group(table(spark, [])).count() == 0
