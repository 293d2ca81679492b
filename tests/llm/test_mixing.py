import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import awkward, table
from tickflow.llm import mixing


def check_mix(rows):
    """Sources take their targets and no document is used more than twice."""
    sources = defaultdict(list)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sources[r["source_size"], r["target"]].append(r)
    for (size, target), own in sources.items():
        if sum(r["size"] for r in own) == size:
            assert sum(r["taken"] for r in own) == round(target)


def test_sources_take_their_targets(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = mixing.mix_documents(spark, folder).collect()
    check_mix(rows)
    total = sum(r["size"] for r in rows)
    assert abs(sum(r["taken"] for r in rows) - 1.5 * total) <= 20
    again = mixing.mix_documents(spark, folder).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_excess_is_shared_by_weight():
    assert mixing.share_out([100, 100, 100], [5, 2, 1], 450, 2) == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.share_out([0, 10], [5, 2], 15, 2) == [0, 15]
    assert mixing.share_out([], [], 0, 2) == []


def test_every_stretch_of_the_schedule_has_the_weights(spark):
    sources = [mixing.Source("a", 8000, 8000.0), mixing.Source("b", 4000, 3000.0), mixing.Source("c", 500, 1000.0)]
    slots = sorted((r["slot"], r["source_no"], r["first"], r["last"]) for r in mixing.schedule(spark, sources, 10).collect())
    assert sum(last - first for *_, first, last in slots) == 12_000
    for at in range(0, 1100, 100):
        counts = [sum(s[1] == i for s in slots[at : at + 100]) for i in range(3)]
        assert all(abs(n - share) <= 4 for n, share in zip(counts, (66.7, 25, 8.3)))


def test_awkward_rows(spark):
    rows = mixing.mix(table(spark, awkward()), block_words=7).collect()
    assert len(rows) == len(awkward())
    check_mix(rows)


def level_targets(sizes, weights, total, most):
    """Raise one level, at which each source takes its weight's worth, until the total is reached."""
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(most * n, level * w) for n, w in zip(sizes, weights)) < total else (low, level)
    return [min(most * n, high * w) for n, w in zip(sizes, weights)]


@pytest.mark.parametrize("block_words", [7, 1024])
def test_mix_matches_a_walk_word_by_word(spark, block_words):
    rng = random.Random(block_words)
    names = ["a", "b", "ü", None]
    rows = [(i, "word " * rng.randrange(40), "en", rng.choice(names + ["b"] * 3)) for i in range(80)]
    docs = table(spark, rows)
    order = {r[0]: r[1] for r in docs.select("doc_id", F.xxhash64("doc_id", F.xxhash64("text"), F.lit(5))).collect()}
    own = [sorted((r for r in rows if r[3] == name), key=lambda r: order[r[0]]) for name in names]
    walks = [[doc_id for doc_id, text, *_ in docs_of for _ in text.split()] for docs_of in own]
    sizes = [len(walk) for walk in walks]
    targets = level_targets(sizes, [5, 2, 1, 5], 1.5 * sum(sizes), 2)
    want = Counter(walk[at % len(walk)] for walk, target in zip(walks, targets) for at in range(round(target)))
    found = mixing.mix(docs, block_words=block_words, seed=5).collect()
    assert {r["doc_id"]: r["taken"] for r in found} == {i: want[i] for i, *_ in rows}
    assert {(r["source_size"], round(r["target"], 6)) for r in found} == {(n, round(t, 6)) for n, t in zip(sizes, targets)}


def test_whole_rows_are_repeated(spark):
    docs = table(spark, awkward())
    mixed = mixing.repeat_by_mix(docs)
    assert mixed.columns == docs.columns
    assert {r["text"] for r in mixed.collect()} <= {t for _, t, *_ in awkward() if t and t.strip()}


def test_empty_table(spark):
    assert mixing.mix(table(spark, [])).count() == 0
    assert mixing.repeat_by_mix(table(spark, [])).count() == 0
