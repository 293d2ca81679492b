import hashlib
import os
import re

import numpy as np
import pytest

from tests.llm.samples import awkward, table
from tickflow.llm import decontaminate
from tickflow.llm.common import read_documents


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(texts, items, window=10):
    """Per text: words, hit words, and the items found, by trying every window at every place."""
    owners = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            owners.setdefault(tuple(w[i : i + window]), set()).add(str(item))
    sizes, out = {len(w) for w in owners}, []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in owners:
                    hit |= set(range(i, i + n))
                    found |= owners[tuple(w[i : i + n])]
        out.append((len(w), hit, sorted(found)))
    return out


def test_documents_match_a_plain_search(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_documents(spark, folder).collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    found = {r["doc_id"]: r for r in decontaminate.find_benchmark_passages(spark, folder).collect()}
    for doc, (n, hit, ids) in zip(docs, plain([d["text"] for d in docs], [(i["item_id"], i["text"]) for i in items])):
        r = found[doc["doc_id"]]
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (n, len(hit), len(ids), digest, bool(hit))
        assert {i for s in r["spans"] for i in range(s["start"], s["end"])} == hit
    assert any(r["contaminated"] for r in found.values())


@pytest.mark.parametrize("sizes", [{}, {"shard_words": 1, "pass_chars": 40}])
def test_short_items_and_awkward_rows(spark, sizes):
    long = " ".join(f"w{i}" for i in range(14))
    items = [(1, "Old mills, and quiet gardens"), (2, long), (3, None), (4, "..."), (5, "漢字 😀"), (1, "x"), (None, "market"), (6, long)]
    rows = [*awkward(), (101, f"{long} {long}"), (102, long[4:]), (103, " ".join(long.split()[3:12])), (104, "X x, markets")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.find_passages(table(spark, rows), benchmark, **sizes).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    for (doc_id, *_), (n, hit, ids) in zip(rows, plain([r[1] for r in rows], items)):
        if doc_id:
            r = by_id[doc_id]
            assert (r["n_words"], r["n_hit"], [str(i) for i in r["items"]]) == (n, len(hit), ids)


def test_empty_tables(spark):
    docs, nothing = table(spark, awkward()), spark.createDataFrame([], "item_id long, text string")
    assert {r["n_hit"] for r in decontaminate.find_passages(docs, nothing).collect()} == {0}
    some = spark.createDataFrame([(1, "old mills")], "item_id long, text string")
    assert decontaminate.find_passages(docs.limit(0), some).collect() == []


def test_index_finds_every_place():
    dice = np.random.default_rng(5)
    for _ in range(40):
        text = np.r_[np.tile(dice.integers(0, 4, 30), 3), dice.integers(0, 4, 40), 0]
        phrases = np.array([[0, 1, 2], [1, 1, 1], [3, 2, 1], [0, 0, 3], [2, 2, 3]])
        found = sorted(zip(*(x.tolist() for x in decontaminate.FmIndex(text, 4).find(phrases))))
        short = [p[p > 0] for p in phrases]
        assert found == [(n, i) for n, p in enumerate(short) for i in range(len(text) - len(p) + 1) if (text[i : i + len(p)] == p).all()]
