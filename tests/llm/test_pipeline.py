"""Each stage of the corpus pipeline against a plain version of it, on the rows it gets."""

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.samples import awkward, table
from tests.llm.test_simhash import plain_fingerprint, plain_groups
from tickflow.llm.common import read_documents


def texts(rows):
    return Counter(r["text"] or "" for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", None])
def test_stages_keep_what_they_should(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder or "sf0.001")
    docs = read_documents(spark, sf_dir) if folder else table(spark, awkward())
    columns, before, seen = docs.columns, docs.collect(), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_dir)
        after = docs.collect()
        docs = spark.createDataFrame(after, docs.schema)
        seen.append(name)
        if name == "language_id":
            assert texts(after) == texts(r for r in before if any(c.isalpha() for c in r["text"] or ""))
        elif name == "exact_dedup":
            assert texts(after) == Counter(set(texts(before)))
        elif name == "near_dedup":
            groups = plain_groups(np.array([plain_fingerprint(r["text"]) for r in before], np.uint64))
            group_of = {r["text"] or "": g for r, g in zip(before, groups)}
            assert sorted(group_of[t] for t in texts(after)) == sorted(set(groups)) and len(after) == len(set(groups))
        elif name == "source_mix":
            assert set(texts(after)) <= set(texts(before)) and max(texts(after).values()) <= 2
        else:
            assert Counter(r["doc_id"] for r in after if r["piece"] == 0) == Counter(r["doc_id"] for r in before)
            assert max(r["offset"] + r["length"] for r in after) <= 2048
        if name != "packing":
            assert docs.columns == columns
        before = after
    assert seen == ["language_id", "exact_dedup", "near_dedup", "source_mix", "packing"]
