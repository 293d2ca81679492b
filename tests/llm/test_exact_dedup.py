import hashlib
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.samples import awkward, table
from tickflow.llm import exact_dedup
from tickflow.llm.common import read_documents


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = set()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        out |= {(i, keep, len(ids), i == keep, sha) for i in ids}
    return out


def test_groups_match_a_plain_grouping(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = [tuple(r) for r in exact_dedup.deduplicate_exactly(spark, folder).collect()]
    rows = [tuple(r) for r in read_documents(spark, folder).select("doc_id", "text").collect()]
    assert len(found) == len(rows) and set(found) == expected(rows)


def test_awkward_rows(spark):
    found = exact_dedup.exact_groups(table(spark, awkward()), capacity=2).collect()
    rows = [r[:2] for r in awkward()]
    assert len(found) == len(set(rows))
    assert {tuple(r) for r in found} == expected(rows)


def test_kept_rows_are_whole(spark):
    docs = table(spark, awkward())
    kept = exact_dedup.keep_distinct(docs, capacity=2)
    assert kept.columns == docs.columns
    rows = [tuple(r)[:4] for r in kept.collect()]
    assert len(rows) == len({t or "" for _, t, *_ in awkward()})
    assert (5, awkward()[4][1], "en", "b") in rows


def test_owner_tasks_find_the_copies(spark):
    """Several buckets, one shuffle of whole texts, and nothing found for keys outside the directory."""
    rows = [(i, f"text {i % 300}") for i in range(1500)] + [(i, "copied very often") for i in range(2000, 3500)]
    docs = table(spark, rows)
    keys = docs.select(F.xxhash64("text").alias("key"), "text", F.col("doc_id").alias("id"), F.lit(True).alias("row"))
    counts = keys.groupBy("key").count()
    for many in (10, 1000, 10**6):
        index = exact_dedup.write_index(keys, counts, 20_000, many)
        assert index.select("bucket").distinct().count() > 16
        assert {(r["text"], r["id"], r["n"]) for r in index.collect()} == {
            *((f"text {i}", 1200 + i, 5) for i in range(300)), ("copied very often", 3499, 1500)
        }


def test_texts_with_one_hash_stay_apart(spark):
    rows = spark.createDataFrame([(7, "a", 1, 1), (7, "b", 2, 2), (7, "a", 3, 3)], "key long, text string, id long, row int")
    index = exact_dedup.write_index(rows, rows.groupBy("key").count(), 10)
    assert {(r["text"], r["id"], r["row"], r["n"]) for r in index.collect()} == {("a", 3, 3, 2), ("b", 2, 2, 1)}


def test_directory_doubles_where_keys_are_dense(spark):
    keys = spark.range(4000).select(F.shiftright(F.xxhash64("id"), 8).alias("key"))
    directory, depth = exact_dedup.build_directory(keys, 50)
    slots = {r["slot"]: r["bucket"] for r in directory.collect()}
    held = keys.groupBy(exact_dedup.slot_of("key", depth).alias("slot")).count().collect()
    sizes = {}
    for r in held:
        sizes[slots[r["slot"]]] = sizes.get(slots[r["slot"]], 0) + r["count"]
    assert len(slots) == 2**depth and depth > exact_dedup.FIRST_DEPTH
    assert all(n <= 50 or list(slots.values()).count(bucket) == 1 for bucket, n in sizes.items())


def test_empty_table(spark):
    assert exact_dedup.exact_groups(table(spark, [])).count() == 0
    assert exact_dedup.keep_distinct(table(spark, [])).count() == 0


def test_overfull_buckets_are_halved():
    slots = dict(exact_dedup.split_buckets({0: 9, 1: 1, 2: 1, 6: 3, 7: 3}, 3, 4))
    assert slots == {0: 0, 1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 7}
