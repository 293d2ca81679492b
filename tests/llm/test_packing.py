import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import awkward, table
from tickflow.llm import packing
from tickflow.llm.common import read_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_packing(pieces, texts, tokenizer, capacity):
    """Pieces hold each document's tokens in order, and sequences have no gap and fit."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert set(docs) == set(texts)
    for doc_id, own in docs.items():
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for number, p in enumerate(sorted(own, key=lambda p: p["piece"])):
            assert (p["piece"], p["start"]) == (number, at)
            assert p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            assert number == 0 or p["length"] == capacity
            at += p["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_documents_round_trip(spark, data_root, tokenizer):
    folder = os.path.join(data_root, "sf0.01")
    pieces = packing.pack_documents(spark, folder).collect()
    texts = {r["doc_id"]: r["text"] for r in read_documents(spark, folder).collect()}
    used = check_packing(pieces, texts, tokenizer, 2048)
    assert used <= -(-sum(p["length"] for p in pieces) // 2048) + 1


def test_awkward_rows(spark, tokenizer):
    rows = {r[0]: r for r in awkward()}
    special = (20, "an <|endoftext|> written out", "en", "a")
    docs = table(spark, [*rows.values(), special])
    texts = {i: r[1] for i, r in rows.items()} | {20: special[1]}
    pieces = packing.pack(docs, capacity=64, with_ids=True).collect()
    check_packing(pieces, texts, tokenizer, 64)
    assert all(len(p["ids"]) == p["length"] for p in pieces)


def test_repeated_rows_are_packed_apart(spark):
    pieces = packing.pack(table(spark, [(1, "same words")] * 5), capacity=8).collect()
    assert len({(p["sequence_id"], p["offset"]) for p in pieces}) == 5


def test_empty_table(spark):
    assert packing.pack(table(spark, [])).count() == 0


def fewest_bins(items, capacity):
    """The optimum by trying every bin for every item."""
    items, best = sorted(items, reverse=True), [len(items)]

    def place(at, rooms):
        if len(rooms) >= best[0]:
            return
        if at == len(items):
            best[0] = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= items[at] and room not in rooms[:i]:
                place(at + 1, [*rooms[:i], room - items[at], *rooms[i + 1 :]])
        place(at + 1, [*rooms, capacity - items[at]])

    place(0, [])
    return best[0]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_patterns_place_everything_in_few_bins(items):
    counts = {x: items.count(x) for x in items}
    patterns = packing.complete_bins(counts, 20)
    placed = sorted(x for pattern, times in patterns for x in pattern * times)
    assert placed == sorted(items) and all(sum(p) <= 20 for p, _ in patterns)
    assert sum(times for _, times in patterns) <= fewest_bins(items, 20) + (len(items) > 6)


@pytest.mark.parametrize("counts", [{1: 1000}, {1: 100_003}, {1: 5000, 2: 3000, 6: 900, 700: 40}, {3: 2000, 5: 2000, 2000: 7}])
def test_very_short_pieces_share_sequences(counts):
    patterns = packing.complete_bins(counts)
    placed = Counter()
    for pattern, times in patterns:
        assert sum(pattern) <= 2048
        placed.update({length: n * times for length, n in Counter(pattern).items()})
    assert placed == counts
    assert sum(times for _, times in patterns) == -(-sum(length * n for length, n in counts.items()) // 2048)
