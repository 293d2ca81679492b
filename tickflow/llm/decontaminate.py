"""Finds the passages of a corpus that also stand in a benchmark, to keep test questions out of training.

Ten consecutive words of a benchmark item make a window, and a shorter item is one
window as a whole.  Every task joins the texts it reads into shards and builds an
FM-index of each: the suffixes are sorted, the words before them go into a wavelet
matrix, and every eighth suffix position is kept.  All windows are then searched
backwards at once, word by word.  Their places follow from the kept positions, and
places that overlap are merged into one span to remove.

Only words that the benchmark uses can be part of a match.  So all others end a run
of words in the index, and runs shorter than the shortest window are left out of it.

Defined results: a null or empty text has no words and no hits.  Rows that repeat are
searched one by one.  Benchmark rows with the same id are one item, and those without
words match nothing.  Rows without an id are one item, which counts but has no name to list.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import read_documents, saved, whole_text
from tickflow.llm.licenses import words_of

WINDOW = 10
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """The start of every suffix, in order, by prefix doubling.

    A zero ends a run of words.  Zeros come first, in the order of their places, so that
    no comparison goes beyond a run.  The text ends with one.
    """
    rank = np.where(text == 0, 0, text + np.count_nonzero(text == 0))
    rank[text == 0] = np.arange(np.count_nonzero(text == 0))
    order = np.argsort(rank)
    slots, key, reach = np.arange(len(text)), rank[order], 0
    while True:
        first = np.r_[True, key[1:] != key[:-1]]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        tied = ~(first & np.r_[first[1:], True])
        slots = slots[tied]
        if not len(slots):
            return order
        reach = 2 * reach or 1
        starts = order[slots]
        key = rank[starts] * len(text) + rank[starts + reach]
        sorting = np.argsort(key)
        order[slots], key = starts[sorting], key[sorting]


class BitRanks:
    """A row of bits that tells how many ones come before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(64 - len(bits) % 64, bool)], bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def bit(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class FmIndex:
    """Searches all places of many phrases at once in a text of word numbers, where zero ends a run."""

    def __init__(self, text: np.ndarray, n_symbols: int, every: int = 8):
        order = sort_suffixes(text)
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=n_symbols))]
        self.levels: list[tuple[int, BitRanks, int]] = []
        row = text[order - 1]
        for place in reversed(range(int(n_symbols).bit_length())):
            bits = (row >> place & 1).astype(bool)
            self.levels.append((place, BitRanks(bits), len(row) - int(np.count_nonzero(bits))))
            row = np.r_[row[~bits], row[bits]]
        self.base = self.descend(np.zeros(n_symbols, np.int64), np.arange(n_symbols))
        # Every run keeps its first position, so no step back ever leaves a run.
        places = np.arange(len(text))
        run_start = np.maximum.accumulate(np.where(np.r_[True, text[:-1] == 0], places, 0))
        kept = ((places - run_start) % every == 0)[order]
        self.kept, self.positions = BitRanks(kept), order[kept]

    def descend(self, at: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Where row ``at`` lands when the wavelet matrix is followed along a symbol's bits."""
        for place, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> place & 1, zeros + ones, at - ones)
        return at

    def step(self, at: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The first row, from ``at`` on, whose suffix starts one word earlier, with the given symbol."""
        return self.first[symbols] + self.descend(at, symbols) - self.base[symbols]

    def symbols(self, at: np.ndarray) -> np.ndarray:
        """The word before the suffix of every row."""
        found = np.zeros(len(at), np.int64)
        for place, bits, zeros in self.levels:
            one, ones = bits.bit(at), bits.ones(at)
            found |= one.astype(np.int64) << place
            at = np.where(one, zeros + ones, at - ones)
        return found

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every place; phrases are rows, filled up with zeros on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1])
        alive = np.arange(len(phrases))
        for column in reversed(phrases.T):
            alive = alive[(column[alive] > 0) & (low[alive] < high[alive])]
            low[alive], high[alive] = self.step(low[alive], column[alive]), self.step(high[alive], column[alive])
        n = np.maximum(high - low, 0)
        rows = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        position, back, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            known = self.kept.bit(rows)
            position[open_[known]] = self.positions[self.kept.ones(rows[known])] + back
            open_, rows, back = open_[~known], rows[~known], back + 1
            rows = self.step(rows, self.symbols(rows))
        return np.repeat(np.arange(len(phrases)), n), position


class TestSet:
    """The windows of benchmark items, as rows of word numbers from 1, filled up with zeros on the left."""

    __test__ = False

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        names: dict[str | None, int] = {}
        windows, owner = [np.empty((0, window), np.int32)], [np.empty(0, np.int32)]
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            if words:
                words = np.array([0] * (window - len(words)) + words, np.int32)
                windows.append(np.lib.stride_tricks.sliding_window_view(words, window))
                owner.append(np.full(len(windows[-1]), names.setdefault(item, len(names)), np.int32))
        every, owner = np.concatenate(windows), np.concatenate(owner)
        order = np.lexsort((owner, *every.T))
        every, owner = every[order], owner[order]
        new = np.r_[True, (every[1:] != every[:-1]).any(1)][: len(every)]
        kept = new | np.r_[True, owner[1:] != owner[:-1]][: len(every)]
        self.windows, self.names, self.owner = every[new], list(names), owner[kept]
        self.lengths = np.count_nonzero(self.windows, axis=1)
        self.first_owner = np.r_[np.flatnonzero(new[kept]), len(self.owner)]

    def owners(self, window: int) -> Iterator[str | None]:
        """The items that have a window."""
        return (self.names[n] for n in self.owner[self.first_owner[window] : self.first_owner[window + 1]])

    def places(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window number, position) of every window in a text where zero stands for all other words."""
        runs = np.diff(np.flatnonzero(text == 0), prepend=-1)
        kept = np.repeat(runs > self.lengths.min(initial=len(text) + 1), runs)
        if not kept.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        found, position = FmIndex(text[kept], len(self.numbers) + 1).find(self.windows)
        return found, np.flatnonzero(kept)[position]


def search_shard(tests: TestSet, texts: list[np.ndarray], earlier: list[list[dict]]) -> tuple[list, list, list]:
    """Hit words, merged spans and items of every text of a shard; ``earlier`` spans are merged in."""
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths) - lengths
    found, position = tests.places(np.concatenate(texts))
    edges = np.zeros(lengths.sum() + 1, np.int64)
    np.add.at(edges, position, 1)
    np.add.at(edges, position + tests.lengths[found], -1)
    for start, spans in zip(starts, earlier):
        for span in spans:
            edges[start + span["start"]] += 1
            edges[start + span["end"]] -= 1
    turns = np.flatnonzero(np.diff(np.r_[False, np.cumsum(edges) > 0]))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for a, b, n in zip(turns[::2], turns[1::2], np.searchsorted(starts, turns[::2], "right") - 1):
        spans[n].append((int(a - starts[n]), int(b - starts[n])))
    items: list[set[str | None]] = [set() for _ in texts]
    owner = np.searchsorted(starts, position, "right") - 1
    for n, window in np.unique(np.stack([owner, found], 1), axis=0):
        items[n].update(tests.owners(window))
    return [sum(b - a for a, b in s) for s in spans], spans, items


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    shard_words: int = 2_000_000,
    pass_chars: int = 20_000_000,
) -> DataFrame:
    """Per row: n_words, n_hit, the ``spans`` of words to remove, and the benchmark ``items`` found.

    Tasks receive the benchmark in parts of about ``pass_chars`` characters.  A larger
    benchmark takes several passes over the texts, each adding to the spans of the last.
    """
    kind = docs.schema[id_column].dataType
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        whole_text(text_column).cast("binary").alias("text"),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    tests = benchmark.select(F.col(item_column).cast("string").alias("item"), whole_text(item_text_column).alias("text"))
    passes = 1 + (tests.agg(F.sum(F.length("text"))).first()[0] or 0) // pass_chars
    for number in range(passes):
        part = tests.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        sent = docs.sparkSession.sparkContext.broadcast(TestSet(((r["item"], r["text"].encode()) for r in part), window))
        last = number == passes - 1

        def search(batches: Iterable[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            tests, waiting, texts = sent.value, [], []

            def finish() -> pa.Table:
                table = pa.Table.from_batches(waiting)
                n_hit, spans, items = search_shard(tests, texts, table["spans"].to_pylist())
                both = [sorted({*a, *b}, key=str) for a, b in zip(items, table["items"].to_pylist())]
                new = {
                    "n_words": pa.array([len(t) - 1 for t in texts], pa.int64()),
                    "n_hit": pa.array(n_hit, pa.int64()),
                    "spans": pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], SPANS),
                    "items": pa.array(both, pa.list_(pa.string())),
                }
                kept = table.select(["doc_id"] if last else ["doc_id", "text"])
                return pa.table({**dict(zip(kept.column_names, kept.columns)), **new})

            for batch in batches:
                waiting.append(batch)
                for text in batch["text"]:
                    words = words_of(text.as_py())
                    texts.append(np.fromiter(map(tests.numbers.get, words, repeat(0)), np.int64, len(words)))
                    texts[-1] = np.r_[texts[-1], 0]
                if sum(map(len, texts)) >= shard_words:
                    yield from finish().to_batches()
                    waiting, texts = [], []
            if texts:
                yield from finish().to_batches()

        found = "n_words long, n_hit long, spans array<struct<start: bigint, end: bigint>>, items array<string>"
        rows = rows.mapInArrow(search, f"doc_id {kind.simpleString()}, {'' if last else 'text binary, '}{found}")
        if not last:
            rows = saved(rows)
    return rows


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark windows, and in which items."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
