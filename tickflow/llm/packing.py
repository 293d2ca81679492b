"""Packs tokenised documents into as few fixed-length sequences as possible.

Which documents share a sequence depends on their lengths alone.  So the search
works on the counts per length, of which there are at most ``capacity``, and
finds filling patterns such as "1500 + 548, 310 times".  Spark then numbers the
pieces of each length and hands them the places of that length.

The search is bin completion: it takes the largest length left, lists the
fillings of the remaining room into which nothing more fits, and prunes branches
that waste more room than the best packing so far.

Defined results: a null text is the empty one and takes one end token.  Repeated
rows are packed as often as they occur.  Extra columns are ignored, and an empty
table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickflow.llm.common import read_documents, saved, whole_text

END = 0
# A text that holds this string gets its one token, as the vocabulary says.
SPECIAL = {"<|endoftext|>": 50256}
CAPACITY = 2048
# How the vocabulary's byte-level BPE splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Pattern = tuple[int, ...]


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The merge ranks of the 50k byte-level vocabulary, from ``TOKENIZER_DIR`` by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer with the vocabulary's special token."""
    pairs = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)


def cut(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: all are full, but the first may be shorter."""
    first = n_tokens % capacity or capacity
    yield 0, first
    for start in range(first, n_tokens, capacity):
        yield start, capacity


def tokenize(docs: DataFrame, id_column: str, text_column: str, capacity: int, tokenizer_dir: str | None, with_ids: bool) -> DataFrame:
    """Pieces of all documents: doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoder(ranks.value).encode, allowed_special=set(SPECIAL))
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py()), END], "<u4")
                for number, (start, length) in enumerate(cut(len(ids), capacity)):
                    part = ids[start : start + length]
                    row = (doc_id, number, start, length, zlib.crc32(part))
                    out.append((*row, part.astype(np.int32)) if with_ids else row)
            columns = zip(*out) if out else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return rows.mapInArrow(pieces, schema)


def fillings(room: int, lengths: list[int], left: dict[int, int], effort: int = 300, keep: int = 4) -> list[dict[int, int]]:
    """Ways to fill the room so that nothing more fits, as counts per length, the least wasteful first.

    Longer pieces are tried first, and of each length as many as fit.  The search ends at
    a perfect filling or after ``effort`` steps, but never before it has found a filling.
    """
    found: list[tuple[int, dict[int, int]]] = []
    stack: list[tuple[int, int, int, tuple[tuple[int, int], ...]]] = [(room, len(lengths), 0, ())]
    while stack and (effort > 0 or not found):
        effort -= 1
        space, at, times, chosen = stack.pop()
        if times:
            # Fewer of the shortest length would leave room for one more.
            if at:
                stack.append((space, at, times - 1, chosen))
            space, chosen = space - times * lengths[at], (*chosen, (lengths[at], times))
        at = bisect_right(lengths, space, 0, at) - 1
        while at >= 0 and not left[lengths[at]]:
            at -= 1
        if at >= 0:
            stack.append((space, at, min(left[lengths[at]], space // lengths[at]), chosen))
            continue
        filling = dict(chosen)
        if space < next((x for x in lengths if filling.get(x, 0) < left[x]), space + 1):
            found.append((space, filling))
            if not space:
                break
    return [filling for _, filling in sorted(found, key=lambda f: f[0])[:keep]]


def complete_bins(counts: dict[int, int], capacity: int = CAPACITY, effort: int = 20_000) -> list[tuple[Pattern, int]]:
    """Filling patterns, and how often each is used, that place every counted length.

    The first descent follows the best fit and gives the first packing.  Then other
    fillings are tried while the waste so far leaves room for a better packing, until
    the bound (all tokens over the capacity) is met or ``effort`` steps are spent.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths, total = sorted(left), sum(length * n for length, n in left.items())
    bound = -(-total // capacity)
    best: list[tuple[Pattern, int]] = []
    fewest = sum(left.values()) + 1
    used: list[tuple[dict[int, int], int]] = []
    open_choices: list[list[dict[int, int]]] = []
    waste = bins = 0

    def size(filling: dict[int, int]) -> int:
        return sum(length * n for length, n in filling.items())

    def change(filling: dict[int, int], times: int) -> None:
        for length, n in filling.items():
            if not left.get(length):
                lengths.insert(bisect_right(lengths, length), length)
                left[length] = 0
            left[length] += n * times
            if not left[length]:
                lengths.remove(length)

    def choices() -> list[dict[int, int]]:
        longest = lengths[-1]
        left[longest] -= 1
        found = [{longest: 0} | more for more in fillings(capacity - longest, lengths, left)]
        left[longest] += 1
        for filling in found:
            filling[longest] += 1
        return found[::-1]

    while True:
        if not lengths and bins < fewest:
            best = [(tuple(x for x, n in filling.items() for _ in range(n)), times) for filling, times in used]
            fewest = bins
        if fewest == bound or (best and effort <= 0):
            return best
        if lengths and len(open_choices) == len(used):
            open_choices.append(choices())
        while open_choices:
            if len(used) == len(open_choices):
                filling, times = used.pop()
                change(filling, times)
                waste -= times * (capacity - size(filling))
                bins -= times
            if not open_choices[-1]:
                open_choices.pop()
                continue
            filling = open_choices[-1].pop()
            times = min(left[length] // n for length, n in filling.items())
            more = times * (capacity - size(filling))
            effort -= 1
            if best and waste + more > (fewest - 1) * capacity - total:
                continue
            change(filling, -times)
            used.append((filling, times))
            waste += more
            bins += times
            break
        else:
            return best


def places(patterns: list[tuple[Pattern, int]]) -> np.ndarray:
    """Rows of (length, first number, sequence, offset): where the pieces of a length go, by number."""
    rows, sequence, taken = [], 0, {}
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            first = taken.get(length, 0)
            rows.append((length, first, sequence, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def numbered(pieces: DataFrame, buckets: int) -> DataFrame:
    """Number the pieces of each length from 0 (column ``number``).

    Rows are numbered within hash buckets whose offsets are added, so no task
    orders all pieces of a common length.
    """
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("number", F.row_number().over(within) - 1)
    return ranked.join(offsets, ["length", "bucket"]).withColumn("number", F.col("number") + F.col("before")).drop("bucket", "before")


def pack(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    tokenizer_dir: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    ``with_ids`` adds the token ids, to write out the sequences themselves.
    """
    pieces = saved(tokenize(docs, id_column, text_column, capacity, tokenizer_dir, with_ids))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.sparkContext.broadcast(places(complete_bins(counts, capacity)))

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, firsts, sequences, offsets = plan.value.T
        key = (lengths << 44) + firsts
        row = np.searchsorted(key, (length.to_numpy() << 44) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[row] + number.to_numpy() - firsts[row], "offset": offsets[row]})

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    placed = numbered(pieces, 16 + sum(counts.values()) // 100_000).withColumn("place", place("length", "number"))
    return placed.select(*columns, "place.sequence_id", "place.offset", *["ids"] * with_ids)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(read_documents(spark, sf_dir).select("doc_id", "text"))
