"""Finds all places of a pattern in a text, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A span starts and ends at code points from 0, the end not included.  ``place`` orders kinds.
SPAN = "struct<start: long, place: int, kind: string, end: long>"
CHUNK = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def find_all(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a Java pattern, as an array of (start, end, found).

    The text between the matches gives their positions.  These are added up within chunks of
    matches, and then the chunks' lengths, as adding to one long array takes quadratic time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: long, end: long, found: string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + F.char_length(pair["gap"])
        end = first + F.char_length(F.coalesce(pair["found"], F.lit("")))
        span = F.struct(first.cast("long").alias("start"), end.cast("long").alias("end"), pair["found"].alias("found"))
        return F.struct(end.cast("long").alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def in_chunks(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(CHUNK))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(pairs, first, CHUNK), start, add))

    def joined(chunks: Column) -> Column:
        zero = F.array(F.lit(0).cast("long"))
        offsets = F.aggregate(chunks, zero, lambda sums, chunk: F.concat(sums, F.array(F.element_at(sums, -1) + chunk["at"])))
        return bound(offsets, lambda sums: F.flatten(F.transform(chunks, lambda chunk, i: moved(chunk["spans"], sums[i]))))

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(
            F.filter(spans, lambda s: s["found"].isNotNull()),
            lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["found"].alias("found")),
        )

    return bound(bound(pairs, in_chunks), joined)


def labelled(spans: Column, place: int, kind: str) -> Column:
    """The spans as an array of ``SPAN``."""

    def label(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), span["end"].alias("end"))

    return F.transform(spans, label).cast(f"array<{SPAN}>")


def none_found() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def listed(spans: Column) -> Column:
    """The spans, in their order, as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)
