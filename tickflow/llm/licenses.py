"""Finds licence notices in texts with a positional index of their words.

The index maps every word of the known notices to its positions in them.  In a text only
the notices whose key phrases could stand there are considered.  For these, the text's own
rarest licence words are looked up, by document frequency over the whole corpus.  Words that
stand as far apart as in a notice point at the same start.  Where enough of them agree, the
notice's key phrases are verified.  A short notice is a single phrase that must stand word for
word, so no place is missed.  A long one may have words added, left out or changed between its
key phrases, as long as most of its words, weighted by rarity, are there.  That share is the
score; a short notice scores 1.

Defined results: null counts as the empty text, which has no words and score 0.
Repeated rows get equal answers.  Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import read_documents, whole_text

# Letters in lower case, digits and all non-ASCII bytes form words; the rest separates them.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


@dataclass(frozen=True)
class Notice:
    """A licence label and the text that grants it; without ``keys`` the whole text must stand word for word."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

# Names under which texts refer to a licence.
NAMES = {
    "gpl-3": ("GNU General Public License version 3", "GNU General Public License v3", "GNU GPL v3", "GPLv3"),
    "gpl-2": ("GNU General Public License version 2", "GNU General Public License v2", "GNU GPL v2", "GPLv2"),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License"),
    "agpl-3": ("GNU Affero General Public License",),
    "mpl-2": ("Mozilla Public License v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "epl-2": ("Eclipse Public License v. 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License 2.0"),
    "bsl-1": ("Boost Software License, Version 1.0",),
    "cc-by": ("Creative Commons Attribution 4.0", "Creative Commons Attribution 3.0", "CC BY 4.0", "CC BY 3.0"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial",),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "CC BY-SA"),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivs", "CC BY-ND"),
    "cc0": ("CC0 1.0 Universal",),
}

# Licence identifiers of the SPDX list, up to where their variants differ.
SPDX = {
    "mit": ("MIT",), "apache-2": ("Apache-2.0",), "gpl-3": ("GPL-3.0",), "gpl-2": ("GPL-2.0",), "lgpl": ("LGPL-2.1", "LGPL-3.0"),
    "agpl-3": ("AGPL-3.0",), "mpl-2": ("MPL-2.0",), "epl-2": ("EPL-2.0",), "bsd": ("BSD-2-Clause", "BSD-3-Clause"), "isc": ("ISC",),
    "bsl-1": ("BSL-1.0",), "zlib": ("Zlib",), "unlicense": ("Unlicense",), "cc0": ("CC0-1.0",), "cc-by": ("CC-BY-3.0", "CC-BY-4.0"),
}

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation, either version {0} of the License, or (at your option) any later version."
)

# The standard headers and texts of the licences, each with the phrases that no copy of it may lack.
HEADERS = (
    Notice("gpl-3", GNU_HEADER.format(3), ("GNU General Public License", "version 3 of the License")),
    Notice("gpl-2", GNU_HEADER.format(2), ("GNU General Public License", "version 2 of the License")),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
        ("permission is hereby granted, free of charge", "sell copies of the Software"),
    ),
    Notice(
        "bsl-1",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software',
        ("permission is hereby granted, free of charge", "any person or organization", "execute, and transmit the Software"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        ("redistribution and use in source and binary forms", "following conditions are met"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee is hereby granted", "this permission notice appear in all copies"),
    ),
    Notice(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions:",
        ("permission is granted to anyone to use this software", "alter it and redistribute it freely"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
        ("free and unencumbered software", "into the public domain"),
    ),
)
NOTICES = (
    *(Notice(label, name) for label, names in NAMES.items() for name in names),
    *(Notice(label, f"SPDX-License-Identifier: {name}") for label, names in SPDX.items() for name in names),
    *HEADERS,
)


def words_of(text: bytes) -> list[bytes]:
    """The lower-case words of a whole text."""
    return text.translate(_WORD_BYTES).split()


class NoticeIndex:
    """Positions of the notices' words, and the search for notices in a text.

    ``depth`` is how many of a text's rarest licence words are looked up for a long notice.
    Their starts may lie up to ``drift`` words apart, one after the other, and ``likeness`` is
    the least score of a long notice.
    """

    def __init__(self, notices: Iterable[Notice], rarity: dict[bytes, float], depth: int = 8, drift: int = 8, likeness: float = 0.6):
        self.rarity, self.depth, self.drift, self.likeness = rarity, depth, drift, likeness
        self.exact = [not n.keys for n in notices]
        self.texts = [words_of(n.text.encode()) for n in notices]
        self.keys = [[words_of(k.encode()) for k in n.keys or (n.text,)] for n in notices]
        self.musts = [frozenset(w for key in keys for w in key) for keys in self.keys]
        self.postings: dict[bytes, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for number, text in enumerate(self.texts):
            for position, word in enumerate(text):
                self.postings[word][number].append(position)

    def places(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(start, notice number, score) wherever a notice stands."""
        present = set(words)
        possible = [number for number, must in enumerate(self.musts) if must <= present]
        if not possible:
            return []
        wanted = {number: 2 if self.exact[number] else self.depth for number in possible}
        looked_up: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        used: Counter[int] = Counter()
        for word in sorted(present & self.postings.keys(), key=lambda w: (-self.rarity[w], w)):
            for number, positions in self.postings[word].items():
                if used[number] < wanted.get(number, 0):
                    used[number] += 1
                    looked_up[word] += [(number, position) for position in positions]

        starts: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for at, word in enumerate(words):
            for number, position in looked_up.get(word, ()):
                starts[number].append((at - position, word))
        found = []
        for number, votes in starts.items():
            needed = used[number] if self.exact[number] else (used[number] + 1) // 2
            for first, last, agreeing in together(sorted(votes), 0 if self.exact[number] else self.drift):
                score = self.verified(words, first, last, number) if agreeing >= needed else 0
                if score:
                    found.append((max(first, 0), number, score))
        return sorted(found)

    def verified(self, words: list[bytes], first: int, last: int, number: int) -> float:
        """The score of a notice that starts between ``first`` and ``last``, or 0 if it isn't there."""
        text = self.texts[number]
        if self.exact[number]:
            return float(first >= 0 and words[first : first + len(text)] == text)
        region = words[max(0, first - self.drift) : last + len(text) + self.drift]
        joined = b" %s " % b" ".join(region)
        if not all(b" %s " % b" ".join(key) in joined for key in self.keys[number]):
            return 0.0
        whole = Counter(text)
        share = sum(self.rarity[w] * n for w, n in (whole & Counter(region)).items()) / sum(self.rarity[w] * n for w, n in whole.items())
        return min(1.0, share) if share >= self.likeness else 0.0


def together(votes: list[tuple[int, bytes]], drift: int) -> Iterator[tuple[int, int, int]]:
    """Runs of sorted starts at most ``drift`` apart: the first, the last, and how many words agree."""
    begin = 0
    for i in range(1, len(votes) + 1):
        if i == len(votes) or votes[i][0] - votes[i - 1][0] > drift:
            yield votes[begin][0], votes[i - 1][0], len({word for _, word in votes[begin:i]})
            begin = i


def word_rarity(texts: DataFrame, notices: Iterable[Notice]) -> dict[bytes, float]:
    """Inverse document frequency of the notices' words over all rows of ``text``."""
    vocabulary = {w for n in notices for w in words_of(n.text.encode())}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter({b"": 0})
        for batch in batches:
            for text in batch["text"]:
                total.update(vocabulary.intersection(words_of(text.as_py())))
                total[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])

    sums = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {bytes(r["word"]): r["n"] for r in sums}
    return {w: 1 + math.log((1 + found.get(b"", 0)) / (1 + found.get(w, 0))) for w in vocabulary}


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: Iterable[Notice] = PHRASES,
    notices: Iterable[Notice] = NOTICES,
) -> DataFrame:
    """Per row: words, places of the base ``phrases``, and the labels of all notices found."""
    base = len(phrases := list(phrases))
    every = [*phrases, *notices]
    texts = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).cast("binary").alias("text"))
    index = NoticeIndex(every, word_rarity(texts.select("text"), every))
    fields = {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
    }

    def describe(text: bytes) -> tuple:
        words = words_of(text)
        places = index.places(words)
        starts = [start for start, number, _ in places if number < base]
        labels = {every[number].label for _, number, _ in places}
        base_labels = {every[number].label for _, number, _ in places if number < base}
        score = max((score for _, _, score in places), default=0.0)
        ends = (starts[0], starts[-1]) if starts else (None, None)
        return len(words), len(starts), *ends, ",".join(sorted(base_labels)), ",".join(sorted(labels)), score

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(describe(t.as_py()) for t in batch["text"]))) or [()] * len(fields)
            arrays = [pa.array(c, kind) for c, kind in zip(columns, fields.values())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", *fields])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        scan,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def find_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_documents(spark, sf_dir).select("doc_id", "text"))
