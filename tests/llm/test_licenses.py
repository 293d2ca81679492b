import os
import re

from tests.llm.samples import awkward, table
from tickflow.llm import licenses
from tickflow.llm.common import read_documents

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_documents_match_a_plain_search(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {r[0]: tuple(r)[1:6] for r in licenses.find_licenses(spark, folder).collect()}
    assert found == {r["doc_id"]: plain(r["text"]) for r in read_documents(spark, folder).collect()}
    assert any(r[1] for r in found.values())


def test_notices_and_awkward_rows(spark):
    rows = [
        *awkward(),
        (101, "Under the MIT License, under-the-mit license. CC BY-NC! mit mit license under the mit"),
        (102, "Licensed under the GNU General Public License, version 3."),
        (103, "Apache License, Version 2.0 and apache license version 20"),
        (104, "mit der zeit und under the éMIT license"),
    ]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, rows)).collect()}
    for doc_id, text, *_ in rows:
        if doc_id:
            assert tuple(found[doc_id])[1:6] == plain(text)
    assert (found[101]["n_base"], found[101]["labels"]) == (3, "cc-by-nc,mit")
    assert (found[102]["base_labels"], found[102]["labels"], found[102]["score"]) == ("", "gpl-3", 1.0)
    assert found[4]["score"] == 0


def test_standard_headers_are_found_also_with_changed_words(spark):
    headers = [(i, n.text, n.label) for i, n in enumerate(licenses.NOTICES)]
    changed = {
        "gpl-3": "/* This file is free software. You may copy it and/or change it under the terms of the GNU General Public License as\n"
        " * published by the Free Software Foundation; either version 3 of the License, or (at your choice) any later version. */",
        "mit": "Permission is hereby granted, free of charge, to everyone obtaining a copy of this program and its documentation files, to "
        "deal in the Software without any restriction, including the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and sell copies of the Software, and to permit persons to whom it is furnished to do so, subject to these conditions",
        "bsd": "# Redistribution and use in source and binary forms, with or without changes, are permitted if the following conditions are "
        "met:\n# 1. Redistributions of source code must keep the above copyright notice, this list of conditions and the disclaimer.",
    }
    around = "some words before. {} And others, after it " + "with much more text " * 50
    headers += [(1000 + i, around.format(text), label) for i, (label, text) in enumerate(changed.items())]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, [h[:2] for h in headers])).collect()}
    assert {i: found[i]["labels"] for i, _, _ in headers} == {i: label for i, _, label in headers}
    assert all(0.6 <= r["score"] <= 1 for r in found.values())
    assert all(found[1000 + i]["score"] < 1 for i in range(len(changed)))


def test_texts_about_software_and_permission_get_no_label(spark):
    """Made-up sentences that share many words with the notices."""
    rows = [
        (1, "The general public may license this program. Version 3 of the software is free, and GNU is a foundation."),
        (2, "Permission is hereby granted, free of charge, to park here. We sell copies of the map and of the software."),
        (3, "Free software can be modified and distributed; the public domain is another matter, said the mozilla foundation."),
        (4, "version 3 of the License " + "and so on " * 100 + "GNU General Public License"),
    ]
    found = licenses.scan_licenses(table(spark, rows)).collect()
    assert [(r["labels"], r["score"]) for r in found] == [("", 0.0)] * len(rows)


def test_empty_table(spark):
    assert licenses.scan_licenses(table(spark, [])).count() == 0
