"""Patience alignment, and notices that were reworded, reflowed or repeated."""

import random
import re
from itertools import pairwise

import pytest

from lectern.llm import license_scan as ls

KNOWN = ls.templates(ls.NOTICES)
MIT = ls.NOTICES["MIT"][1]


def found(text):
    return [(n.license, text[n.start:n.end]) for n in ls.find_notices(text, KNOWN)]


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
        row = new
    return row[-1]


def test_alignment_of_unique_words_is_the_longest():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([str(x) for x in rng.sample(range(30), rng.randint(0, 25))] for _ in "ab")
        pairs = ls.patience_align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in pairwise(pairs))
        assert len(ls._longest_rising([(i, b.index(x)) for i, x in enumerate(a) if x in b])) \
            == longest_common(a, b) >= len(pairs)


def test_gaps_are_aligned_where_words_become_unique():
    assert len(ls.patience_align("x a b Y a b z".split(), "q a b Y a b r".split())) == 5


@pytest.mark.parametrize("name", list(ls.NOTICES))
def test_each_notice_is_found_whole(name):
    for text in ls.NOTICES[name]:
        words = "And so on.\n" + text.upper().replace(" ", "\n  ") + "\nMore text"
        assert [n for n, _ in found(words)] == [name]
        assert re.findall(r"\w+", found(words)[0][1]) == re.findall(r"\w+", text.upper())


def test_reworded_repeated_and_foreign_notices():
    changed = MIT.replace("free of charge", "at no cost").replace("person", "body")
    assert [n for n, _ in found(f"{changed}. {MIT}.")] == ["MIT", "MIT"]
    assert found("Released under the XYZ License.") == []
    assert found(" ".join(MIT.split()[:12])) == []
    assert found("İİİ All rights reserved.") == [("all-rights-reserved", "All rights reserved")]
    assert found("Licensed under CC BY-SA 4.0.") == [("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0")]


@pytest.mark.parametrize("name, text", [
    ("MIT", MIT.replace("associated documentation files", "its manuals").replace(
        "without restriction", "without limitation")),
    ("Apache-2.0", "Distributed under the terms of the Apache License 2.0"),
    ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0"),
    ("LGPL-2.1", "// SPDX-License-Identifier: LGPL-2.1-or-later"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0. If a copy"),
    ("CC-BY-SA-4.0", "under the Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("MIT", "It is available under the MIT License")])
def test_other_wordings(name, text):
    assert [n for n, _ in found(f"Hello. {text}, see below")] == [name]


def test_filters_lose_no_notice(monkeypatch):
    # Notices with words left out, put in and exchanged, between words of other notices.
    rng = random.Random(5)
    spare = sorted({w for t in KNOWN for w in t.words})
    texts = []
    for _ in range(150):
        words = rng.choices(spare, k=rng.randint(0, 30))
        for template in rng.choices(KNOWN, k=2):
            share = rng.choice([0, 0.05, 0.1, 0.2])
            for word in template.words:
                words += ([word] if rng.random() >= share else rng.choice([[], [rng.choice(spare)]]))
            words += rng.choices(spare, k=rng.randint(0, 5))
        texts.append(" ".join(words))
    quick = [ls.find_notices(t, KNOWN) for t in texts]
    monkeypatch.setattr(ls, "_may_hold", lambda words, template: True)
    every = ls.templates(ls.NOTICES, every_word=True)
    slow = [ls.find_notices(t, every) for t in texts]
    for ones, others in [*zip(quick, slow), *zip(slow, quick)]:
        assert all(any(n.start < m.end and m.start < n.end for m in others) for n in ones)
    same = sum([n.license for n in a] == [n.license for n in b] for a, b in zip(quick, slow))
    assert same > 0.97 * len(texts) and sum(map(len, quick)) > 150


GNU = """This {0} is free software; you can redistribute it and/or modify it under the terms of the
 * GNU {1}General Public License as published by the Free Software Foundation; either
 * version {2} of the License, or (at your option) any later version."""


@pytest.mark.parametrize("name, text", [
    ("GPL-2.0", GNU.format("program", "", "2")), ("GPL-3.0", GNU.format("file", "", "3")),
    ("LGPL-2.1", GNU.format("library", "Lesser ", "2.1")), ("LGPL-3.0", GNU.format("library", "Lesser ", "3")),
    ("LGPL-2.0", GNU.format("library", "Library ", "2")), ("AGPL-3.0", GNU.format("program", "Affero ", "3")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("BSD", ls.BSD_START + "."), ("BSD-2-Clause", ls.BSD_START + ls.BSD_CONDITIONS),
    ("BSD-3-Clause", (ls.BSD_START + ls.BSD_CONDITIONS + ls.BSD_NAMES).replace(
        "copyright holder", "Example University"))])
def test_neighbouring_licences_are_told_apart(name, text):
    assert [n for n, _ in found(f"Copyright.\n * {text}\nversion 3, see 2 and 1")] == [name]


def test_odd_rows(spark):
    rows = [(1, None, "n"), (2, "", "n"), (None, MIT, None), (3, MIT, "n"), (3, MIT, "n"),
            (4, "license " * 30_000 + MIT, "n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, notices string")
    assert [len(r.notices) for r in ls.scan_licenses(docs).collect()] == [0, 0, 1, 1, 1, 1]
    assert ls.scan_licenses(docs.limit(0)).count() == 0


def test_query_finds_every_licence_line(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = {r.doc_id: r for r in ls.licensed_documents(spark, small_dir).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        lines = len(re.findall(r"under the (?:GNU|MIT|Apache) |under CC BY|All rights reserved", text))
        assert len(rows[doc_id].notices) == lines
