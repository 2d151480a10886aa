"""Finding licence notices in texts by patience alignment with templates.

A template is compared with the text around each of its telling words.  It has
more of these than a notice may lack, so that no notice goes without one.  Words that occur once on both sides are anchors; the longest run of
anchors in the same order on both sides is kept, and the gaps between them are
aligned in the same way.  The share of the template's words that find a partner
is its coverage, so that reworded, reflowed and partly cut notices are found.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence, Set
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.tables import corpus_table

WORD = re.compile(r"\w+")

#: Kind and version of the GNU licences.  The first LGPL was later renamed from "Library".
GNU_LICENSES = {
    "GPL-1.0": (("", "1"),), "GPL-2.0": (("", "2"),), "GPL-3.0": (("", "3"),),
    "LGPL-2.0": (("Library ", "2"), ("Lesser ", "2")),
    "LGPL-2.1": (("Lesser ", "2.1"),), "LGPL-3.0": (("Lesser ", "3"),),
    "AGPL-3.0": (("Affero ", "3"),),
}
GNU_NOTICES = (
    "This work is licensed under the GNU {}General Public License, version {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms "
    "of the GNU {}General Public License as published by the Free Software Foundation, either "
    "version {} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms "
    "of the GNU {}General Public License version {} as published by the Free Software Foundation.",
)
BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met")
BSD_CONDITIONS = (
    ": Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")
BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the organization.")
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission.")

#: Creative Commons licences by the parts of their names.
CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
CC_LICENSES = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_NOTICES = (
    "Licensed under CC {} 4.0.",
    "Under a Creative Commons {} 4.0 International License.",
)

#: Customary notices by SPDX identifier; several texts may stand for one licence.
#: "BSD" is a notice that ends before the conditions which tell the BSD licences apart.
WORDINGS: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Under the terms of the Apache License 2.0.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Under the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, Version 2.0.",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    **{name: tuple(text.format(*kind) for kind in kinds for text in GNU_NOTICES)
       for name, kinds in GNU_LICENSES.items()},
    "BSD": (BSD_START,),
    "BSD-2-Clause": (BSD_START + BSD_CONDITIONS,),
    "BSD-3-Clause": (BSD_START + BSD_CONDITIONS + BSD_NAMES,),
    "BSD-4-Clause": (BSD_START + BSD_CONDITIONS + BSD_ADVERTISING + BSD_NAMES,),
    **{f"CC-{kind}-4.0": tuple(text.format(name) for text, name in zip(
        CC_NOTICES, (kind, "-".join(CC_PARTS[part] for part in kind.split("-")))))
       for kind in CC_LICENSES},
    "all-rights-reserved": ("All rights reserved.",),
}
UNREGISTERED = ("BSD", "all-rights-reserved")  # have no SPDX identifier
NOTICES = {name: texts if name in UNREGISTERED else (*texts, f"SPDX-License-Identifier: {name}")
           for name, texts in WORDINGS.items()}

#: Words that tell licences apart: where a template has them, a notice must have them in a row.
DECISIVE = tuple(WORD.findall(phrase.lower()) for phrase in (
    "gnu general", "library general", "lesser general", "affero general",
    "version 1", "version 2", "version 2 1", "version 3", "advertising materials", "endorse or promote",
    "mit license", "apache license", "isc license", "mozilla public license", "eclipse public license 2 0",
    "boost software license", "license 2 0", "v 2 0", "version 2 0", "version 1 0",
    *(f"CC {kind} 4 0" for kind in CC_LICENSES),
    *(f"Commons {'-'.join(CC_PARTS[part] for part in kind.split('-'))} 4 0" for kind in CC_LICENSES),
    *(f"SPDX-License-Identifier: {name}" for name in NOTICES)))

LEAST_COVERAGE = 0.8
NOTICE = "array<struct<license:string,start:int,end:int,coverage:double>>"


class Notice(NamedTuple):
    """A notice's licence, place in code points (``end`` exclusive) and coverage."""

    license: str
    start: int
    end: int
    coverage: float


class Template(NamedTuple):
    license: str
    words: list[str]
    needed: int  # words that must find a partner
    telling: dict[str, list[int]]  # word to its places
    decisive: list[range]  # places of the words that tell it from other licences


def templates(notices: Mapping[str, Sequence[str]], every_word: bool = False) -> list[Template]:
    """Split the notices into words and pick their telling ones, or all of them.

    The longest words are telling, until they fill one place more than a notice may lack.
    """
    found = []
    for name, texts in notices.items():
        for text in texts:
            words = WORD.findall(text.lower())
            needed = math.ceil(LEAST_COVERAGE * len(words))
            places: dict[str, list[int]] = {}
            for k, word in enumerate(words):
                places.setdefault(word, []).append(k)
            telling: dict[str, list[int]] = {}
            for word in sorted(places, key=lambda w: (-len(w), w)):
                if every_word or sum(map(len, telling.values())) <= len(words) - needed:
                    telling[word] = places[word]
            decisive = [range(k, k + len(phrase)) for phrase in DECISIVE
                        for k in range(len(words)) if words[k:k + len(phrase)] == phrase]
            found.append(Template(name, words, needed, telling, decisive))
    return found


def _may_hold(words: Set[str], template: Template) -> bool:
    """Whether enough places of the template have a word among ``words``."""
    return sum(map(words.__contains__, template.words)) >= template.needed


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by their first number, whose second rises too."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int | None] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(at[pile - 1] if pile else None)
        tops[pile:pile + 1], at[pile:pile + 1] = [j], [k]
    chain, k = [], at[-1] if at else None
    while k is not None:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def patience_align(one: Sequence[str], other: Sequence[str]) -> list[tuple[int, int]]:
    """Places of equal words, rising on both sides, found by patience alignment.

    Words that repeat are only paired next to an anchor, not at the ends of
    ``other``, which may go on beyond what ``one`` stands for.
    """
    found, gaps = [], [(0, len(one), 0, len(other))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and 0 < c < d and one[a] == other[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d < len(other) and one[b - 1] == other[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        left, right = Counter(one[a:b]), Counter(other[c:d])
        place = {w: c + j for j, w in enumerate(other[c:d]) if right[w] == 1}
        anchors = _longest_rising([(a + i, place[w]) for i, w in enumerate(one[a:b])
                                   if left[w] == 1 and w in place])
        if anchors:
            found += anchors
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in
                     zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)])]
    return sorted(found)


def _is_decided(template: Template, pairs: list[tuple[int, int]]) -> bool:
    """Whether all decisive words of the template have partners that follow each other."""
    partner = dict(pairs)
    return all(partner.get(k, -1) == partner.get(places[0], -2) + k - places[0]
               for places in template.decisive for k in places)


def find_notices(text: str | None, known: list[Template]) -> list[Notice]:
    """Licence notices of a text in order; of those that overlap, the one with most words.

    Of licences that share a text, the one with more conditions thus wins where
    these are present; equal numbers of words are decided by coverage.
    """
    text = text or ""
    held = set(WORD.findall(text.lower()))
    likely = [t for t in known if _may_hold(held, t)]
    if not likely:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    places: dict[str, list[int]] = {}
    for k, word in enumerate(words):
        places.setdefault(word, []).append(k)
    found = []
    for template in likely:
        size, slack = len(template.words), 2 + len(template.words) // 5
        past, tried = -1, set()
        for hit, offset in sorted((k, o) for w, offsets in template.telling.items()
                                  for o in offsets for k in places.get(w, ())):
            if hit <= past or hit - offset in tried:
                continue
            tried.add(hit - offset)
            first = max(past + 1, hit - offset - slack)
            near = words[first:hit - offset + size + slack]
            if not _may_hold(set(near), template):
                continue
            pairs = patience_align(template.words, near)
            if len(pairs) >= template.needed and _is_decided(template, pairs):
                start, past = first + pairs[0][1], first + pairs[-1][1]
                if past - start < size + slack:
                    found.append((len(pairs), start, past, template.license, len(pairs) / size))
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda n: (-n[0], -n[4], n[1:])):
        if all(notice[2] < k[1] or notice[1] > k[2] for k in kept):
            kept.append(notice)
    return [Notice(name, spans[start][0], spans[end][1], share)
            for _, start, end, name, share in sorted(kept, key=lambda n: n[1])]


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, notices`` (``license, start, end, coverage``) for every row of ``docs``.

    NULL, empty and other texts without a notice have an empty array; other
    columns are ignored; an empty table gives no rows.
    """
    known = templates(notices)

    @F.pandas_udf(NOTICE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[n._asdict() for n in find_notices(t, known)] for t in texts],
                            dtype="object")

    return docs.select(id_col, scan(F.col(text_col)).alias("notices"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices, and the licences they name."""
    found = scan_licenses(corpus_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license"))
                        .alias("licenses"), "notices")
