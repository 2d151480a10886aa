"""Measures against plain counting, and estimated accuracies against known ones."""

import random
import re
from collections import Counter

import pytest

from lectern.llm import quality_rules as qr


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_measures_match_plain_counting():
    rng = random.Random(2)
    for size in [0, 1, 7, 8, 9, *range(10, 120)]:
        text = "".join(rng.choice(["a", "B", "é ", "#|"]) + rng.choice([" ", " ", "\n", "\t\n"])
                       for _ in range(size)) * rng.choice([1, 1, 2])
        assert qr.measure(text)[:5] == plain_measures(text)
    assert qr.measure(None) == qr.measure("") == (0,) * 8


def test_accuracies_are_recovered():
    rng = random.Random(1)
    right, counts, truth = [0.95, 0.8, 0.7, 0.9], Counter(), {}
    for _ in range(20_000):
        good = rng.random() < 0.75
        cast = "".join("0" if rng.random() < 0.2 else "-+"[good == (rng.random() < p)] for p in right)
        counts[cast] += 1
        truth.setdefault(cast, []).append(good)
    chances, habits = qr.estimate(counts)
    for rule, p in enumerate(right):
        assert habits[1][rule][2] / (1 - habits[1][rule][1]) == pytest.approx(p, abs=0.05)
    for cast, known in truth.items():
        if len(known) > 400:
            assert chances[cast] == pytest.approx(sum(known) / len(known), abs=0.1)


def test_odd_rows(spark):
    prose = " ".join(f"word{i * 7 % 41}" for i in range(40))
    rows = [(1, None, "v"), (2, " ", "v"), (None, prose, None), (3, prose, "v"), (3, prose, "v"),
            (4, "<#> " * 50_000, "v")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, votes string")
    found = {(r.doc_id, r.n_words): r.good for r in qr.rule_quality(docs).collect()}
    assert found[None, 40] == found[3, 40] > 0.5 > found[4, 50_000]
    assert len(found) == 5
    assert qr.rule_quality(docs.limit(0)).count() == 0


def test_verdicts_agree_with_labels(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    found = qr.judged_documents(spark, small_dir)
    for r in found.collect():
        assert tuple(r)[1:6] == plain_measures(texts[r.doc_id])
    judged = found.join(labels, "doc_id").where("n_words >= 20").collect()
    assert sum(r.kept == bool(r.quality) for r in judged) / len(judged) > 0.95
