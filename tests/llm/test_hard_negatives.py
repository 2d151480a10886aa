"""Hard negatives against a plain comparison of all rows, and exact matrix products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 200), (100, 65, 97), (129, 300, 33), (5, 0, 7), (0, 64, 90)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(sum(shape))
    a = rng.integers(-10**6, 10**6, shape[:2])
    b = rng.integers(-10**6, 10**6, shape[1:])
    assert (hn.strassen(a, b) == a @ b).all()


def plain(rows, is_anchor):
    """All rows compared with all anchors, in plain Python."""
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        usable[vec_id] = min(whole, usable.get(vec_id, whole))
    found = set()
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), vec_id, kind)
                        for vec_id, (kind, other) in usable.items() if vec_id != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score]
            found |= {(anchor, positive, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fit[:3], 1)}
    return found


@pytest.mark.parametrize("per_pass", [7, 10_000])
def test_matches_plain_comparison(spark, monkeypatch, per_pass):
    monkeypatch.setattr(hn, "ANCHORS_PER_PASS", per_pass)
    rng = random.Random(per_pass)
    # Few different components make ties common.
    rows = [(i, [rng.choice([-0.1, 0.0, 0.1, 0.3]) for _ in range(6)], rng.randrange(3), "x") for i in range(300)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("id") % 10 == 0)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, lambda i: i % 10 == 0) != set()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1, None), (1, [1.0, 0.5], 1, "x"), (1, [1.0, 0.5], 1, "x"), (2, [0.8], 2, "x"),
            (3, [0.7, 0.1], 2, "x"), (3, [0.6, 0.1], 2, "x"), (4, None, 2, "x"), (5, [0.8, None], 2, "x"),
            (6, [0.8, nan], 2, "x"), (7, [inf, 0.1], 2, "x"), (8, [0.8, 0.1], None, "x"), (None, [0.8, 0.1], 2, "x"),
            (10, [], 1, "x"), (20, [-1.0, 0.0], 3, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r) for r in hn.hard_negatives(docs, F.col("id") % 10 == 0).collect()}
    assert found == plain(rows, lambda i: i % 10 == 0) and len(found) > 2
    assert hn.hard_negatives(docs.limit(0), F.col("id") % 10 == 0).count() == 0
    assert hn.hard_negatives(docs, F.lit(False)).count() == 0


def test_corpus_vectors(spark, small_dir):
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    found = {tuple(r) for r in hn.hard_negatives(vectors, F.col("id") % 50 == 0).collect()}
    assert found == plain([tuple(r) for r in vectors.collect()], lambda i: i % 50 == 0) and found
