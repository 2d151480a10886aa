"""Targets against plain water-filling, and what the rounded mix must keep."""

import random
from collections import defaultdict

import pytest

from lectern.llm import mixing


def plain_targets(sizes, weights, share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_plain_version(spark, seed):
    rng = random.Random(seed)
    names = [None, *"abcdefgé", "Z"]
    sizes = {s: rng.choice([0, 5, 100, 9_000, rng.randint(1, 500)]) for s in names}
    found = mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"),
        mixing.weight_by_rank(3, 1, 2), 1.5, 2.0).collect()
    assert {r.source: r.target for r in found} == pytest.approx(plain_targets(sizes, [3, 1, 2]))


def test_each_source_keeps_its_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 4)  # several levels of blocks
    rng = random.Random(1)
    docs = [(i, " ".join("w" * rng.choice([1, 3, 9, 40])), rng.choice("aaaab"), "made up")
            for i in range(900)]
    frame = spark.createDataFrame(docs, "id bigint, text string, src string, source string")
    run = lambda f: sorted(mixing.mix_copies(f, mixing.weight_by_rank(1, 1), id_col="id",
                                             source_col="src").collect())
    found = run(frame)
    assert found == run(frame.repartition(5))
    taken = defaultdict(int)
    for r in found:
        taken[r.source] += r.copies * r.size
        assert r.copies in (int(r.target / r.source_size), -int(-r.target // r.source_size))
    for r in found:
        assert abs(taken[r.source] - r.target) <= 20


def test_chance_of_a_copy_is_its_share(spark):
    rows = [(str(s), {"id": i, "size": 1 + i, "rows": 1}, 1.0 + i, 0.3)
            for s in range(2_000) for i in range(4)]
    taken = mixing.round_shares(spark.createDataFrame(
        rows, "source string, unit struct<id:int,size:int,rows:int>, weight double, part double"))
    counts = dict(taken.where("taken").groupBy("unit.id").count().collect())
    # the largest unit may stay open to the end, where the nearer side is taken
    assert all(abs(counts[i] / 2_000 - 0.3) < 0.15 for i in range(4))


# Rows with missing parts, repeats and clashing names, made up for the test.
ODD = [(1, None, "a", 0), (2, "", "a", 0), (None, "x y", None, 0), (3, "x y z", None, 0),
       (4, "one two", "b", 0), (4, "one two", "b", 0), (4, "one", "b", 0)]
SCHEMA = "doc_id bigint, text string, source string, copy int"


def test_odd_rows_and_mixed_rows(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    copies = {(r.source, r.id, r.size): (r.copies, r.rows)
              for r in mixing.mix_copies(docs, mixing.weight_by_rank(3, 1, 2)).collect()}
    assert len(copies) == 6 and copies["b", 4, 2][1] == 2
    mixed = mixing.mixed_documents(docs, mixing.weight_by_rank(3, 1, 2))
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(c * n for c, n in copies.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_copies(docs, mixing.weight_by_rank(1)).count() == 0
    assert mixing.mixed_documents(docs, mixing.weight_by_rank(1)).count() == 0


def test_query_meets_targets(spark, small_dir):
    rows = mixing.source_mix(spark, small_dir).collect()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(t.encode().split()) for i, t in docs}
    by_source = defaultdict(list)
    for r in rows:
        assert r.taken <= 2 * r.size
        by_source[r.source].append(r)
    sizes = {s: sum(r.size for r in g) for s, g in by_source.items()}
    expected = plain_targets(sizes, [3, 1, 2])
    for source, group in by_source.items():
        assert group[0].source_size == sizes[source]
        assert group[0].target == pytest.approx(expected[source])
        off = abs(sum(r.taken for r in group) - expected[source])
        assert off <= max(r.size for r in group) / 2 + 1
