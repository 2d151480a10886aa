"""SimHash fingerprints, pigeonring links and groups against plain versions."""

import random

import numpy as np
import pytest
import xxhash

from lectern.llm import near_duplicates as nd


def plain_fingerprint(text, size=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
             if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance=3):
    left, groups = set(values), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            at = todo.pop()
            group.add(at)
            near = {v for v in left if (v ^ at).bit_count() <= distance}
            left -= near
            todo += near
        groups.append(frozenset(group))
    return set(groups)


def groups_of(values, links):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a, b in links:
        assert (a ^ b).bit_count() <= 3
        root[find(a)] = find(b)
    found = {}
    for v in values:
        found.setdefault(find(v), set()).add(v)
    return set(map(frozenset, found.values()))


def near_values(rng, count, flips, spots=64):
    base = rng.getrandbits(64)
    where = rng.sample(range(64), spots)
    return {base ^ sum(1 << b for b in rng.sample(where, rng.randint(0, flips)))
            for _ in range(count)}


@pytest.mark.parametrize("text", [None, "", "  ", "One", "one TWO", "Été ÉTÉ A b c d e f g"])
def test_fingerprint_matches_plain_version(text):
    assert nd.fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


def test_long_text_is_hashed_whole(monkeypatch):
    text = " ".join(f"w{i * i % 977}" for i in range(2_000))
    monkeypatch.setattr(nd, "_HASHES_AT_ONCE", 64)
    assert nd.fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


@pytest.mark.parametrize("distance", range(8))
def test_every_near_pair_shares_a_mask_and_passes_the_chain(distance):
    rng = random.Random(distance)
    masks = nd.chain_masks(distance)
    flips = [sum(1 << b for b in rng.sample(range(64), distance)) for _ in range(3_000)]
    assert all(any(f & m == 0 for m in masks) for f in flips)
    assert nd._near(np.array(flips, np.uint64), distance).all()


@pytest.mark.parametrize("spots", [13, 64])
def test_links_of_a_dense_set_keep_its_groups(spots):
    rng = random.Random(spots)
    values = near_values(rng, 3_000, 7, spots)
    links = nd.spanning_links(np.array(sorted(values), np.uint64), 3)
    assert groups_of(values, links) == plain_groups(values)


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    values = set().union(*(near_values(rng, 40, 5) for _ in range(12)),
                         {rng.getrandbits(64) for _ in range(200)})
    signed = [(v - 2 ** 64 if v >> 63 else v,) for v in values]
    links = nd.fingerprint_links(spark.createDataFrame(signed, "fingerprint bigint")).collect()
    assert groups_of(values, [(a % 2 ** 64, b % 2 ** 64) for a, b in links]) == plain_groups(values)


# The rows are made up for the test.
ROWS = [(5, "a b c d", "x"), (3, "A b  c d", "x"), (9, None, "x"), (7, "", "y"), (8, " \n", None),
        (2, "quite another text here", "x"), (2, "quite another text here", "x"),
        (None, "no id on this row", "x")]
SCHEMA = "doc_id bigint, text string, fingerprint string"


def test_odd_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = sorted((r.doc_id or 0, r.component_id) for r in nd.near_duplicate_groups(docs).collect())
    assert found == [(0, None), (2, 2), (2, 2), (3, 3), (5, 3), (7, 7), (8, 7), (9, 7)]
    kept = nd.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 7]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert nd.near_duplicate_groups(docs).count() == 0
    assert nd.keep_one_per_group(docs).count() == 0


def test_query_links_planted_copies(spark, tiny_dir):
    rows = nd.near_duplicate_documents(spark, tiny_dir).collect()
    values = {int(r.fingerprint, 16) for r in rows}
    least = {}
    for group in plain_groups(values):
        ids = [r.doc_id for r in rows if int(r.fingerprint, 16) in group]
        least |= dict.fromkeys(ids, min(ids))
    assert {r.doc_id: r.component_id for r in rows} == least


def test_rows_without_own_ids_are_judged_by_their_texts(spark):
    one, other = "the quick brown fox jumps over it", "an entirely different sentence stands here"
    docs = spark.createDataFrame([(None, one), (None, one), (None, other), (5, one), (5, other), (5, other)],
                                 "doc_id bigint, text string")
    assert sorted(map(tuple, nd.keep_one_per_group(docs).collect())) == sorted([(5, one), (5, other)])
    assert nd.keep_one_per_group(docs.where("doc_id is null")).count() == 2
