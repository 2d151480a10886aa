"""Conversation repair against a search through all edits, and plain reports."""

import hashlib
import random
import re
from itertools import product

import pytest

from lectern.llm import chat_repair as cr

SOUND = re.compile(r"(s?(ua)+)?\Z")


def plain_repair(turns, most_inserts=3):
    """The least (cost, edits) among all edits of a short conversation that leave it sound."""
    best = None

    def edit(at, cost, edits, roles, inserts):
        nonlocal best
        if at == len(turns) and SOUND.match(roles):
            best = min(best or (cost, edits), (cost, edits))
        if inserts:
            for role in "ua":
                edit(at, cost + 2, edits + "I", roles + role, inserts - 1)
        if at == len(turns):
            return
        turn = turns[at]
        edit(at + 1, cost + 3, edits + "D", roles, inserts)
        if turn.fault not in ("blank", "duplicate"):
            more = turn.fault == "truncated"
            edit(at + 1, cost + more, edits + "K", roles + turn.role[:1], inserts)
            for role in "ua":
                edit(at + 1, cost + 2 + more, edits + "R", roles + role, inserts)

    edit(0, 0, "", "", most_inserts)
    return best


def found_repair(turns):
    steps = list(cr.repair(turns))
    cost = sum(cr.COSTS[e] + (e in "KR" and t.fault == "truncated") for e, t, _ in steps)
    assert SOUND.match("".join(role[0] for *_, role in steps if role))
    assert [t for _, t, _ in steps if t] == turns
    return cost, "".join(e for e, *_ in steps)


@pytest.mark.parametrize("stretch", [1, 2, 256])
def test_cheapest_of_all_edits(monkeypatch, stretch):
    monkeypatch.setattr(cr, "STRETCH", stretch)
    rng = random.Random(stretch)
    for length, _ in product(range(5), range(60)):
        turns = [cr.Turn(k, rng.choice(["system", "user", "assistant", "tool"]), "x",
                         rng.choice([None, None, "blank", "duplicate", "truncated"])) for k in range(length)]
        assert found_repair(turns) == plain_repair(turns), turns


def test_stretches_change_nothing(monkeypatch):
    rng = random.Random(9)
    turns = [cr.Turn(k, rng.choice(["user", "assistant"]), "x", rng.choice([None, None, "blank", "truncated"]))
             for k in range(700)]
    monkeypatch.setattr(cr, "STRETCH", 10_000)
    whole = found_repair(turns)
    for stretch in (1, 7, 350):
        monkeypatch.setattr(cr, "STRETCH", stretch)
        assert found_repair(turns) == whole


def plain_report(rows):
    """Faults and the repaired text of ``turn, role, text`` rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, turns = set(), []
    for turn, role, text in rows:
        role, text = role or "", text or ""
        kept = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not kept else "duplicate" if (role, text) in seen
                 else None if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append(cr.Turn(turn, role, text, fault))
    numbers = {t.turn for t in turns} - {None}
    pairs = [a.role[:1] + b.role[:1] for a, b in zip(turns, turns[1:])]
    faults = [t.fault for t in turns]
    lines = [f"{role}:{t.text if t else ''}" for _, t, role in cr.repair(turns) if role]
    cost, audit = found_repair(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def grouped(rows):
    groups = {}
    for conv_id, *row in rows:
        groups.setdefault(conv_id, []).append(tuple(row[:3]))
    return groups


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_plain_ones(spark, data_root, folder):
    turns = spark.read.parquet(f"{data_root}/{folder}/conversations.parquet").where("turn is null or turn % 5 != 1")
    found = {r[0]: tuple(r)[1:] for r in cr.repair_reports(turns).collect()}
    rows = [(r.conv_id, r.turn, r.role, r.text) for r in turns.collect()]
    assert found == {conv_id: plain_report(rows) for conv_id, rows in grouped(rows).items()}


def test_odd_rows(spark):
    # Made up to hold every kind of odd turn.
    rows = [(1, None, None, None, 1), (1, 3, "user", "Hi.\n", 1), (1, 3, "user", "Hi.\n", 1), (1, 9, "assistant", "Yes", 1),
            (None, 1, "user", "Why?", 1), (None, 2, "assistant", "So.", 1), (2, 5, "tool", " \t", 1), (3, None, "", "é!", 1)]
    rows += [(4, k, ["user", "assistant"][k % 2], f"{k} " * 2_000 + ".", 1) for k in range(1_001)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, cost int")
    found = {r[0]: tuple(r)[1:] for r in cr.repair_reports(turns).collect()}
    assert found == {conv_id: plain_report(rows) for conv_id, rows in grouped(rows).items()}
    assert found[None][5:7] == (0, "KK") and found[2][6] == "D" and found[4][5] == 2
    assert cr.repair_reports(turns.limit(0)).count() == cr.repaired_turns(turns.limit(0)).count() == 0


def test_repaired_turns(spark):
    rows = [(1, 1, "user", "What is it?"), (1, 2, "user", "A tree.")]  # made up
    found = cr.repaired_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert [(r.edit, r.cost, r.given_role, r.role, r.text) for r in found.collect()] == [
        ("K", 0, "user", "user", "What is it?"), ("R", 2, "user", "assistant", "A tree.")]
