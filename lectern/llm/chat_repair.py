"""Repairing the turn order of damaged conversations at the least cost.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, the last one the assistant's.  A damaged one is repaired
by edits, each with a cost: turns are kept, given another role, deleted, or
inserted.

The cheapest repair is found as a lightest derivation.  An item says that the
turns before some point have been repaired and which role may follow; it is
deduced from an earlier item and one way to read the next turn.  Its weight is
the cost so far, then the edits so far as text, so that equal costs are decided
by the alphabet.  No deduction makes a weight smaller, so the item that an
agenda pops first is final, as in Knuth's generalisation of shortest paths, and
the search ends when the goal is popped.

Long conversations are read in stretches.  Turns on whose edits all remaining
repairs agree are sent on at once, so none is ever held as a whole.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 256  # turns searched at a time
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # of a turn that stays although it breaks off
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: The initial of the role that has to follow each one; "" is the start, where a system turn may stand, too.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")  # what may come last
ROLES = {"u": "user", "a": "assistant"}  # those that an edit can give
SPACE = r"\x20\x09-\x0D"
BATCH_ROWS, BATCH_CHARACTERS = 1_000, 8_000_000


class Turn(NamedTuple):
    """One row of a damaged conversation."""

    turn: int | None
    role: str
    text: str
    fault: str | None


#: The cheapest repair so far by the role that came last: its cost and its edits.
Partial = dict[str, tuple[int, str]]


def deductions(turn: Turn, last: str) -> Iterator[tuple[int, str, str]]:
    """The ways to read ``turn`` after the role ``last``: cost, edit, and the role that then came last."""
    yield COSTS[DELETE], DELETE, last
    if turn.fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST if turn.fault == TRUNCATED else 0
        yield COSTS[REROLE] + more, REROLE, NEXT[last]
        initial = turn.role[:1]
        if initial == NEXT[last] or (last, initial) == ("", "s"):
            yield COSTS[KEEP] + more, KEEP, initial


def lightest(turns: list[Turn], known: Partial, is_end: bool) -> Partial:
    """The lightest repairs up to the end of ``turns``, continuing those ``known`` before them.

    Returns one for each role that may come last, or only the lightest complete
    one at the end of a conversation.
    """
    agenda = [(cost, edits, 0, last) for last, (cost, edits) in known.items()]
    heapq.heapify(agenda)
    final, found = set(), {}
    while agenda:
        cost, edits, at, last = heapq.heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(turns):
            if is_end and last in COMPLETE:
                return {last: (cost, edits)}
            found[last] = cost, edits
        else:
            for more, edit, role in deductions(turns[at], last):
                heapq.heappush(agenda, (cost + more, edits + edit, at + 1, role))
        heapq.heappush(agenda, (cost + COSTS[INSERT], edits + INSERT, at, NEXT[last]))
    return found


def repair(turns: Iterable[Turn]) -> Iterator[tuple[str, Turn | None, str | None]]:
    """Every edit of the cheapest repair, the turn it applies to, and the role it leaves."""
    turns, known, waiting, last, is_end = iter(turns), {"": (0, "")}, [], "", False
    while not is_end:
        stretch = list(islice(turns, STRETCH))
        is_end = len(stretch) < STRETCH
        known = lightest(stretch, known, is_end)
        waiting += stretch
        agreed, used = os.path.commonprefix([edits for _, edits in known.values()]), 0
        for edit in agreed:
            turn = None if edit == INSERT else waiting[used]
            used += edit != INSERT
            role = None if edit == DELETE else turn.role if edit == KEEP else ROLES[NEXT[last]]
            last = last if role is None else role[:1]
            yield edit, turn, role
        del waiting[:used]
        known = {role: (cost, edits[len(agreed):]) for role, (cost, edits) in known.items()}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], types: list[pa.DataType], names: list[str],
             text_at: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches that long texts do not swell; the text is column ``text_at``."""
    held, characters = [], 0
    for row in rows:
        held.append(row)
        characters += len(row[text_at] or "")
        if len(held) == BATCH_ROWS or characters > BATCH_CHARACTERS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, characters = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _fault(text: Column, copy: Column) -> Column:
    """The first fault of a turn; ``copy`` counts the turns that say the same, from 1."""
    return (F.when(~text.rlike(f"[^{SPACE}]"), BLANK).when(copy > 1, DUPLICATE)
            .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED))


TURN_TYPES = {"place": "bigint", "edit": "string", "cost": "int", "fault": "string", "turn": "bigint",
              "given_role": "string", "role": "string", "text": "string"}
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``conv_id, turn, role, text`` with the edit that repairs its conversation.

    Returns ``conv_id, place, edit, cost, fault, turn, given_role, role, text``,
    each conversation's rows in one partition and in order.  ``edit`` is K
    (kept), R (given ``role``), D (deleted; ``role`` is NULL) or I (an empty
    turn inserted; ``turn`` and ``given_role`` are NULL).  ``fault`` is blank,
    duplicate (an earlier turn has the same role and text), truncated (no full
    stop, exclamation or question mark at the end) or NULL.  Blank and duplicate
    turns are always deleted.

    Turns are read by ``turn``, NULL first, then by role and text.  NULL roles
    and texts count as empty; a NULL ``conv_id`` is a conversation of its own.
    Other columns are ignored; an empty table gives no rows.  A conversation is
    read in one task but never held as a whole.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    alike = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.asc_nulls_first("turn"))
    # Both the window and the order below are met by one shuffle on the conversation.
    ordered = (turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role, text)
               .repartition("conv_id")
               .withColumn("fault", _fault(F.col("text"), F.row_number().over(alike)))
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def found() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(chain([first], batches)), key=lambda row: row[0]):
                for place, (edit, turn, role) in enumerate(repair(Turn(*row[1:]) for row in rows), 1):
                    at = turn or Turn(None, None, "", None)
                    stays = edit != DELETE and at.fault == TRUNCATED
                    yield (conv_id, place, edit, COSTS[edit] + stays * TRUNCATED_COST, at.fault, at.turn,
                           at.role, role, at.text)

        types = [first.schema[0].type, *(ARROW_TYPES[t] for t in TURN_TYPES.values())]
        yield from _batches(found(), types, ["conv_id", *TURN_TYPES], len(TURN_TYPES))

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(repaired, ", ".join([f"conv_id {id_type}", *map(" ".join, TURN_TYPES.items())]))


REPORT_TYPES = {"gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint",
                "illegal": "bigint", "cost": "bigint", "audit": "string", "repaired_sha256": "string"}
LEGAL_PAIRS = {"su", "ua", "au"}


def report(rows: Iterable[tuple]) -> tuple:
    """The values of ``REPORT_TYPES`` for one conversation's rows of ``repaired_turns``."""
    counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    audit, digest, cost, illegal, before, is_first = [], hashlib.sha256(), 0, 0, None, True
    lowest = highest = None
    distinct = 0
    for _, edit, price, fault, turn, given_role, role, text in rows:
        audit.append(edit)
        cost += price
        if fault:
            counts[fault] += 1
        if turn is not None and turn != highest:  # turns come in order
            lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
        if edit != INSERT:
            illegal += before is not None and before + given_role[:1] not in LEGAL_PAIRS
            before = given_role[:1]
        if edit != DELETE:
            digest.update(f"{'' if is_first else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            is_first = False
    gaps = highest - lowest + 1 - distinct if distinct else 0
    return gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_reports(turns: DataFrame) -> DataFrame:
    """What was wrong with every conversation, and how it was repaired.

    Returns ``conv_id, gaps`` (missing turn numbers)``, blank, duplicate,
    truncated`` (turns by fault)``, illegal`` (neighbouring roles that may not
    follow each other)``, cost, audit`` (all edits in order) and
    ``repaired_sha256``, the checksum of the repaired turns as lines of
    ``role:text``.  Odd rows are treated as in ``repaired_turns``.
    """
    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        found = ((conv_id, *report(row[1:] for row in rows))
                 for conv_id, rows in groupby(_rows(chain([first], batches)), key=lambda row: row[0]))
        types = [first.schema[0].type, *(ARROW_TYPES[t] for t in REPORT_TYPES.values())]
        yield from _batches(found, types, ["conv_id", *REPORT_TYPES], len(REPORT_TYPES) - 1)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return repaired_turns(turns).mapInArrow(
        reported, ", ".join([f"conv_id {id_type}", *map(" ".join, REPORT_TYPES.items())]))
