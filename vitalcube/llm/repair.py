"""Repairs the structure of damaged conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn.  Repairing is a weighted deduction: an item says that the first rows of a
conversation are dealt with and which kind of turn may come next, and an edit leads from one item
to another.  Knuth's generalisation of Dijkstra's algorithm finds the lightest derivation of each
item: an agenda gives out items in order of (cost, rows dealt with, edits' initials).  No edit
leads to a smaller value, so an item is final when it is given out, and the search ends with the
goal item.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalcube.llm.rows import small_batches

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION = 5  # of a truncated turn that stays
ROWS_AT_ONCE = 256  # of a conversation that one search deals with

# What may follow: anything, a pair after the system turn, the reply, another pair.  Each says
# which turn an inserted or reroled one must be, and where each role's initial leads.
START, OPENED, ASKED, ANSWERED = range(4)
EXPECTED = {START: "user", OPENED: "user", ASKED: "assistant", ANSWERED: "user"}
NEXT = {START: {"s": OPENED, "u": ASKED}, OPENED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
GOALS = (START, ANSWERED)

EDITS = "conv_id long, step long, turn long, edit string, fault string, old_role string, role string, text string, cost long"
_TYPES = [pa.int64(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64()]


def lightest(rows: list[tuple[str, str | None]], chart: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """The lightest (cost, edits) by which ``rows`` lead to each state, or to a goal if they are the ``last``.

    ``rows`` are (role's initial, fault); ``chart`` holds the values of the states before them.
    """
    agenda = [(cost, 0, edits, state) for state, (cost, edits) in chart.items()]
    agenda.sort()
    final: set[tuple[int, int]] = set()
    ends: dict[int, tuple[int, str]] = {}
    while agenda and len(ends) < len(NEXT):
        cost, done, edits, state = heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if done == len(rows):
            if last and state in GOALS:
                return {state: (cost, edits)}
            ends[state] = (cost, edits)
        else:
            initial, fault = rows[done]
            heappush(agenda, (cost + COSTS[DELETE], done + 1, edits + DELETE, state))
            if fault not in (BLANK, DUPLICATE):
                left = cost + (TRUNCATION if fault else 0)
                if initial in NEXT[state]:
                    heappush(agenda, (left, done + 1, edits + KEEP, NEXT[state][initial]))
                heappush(agenda, (left + COSTS[REROLE], done + 1, edits + REROLE, NEXT[state][EXPECTED[state][0]]))
        heappush(agenda, (cost + COSTS[INSERT], done, edits + INSERT, NEXT[state][EXPECTED[state][0]]))
    return ends


def worth_keeping(chart: dict[int, tuple[int, str]]) -> dict[int, tuple[int, str]]:
    """``chart`` without states that can't be part of a lightest derivation.

    After an answer everything may follow that may follow at the start, but for a system turn,
    which costs at most 2 to delete, and everything that may follow the system turn.
    """
    best = chart[ANSWERED][0] if ANSWERED in chart else None
    lead = {START: 2, OPENED: 0}
    return {s: v for s, v in chart.items() if best is None or s not in lead or v[0] <= best + lead[s]}


class Conversation:
    """Takes a conversation's rows in order and gives out edit rows as soon as they are certain.

    The edits that all derivations still open have in common are certain.  Only the rows after
    them are held, a few hundred however long the conversation is.
    """

    def __init__(self, conv_id: int | None):
        self.conv_id, self.step, self.state = conv_id, 0, START
        self.chart: dict[int, tuple[int, str]] = {START: (0, "")}
        self.open: list[tuple] = []  # rows without a certain edit
        self.searched = 0  # of these, rows that the chart covers

    def add(self, row: tuple) -> list[tuple]:
        self.open.append(row)
        return self.search(False) if len(self.open) - self.searched >= ROWS_AT_ONCE else []

    def search(self, last: bool) -> list[tuple]:
        rows = [(role[:1], fault) for _, role, _, fault in self.open[self.searched:]]
        chart = lightest(rows, self.chart, last)
        chart = chart if last else worth_keeping(chart)
        certain = os.path.commonprefix([edits for _, edits in chart.values()])
        self.chart = {s: (cost, edits[len(certain):]) for s, (cost, edits) in chart.items()}
        out, taken = [], 0
        for edit in certain:
            turn, old, text, fault = (None, None, "", None) if edit == INSERT else self.open[taken]
            taken += edit != INSERT
            role = None if edit == DELETE else old if edit == KEEP else EXPECTED[self.state]
            if role is not None:
                self.state = NEXT[self.state][role[0]]
            cost = COSTS[edit] + (TRUNCATION if fault == TRUNCATED and edit != DELETE else 0)
            out.append((self.conv_id, self.step, turn, edit, fault, old, role, text, cost))
            self.step += 1
        self.open = self.open[taken:]
        self.searched = len(self.open)
        return out


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``fault``: the first of blank, duplicate and truncated that holds, or null."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    return rows.withColumn("fault", F.when(said == "", BLANK).when(nth > 1, DUPLICATE).when(~F.right(said, F.lit(1)).isin(*".!?"), TRUNCATED))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation of ``turns`` (conv_id, turn, role, text).

    One row per edit, in order of ``step``: ``edit`` is K (kept), R (given the other role), D
    (deleted) or I (an empty turn inserted), and ``role`` and ``text`` are the repaired turn, with a
    null role if there is none.  Turns that are blank, or that repeat an earlier one of their
    conversation, are always deleted; to keep one that breaks off costs extra.  Among equally cheap
    repairs the one whose edits come first in the alphabet is taken.  A conversation's rows come
    next to each other, in order.

    Null roles and texts count as empty, rows with a null turn come first, equal turns stand in
    order of role and text, and rows with a null conv_id are one conversation.  An empty table
    gives no rows.  Rows stream through, so a task holds a few hundred turns of a conversation.
    """
    rows = with_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault").eqNullSafe(DUPLICATE))
    names = [part.split()[0] for part in EDITS.split(", ")]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(edits: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*edits, strict=True), _TYPES, strict=True)], names)

        current = None
        for batch in small_batches(batches, 3):
            out: list[tuple] = []
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conv_id != current.conv_id:
                    out += current.search(True) if current else []
                    current = Conversation(conv_id)
                out += current.add(tuple(row))
            if out:
                yield batch_of(out)
        if current and (rest := current.search(True)):
            yield batch_of(rest)

    return rows.mapInArrow(repair, EDITS)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class Report:
    """What was wrong with one conversation, and what its repair cost."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.counts, self.illegal, self.cost = conv_id, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), 0, 0
        self.audit: list[str] = []
        self.first = self.turn = self.role = None
        self.turns, self.digest, self.empty = 0, hashlib.sha256(), True

    def add(self, turn: int | None, edit: str, fault: str | None, old: str | None, role: str | None, text: str, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != INSERT:
            if fault:
                self.counts[fault] += 1
            if self.role is not None and self.role + old[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old[:1]
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
        if role is not None:
            self.digest.update(f"{'' if self.empty else '\n'}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, as :func:`repair_conversations` returns them.

    Faults by kind; missing turn numbers (``gaps``); neighbouring turns that may not follow each
    other (``illegal``); the repair's cost, its edits' initials (``audit``) and a digest of the
    repaired ``role:text`` lines.
    """
    names = [part.split()[0] for part in REPORT.split(", ")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            columns = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 7 else pa.string()) for i, c in enumerate(columns)], names)

        current = None
        for batch in batches:
            done = []
            for conv_id, step, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if step == 0:
                    done += [current.row()] if current else []
                    current = Report(conv_id)
                current.add(*edit)
            if done:
                yield batch_of(done)
        if current:
            yield batch_of([current.row()])

    return edits.mapInArrow(report, REPORT)


def no_repair(column: str) -> Column:
    """A report's value for a conversation without turns."""
    values = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return F.coalesce(column, values.get(column, F.lit(0).cast("long")))
