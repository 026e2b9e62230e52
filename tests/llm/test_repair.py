"""Conversation repair against trying every edit.  All turns are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

from vitalcube.llm import repair


def best_by_trial(rows, inserts=3):
    """Least (cost, edits) over all edits of (initial, fault) rows whose result is a valid order of roles."""
    found = []

    def go(i, roles, edits, cost, left):
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if left:
            for role in "ua":
                go(i, roles + role, edits + "I", cost + 5, left - 1)
        if i < len(rows):
            initial, fault = rows[i]
            go(i + 1, roles, edits + "D", cost + 2, left)
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                go(i + 1, roles + (initial or "?"), edits + "K", cost + more, left)
                for role in "ua":
                    go(i + 1, roles + role, edits + "R", cost + more + 1, left)

    go(0, "", "", 0, inserts)
    return min(found)


def test_repairs_are_the_lightest_ones():
    rng = random.Random(4)
    try_all = lru_cache(best_by_trial)
    for _ in range(400):
        rows = tuple((rng.choice("suuaat"), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randrange(1, 6)))
        found = repair.lightest(list(rows), {repair.START: (0, "")}, True)
        assert list(found.values()) == [try_all(rows)], rows


def test_long_conversations_are_searched_in_parts(monkeypatch):
    rng = random.Random(5)
    for _ in range(200):
        rows = [(i, rng.choice(["system", "user", "user", "assistant", "tool"]), f"{i}.", rng.choice([None, None, "truncated", "blank"])) for i in range(rng.randrange(1, 40))]
        results = []
        for size in (1, 3, 1_000):
            monkeypatch.setattr(repair, "ROWS_AT_ONCE", size)
            one, out = repair.Conversation(1), []
            for row in rows:
                out += one.add(row)
            results.append(out + one.search(True))
        assert results[0] == results[1] == results[2]
        assert [r[2] for r in results[0] if r[3] != "I"] == [r[0] for r in rows]


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Why?", "x"), (1, 1, "assistant", "So.", "x"), (1, 1, "assistant", "So.", "x"), (1, 5, "user", "And", "x"),
        (2, None, None, None, "x"), (None, 0, "user", "Hi.", "x"), (3, 0, "assistant", "w " * 50_000, "x"), (3, None, "system", "Be brief.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    edits = repair.repair_conversations(turns)
    report = {r.conv_id: r.asDict() for r in repair.repair_report(edits).collect()}
    assert {k: (r["audit"], r["cost"], r["gaps"], r["illegal"]) for k, r in report.items()} == {
        1: ("KKDD", 4, 3, 1), 2: ("D", 2, 0, 0), None: ("D", 2, 0, 0), 3: ("DD", 4, 0, 1)}
    assert (report[1]["duplicate"], report[1]["truncated"], report[2]["blank"]) == (1, 1, 1)
    assert report[1]["repaired_sha256"] == hashlib.sha256(b"user:Why?\nassistant:So.").hexdigest()
    assert repair.repair_report(repair.repair_conversations(turns.limit(0))).count() == 0
