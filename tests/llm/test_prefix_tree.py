"""The tree of conversation beginnings against counting every beginning.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from vitalcube.llm import prefix_tree


def test_centroids_give_every_subtrees_sum():
    rng = random.Random(2)
    for shape in range(60):
        n = rng.randrange(1, 80)
        parents = [-1] + [rng.choice([i - 1, 0, rng.randrange(-1, i)] if shape % 3 else [i - 1]) for i in range(1, n)]
        order = rng.sample(range(n), n)  # parents need not come first
        moved = [0] * n
        for i, p in enumerate(parents):
            moved[order[i]] = order[p] if p >= 0 else -1
        values = np.array([[rng.randrange(9), 1] for _ in range(n)])
        want = values.copy()
        for i in reversed(range(n)):
            if parents[i] >= 0:
                want[order[parents[i]]] += want[order[i]]
        assert (prefix_tree.subtree_totals(moved, values) == want).all()


def counted(conversations):
    """The same rows by collecting each beginning's conversations."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(all(q[:-1] != p for q in members if q) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("size", [3, 20_000])
def test_the_tree_is_that_of_all_beginnings(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_tree, "COMPONENT_SIZE", size)
    rng = random.Random(6)
    conversations = {i: [("ua"[d % 2], rng.choice(["é", "no", ""])) for d in range(rng.randrange(7))] for i in range(40)}
    conversations[50] = [("u", "long")] * 60
    rows = [(i, d, r or None, t or None, "x") for i, turns in conversations.items() for d, (r, t) in enumerate(turns)] + [(None, 1, "u", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, a string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert {tuple(r) for r in prefix_tree.prefix_tree(turns, ids).collect()} == counted(conversations)


def test_no_conversations_give_no_tree(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
