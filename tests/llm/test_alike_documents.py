"""Documents with alike fingerprints, against comparing all pairs."""

import itertools
import random

import pytest

from vitalcube.llm.fingerprints import COMMON_WORDS, SpotSignatures, alike_documents, as_text, likeness

SCHEMA = "doc_id long, fingerprint string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: families of edited copies, texts within texts, exact copies and odd ones."""
    rng = random.Random(6)
    word = lambda: rng.choice(COMMON_WORDS) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    made = ["", None, "the", "...", "the river", "the river"]
    for _ in range(12):
        words = [word() for _ in range(rng.choice([8, 40, 200]))]
        for edits in (0, 0, 1, 2, 5, 10):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            made.append(" ".join(copy))
        made += [" ".join(words[: len(words) * k // 8]) for k in (4, 6, 7)]
    return made


@pytest.mark.parametrize("least", [0.5, 0.75, 1.0])
def test_pairs_are_those_of_comparing_all(spark, texts, least):
    spots = SpotSignatures()
    sets = [spots.signatures(t) for t in texts]
    first = {}
    for i, s in enumerate(sets):
        first.setdefault(as_text(s), i)
    first.pop("")
    alike = {(a, b): likeness(sets[a], sets[b]) for a, b in itertools.combinations(first.values(), 2)}
    want = {pair: x for pair, x in alike.items() if x >= least}
    assert bool(want) == (least < 1)
    rows = alike_documents(spark.createDataFrame([(i, as_text(s)) for i, s in enumerate(sets)], SCHEMA), least).collect()
    assert len(rows) == len(want)
    assert {tuple(sorted((r.doc_id, r.other_id))): r.likeness for r in rows} == want


def test_odd_fingerprints(spark):
    one = as_text(SpotSignatures().signatures("the quick brown fox and the lazy dog"))
    assert alike_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert alike_documents(spark.createDataFrame([(None, one), (None, one), (1, None), (2, "")], SCHEMA)).count() == 0
