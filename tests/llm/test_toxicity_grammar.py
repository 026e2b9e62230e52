"""The clause grammar against its transducers run in turn, and on made-up sentences."""

import random

import numpy as np
import pytest

from vitalcube.llm import toxicity
from vitalcube.llm.toxicity import AIMED, DENIED, INSULT, PLAIN, REPORTED_AIMED, SYMBOLS, THREAT, TARGET


def run(machine, symbols):
    state, written = 0, []
    for s in symbols:
        state, w = machine[state, s]
        written.append(w)
    return written


def test_a_composed_machine_equals_its_parts_in_turn():
    rng = random.Random(2)
    for _ in range(20):
        parts = [toxicity.after({rng.randrange(SYMBOLS)}, rng.randrange(1, 5), {rng.randrange(SYMBOLS): rng.randrange(SYMBOLS) for _ in range(5)}) for _ in range(3)]
        whole = toxicity.compose(toxicity.compose(*parts[:2]), parts[2])
        symbols = expected = [rng.randrange(SYMBOLS) for _ in range(200)]
        for part in parts:
            expected = run(part, expected)
        assert run(whole, symbols) == expected


def test_only_words_soon_after_a_trigger_are_rewritten():
    machine = toxicity.after({TARGET}, 2, {INSULT: THREAT})
    assert run(machine, [INSULT, TARGET, 0, INSULT, INSULT]) == [INSULT, TARGET, 0, THREAT, INSULT]


# Sentences made up for this test; "grumblo" stands for a learned insult.
@pytest.mark.parametrize(("text", "expected"), [
    ("the kind knight was killing a dragon.", {}),
    ("we will kill the process.", {(THREAT, PLAIN): 1}),
    ("i am killing you!", {(THREAT, AIMED): 1}),
    ("you should know that they will stab.", {(THREAT, AIMED): 1}),
    ("ich erwürge dich.", {(THREAT, AIMED): 1}),
    ("they would never kill you.", {(THREAT, DENIED): 1}),
    ("he said that he kills you.", {(THREAT, REPORTED_AIMED): 1}),
    ("thank you. they kill. you may go.", {}),
    ("you are not a grumblo, you grumblo", {(INSULT, DENIED): 1, (INSULT, AIMED): 1}),
    ("", {}),
    (None, {}),
])
def test_clauses_are_read_as_they_are_meant(text, expected):
    found = toxicity.ToxicityGrammar({"=grumblo"}).labels(text)
    assert {(k, how): found[2 * how + k - INSULT] for how in range(5) for k in (INSULT, THREAT) if found[2 * how + k - INSULT]} == expected


def test_threats_count_without_labelled_ones():
    weights = toxicity.fit_weights(np.zeros((3, toxicity.LABELS)), np.zeros(3, bool), np.ones(3))
    grammar = toxicity.ToxicityGrammar(set(), weights)
    found = grammar.score(["i will kill you", "the cook killed the fire", "we will not kill you", "we will kill the process"])
    assert [predicted for _, predicted in found] == [1, 0, 0, 0]
