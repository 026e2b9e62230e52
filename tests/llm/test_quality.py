"""Quality measures against plain counting.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from vitalcube.llm import quality

WORDS = r"[^\x20\x09-\x0D]+"


def counted(text):
    words = re.findall(WORDS, text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(WORDS, line)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    found = ["", "  \n\t", None, "a", "a b c d e a b c d e", "a a a a a a a", "x\n\nx\n \nx\r\n", " é　b\x85c \x0b|<>#d\n", "to be or not to be " * 9, "w " * 30_000]
    for _ in range(60):
        found.append("".join(rng.choice(["ab", "c", "d", "É", "#", "7"]) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(rng.randrange(60))))
    return found


def test_counts_are_those_of_plain_counting(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, words long, lang string")
    rows = {r.doc_id: r for r in quality.judge_quality(docs, []).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counted(text or ""), text
        assert r.kept != r.base_failed and r.class_distance is None
    assert quality.judge_quality(docs.limit(0), quality.fit_references(docs.limit(0))).count() == 0


def divergence(p, q):
    return math.sqrt(sum(x / 2 * math.log2(2 * x / (p.get(k, 0) + q.get(k, 0))) for d in (p, q) for k, x in d.items() if x))


def test_distances_are_those_of_the_whole_histograms(spark):
    rng = random.Random(9)
    common = ["the", "of", "and", "Zu", "das", "x1"]
    prose = lambda n, share: " ".join(rng.choice(common) if rng.random() < share else "".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    rows = [(i, prose(200, 0.5), "en") for i in range(30)] + [(90, prose(60, 0.1).upper() * 3, None), (91, None, "en"), (92, "short", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = quality.fit_references(docs)
    assert len(references) == 1 and len(references[0].words) == len(common)
    judged = {r.doc_id: r for r in quality.judge_quality(docs, references).collect()}
    words = Counter(w for _, t, lang in rows if lang == "en" and t for w in t.split())
    share = lambda counts: {w: n / sum(counts.values()) for w, n in counts.items()}
    binned = lambda counts: share(Counter({w: n for w, n in counts.items() if w in common}) + Counter({None: sum(n for w, n in counts.items() if w not in common)}))
    for i in (0, 7, 90):
        assert judged[i].word_distance == pytest.approx(divergence(binned(Counter(rows[i if i < 90 else 30][1].split())), binned(words)), abs=1e-6)
    assert judged[0].kept and not judged[90].kept and not judged[91].kept
