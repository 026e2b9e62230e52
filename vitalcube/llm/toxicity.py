"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers read a clause word by word, each rewriting what the one before it wrote:
one turns insults and violence after a negation into denied ones, two find threats where someone
means to do violence or a person addressed is its object, one marks reported speech, one looks
for a person addressed.  Their composition labels every insult or threat with
how it was said.  The insulting words and the weight of each label are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache, reduce
from itertools import pairwise
from math import lgamma, log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube.llm.rows import Remembered, per_text
from vitalcube.sources.tables import read_table

DOCS_PER_LABEL = 1_500  # bound of the training sample
STEM_LENGTHS = (4, 5, 6)
MOST_TERMS = 2_000

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, VIOLENCE, INTENT = range(8)
SYMBOLS = 18  # these, and the ten that say how an insult or threat is meant
CLAUSE_END = 32  # added to the symbol of a word that closes a clause

# Words that shape how an insult is meant, in English, German, French and Spanish.
TARGETS = "you your you're u ya du dich dir dein ihr euch tu toi te vous votre tú ti usted ustedes eres".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás".split()
REPORTS = "said says wrote called reported quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
INTENTS = "will i'll we'll gonna going should must werde werden wirst sollte muss vais va allons devrait voy vamos vas debería".split()
# Verbs of violence: stems, and the endings they take.
VIOLENCE_FORMS = (
    ("kill murder hurt shoot beat", "- s ing"),
    ("kill murder", "ed"),
    ("stab", "- s bing bed"),
    ("strangl", "e es ing ed"),
    ("töt erwürg erstech umbring erschieß", "en e"),
    ("verprügel", "n"),
    ("tu frapp égorg étrangl poignard", "er e erai ez"),
    ("mat golpe estrangul apuñal", "ar aré arte aros"),
)

# What a transducer may write for an insult or threat: plain, denied, reported, aimed at
# someone, or both reported and aimed.
PLAIN, DENIED, REPORTED, AIMED, REPORTED_AIMED = range(5)
LABELS = 2 * 5
# What labelled texts without threats leave open: a threat is toxic if aimed at someone, and
# harmless if denied.  One insult is enough however it is said.
PRIOR_WEIGHTS = {(THREAT, PLAIN): 2.0, (THREAT, DENIED): 0.0, (THREAT, REPORTED): 2.0, (THREAT, REPORTED_AIMED): 2.0}

Machine = dict[tuple[int, int], tuple[int, int]]  # (state, read) -> (state, written)


def after(triggers: set[int], reach: int, rewrite: dict[int, int], symbols: int = SYMBOLS) -> Machine:
    """Rewrites symbols that come at most ``reach`` words after one of ``triggers``; copies all others.

    States count the words left.
    """
    machine = {}
    for left in range(reach + 1):
        for read in range(symbols):
            machine[left, read] = (reach if read in triggers else max(0, left - 1), rewrite.get(read, read) if left else read)
    return machine


def compose(first: Machine, second: Machine) -> Machine:
    """One machine that feeds what ``first`` writes to ``second``."""
    numbers, machine, waiting = {(0, 0): 0}, {}, [(0, 0)]
    reads = {read for _, read in first}
    while waiting:
        pair = waiting.pop()
        for read in reads:
            a, middle = first[pair[0], read]
            b, written = second[pair[1], middle]
            if (a, b) not in numbers:
                numbers[a, b] = len(numbers)
                waiting.append((a, b))
            machine[numbers[pair], read] = (numbers[a, b], written)
    return machine


def _said(kind: int, how: int) -> int:
    return SYMBOLS - LABELS + 2 * how + kind - INSULT


@lru_cache(maxsize=1)
def clause_grammar() -> Machine:
    """Negation, two kinds of threat, reported speech and target, in that order.

    A verb of violence is a threat after a word of intent ("will kill").  A person addressed
    right after the verb counts as a threat aimed at someone ("kill you").
    """
    both, aimed = (INSULT, THREAT), _said(THREAT, AIMED)
    negation = after({NEGATION}, 3, {INSULT: _said(INSULT, DENIED), VIOLENCE: _said(THREAT, DENIED)})
    meant = after({INTENT}, 3, {VIOLENCE: THREAT})
    at_someone = after({VIOLENCE, THREAT}, 2, {TARGET: aimed})
    report = after({REPORT}, 12, {k: _said(k, REPORTED) for k in both} | {aimed: _said(THREAT, REPORTED_AIMED)})
    target = after({TARGET}, 6, {k: _said(k, AIMED) for k in both} | {_said(k, REPORTED): _said(k, REPORTED_AIMED) for k in both})
    return reduce(compose, (negation, meant, at_someone, report, target))


def violent_words() -> list[str]:
    return [stem + ending.strip("-") for stems, endings in VIOLENCE_FORMS for stem in stems.split() for ending in endings.split()]


def bare(word: str) -> str:
    return word if word.isalpha() else "".join(c for c in word if c.isalpha() or c == "'")


class ToxicityGrammar:
    """Word classes, the composed clause grammar and the weight of each label."""

    def __init__(self, terms: set[str], weights: np.ndarray | None = None):
        self.terms, self.weights = terms, weights
        self.grammar = clause_grammar()
        self.fixed = {w: s for s, words in (
            (VIOLENCE, violent_words()), (INTENT, INTENTS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words}
        self.symbols = Remembered(self.symbol)

    def __getstate__(self) -> tuple:
        return self.terms, self.weights

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def fresh(self) -> ToxicityGrammar:
        """The same grammar without remembered words, so that they go with the task that uses it."""
        return ToxicityGrammar(self.terms, self.weights)

    def symbol(self, word: str) -> int:
        core = bare(word)
        insult = "=" + core in self.terms or any(core[:n] in self.terms for n in STEM_LENGTHS if len(core) >= n)
        return (INSULT if insult else self.fixed.get(core, OTHER)) + CLAUSE_END * (word[-1] in ".!?;:")

    def labels(self, text: str | None) -> np.ndarray:
        """How often the text insults or threatens in each way."""
        found = np.zeros(LABELS)
        symbols = bytes(map(self.symbols.__getitem__, (text or "").lower().split()))
        read = np.frombuffer(symbols, np.uint8)
        hits = [m.start() for m in _HIT.finditer(symbols)]
        if hits:
            ends = np.append(np.flatnonzero(read >= CLAUSE_END), len(read) - 1)
            for clause in np.unique(np.searchsorted(ends, hits)):
                state = 0
                for s in symbols[ends[clause - 1] + 1 if clause else 0: ends[clause] + 1]:
                    state, written = self.grammar[state, s % CLAUSE_END]
                    if written in (INSULT, THREAT):
                        found[written - INSULT] += 1
                    elif written >= SYMBOLS - LABELS:
                        found[written - SYMBOLS + LABELS] += 1
        return found

    def score(self, texts: list[str | None]) -> list[tuple[float, int]]:
        evidence = np.log2(1 + np.array([self.labels(t) for t in texts])) @ self.weights[1:] + self.weights[0]
        scores = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        return [(float(s), int(s >= 0.5)) for s in scores]


_HIT = re.compile(b"[" + re.escape(bytes([INSULT, VIOLENCE, INSULT + CLAUSE_END, VIOLENCE + CLAUSE_END])) + b"]")


def terms_of(word: str) -> list[str]:
    """The word itself (marked =) and its stems."""
    return ["=" + word] * (len(word) > 2) + [word[:n] for n in STEM_LENGTHS if len(word) >= n]


def term_candidates(text: str) -> set[str]:
    return {term for word in {bare(w) for w in text.lower().split()} for term in terms_of(word)}


def insulting_terms(texts: list[str], toxic: np.ndarray) -> set[str]:
    """Words and stems that mark toxic texts.

    First greedily: a term must occur in toxic texts not yet explained, more than chance
    allows given how many terms were tried, and hardly in others.  Then those that no other
    text has and that follow so many different words that neither chance nor copied texts
    account for it.
    """
    features = [term_candidates(t) if y else None for t, y in zip(texts, toxic, strict=True)]
    count = Counter(f for fs in features if fs for f in fs)
    tried = {f for f, n in count.items() if n >= 3}
    clean = Counter(f for t, y in zip(texts, toxic, strict=True) if not y for f in term_candidates(t) & tried)
    n_clean = int((~toxic).sum())
    open_docs = {i: features[i] & tried for i in np.flatnonzero(toxic)}
    count, terms = Counter(f for fs in open_docs.values() for f in fs), set()
    least = log(len(tried) + 1) + 1
    while open_docs and len(terms) < MOST_TERMS:
        share = len(open_docs) / (len(open_docs) + n_clean)

        def surprise(f: str) -> float:
            hits, misses = count[f], clean[f]
            if misses > 0.02 * hits:
                return 0.0
            ways = lgamma(hits + misses + 1) - lgamma(hits + 1) - lgamma(misses + 1)
            return -hits * log(share) - ways

        best = max(count, key=lambda f: (surprise(f), len(f), f), default=None)
        if best is None or surprise(best) < least:
            break
        terms.add(best)
        for i in [i for i, fs in open_docs.items() if best in fs]:
            count.subtract(open_docs.pop(i))
        count = +count
    contexts = {pair for t, y in zip(texts, toxic, strict=True) if y for pair in pairwise(map(bare, t.lower().split()))}
    spread = Counter(f for _, word in contexts for f in terms_of(word) if f in tried and not clean[f])
    share = sum(len(t) for t, y in zip(texts, toxic, strict=True) if y) / max(1, sum(map(len, texts)))
    return terms | {f for f, n in spread.items() if -n * log(min(share, 0.99)) > least}


def fit_weights(counts: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards PRIOR_WEIGHTS."""
    x = np.hstack([np.ones((len(counts), 1)), np.log2(1 + counts)])
    prior = np.array([-4.0] + [PRIOR_WEIGHTS.get((kind, how), 8.0) for how in range(5) for kind in (INSULT, THREAT)])
    w = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (toxic - p)) - 0.5 * (w - prior)
        bend = (x * (importance * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityGrammar:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    The sample holds about DOCS_PER_LABEL texts of each label, chosen by the id's hash, so
    the joined side is small whatever the tables' sizes.
    """
    marked = labels.filter("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    counts = {r["_toxic"]: r.n for r in marked.groupBy("_toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("_toxic") == 1, DOCS_PER_LABEL / counts.get(1, 1)).otherwise(DOCS_PER_LABEL / counts.get(0, 1))
    chosen = marked.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) / 1_000_003 < share).dropDuplicates(["_id"])
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).filter("text is not null").toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    texts, toxic = sample["text"].tolist(), sample["_toxic"].to_numpy() == 1
    grammar = ToxicityGrammar(insulting_terms(texts, toxic))
    importance = np.where(toxic, max(1.0, counts.get(1, 0) / DOCS_PER_LABEL), max(1.0, counts.get(0, 0) / DOCS_PER_LABEL))
    seen = np.array([grammar.labels(t) for t in texts]).reshape(len(texts), LABELS)
    grammar.weights = fit_weights(seen, toxic, importance / importance.mean() if len(texts) else importance)
    return grammar


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for each row of ``docs``.

    Null and empty texts get the score of a text without insults.  Repeated rows each get a
    row, an empty table gives none, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    return per_text(docs, "score double, predicted int", lambda: shared.value.fresh().score)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    grammar = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, grammar)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
