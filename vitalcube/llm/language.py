"""Language identification of code-switched text with a linear-chain conditional random field.

Every word gets a language.  Its evidence is the character n-grams of the word, those at its
edges standing for prefixes and suffixes, and the word itself if it is in the lexicon of
frequent words; learned transitions say how likely the language changes between neighbours.
Forward-backward gives each word's probabilities, and their sums the language of the text.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube.llm.rows import keep_rows, per_text
from vitalcube.sources.tables import read_table

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 60  # bound of the training sample
LEXICON_SIZE = 5_000
NGRAM_LENGTHS = (1, 2, 3, 4)
NGRAM_SLOTS = 1 << 16
WINDOW = 64  # words labelled together
REMEMBERED_CHARS = 2_000_000  # in words whose evidence is kept
TRAINING_STEPS = 25
LEAST_SCORE = 0.4  # a text with no language above this share is not kept


def ngram_slots(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed n-grams of ``^word$`` at each position, and where each word begins.

    Slot 0 stands for an n-gram that would cross a word's end.
    """
    marked = "\x02" + "\x03\x02".join(words) + "\x03"
    codes = np.frombuffer(marked.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    starts = np.flatnonzero(codes == 2)
    word = np.cumsum(codes == 2)
    slots, mixed = [], np.zeros(len(codes), np.uint64)
    for n in range(1, max(NGRAM_LENGTHS) + 1):
        reach = len(codes) - n + 1
        if reach <= 0:
            break
        mixed = mixed[:reach] * np.uint64(0x9E3779B1) + codes[n - 1:] + np.uint64(n)
        slot = np.zeros(len(codes), np.int64)
        inside = word[:reach] == word[n - 1:]
        slot[:reach] = np.where(inside, 1 + (mixed ^ (mixed >> np.uint64(29))) % np.uint64(NGRAM_SLOTS - 1), 0)
        slots.append(slot)
    return slots, starts


def messages(evidence: np.ndarray, switch: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many sequences at once.

    ``evidence`` is (sequence, position, label) in logs, ``switch`` (label, next label) in
    logs, ``lengths`` the words of each sequence.  Their product, scaled to sum to one, is a
    word's label probabilities.
    """
    potential = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    move = np.exp(switch - switch.max())
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    forward[:, 0] = potential[:, 0]
    for t in range(1, potential.shape[1]):
        f = (forward[:, t - 1] @ move) * potential[:, t]
        forward[:, t] = f / f.sum(axis=1, keepdims=True)
    for t in range(potential.shape[1] - 2, -1, -1):
        b = (potential[:, t + 1] * backward[:, t + 1]) @ move.T
        backward[:, t] = np.where((lengths > t + 1)[:, None], b / b.sum(axis=1, keepdims=True), 1)
    return forward, backward


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True)


def expected_moves(evidence: np.ndarray, switch: np.ndarray, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Expected count of each pair of neighbouring labels over full-length sequences."""
    labels, move = len(switch), np.exp(switch - switch.max())
    left = forward[:, :-1].reshape(-1, labels)
    right = (np.exp(evidence - evidence.max(axis=2, keepdims=True)) * backward)[:, 1:].reshape(-1, labels)
    total = ((left @ move) * right).sum(axis=1, keepdims=True)
    return move * ((left / total).T @ right)


def in_windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts of so many words into windows: first word, length and text of each."""
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.repeat(np.cumsum(lengths) - lengths, counts) + nth * WINDOW
    return first, np.minimum(WINDOW, lengths[text] - nth * WINDOW), text


class LanguageTagger:
    """The fitted field.  Labels a list of texts; keeps the evidence of words it has seen."""

    def __init__(self, labels: list[str], ngrams: np.ndarray, lexicon: dict[str, int], entries: np.ndarray, switch: np.ndarray):
        self.labels, self.ngrams, self.lexicon, self.entries, self.switch = labels, ngrams, lexicon, entries, switch
        self.known: dict[str, int] = {}
        self.chars = 0
        self.rows = np.zeros((0, len(labels) + 1), np.float32)

    def fresh(self) -> LanguageTagger:
        """The same field without remembered words, so that they go with the task that uses it."""
        return LanguageTagger(self.labels, self.ngrams, self.lexicon, self.entries, self.switch)

    def word_evidence(self, words: list[str]) -> np.ndarray:
        slots, starts = ngram_slots(words)
        each = sum(self.ngrams[s] for s in slots)
        sizes = np.diff(np.append(starts, len(slots[0])))
        return np.add.reduceat(each, starts) / np.sqrt(sizes)[:, None] + self.entries[[self.lexicon.get(w, 0) for w in words]]

    def look_up(self, words: list[str]) -> np.ndarray:
        """Evidence of each word; the last column is 1 for words with letters, which alone count."""
        new = list(set(words).difference(self.known))
        if new:
            if self.chars > REMEMBERED_CHARS:
                self.known, self.rows, self.chars = {}, self.rows[:0], 0
                new = list(set(words))
            self.chars += sum(map(len, new))
            lettered = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in new], np.float32)[:, None]
            rows = np.hstack([self.word_evidence(new) * lettered, lettered]).astype(np.float32)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.rows = np.vstack([self.rows, rows])
        return self.rows[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Each text's words by language, as shares; zeros for a text without letters."""
        split = [(t or "").lower().split() for t in texts]
        lengths = np.array([len(w) for w in split])
        out = np.zeros((len(texts), len(self.labels)))
        if not lengths.sum():
            return out
        looked = self.look_up([w for words in split for w in words])
        first, size, text = in_windows(lengths)
        at = np.minimum(first[:, None] + np.arange(WINDOW), len(looked) - 1)
        counts = looked[at, -1] * (np.arange(WINDOW) < size[:, None])
        chance = marginals(*messages(looked[at, :-1], self.switch.astype(np.float32), size))
        for k in range(len(self.labels)):
            out[:, k] = np.bincount(text, (chance[:, :, k] * counts).sum(axis=1), len(texts))
        return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-9)

    def languages(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if not self.labels:
            return [(UNDETERMINED, 0.0)] * len(texts)
        shares = self.shares(texts)
        best = shares.argmax(axis=1)
        return [(self.labels[k], min(1.0, float(s[k]))) if s[k] > 0 else (UNDETERMINED, 0.0) for k, s in zip(best, shares, strict=True)]


def fit_tagger(texts: list[str], languages: list[str]) -> LanguageTagger:
    """Fit on texts of known language by gradient ascent on the field's likelihood.

    Each training sequence joins the words of two texts' windows, so that changes of
    language occur and the transitions can be learned.  A language whose texts are all shorter
    than a window fills its windows by repeating their words.
    """
    labels = sorted(set(languages))
    halves, half = [], WINDOW // 2
    for text, language in zip(texts, languages, strict=True):
        words = text.lower().split()
        halves += [(words[i:i + half], labels.index(language)) for i in range(0, len(words), half)]
    order = np.random.default_rng(7).permutation(len(halves))
    long = {k for words, k in halves if len(words) == half}
    full = [((words * half)[:half], k) for words, k in (halves[i] for i in order) if words and (len(words) == half or k not in long)]
    pairs = [(a[0] + b[0], [a[1]] * half + [b[1]] * half) for a, b in zip(full, full[1:] + full[:1], strict=True)][::2]
    counts = Counter(w for words, _ in pairs for w in words)
    types = {w: i for i, w in enumerate(counts)}
    lexicon = {w: i + 1 for i, (w, c) in enumerate(counts.most_common(LEXICON_SIZE)) if c > 2}
    ids = np.array([[types[w] for w in words] for words, _ in pairs])
    truth = np.eye(len(labels), dtype=np.float32)[np.array([k for _, k in pairs])]
    slots, starts = ngram_slots(list(types))
    sizes = np.sqrt(np.diff(np.append(starts, len(slots[0]))))[:, None]
    word = np.repeat(np.arange(len(types)), np.diff(np.append(starts, len(slots[0]))))
    entry = np.array([lexicon.get(w, 0) for w in types])
    weights = [np.zeros((n, len(labels))) for n in (NGRAM_SLOTS, len(lexicon) + 1, len(labels))]
    speed = [np.zeros_like(w) for w in weights]
    square = [np.zeros_like(w) for w in weights]
    lengths, per_word = np.full(len(ids), WINDOW), 1 / ids.size
    for step in range(1, TRAINING_STEPS + 1):
        ngrams, entries, switch = weights
        evidence = (np.add.reduceat(sum(ngrams[s] for s in slots), starts) / sizes + entries[entry])[ids]
        passed = messages(evidence, switch, lengths)
        chance = marginals(*passed)
        error = (truth - chance).reshape(-1, len(labels))
        by_type = np.stack([np.bincount(ids.ravel(), error[:, k], len(types)) for k in range(len(labels))], axis=1)
        by_position = (by_type / sizes)[word]
        slopes = [
            np.stack([sum(np.bincount(s, by_position[:, k], NGRAM_SLOTS) for s in slots) for k in range(len(labels))], axis=1),
            np.stack([np.bincount(entry, by_type[:, k], len(lexicon) + 1) for k in range(len(labels))], axis=1),
            np.einsum("ntk,ntl->kl", truth[:, :-1], truth[:, 1:]) - expected_moves(evidence, switch, *passed),
        ]
        for i, (w, slope) in enumerate(zip(weights, slopes, strict=True)):
            slope = slope * per_word - 1e-6 * w
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            w += 0.15 * (speed[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-7)
        weights[0][0] = weights[1][0] = 0  # no n-gram, no entry
    return LanguageTagger(labels, weights[0].astype(np.float32), lexicon, weights[1].astype(np.float32), weights[2])


def fit_languages(labelled: DataFrame) -> LanguageTagger:
    """Fit on a sample of ``labelled`` (doc_id, text, lang): about DOCS_PER_LANGUAGE texts of each language.

    Rows without text or language are not used.  A document's hash decides whether it is in the sample.
    An empty table gives a field without languages, to which every text is undetermined.
    """
    rows = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        if not labelled.isEmpty():
            raise ValueError("no labelled texts to learn languages from")
        return LanguageTagger([], np.zeros((NGRAM_SLOTS, 0)), {}, np.zeros((1, 0)), np.zeros((0, 0)))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    share = F.lit(0.0)
    for language, n in counts.items():
        share = F.when(F.col("lang") == language, DOCS_PER_LANGUAGE / n).otherwise(share)
    sample = rows.filter(chance < share).toPandas()
    if sample.empty:
        sample = rows.limit(DOCS_PER_LANGUAGE).toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    return fit_tagger(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """``lang_pred`` and ``score`` (its share of the words, 0 to 1) for each row of ``docs``.

    A null text or one without letters is UNDETERMINED with score 0.  Repeated rows each
    get a row, an empty table gives none, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    return per_text(docs, "lang_pred string, score double", lambda: shared.value.fresh().languages)


def with_known_language(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Rows of ``docs`` in which one language clearly leads; all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def judge():
        tagger = shared.value.fresh()
        return lambda texts: [score >= LEAST_SCORE for _, score in tagger.languages(texts)]

    return keep_rows(docs, judge)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    tagger = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, tagger)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
