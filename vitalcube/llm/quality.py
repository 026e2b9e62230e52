"""Quality rules: counts of repeated and odd text, and how far a document is from natural language.

Each language has two reference histograms, taken from all its documents: of character classes and
of its common words.  A document is compared with them by Jensen-Shannon distance, and one that is
far from every language is not prose: a table, a list of codes, words in capitals or with symbols
attached.  Short texts say too little about either histogram and are not judged by it.  Everything
is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WINDOW = 5  # words; a repeated run of so many counts
LEAST_WORDS, MOST_REPEATED = 10, 20  # words, and repeated ones in 100

# The classes of the character histogram, with names; lower-case letters are the last one.
CLASSES = {"spaces": r"[\x20\x09-\x0D]+", "capitals": "[A-Z]+", "digits": "[0-9]+", "symbols": r"[#*$%&|<>]+", "marks": r"[\x00-\x7F]+"}
OTHERS = ("foreign", "small")
COMMON_SHARE = 0.002  # of a language's words that a common word makes up at least
REFERENCE_WORDS = 2_000  # a language with fewer has no reference
JUDGED_CHARS, JUDGED_WORDS = 500, 40  # shorter texts are not compared
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.25, 0.45


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_hashes(text: Column) -> Column:
    """A 64-bit hash for each word; words are parted by ASCII white space."""
    said = F.btrim(text, F.lit(WHITE_SPACE))
    return F.transform(F.when(said != "", F.split(said, SPACE_RUN)).otherwise(F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def class_counts(text: Column) -> Column:
    """How many characters of ``text`` are in each class, as a struct.

    One class after another is taken out, so that each search has less to look at.
    """
    def count(left: Column, open_classes: list[tuple[str, str]], counts: list[Column]) -> Column:
        if not open_classes:
            return F.struct(*counts, F.length(left).cast("long").alias(OTHERS[0]))
        (name, pattern), *others = open_classes
        return let(F.regexp_replace(left, pattern, ""), lambda rest: count(rest, others, [*counts, (F.length(left) - F.length(rest)).cast("long").alias(name)]))

    return count(text, [(OTHERS[1], "[a-z]+"), *CLASSES.items()], [])


def word_runs(words: Column) -> Column:
    """A hash for each run of WINDOW words."""
    return F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))


def repeated_words(runs: Column) -> Column:
    """How many words lie in one of ``runs`` that is found more than once."""
    ordered = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    places = let(ordered, lambda o: F.transform(
        F.filter(o, lambda x, k: F.coalesce(x["run"] == F.get(o, k + 1)["run"], F.lit(False)) | F.coalesce(x["run"] == F.get(o, k - 1)["run"], F.lit(False))),
        lambda x: x["at"]))
    # From one repeated run to the next at most WINDOW words are new.
    new = let(F.sort_array(places), lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))))
    repeated = F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.aggregate(new, F.lit(0), lambda total, n: total + n))
    return F.coalesce(repeated, F.lit(0)).cast("long")


def part(p: Column, q: Column) -> Column:
    """What one bin with the shares ``p`` and ``q`` adds to the Jensen-Shannon divergence, in bits."""
    side = lambda x: F.when(x > 0, x / 2 * F.log2(2 * x / (p + q))).otherwise(0.0)
    return side(p) + side(q)


def distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


@dataclass(frozen=True)
class Reference:
    """A language's share of characters by class, and of words by the hash of each common one."""

    classes: dict[str, float]
    words: dict[int, float]

    def class_distance(self, counts: Column, chars: Column) -> Column:
        return distance(reduce(add, [part(counts[name] / chars, F.lit(q)) for name, q in self.classes.items()]))

    def word_distance(self, found: Column, words: Column) -> Column:
        """``found`` holds the document's common words (word, n), ``words`` is its number of words; the rest share one bin."""
        shares = F.create_map(*[F.lit(x) for pair in self.words.items() for x in pair])
        common = sum(self.words.values())
        bins = F.filter(F.transform(found, lambda w: F.struct((w["n"] / words).alias("p"), F.try_element_at(shares, w["word"]).alias("q"))),
                        lambda b: b["q"].isNotNull())
        start = F.struct(*[F.lit(0.0).alias(c) for c in ("sum", "p", "q")])
        seen = F.aggregate(bins, start, lambda t, b: F.struct((t["sum"] + part(b["p"], b["q"])).alias("sum"), (t["p"] + b["p"]).alias("p"), (t["q"] + b["q"]).alias("q")))
        # A common word that the document lacks adds half its share.
        return let(seen, lambda t: distance(t["sum"] + part(1 - t["p"], F.lit(1 - common)) + (common - t["q"]) / 2))


def fit_references(docs: DataFrame) -> list[Reference]:
    """The references of the languages in ``docs`` (text, lang), in order of their names, from all documents.

    Rows without text or language don't count, nor does a language with under REFERENCE_WORDS words.
    At most 1 / COMMON_SHARE words of a language are common.
    """
    known = docs.filter("lang is not null and text is not null").select("lang", "text")
    sums = [F.sum(f"classes.{name}").alias(name) for name in (*CLASSES, *OTHERS)]
    counted = known.select("lang", F.inline(F.array(F.struct(class_counts(F.col("text")).alias("classes")))))
    classes = {r.lang: r.asDict() for r in counted.groupBy("lang").agg(*sums).collect()}
    counts = known.select("lang", F.explode(word_hashes(F.col("text"))).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).filter(F.col("total") >= REFERENCE_WORDS)
    common: dict[str, dict[int, float]] = {}
    for r in counts.join(totals, "lang").filter(F.col("n") >= COMMON_SHARE * F.col("total")).orderBy("lang", "word").collect():
        common.setdefault(r.lang, {})[r.word] = r.n / r.total
    chars = {lang: sum(classes[lang][name] for name in (*CLASSES, *OTHERS)) for lang in common}
    return [Reference({name: classes[lang][name] / chars[lang] for name in (*CLASSES, *OTHERS)}, words) for lang, words in common.items()]


def common_words(words: Column, references: Sequence[Reference]) -> Column:
    """(word, n) for each of ``words`` that is common in any language."""
    known = sorted({w for r in references for w in r.words})

    def counted(ordered: Column) -> Column:
        last = F.filter(F.transform(ordered, lambda w, k: F.struct(w.alias("word"), k.alias("k"))),
                        lambda x: F.coalesce(F.get(ordered, x["k"] + 1) != x["word"], F.lit(True)))
        return let(last, lambda ends: F.transform(
            ends, lambda x, i: F.struct(x["word"].alias("word"), (x["k"] - F.coalesce(F.get(ends, i - 1)["k"], F.lit(-1))).alias("n"))))

    return let(F.sort_array(F.filter(words, lambda w: w.isin(known))), counted)


def measures(text: Column, references: Sequence[Reference]) -> Column:
    """All measures of a text as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    nearest = lambda distances: F.array_min(F.array(*distances)) if references else F.lit(None).cast("double")
    far = lambda words, found: nearest([r.word_distance(found, F.size(words)) for r in references])
    parts = F.struct(word_hashes(text).alias("words"), class_counts(text).alias("classes"), lines.alias("lines"), F.length(text).alias("chars"))
    return let(parts, lambda p: F.struct(
        F.size(p["words"]).cast("long").alias("n_words"), (p["chars"] - p["classes"]["spaces"]).cast("long").alias("word_chars"),
        p["classes"]["symbols"].alias("n_symbols"), (F.size(p["lines"]) - F.size(F.array_distinct(p["lines"]))).cast("long").alias("n_dup_lines"),
        let(word_runs(p["words"]), repeated_words).alias("n_repeat_words"),
        F.when(p["chars"] >= JUDGED_CHARS, nearest([r.class_distance(p["classes"], p["chars"]) for r in references])).alias("class_distance"),
        F.when(F.size(p["words"]) >= JUDGED_WORDS, let(common_words(p["words"], references), lambda found: far(p["words"], found))).alias("word_distance")))


def judge_quality(docs: DataFrame, references: Sequence[Reference]) -> DataFrame:
    """Measures and a verdict for each of ``docs`` (doc_id, text).

    ``base_failed`` marks texts with fewer than LEAST_WORDS words or too many repeated ones;
    ``class_distance`` and ``word_distance`` are those to the nearest language, null for texts too short
    to compare; ``kept`` is true if nothing speaks against a text.  A null text counts as empty and is
    not kept.  Repeated rows each get a row, an empty table gives none, and other columns are ignored.
    Without references only the counts decide.
    """
    rows = docs.select("doc_id", F.inline(F.array(measures(F.coalesce("text", F.lit("")), references))))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    far = F.coalesce(F.col("class_distance") > MOST_CLASS_DISTANCE, F.lit(False)) | F.coalesce(F.col("word_distance") > MOST_WORD_DISTANCE, F.lit(False))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~far).alias("kept"),
        "class_distance", "word_distance")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, compared with the languages of the table itself."""
    docs = read_table(spark, root, "documents")
    return judge_quality(docs, fit_references(docs))
