"""Personal data in texts: fixed patterns, and further spans chosen by boosted trees.

A generator with high recall proposes spans.  Gradient-boosted trees score their format and
context, and a threshold calibrated on rows kept from training selects.  Everything is built
from column expressions; the fitted trees become one as well, so texts are never shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube.session import checkpointed
from vitalcube.sources.tables import read_table

TREES, DEPTH = 8, 3
LEAST_PRECISION = 0.95
CONTEXT = 24  # characters before a span that its features look at
RUN = 64  # matches of a text that are gathered together

# Possessive quantifiers and the look-behind keep matches as they are and spare the search
# from retrying inside a run of characters that has failed from its start.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
OTHER = "other"

log = logging.getLogger(__name__)

# What may be personal or secret: numbers in any grouping, and whole runs up to white space or a
# quote that hold a digit or an @.  Most of it is harmless.  NAME is what a run assigns to; it
# is matched, so that a number behind it keeps its groups, and then cut off.
NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+=(?!=)(?=[^\s\"'0-9@]*+[0-9@])"
CANDIDATE = (rf"(?<![^\s\"'])(?:{NAME})?+"
             r"(?:[+(]?[0-9]++(?:[\x20().-]++[0-9]++){0,20}+(?=[^\s\"'A-Za-z0-9]*+(?:[\s\"']|\z))"
             r"|(?=[^\s\"'0-9@]*+[0-9@])[^\s\"']++)")
# Credentials by their usual marks, with or without digits; they serve as examples to learn from.
KNOWN_SECRET = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
SECRET_BEFORE = r"(?i:password|passwd|token|secret|api_?key)\s*+[=:]\s*+"
MARKED_SECRET = SECRET_BEFORE + r"(?:\"(?:[^\"\\\r\n]|\\.)++(?=\")|'(?:[^'\\\r\n]|\\.)++(?='(?![A-Za-z]))|[\"']?+[^\s\"']++)"

_SPAN = "struct<kind:string,start:int,end:int,value:string>"
FEATURES = ("length", "digits", "capitals", "letters", "breaks", "at", "plus", "dots", "assigned", "quoted", "changes")


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches with their places in code points, leftmost first."""
    pairs = F.filter(
        F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                   lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))),
        lambda p: p["value"].isNotNull())

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + p["gap"]
        end = start + F.length(p["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), p["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def join(done: Column, run: Column) -> Column:
        spans = F.aggregate(run, F.struct(done["at"].alias("at"), _none().alias("spans")), add)
        return _with(spans, lambda s: F.struct(s["at"].alias("at"), F.concat(done["runs"], F.array(s["spans"])).alias("runs")))

    # Appending copies an array, so matches are gathered in short runs and the runs joined once.
    def runs(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / RUN).cast("int")), lambda i: F.slice(found, i * RUN + 1, F.lit(RUN)))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("runs"))
    return F.aggregate(_with(pairs, runs), start, join, lambda done: F.flatten(done["runs"]))


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled and cast out by nines, makes the sum end in 0."""
    digits = F.reverse(only_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def fixed_spans(text: Column) -> Column:
    """Emails, IP addresses, payment cards and phone numbers by pattern and check, in that order."""
    size = lambda s: F.length(only_digits(s["value"]))
    small = lambda s: F.forall(F.split(s["value"], r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return F.concat(
        F.when(text.contains("@"), matches(text, EMAIL, "email")).otherwise(_none()),
        F.when(text.rlike(IP), F.filter(matches(text, IP, "ip"), small)).otherwise(_none()),
        F.when(text.rlike(CARD), F.filter(matches(text, CARD, "card"), lambda s: size(s).between(13, 19) & passes_luhn(s["value"]))).otherwise(_none()),
        F.when(text.contains("+"), F.filter(matches(text, PHONE, "phone"), lambda s: size(s).between(9, 15))).otherwise(_none()),
    )


def overlaps(span: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def context(text: Column, span: Column) -> Column:
    begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
    return F.substring(text, begin + 1, span["start"] - begin)


def features(text: Column, span: Column) -> dict[str, Column]:
    """Format and context of a span, as numbers."""
    value, before = span["value"], context(text, span)
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, "")).cast("double")
    return {
        "length": F.length(value).cast("double"), "digits": count("[^0-9]"), "capitals": count("[^A-Z]"), "letters": count("[^A-Za-z]"),
        "breaks": count(r"[^\x20()-]"), "at": count("[^@]"), "plus": count("[^+]"), "dots": count("[^.]"),
        "assigned": before.rlike("[=:]\\s*[\"']?$").cast("double"), "quoted": before.rlike("[\"']$").cast("double"),
        "changes": F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), "[^9]+", "a")).cast("double"),
    }


@dataclass(frozen=True)
class SpanModel:
    """Weighted trees as nested tuples (feature, threshold, left, right), leaves as numbers, and the least score."""

    trees: tuple[tuple[float, object], ...]
    least: float

    def score(self, values: dict[str, Column] | Column) -> Column:
        def value(node: object) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, threshold, left, right = node
            return F.when(values[feature] <= threshold, value(left)).otherwise(value(right))

        return reduce(lambda a, b: a + b, [value(tree) * weight for weight, tree in self.trees])


def _tree(node) -> object:
    if node.numDescendants() == 0:
        return node.prediction()
    split = node.split()
    return FEATURES[split.featureIndex()], split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def _values(spans: Column, lead: str) -> Column:
    """``spans`` without what matches ``lead`` at their start."""
    def cut(s: Column) -> Column:
        size = F.length(F.regexp_extract(s["value"], f"^(?:{lead})", 0))
        return F.struct(s["kind"].alias("kind"), (s["start"] + size).alias("start"), s["end"].alias("end"),
                        F.substring(s["value"], size + 1, F.length(s["value"])).alias("value"))

    return F.transform(spans, cut)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not again for each element that is held against it."""
    return F.transform(F.array(value), use)[0]


def known_secrets(text: Column) -> Column:
    """Credentials that their format or the words before them give away, each in full."""
    marked = F.when(text.rlike(MARKED_SECRET), _values(matches(text, MARKED_SECRET, OTHER), SECRET_BEFORE + "[\"']?+")).otherwise(_none())
    keys = F.when(text.contains("AKIA"), matches(text, KNOWN_SECRET, OTHER)).otherwise(_none())
    return _with(marked, lambda found: F.concat(found, F.filter(keys, lambda s: ~overlaps(s, found))))


def _candidates(text: Column) -> Column:
    return F.when(text.rlike("[0-9@]"), _values(matches(text, CANDIDATE, OTHER), NAME)).otherwise(_none())


def fit_spans(docs: DataFrame) -> SpanModel | None:
    """Fit and calibrate on all ``docs`` (doc_id, text).

    Examples are proposed spans: those that a fixed pattern confirms or that bear the marks of
    a credential against all others.  Credentials serve a second time as if nothing stood before
    them, so that the trees also learn their format and find those without marks.  Examples with equal
    features are counted, and the trees weigh them by their number.  None, with a warning, if the texts
    lack either or no score is precise enough; known credentials are found even then.
    """
    text = F.col("text")
    marked = docs.filter("text is not null").select("text", fixed_spans(text).alias("fixed"), known_secrets(text).alias("secrets"))
    spans = marked.select("text", "fixed", "secrets", F.explode(F.array_union("secrets", _candidates(text))).alias("span"))
    span = F.col("span")
    known = overlaps(span, F.concat("fixed", "secrets"))
    rows = spans.select(
        known.cast("double").alias("label"), overlaps(span, F.col("secrets")).alias("secret"), (F.pmod(F.xxhash64("text", "span.start"), F.lit(4)) == 0).alias("kept"),
        *[c.alias(name) for name, c in features(text, span).items()])
    copies = F.when(F.col("secret"), F.array(F.lit(1.0), F.lit(0.0))).otherwise(F.array(F.lit(1.0)))
    rows = rows.withColumn("marks", F.explode(copies))
    rows = rows.withColumns({name: F.col(name) * F.col("marks") for name in ("assigned", "quoted")})
    rows = checkpointed(rows.groupBy("label", "kept", *FEATURES).agg(F.count("*").cast("double").alias("n")))
    if rows.filter("not kept").select("label").distinct().count() < 2:
        log.warning("No trees for personal data: the texts lack personal or harmless examples. Only fixed patterns and known credentials are found.")
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.filter("not kept"))
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="n").fit(vectors.select("label", "features", "n"))
    model = SpanModel(tuple((w, _tree(t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees, strict=True)), 0.0)
    scored = rows.filter("kept").select("label", "n", F.round(model.score({f: F.col(f) for f in FEATURES}), 3).alias("score"))
    right = total = 0
    least = None
    for r in scored.groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect():
        right, total = right + r.right, total + r.n
        if right >= LEAST_PRECISION * total:
            least = r.score
    if least is None:
        log.warning("No trees for personal data: no score reaches a precision of %s. Only fixed patterns and known credentials are found.", LEAST_PRECISION)
        return None
    return SpanModel(model.trees, least - 0.0005)


def personal_spans(text: Column, model: SpanModel | None) -> tuple[Column, Column]:
    """Spans by fixed pattern, and further ones: known credentials, and what the model selects and none of these touches."""
    fixed = fixed_spans(text)

    def further(known: Column) -> Column:
        inside = lambda s: F.exists(known["fixed"], lambda f: (f["start"] <= s["start"]) & (s["end"] <= f["end"]))
        secrets = F.filter(known["secrets"], lambda s: ~inside(s))
        if model is None:
            return secrets
        chosen = F.filter(_candidates(text), lambda s: (model.score(features(text, s)) >= model.least) & ~overlaps(s, known["fixed"]) & ~overlaps(s, known["secrets"]))
        return F.sort_array(F.concat(secrets, chosen))

    return fixed, _with(F.struct(fixed.alias("fixed"), known_secrets(text).alias("secrets")), further)


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with ``fixed`` and ``added``: arrays of spans (kind, start, end, value), places in code points.

    Null and empty texts have none.  Repeated rows each keep theirs; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    fixed, added = personal_spans(text, model)
    return docs.withColumns({"fixed": fixed, "added": added})


def redact(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; other columns unchanged."""
    text = F.col("text")
    fixed, added = personal_spans(text, model)
    spans = F.array_sort(F.transform(F.concat(fixed, added), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["parts"], F.array(F.concat(between, mark))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(spans, start, cut, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return docs.withColumn("text", F.when(text.isNotNull(), clean))


def count_of(kind: str, spans: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, root, "documents")
    found = find_personal_data(docs.select("doc_id", "text"), fit_spans(docs))
    counts = [count_of(kind, "fixed").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"), listed(F.concat("fixed", "added")).alias("spans"),
        count_of(OTHER, "added").alias("n_other"))
