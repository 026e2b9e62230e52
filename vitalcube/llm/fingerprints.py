"""SpotSigs document fingerprints.

Wherever a common word (an anchor) stands, the chain of content words after it makes one
signature.  Headers, lists and boilerplate have few common words and so few signatures.
Two documents are as alike as their sets of signatures.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalcube.llm.rows import Remembered

CHAIN = 2  # content words in a signature

# Common words of English, French, German and Spanish.
COMMON_WORDS = """
a an and are as at be by for from had has have he her his i in is it its not of on or she that the their there they
this to was were which will with you
au aux avec ce ces dans de des du elle en est et il la le les leur mais ne nous ou par pas pour qui que sa se ses
son sont sur un une vous
aber als am auch auf aus bei bin bis das dem den der des die ein eine einem einen einer er es für hat ich ihr im ist
mit nach nicht noch nur oder sich sie sind so um und uns von vor war wie wir zu zum zur über
al como con del el ella entre era esta este fue ha hay las lo los más me mi muy no para pero por si sin sobre su sus
te ya y
""".split()

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ANCHOR = 1  # low bit of a word's code

ROWS_AT_ONCE = 256  # texts turned into Python strings together
ALIKE = 0.75  # least likeness of documents that are reported as alike


class SpotSignatures:
    """Computes fingerprints; remembers the codes of words."""

    def __init__(self) -> None:
        self.common = set(COMMON_WORDS)
        self.codes = Remembered(self.code)

    def code(self, word: str) -> int:
        """A hash of the word's letters and digits, shifted left; the low bit marks an anchor.

        0 for a word without any.  One content word in 16 is an anchor too, so that
        texts without common words have signatures.
        """
        core = word if word.isalnum() else "".join(filter(str.isalnum, word))
        if not core:
            return 0
        number = crc32(core.encode("utf-8", "replace")) or 1
        return number << 2 | (core in self.common) << 1 | (core in self.common or number % 16 == 0)

    def signatures(self, text: str | None) -> np.ndarray:
        """Sorted distinct signatures; a text without a chain has one, for all its words."""
        words = (text or "").lower().split()
        codes = np.fromiter(map(self.codes.__getitem__, words), np.uint64, len(words))
        codes = codes[codes > 0]
        content = np.flatnonzero(codes & np.uint64(2) == 0)
        anchors = np.flatnonzero(codes & np.uint64(_ANCHOR))
        first = np.searchsorted(content, anchors, "right")
        whole = first + CHAIN <= len(content)
        anchors, first = anchors[whole], first[whole]
        if not len(anchors):
            return np.array([crc32(codes.tobytes())] if len(codes) else [], np.uint32)
        mixed = codes[anchors]
        for k in range(CHAIN):
            mixed = (mixed ^ codes[content[first + k]]) * _MIX
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed.astype(np.uint32))


def as_text(signatures: np.ndarray) -> str:
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode("ascii")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted signature sets; 0 where their lengths alone rule out ``least``.

    Two empty sets are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def fingerprint_texts(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint string in place of each text column named in ``texts`` (old name: new name).

    Equal texts have equal fingerprints.  Null and empty texts, and those without letters or
    digits, have an empty one.  Rows and other columns stay as they are.
    """
    names = [texts.get(c, c) for c in docs.columns]
    at = [docs.columns.index(c) for c in texts]
    schema = ", ".join(f"`{texts.get(c, c)}` {kind if c not in texts else 'string'}" for c, kind in docs.dtypes)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spots, latest = SpotSignatures(), {}
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            columns = list(batch.columns)
            lists = [batch.column(i).to_pylist() for i in at]
            prints: list[list[str]] = [[] for _ in at]
            for row in zip(*lists, strict=True):
                latest = {t: latest[t] if t in latest else as_text(spots.signatures(t)) for t in row}
                for out, t in zip(prints, row, strict=True):
                    out.append(latest[t])
            for i, out in zip(at, prints, strict=True):
                columns[i] = pa.array(out, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(replace, schema)


def _each_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    sets = [[np.frombuffer(base64.b64decode(x), "<u4") for x in s] for s in (a, b)]
    return pd.Series([likeness(x, y) for x, y in zip(*sets, strict=True)], dtype="float64")


def fingerprint_likeness(a: Column | str, b: Column | str) -> Column:
    """Jaccard similarity (0 to 1) of the signature sets in two fingerprint columns."""
    return F.pandas_udf(_each_likeness, "double")(a, b)


def alike_documents(prints: DataFrame, least: float = ALIKE) -> DataFrame:
    """(doc_id, other_id, likeness): documents of ``prints`` (doc_id, fingerprint) whose fingerprints are ``least`` alike or more.

    Documents with equal fingerprints form a class, for which its smallest doc_id stands (null
    if all are); each pair of classes comes once, the one with fewer signatures first.  Null
    and empty fingerprints are like nothing.  An empty table gives no pairs.

    Sets that differ too much in length can't be alike.  So they are partitioned by length in
    steps of ``least``, and a partition meets only itself and the next.  There, two alike sets
    share one of their rarest signatures, and that early enough for the rest to suffice.
    """
    signatures = F.unbase64("fingerprint")
    size = (F.octet_length(signatures) / 4).cast("int")
    classes = prints.filter("fingerprint != ''").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    classes = classes.select(F.unhex(F.md5("fingerprint")).alias("key"), "doc_id", "fingerprint", size.alias("size"))
    each = classes.select("key", "size", F.explode(F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.substring(signatures, 4 * i + 1, F.lit(4)))).alias("signature"))
    frequencies = each.groupBy("signature").agg(F.count("*").alias("frequency"))
    rarest = each.join(frequencies, "signature").groupBy("key", "size").agg(F.sort_array(F.collect_list(F.struct("frequency", "signature"))).alias("signatures"))
    # The small constants keep rounding from losing a pair that is exactly ``least`` alike.
    first = F.slice("signatures", 1, F.col("size") - F.ceil(least * F.col("size") - 1e-9).cast("int") + 1)
    step = F.floor(F.log(F.col("size").cast("double")) / -math.log(least) + 1e-9) if least < 1 else F.col("size").cast("long")
    found = rarest.select("key", "size", step.alias("step"), F.posexplode(first).alias("place", "s")).select("key", "size", "step", "place", "s.signature")

    steps = F.explode(F.array("step", F.col("step") + 1)).alias("step")
    a = found.select(F.col("key").alias("a"), F.col("size").alias("a_size"), F.col("place").alias("a_place"), "signature", steps)
    b = found.select(F.col("key").alias("b"), F.col("size").alias("b_size"), F.col("place").alias("b_place"), "signature", "step")
    in_order = F.struct("a_size", "a") < F.struct(F.col("b_size").alias("a_size"), F.col("b").alias("a"))
    left = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    enough = left >= least / (1 + least) * (F.col("a_size") + F.col("b_size")) - 1e-9
    pairs = a.join(b, ["signature", "step"]).filter(in_order & (F.col("a_size") >= least * F.col("b_size") - 1e-9) & enough).select("a", "b").distinct()

    sides = [classes.select(F.col("key").alias(k), F.col("doc_id").alias(name), F.col("fingerprint").alias(f"{k}_print")) for k, name in (("a", "doc_id"), ("b", "other_id"))]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    return both.select("doc_id", "other_id", fingerprint_likeness("a_print", "b_print").alias("likeness")).filter(F.col("likeness") >= least)
