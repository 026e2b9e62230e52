"""URL allow and block lists as a cascade of Bloom filters.

The first filter holds the listed keys.  The second holds the keys of the corpus that the
first wrongly accepts, the third the listed keys that the second wrongly accepts, and so on
until none is left.  For every key of the corpus the cascade's answer is then exact, and the
pages need no join with the lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube.session import checkpointed
from vitalcube.sources.tables import read_table

HASHES = 7
BITS_PER_HASH = 1.45  # and key: half of a filter's bits are then set
MOST_FILTER_KEYS = 50_000_000  # 60 MB of filter and more; longer lists are joined

#: Rules of the registered query: verdict, host and path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """All rules that could fit: the host's endings of at most ``labels`` labels with the path's beginnings.

    A rule's path ends with ``/``; ``depth`` is the most slashes in one.
    """
    parts, folders = F.split(host, r"\."), F.split(path, "/")
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                          lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    slashes = F.least(F.size(folders) - 1, F.lit(depth))
    begins = F.when(slashes > 0, F.transform(F.sequence(F.lit(1), slashes), lambda n: F.concat(F.array_join(F.slice(folders, F.lit(1), n), "/"), F.lit("/"))))
    keys = F.flatten(F.transform(endings, lambda e: F.transform(begins, lambda b: F.concat(e, b))))
    return F.array_distinct(F.coalesce(keys, F.array().cast("array<string>")))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Filter:
    """A Bloom filter of ``size`` packed bits.  Its ``level`` salts the hashes, so that keys which
    collide on one level are told apart on another."""

    level: int
    hashes: int
    size: int
    bits: np.ndarray

    @classmethod
    def of(cls, first: np.ndarray, second: np.ndarray, level: int, hashes: int = HASHES) -> Filter:
        size = max(64, int(len(first) * hashes * BITS_PER_HASH))
        made = cls(level, hashes, size, np.zeros(size // 8 + 1, np.uint8))
        for place in made.places(first, second):
            np.bitwise_or.at(made.bits, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))
        return made

    def places(self, first: np.ndarray, second: np.ndarray) -> Iterator[np.ndarray]:
        """One bit of each key (two 64-bit hashes) after another."""
        salt = mixed(np.array([self.level + 1], np.uint64))
        a, b = mixed(first.astype(np.uint64) ^ salt), mixed(second.astype(np.uint64) + salt)
        for k in range(self.hashes):
            yield (mixed(a + np.uint64(k) * b) % np.uint64(self.size)).astype(np.int64)

    def passes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        on = np.ones(len(first), bool)
        for place in self.places(first, second):
            on &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return on


class Cascade:
    """Filters in a row, that of the listed keys first."""

    def __init__(self, first: Filter) -> None:
        self.levels = [first]

    def tell_apart(self, held: tuple[np.ndarray, np.ndarray], wrong: tuple[np.ndarray, np.ndarray]) -> None:
        """Adds levels until none of the keys ``wrong``, which the last level accepts, passes for one of ``held``."""
        while len(wrong[0]):
            self.levels.append(Filter.of(*wrong, len(self.levels)))
            accepted = self.levels[-1].passes(*held)
            held, wrong = wrong, (held[0][accepted], held[1][accepted])

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed: exact for listed keys and those of the corpus."""
        listed, open_keys = np.zeros(len(first), bool), np.arange(len(first))
        for level, one in enumerate(self.levels):
            on = one.passes(first[open_keys], second[open_keys])
            listed[open_keys[~on]] = level % 2 == 1
            open_keys = open_keys[on]
        listed[open_keys] = len(self.levels) % 2 == 1
        return listed


def hashed(keys: DataFrame) -> DataFrame:
    return keys.select("key", F.xxhash64("key").alias("first"), F.xxhash64("key", F.lit("again")).alias("second"))


def _arrays(keys: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return keys["first"].to_numpy(np.int64), keys["second"].to_numpy(np.int64)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells ``listed`` from all other keys of ``universe`` (both: key, distinct).

    The universe is only read by tasks.  The first filter has enough hashes for its size, so that
    the keys which it wrongly accepts, and which reach the session, are about as many as the listed ones.
    """
    held = _arrays(hashed(listed).toPandas())
    hashes = max(HASHES, math.ceil(math.log2(1 + universe.count() / max(1, len(held[0])))))
    cascade = Cascade(Filter.of(*held, 0, hashes))
    shared = universe.sparkSession.sparkContext.broadcast(cascade.levels[0])

    def accepted(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(shared.value.passes(first.to_numpy(np.int64), second.to_numpy(np.int64)))

    passed = hashed(universe).filter(F.pandas_udf(accepted, "boolean")("first", "second"))
    cascade.tell_apart(held, _arrays(passed.join(listed, "key", "left_anti").toPandas()))
    return cascade


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The longest of ``rules`` (rule, verdict) that fits each url, and its verdict.

    A rule is a host, which stands for its subdomains too, and a path that ends with ``/`` and
    begins the url's path.  Returns page_id, host, path, rule, verdict; a url without a rule, a
    null one or one without ``://`` gets a null rule and the verdict ``otherwise``.  Repeated
    pages each get a row; of repeated rules the least verdict counts; no rules, no fit.
    """
    rules = rules.filter("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    n, labels, depth = rules.agg(
        F.count("*"), F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))), F.max(F.size(F.split("rule", "/")) - 1)).first()
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not n:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keyed = checkpointed(urls.withColumn("keys", url_keys(F.col("host"), F.col("path"), labels, depth)))
    if n > MOST_FILTER_KEYS:
        return _joined(keyed, rules, otherwise)
    universe = keyed.select(F.explode("keys").alias("key")).distinct()
    cascades = {r.verdict: build_cascade(rules.filter(F.col("verdict") == r.verdict).select(F.col("rule").alias("key")), universe)
                for r in rules.select("verdict").distinct().orderBy("verdict").collect()}
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    def judge(keys: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        sizes = keys.map(len).to_numpy()
        row, flat = np.repeat(np.arange(len(keys)), sizes), [k for ks in keys for k in ks]
        a, b = (np.concatenate([np.empty(0, np.int64), *s]) for s in (first, second))
        best: list[tuple] = [(None, otherwise)] * len(keys)
        for verdict, cascade in shared.value.items():
            for i in np.flatnonzero(cascade.holds(a, b)):
                if len(flat[i]) > len(best[row[i]][0] or ""):
                    best[row[i]] = (flat[i], verdict)
        return pd.DataFrame(best, columns=["rule", "verdict"])

    found = F.pandas_udf(judge, "rule string, verdict string")(
        "keys", F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(k, F.lit("again"))))
    return keyed.withColumn("found", found).select("page_id", "host", "path", "found.rule", "found.verdict")


def _joined(keyed: DataFrame, rules: DataFrame, otherwise: str) -> DataFrame:
    """The same by a join, for lists whose filter would not fit a task."""
    numbered = checkpointed(keyed.withColumn("row", F.monotonically_increasing_id()))
    fits = numbered.select("row", F.explode("keys").alias("rule")).join(rules, "rule")
    best = fits.groupBy("row").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("found"))
    return numbered.join(best, "row", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url under RULES."""
    rules = spark.createDataFrame([(rule, verdict) for verdict, rule in RULES], "rule string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)
