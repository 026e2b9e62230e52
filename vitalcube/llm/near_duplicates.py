"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

Documents with equal shingle sets are one from the start.  Sketches are cut into bands, and
documents that share a band belong to one family.  Inside a family every link is confirmed on
the full shingle sets: first against the family's smallest id, then, for documents which that
leaves open, block by block against all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube.llm.rows import small_batches
from vitalcube.session import broadcast_if_small, checkpointed
from vitalcube.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 75  # shared shingles in 100 of either document's
BLOCK_DOCS = 256  # documents of one side that a task compares at a time
SHINGLES_AT_ONCE = 4096
# Two documents just alike enough share a band with a chance of 1 - 2e-5.
ROWS_PER_BAND = 5
BANDS = 40
BINS = ROWS_PER_BAND * BANDS

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _SPREAD
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of SHINGLE_WORDS words.

    Words are parted by ASCII white space, with A-Z in lower case.  A shorter text is one
    shingle, one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(codes))
    joined = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        joined = _mixed(joined + codes[k: len(codes) - width + 1 + k]) * _MIX
    return np.unique(joined)


def sketch(elements: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketch: each bin's equality between two sets has the chance of their Jaccard similarity.

    Round after round throws every element into a hashed bin; a bin keeps the least value of
    the first round that reached it.  From round ``bins`` on, round ``bins + i`` throws all
    elements into bin i, so that every bin fills.
    """
    kept = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    done, step = 0, max(1, int(bins * (np.log(bins) + 2) / len(elements)))
    while done < 2 * bins and (kept == np.iinfo(np.uint64).max).any():
        rounds = np.arange(done, min(done + step, 2 * bins), dtype=np.uint64)[:, None]
        value = _mixed(elements[None, :] + (rounds + np.uint64(1)) * _MIX)
        place = np.where(rounds < bins, (value >> np.uint64(40)) % np.uint64(bins), rounds % np.uint64(bins)).astype(np.int64)
        np.minimum.at(kept, place.ravel(), ((rounds << np.uint64(40)) | (value & np.uint64((1 << 40) - 1))).ravel())
        done += step
    return kept


def band_keys(sketched: np.ndarray) -> np.ndarray:
    """One hash for each band of ROWS_PER_BAND bins."""
    rows = sketched.reshape(-1, ROWS_PER_BAND)
    key = np.arange(len(rows), dtype=np.uint64)
    for k in range(ROWS_PER_BAND):
        key = _mixed(key * _MIX + rows[:, k])
    return key


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with (``root``), for nodes of ``edges`` (a, b).

    Alternates two steps: each node's larger neighbours move to its smallest neighbour, then
    its smaller ones do.  Every round is checkpointed; the graph never leaves the executors.
    """
    edges = checkpointed(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = checkpointed(smaller.select("e.a", "e.b").filter("a != b").distinct())
        latest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if latest == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = latest


def _sketched(docs: DataFrame) -> DataFrame:
    """id, n_shingles, a 128-bit hash of the shingle set (two numbers) and the band keys."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            out = []
            for text in batch.column(1).to_pylist():
                found = shingles(text)
                same = xxhash.xxh3_128_intdigest(found.tobytes())
                keys = band_keys(sketch(found)).astype(np.int64) if len(found) else []
                out.append((len(found), (same >> 64) - (1 << 63), (same & ((1 << 64) - 1)) - (1 << 63), keys))
            n, high, low, keys = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "high", "low", "bands"])

    return docs.mapInArrow(rows, "id long, n_shingles long, high long, low long, bands array<long>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """id and the sorted shingles as bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sets = pa.array([shingles(t).tobytes() for t in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])

    return docs.mapInArrow(rows, "id long, shingles binary")


def linked(shared: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes that share so many shingles are near-duplicates."""
    return 100 * shared >= LEAST_PERCENT * (left + right - shared)


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of ``left`` has in common with each of ``right``."""
    sizes = [len(s) for s in (*left, *right)]
    shingle, at, repeats = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    keep = repeats[at] > 1
    order = np.argsort(at[keep], kind="stable")
    column, doc = at[keep][order], doc[keep][order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    total = np.zeros((len(left), len(right)), np.int64)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLES_AT_ONCE):
        part = slice(*np.searchsorted(column, [begin, begin + SHINGLES_AT_ONCE]))
        has = np.zeros((len(sizes), SHINGLES_AT_ONCE), np.float32)
        has[doc[part], column[part] - begin] = 1
        total += (has[: len(left)] @ has[len(left):].T).astype(np.int64)
    return total


def block_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the documents of side 0 and side 1 that join what was apart (a spanning forest)."""
    sides = [block[block["side"] == k].sort_values("id") for k in (0, 1)]
    same_block = sides[1].empty
    if same_block:
        sides[1] = sides[0]
    sets = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in sides]
    ids = [side["id"].to_numpy() for side in sides]
    sizes = [np.array([len(s) for s in x]) for x in sets]
    if not len(ids[0]):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    rows, columns = np.nonzero(linked(common_counts(*sets), sizes[0][:, None], sizes[1][None, :]))
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while above.get(x, x) != x:
            above[x] = above.get(above[x], above[x])
            x = above[x]
        return x

    links = []
    for a, b in zip(ids[0][rows].tolist(), ids[1][columns].tolist(), strict=True):
        x, y = top(a), top(b)
        if x != y:
            above[max(x, y)] = min(x, y)
            links.append((a, b))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _family_links(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) inside ``families`` (node, root) of documents with ``sets`` (id, shingles)."""
    members = sets.join(families, F.col("id") == F.col("node"), "left").select("id", F.coalesce("root", "id").alias("family"), "shingles")
    heads = members.filter("id = family").select("family", F.col("shingles").alias("head"))

    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            found.append(bool(linked(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
        return pd.Series(found, dtype=bool)

    members = checkpointed(members.join(heads, "family").select("id", "family", "shingles", F.pandas_udf(near, "boolean")("shingles", "head").alias("core")))
    counts = members.groupBy("family").agg(
        F.ceil(F.count_if(~F.col("core")) / BLOCK_DOCS).alias("open"), F.ceil(F.count_if("core") / BLOCK_DOCS).alias("cores")).filter("open > 0")
    # Blocks 0 .. open - 1 hold open documents, the next ones those linked with the family's
    # head.  Every open block meets itself, later open blocks and all blocks of the core.
    placed = members.join(counts, "family").withColumn(
        "block", F.when(F.col("core"), F.col("open") + F.pmod(F.xxhash64("id"), "cores")).otherwise(F.pmod(F.xxhash64("id"), "open")))
    first = F.transform(F.sequence(F.lit(0).cast("long"), F.least(F.col("block"), F.col("open") - 1)), lambda i: F.struct(i.alias("i"), F.col("block").alias("j"), F.when(i == F.col("block"), 0).otherwise(1).alias("side")))
    second = F.when(F.col("core") | (F.col("block") + 1 >= F.col("open") + F.col("cores")), F.array().cast("array<struct<i:bigint,j:bigint,side:int>>")).otherwise(
        F.transform(F.sequence(F.col("block") + 1, F.col("open") + F.col("cores") - 1), lambda j: F.struct(F.col("block").alias("i"), j.alias("j"), F.lit(0).alias("side"))))
    pairs = placed.select("id", "family", "shingles", F.explode(F.concat(first, second)).alias("pair"))
    links = pairs.select("id", "family", "shingles", "pair.*").groupBy("family", "i", "j").applyInPandas(block_links, "a long, b long")
    return members.filter("core and id != family").select(F.col("id").alias("a"), F.col("family").alias("b")).unionByName(links)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` (the smallest id it is linked with, directly or not) of each row.

    Two documents are linked if they share at least LEAST_PERCENT of their distinct shingles.
    Null texts and those without words are linked with nothing.  Repeated rows are equal
    documents; rows with a null id are left out; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), "text").filter("id is not null")
    rows = checkpointed(_sketched(docs))
    alike = rows.filter("n_shingles > 0").groupBy("high", "low").agg(F.min("id").alias("rep"), F.first("bands").alias("bands"))
    banded = checkpointed(alike).select("rep", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("rep").alias("least"), F.count("*").alias("n")).filter("n > 1")
    stars = checkpointed(banded.join(buckets, "key").select(F.col("rep").alias("a"), F.col("least").alias("b")).distinct())
    candidates = stars.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    chosen = docs.join(broadcast_if_small(candidates), "id", "left_semi").dropDuplicates(["id"])
    links = _family_links(connected(stars), checkpointed(_shingle_sets(chosen)))
    roots = connected(links)
    groups = alike.select("high", "low", "rep").join(roots, F.col("rep") == F.col("node"), "left").select("high", "low", F.coalesce("root", "rep").alias("component"))
    return rows.join(groups, ["high", "low"], "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` (a stored table) with one row of each group of near-duplicates; all columns unchanged.

    Rows are told apart by their place in the table, so repeated rows and ids count as copies too.
    """
    row = max((c.lower() for c in docs.columns), key=len) + "_row"  # a name that no column has
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    copies = checkpointed(near_duplicate_groups(numbered, row).filter("id != component").select(F.col("id").alias(row)))
    return numbered.join(broadcast_if_small(copies), row, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents; the smallest doc_id of each is kept."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
