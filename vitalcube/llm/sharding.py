"""Byte-balanced shards by Karmarkar-Karp differencing.

Equal texts stay together.  The few large groups are differenced first.  Every bucket of other
groups is then differenced on its own task, together with its part of the large groups' load,
so that it levels what they leave uneven.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalcube.session import checkpointed
from vitalcube.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8  # stored besides the text
GROUPS_PER_BUCKET = 20_000
PIECE = 1 / 2  # of a shard; groups too large for a shard are split into such pieces
PLACED_FIRST = 1 / 16  # of a shard; groups above this size are placed before all others
ROWS_PER_RUN = 50_000  # numbered by one window


def difference(partials: list[tuple[int, ...]]) -> list[np.ndarray]:
    """Combine partial partitions into one; says for each where its subsets go.

    Always joins the two with the largest spread, the largest subset of one with the smallest
    of the other.
    """
    n = len(partials[0])
    heap, merges = [], []
    for i, sums in enumerate(partials):
        order = sorted(range(n), key=sums.__getitem__)
        ordered = [sums[k] for k in order]
        heap.append((ordered[0] - ordered[-1], i, ordered, ("leaf", i, order)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a, left = heapq.heappop(heap)
        _, i, b, right = heapq.heappop(heap)
        sums = [x + y for x, y in zip(a, reversed(b), strict=True)]
        order = sorted(range(n), key=sums.__getitem__)
        ordered = [sums[k] for k in order]
        merges.append((left, right, order))
        heapq.heappush(heap, (ordered[0] - ordered[-1], i, ordered, ("merge", len(merges) - 1, None)))
    # From the last merge back: where each subset of a node ends up.
    places: dict[tuple[str, int], np.ndarray] = {heap[0][3][:2]: np.arange(n)}
    for k in range(len(merges) - 1, -1, -1):
        left, right, order = merges[k]
        at = np.empty(n, np.int64)
        at[order] = places.pop(("merge", k))
        places[left[:2]], places[right[:2]] = at, at[::-1]
    out = [np.empty(n, np.int64) for _ in partials]
    leaves = {node[1]: node[2] for node in [m[j] for m in merges for j in (0, 1)] + [heap[0][3]] if node[0] == "leaf"}
    for i, order in leaves.items():
        out[i][order] = places["leaf", i]
    return out


def assign(load: list[int], sizes: list[int]) -> list[int]:
    """The shard of each group, such that the shards, which already bear ``load``, end up level."""
    empty = (0,) * (len(load) - 1)
    moved, *groups = difference([tuple(load), *[(*empty, s) for s in sizes]])
    shard = np.argsort(moved)  # by where the loaded shard went
    return [int(shard[to[-1]]) for to in groups]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put each row of ``docs`` (doc_id, text) into a shard so that the shards' bytes are nearly equal.

    Returns doc_id, size (UTF-8 bytes of the text, 0 if null, and ROW_BYTES), text_crc32,
    shard and slot (0, 1, ... in each shard).  Rows with equal texts share a shard unless
    together they exceed a shard's fair part; such groups are dealt out in pieces.  Repeated
    rows each get a slot, an empty table gives no rows, other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same"), F.monotonically_increasing_id().alias("row")))
    groups = rows.groupBy("same").agg(F.sum("size").alias("bytes"))
    total, n_groups, n_rows = rows.agg(F.sum("size"), F.approx_count_distinct("same"), F.count("*")).first()
    part = max(1, (total or 0) / shards)
    large = groups.filter(F.col("bytes") > part).select(F.col("same"), F.ceil(F.col("bytes") / (part * PIECE)).alias("pieces"))
    # Fewer groups than shards are that large.
    rows = rows.join(F.broadcast(large), "same", "left").withColumn("piece", F.coalesce(F.pmod(F.xxhash64("row"), "pieces"), F.lit(0)).cast("long")).drop("pieces")
    buckets = 1 + (n_groups or 0) // GROUPS_PER_BUCKET
    pieces = checkpointed(rows.groupBy("same", "piece").agg(F.sum("size").alias("bytes")))
    first = (total or 0) * PLACED_FIRST / shards
    # At most shards / PLACED_FIRST pieces are that large.
    big = pieces.filter(F.col("bytes") > first).orderBy("same", "piece").collect()
    chosen, load = assign([0] * shards, [r.bytes for r in big]), [0] * shards
    for r, shard in zip(big, chosen, strict=True):
        load[shard] += r.bytes
    share = [(x - min(load)) // buckets for x in load]

    def place(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values(["same", "piece"], ignore_index=True)
        return bucket[["same", "piece"]].assign(shard=assign(share, bucket["bytes"].tolist()))

    schema = "same long, piece long, shard int"
    others = pieces.filter(F.col("bytes") <= first).groupBy(F.pmod(F.xxhash64("same", "piece"), F.lit(buckets)))
    placed = others.applyInPandas(place, schema).unionByName(
        docs.sparkSession.createDataFrame([(r.same, r.piece, k) for r, k in zip(big, chosen, strict=True)], schema))
    runs = max(8, n_rows // (shards * ROWS_PER_RUN))
    found = rows.join(checkpointed(placed), ["same", "piece"]).withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)))
    counts = found.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = counts.select("shard", "run", (F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")).alias("before"))
    nth = F.row_number().over(Window.partitionBy("shard", "run").orderBy("row"))
    return found.withColumn("nth", nth).join(F.broadcast(before), ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("nth") - 1).alias("slot"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in SHARDS shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
