"""The tree of conversation beginnings, with totals over each subtree.

Conversations that begin alike share nodes.  Every node is named after its smallest conversation,
so each conversation names one stretch of a path, from where it leaves the stretch of a smaller
one.  Stretches form a forest by their parent edges, one node for each distinct conversation
however long it is, and its totals are found by centroid decomposition.  Subtrees with a bounded
number of conversations are components that single tasks decompose; what lies above them shrinks
to a smaller forest, and so on until none is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalcube.session import broadcast_if_small, checkpointed

COMPONENT_SIZE = 20_000  # conversations that a task decomposes at a time
KEY = ["a", "b"]


def subtree_totals(parents: list[int], values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each node's subtree; ``parents`` holds -1 for tops.

    A component is split at its centroid, the deepest node with half of the component below it.
    What lies below counts for each node on the path from the centroid to the component's top;
    the centroid's children and what is left above are the next components.  No component is
    larger than half of the one it came from, so a node is met a logarithmic number of times.
    """
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    totals, cut, size = np.zeros_like(values), [False] * len(parents), [0] * len(parents)

    def below(top: int) -> list[int]:
        found = [top]
        for node in found:
            found += [c for c in children[node] if not cut[c]]
        return found

    tops = [node for node, parent in enumerate(parents) if parent < 0]
    while tops:
        top = tops.pop()
        component = below(top)
        for node in component:
            size[node] = 1
        for node in reversed(component[1:]):
            size[parents[node]] += size[node]
        centroid = next(node for node in reversed(component) if 2 * size[node] >= len(component))
        total = values[component if centroid == top else below(centroid)].sum(axis=0)
        node = centroid
        while True:
            totals[node] += total
            if node == top:
                break
            node = parents[node]
        cut[centroid] = True
        tops += [c for c in children[centroid] if not cut[c]]
        if centroid != top:
            tops.append(top)
    return totals


def path_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's way down the tree: a row per depth with the node's key and its parent's.

    A key is the combined hash of the turns so far, each hashed with its place.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(*said).alias("h"), F.xxhash64(*reversed(said), F.lit(1)).alias("i"),
        F.octet_length(said[1]).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h", "i")
    placed = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.withColumns({"h": F.xxhash64("depth", "h", "i"), "i": F.xxhash64("i", "depth", "h")})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = placed.withColumns({"a": F.bit_xor("h").over(so_far), "b": F.bit_xor("i").over(so_far)})
    steps = keyed.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("h")).alias("up_a"), F.col("b").bitwiseXOR(F.col("i")).alias("up_b"), "bytes")
    none = F.lit(0).cast("long")
    roots = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), none.alias("depth"), none.alias("a"), none.alias("b"), none.alias("up_a"), none.alias("up_b"), none.alias("bytes"))
    return steps.unionByName(roots.distinct())


def end_digests(steps: DataFrame) -> DataFrame:
    """For each node where conversations end: a digest of their ids, ascending and joined by commas."""
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("end.a", "end.b", "conv_id")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            a, b = (batch.column(i).to_numpy() for i in (0, 1))
            begins = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))).tolist()
            ids, done = pc.cast(batch.column(2), pa.string()).to_pylist(), []
            for begin, end in zip(begins, [*begins[1:], len(ids)], strict=True):
                part = ",".join(ids[begin:end]).encode()
                if node == (a[begin], b[begin]):
                    digest.update(b"," + part)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a[begin], b[begin]), hashlib.sha256(part)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*KEY, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*KEY, "ends_sha256"])

    ordered = last.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    return ordered.mapInArrow(digests, "a long, b long, ends_sha256 string")


def forest_totals(stretches: DataFrame, steps: DataFrame) -> DataFrame:
    """conv_id, leaves and saved, summed over what lies below each of ``stretches`` (conv_id, parent, birth, leaves, saved).

    ``steps`` tells which conversations lie below a node.
    """
    found = None
    while True:
        steps = checkpointed(steps.join(stretches.select("conv_id"), "conv_id", "left_semi").select("conv_id", "depth", *KEY))
        crowded = steps.groupBy(*KEY).count().filter(F.col("count") > COMPONENT_SIZE).select(*KEY)
        tops = steps.join(broadcast_if_small(crowded), KEY, "left_anti").groupBy("conv_id").agg(F.min(F.struct("depth", *KEY)).alias("top"))
        placed = checkpointed(stretches.join(tops, "conv_id", "left").withColumn("ready", F.coalesce(F.col("birth") >= F.col("top.depth"), F.lit(False))))
        ready = placed.filter("ready").select("top.a", "top.b", "conv_id", "parent", "leaves", "saved")

        def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def totals(rows: pa.Table) -> pa.RecordBatch:
                ids, parents = rows["conv_id"].to_pylist(), rows["parent"].to_pylist()
                at = {conv_id: i for i, conv_id in enumerate(ids)}
                values = np.stack([rows[c].to_numpy() for c in ("leaves", "saved")], axis=1)
                summed = subtree_totals([at.get(p, -1) for p in parents], values)
                return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(summed[:, 0]), pa.array(summed[:, 1])], ["conv_id", "leaves", "saved"])

            held: list[pa.RecordBatch] = []
            for batch in batches:
                held.append(batch)
                if sum(b.num_rows for b in held) > COMPONENT_SIZE:
                    rows = pa.Table.from_batches(held)
                    a, b = rows["a"].to_numpy(), rows["b"].to_numpy()
                    whole = int(np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[-1])  # the last component may go on
                    if whole:
                        yield totals(rows.slice(0, whole))
                        held = rows.slice(whole).to_batches()
            if held:
                yield totals(pa.Table.from_batches(held))

        ordered = ready.repartition(*KEY).sortWithinPartitions(*KEY)
        solved = checkpointed(ordered.mapInArrow(decompose, "conv_id long, leaves long, saved long"))
        found = solved if found is None else found.unionByName(solved)
        rest = placed.filter("not ready").select("conv_id", "parent", "birth", "leaves", "saved")
        if rest.isEmpty():
            return found
        added = placed.filter("ready").select("conv_id", "parent").join(solved, "conv_id").groupBy(F.col("parent").alias("conv_id")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        stretches = checkpointed(rest.join(added, "conv_id", "left").select(
            "conv_id", "parent", "birth", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")]))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is known by its ``depth`` in turns and its smallest ``conv_id``; ``n_convs`` conversations
    begin that way, and ``ends_sha256`` digests the ids of those that end there.  ``n_leaves`` counts the
    childless nodes below, and ``saved_tokens`` the UTF-8 bytes of text that need no second encoding below
    if each node's last turn is encoded once for all its conversations.  Both include the node itself.

    ``conversations`` (conv_id) may name conversations without turns too; they end at the root, which
    has depth 0.  Null roles and texts count as empty, rows with a null turn come first, equal turns
    stand in an order that follows from their role and text, and rows with a null conv_id are left
    out.  Without conversations there are no rows.
    """
    named = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    steps = checkpointed(path_steps(turns, named))
    nodes = checkpointed(steps.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("depth", "up_a", "up_b", "bytes")]))
    children = nodes.filter("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"))
    full = nodes.join(above, ["up_a", "up_b", "depth"], "left").join(children, KEY, "left").join(end_digests(steps), KEY, "left")
    nodes = checkpointed(full.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
    stretches = nodes.groupBy("conv_id").agg(
        F.min_by("parent_conv_id", "depth").alias("parent"), F.min("depth").alias("birth"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    stretches = checkpointed(stretches)
    totals = forest_totals(stretches, steps)
    hanging = stretches.filter("parent is not null").select("conv_id", "parent", "birth").join(totals, "conv_id").groupBy(
        F.col("parent").alias("conv_id"), (F.col("birth") - 1).alias("depth")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = {out: F.sum(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).over(down) for c, out in (("leaves", "n_leaves"), ("saved", "saved_tokens"))}
    return nodes.join(hanging, ["conv_id", "depth"], "left").withColumns(summed).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
