"""Finds benchmark items in documents, allowing a few edits.

An item with an error budget of k edits is split into k + 1 pieces; wherever the item occurs
within budget, one piece is unharmed.  All pieces are searched for at once, and each hit is
verified with Myers' bit-parallel edit distance around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalcube.llm.rows import keep_rows, per_text
from vitalcube.sources.tables import read_table

CHARS_PER_EDIT = 20  # one edit allowed for so many characters of an item
LEAST_EDITED = 25  # characters; shorter items must be found unedited and as whole words
BLOCK_CHARS = 20_000_000  # items searched for in one pass

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def normalized(text: str | None) -> str:
    """Lower case, no ASCII punctuation, single spaces; one character for each UTF-8 byte."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(None, _PUNCTUATION).split()).decode("latin-1")


def edit_distance_within(item: dict[str, int], length: int, text: str) -> int:
    """Least edits between the item and any part of ``text``.

    ``item`` maps each character to the bits of its places in the item.
    """
    full, last = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score, best = full, 0, length, length
    for c in text:
        equal = item.get(c, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus) & full, plus & across
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
    return best


class ItemSearch:
    """Searches normalized texts for any of ``items`` (item_id, normalized text)."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, self.bits = items, {}
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(items):
            cuts = [len(item) * i // (self.budget(k) + 1) for i in range(self.budget(k) + 2)]
            for begin, end in zip(cuts, cuts[1:], strict=False):
                places.setdefault(item[begin:end], []).append((k, end))
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def budget(self, k: int) -> int:
        length = len(self.items[k][1])
        return length // CHARS_PER_EDIT if length >= LEAST_EDITED else 0

    def distance(self, k: int, text: str) -> int:
        item = self.items[k][1]
        if item in text:
            return 0
        if k not in self.bits:
            self.bits[k] = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in set(item)}
        return edit_distance_within(self.bits[k], len(item), text)

    def found(self, text: str | None) -> Iterator[tuple[int, int]]:
        """Each item found and its least distance seen first within budget."""
        if not self.items:
            return
        text, done, tried = normalized(text), set(), set()
        for at, places in self.pieces.iter(text):
            for k, end in places:
                budget, length = self.budget(k), len(self.items[k][1])
                begin = at + 1 - end - budget
                if k in done or (k, begin) in tried:
                    continue
                if length < LEAST_EDITED and f" {text[max(0, begin - 1): at + 2]} ".find(f" {self.items[k][1]} ") < 0:
                    continue
                tried.add((k, begin))  # another piece may lead to the same place
                distance = self.distance(k, text[max(0, begin): begin + length + 2 * budget])
                if distance <= budget:
                    done.add(k)
                    yield self.items[k][0], distance


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Distinct items in blocks of about BLOCK_CHARS, so that no block outgrows a worker."""
    items = benchmark.filter("text is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield sorted((r.item_id if r.item_id is not None else -1, t) for r in rows if (t := normalized(r.text)))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row (doc_id, item_id, distance) for each document and ``benchmark`` item (item_id, text) found in it.

    Letter case, punctuation and white space don't count; one edit is allowed for every
    CHARS_PER_EDIT characters.  Items of fewer than LEAST_EDITED characters must be found as they
    are, between word boundaries.  Null and empty texts hold nothing, and of equal items the smallest
    id counts.  Repeated
    documents each give their rows; an empty table on either side gives none.
    """
    results = []
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def judge(shared=shared):
            search = ItemSearch(shared.value)
            return lambda texts: [(",".join(f"{i}:{d}" for i, d in search.found(t)),) for t in texts]

        results.append(per_text(docs, "found string", judge).filter("found != ''"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    each = found.select("doc_id", F.explode(F.split("found", ",")).alias("_one"))
    part = F.split("_one", ":")
    return each.select("doc_id", part[0].cast(T.LongType()).alias("item_id"), part[1].cast(T.LongType()).alias("distance"))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found; all columns unchanged.

    Null texts stay, repeated rows share their fate, and an empty table on either side changes nothing.
    """
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def judge(shared=shared):
            search = ItemSearch(shared.value)
            return lambda texts: [next(search.found(t), None) is None for t in texts]

        docs = keep_rows(docs, judge)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and its edit distance."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
