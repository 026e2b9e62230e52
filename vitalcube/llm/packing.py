"""Harmonic packing of tokenized documents into fixed-length training sequences.

Documents are cut at lengths of the form capacity / j.  Pieces of one such class fill a
sequence with exactly j of them, so every task packs its own rows without looking at any
other task's, and almost nothing is padded.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalcube.llm.rows import Remembered, small_batches
from vitalcube.sources.tables import read_table

CAPACITY = 2048
END_ID = 1  # closes every document
SHORTEST_CUT = 128  # remainders below this length are not cut again
ROWS_AT_ONCE = 20_000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)

_SPACE_RUN = re.compile(r"\s\s")

# How the tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def byte_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


class WordTokenizer:
    """Byte-level BPE that looks words up before it encodes them.

    Where single white-space characters part the words, no token crosses from a word into
    the space after it, so the ids of a text are those of its words in a row.  A text with
    a run of white space, or with a special token's string, is encoded whole.
    """

    def __init__(self, path: str):
        self.encoding = byte_encoding(path)
        self.known = Remembered(self._plain)

    def _plain(self, word: str) -> bytes:
        """The ids of a space and the word, as little-endian unsigned 32-bit numbers."""
        return array("I", self.encoding.encode_ordinary(" " + word)).tobytes()

    def _whole(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if _SPACE_RUN.search(text) or any(s in text for s in SPECIAL_TOKENS):
            return self._whole(text)
        first, *words = text.split(" ")
        return (self._whole(first) if first else b"") + b"".join(map(self.known.__getitem__, words))


def cut_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths for a document of ``n`` tokens, each close to capacity / j for a whole j."""
    lengths = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        fit = capacity // rest
        if rest < SHORTEST_CUT or capacity - fit * rest <= capacity // 128:
            lengths.append(rest)
            break
        lengths.append(capacity // (fit + 1))
        rest -= lengths[-1]
    return lengths


class HarmonicPacker:
    """One open sequence per class; a sequence closes when it holds its class's piece count.

    A piece is ``(doc_id, start, ids, doc_tokens)``.  ``finish`` chains what the open
    sequences hold, cuts it at full capacity and ends with power-of-two lengths, which
    need no padding.
    """

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.next_id, self.capacity = first_id, capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        fit = self.capacity // (len(piece[2]) // 4)
        held = self.open[fit]
        held.append(piece)
        if len(held) == fit:
            self._close(self.open.pop(fit))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, ids, total, self.next_id, offset))
            offset += n
        self.next_id += 1

    def finish(self) -> None:
        rest = [p for fit in sorted(self.open) for p in self.open[fit]]
        self.open.clear()
        left = sum(len(p[2]) // 4 for p in rest)
        held: list[tuple] = []
        room = size = self._next_size(left)
        for doc_id, start, ids, total in rest:
            while ids:
                part = ids[: 4 * room]
                held.append((doc_id, start, part, total))
                taken = len(part) // 4
                ids, start, room = ids[4 * room:], start + taken, room - taken
                if not room:
                    self._close(held)
                    held, left = [], left - size
                    room = size = self._next_size(left)

    def _next_size(self, left: int) -> int:
        return self.capacity if left >= self.capacity else 1 << max(0, left.bit_length() - 1)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    One row per piece: its document, the document's ids before it (``start``), its ids as
    little-endian unsigned 32-bit numbers, the document's token count with the closing id,
    the sequence and the offset in it.  Pieces of a sequence lie next to each other, in
    order.  A null or empty text is one closing id; repeated rows are packed each on
    their own; a null doc_id stays null; an empty table gives no rows.  Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    end = np.array([END_ID], "<u4").tobytes()

    def rows(packer: HarmonicPacker) -> Iterator[pa.RecordBatch]:
        if packer.rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*packer.rows, strict=True), schema, strict=True)], schema=schema)
            packer.rows = []

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer_path)
        packer = HarmonicPacker(TaskContext.get().partitionId() << 40, capacity)
        for batch in small_batches(batches, 1):
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for doc_id, text in zip(ids, texts, strict=True):
                tokens = encoder.encode(text) + end
                total, start = len(tokens) // 4, 0
                for n in cut_lengths(total, capacity):
                    packer.add((doc_id, start, tokens[4 * start: 4 * (start + n)], total))
                    start += n
                if len(packer.rows) >= ROWS_AT_ONCE:
                    yield from rows(packer)
        packer.finish()
        yield from rows(packer)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pack, PIECES)


def default_tokenizer() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed, with a checksum in place of each piece's ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
