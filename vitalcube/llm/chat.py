"""Chat formatting with prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context and only
the reply is trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TARGET_ROLE = "assistant"
CHARS_AT_ONCE = 4_000_000

EXAMPLES = "conv_id long, example long, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    """Adds a backslash between every ``<`` and ``|``, also where there are some already, so no marker is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The marked turn, and where its text begins.  The role keeps to one line."""
    head = f"{START}{escape(role).replace('\\', '\\\\').replace('\n', '\\n')}\n"
    return f"{head}{escape(text)}{END}\n", len(head)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted text."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(text.removesuffix("\n").removesuffix(END))))
    return turns


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training examples from ``turns`` (conv_id, turn, role, text).

    One row per assistant turn: the conversation up to and with it, and the characters of the
    reply (``loss_start`` to ``loss_end``), which alone are trained on.  Turns after the last
    reply make a last example with an empty loss span, so that no text is lost.  Null texts
    and roles count as empty; rows with a null conv_id are one conversation; equal turn
    numbers stand in order of role and text; an empty table gives no rows.  Rows stream
    through in order, so a task holds one conversation's text and not its examples.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    names = [part.split()[0] for part in EXAMPLES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conversation, context, examples, answered, begun = None, "", 0, True, False

        def rest() -> list[tuple]:
            return [] if answered else [(conversation, examples, context, len(context), len(context))]

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not begun or conv_id != conversation:
                    out += rest()
                    conversation, context, examples, answered, begun = conv_id, "", 0, True, True
                turn, head = format_turn(role, text)
                start = len(context) + head
                context += turn
                answered = role == TARGET_ROLE
                if answered:
                    out.append((conv_id, examples, context, start, len(context) - len(END) - 1))
                    examples += 1
                if sum(len(x[2]) for x in out[-64:]) > CHARS_AT_ONCE or len(out) >= 2_000:
                    yield flushed()
                    out = []
        out += rest()
        if out:
            yield flushed()

    return rows.mapInArrow(expand, EXAMPLES)
