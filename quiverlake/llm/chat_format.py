"""Format conversations with a template that is only known by what it renders.

Each turn's place is found by rendering the conversation turn by turn and comparing
consecutive outputs: what is new belongs to the last turn. A second comparison, with
stand-in texts, finds where the turn's own text lies. A template that changes what it
rendered before is detected. Positions count code points.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

SPANS = "array<struct<start:int,text_start:int,text_end:int,stop:int,in_loss:boolean>>"


def escape(text: str) -> str:
    """Make control strings in a text harmless: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The default template: each turn between start and end marks, its role on the first line."""
    return "".join(f"<|im_start|>{escape(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


class Turn(NamedTuple):
    start: int
    text_start: int
    text_end: int
    stop: int


def first_difference(a: str, b: str) -> int:
    """Length of the common start of two strings."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def locate_turns(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[Turn], int | None]:
    """The rendered conversation, the place of each turn, and the first turn that rewrote what was before it.

    Rendering every prefix takes time in proportion to the square of the number of turns.
    """
    before, found, rewrites = "", [], None
    for k, (role, text) in enumerate(turns):
        now = template(turns[: k + 1])
        same = len(before) if now.startswith(before) else first_difference(before, now)
        if same < len(before) and rewrites is None:
            rewrites = k
        one, two = (template([*turns[:k], (role, stand_in)]) for stand_in in "xy")
        start = first_difference(one, two)
        tail = len(one) - start - 1
        found.append(Turn(same, start, max(start, len(now) - tail), len(now)))
        before = now
    return before, found, rewrites


def format_conversations(conversations: DataFrame, template: Template = marked_turns, loss_role: str = "assistant") -> DataFrame:
    """Render each conversation (rows conv_id, turn, role, text) as one string.

    Returns ``conv_id, formatted, turns, rewrites``: ``turns`` holds each turn's start and stop and those
    of its text, and whether it counts for the loss (turns of ``loss_role``); ``rewrites`` is
    the first turn at which the template changed earlier output, else null. Turns follow
    ``turn``, equal ones by role and text; null roles and texts are empty. Each task holds one conversation at a time.
    """

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kind = pa.struct([("start", pa.int32()), ("text_start", pa.int32()), ("text_end", pa.int32()), ("stop", pa.int32()), ("in_loss", pa.bool_())])
        kinds = [pa.int64(), pa.string(), pa.list_(kind), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], t) for k, t in enumerate(kinds)], ["conv_id", "formatted", "turns", "rewrites"])

    def whole(key: int, turns: list[tuple[str, str]]) -> tuple:
        text, places, rewrites = locate_turns(turns, template)
        return key, text, [{**place._asdict(), "in_loss": role == loss_role} for place, (role, _) in zip(places, turns)], rewrites

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, turns = None, []
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != key and turns:
                    done.append(whole(key, turns))
                    turns = []
                key = conv
                turns.append((role or "", text or ""))
            yield rows(done)
        if turns:
            yield rows([whole(key, turns)])

    dealt = conversations.select(F.col("conv_id").cast("bigint"), "turn", "role", "text").repartition("conv_id")
    return dealt.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(run, f"conv_id bigint, formatted string, turns {SPANS}, rewrites int")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Read turns and loss texts back from the default template's output, as digests per conversation."""
    piece = lambda a, b: F.substring("formatted", a + 1, b - a)
    role = lambda t: unescaped(F.regexp_extract(piece(t.start, t.text_start), r"(?s)\A<\|im_start\|>(.*)\n\z", 1))
    text = lambda t: unescaped(piece(t.text_start, t.text_end))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(role(t), F.lit("\n"), text(t), F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t.in_loss), text), "")
    return format_conversations(conversations).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
