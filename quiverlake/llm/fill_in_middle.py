"""Rearrange documents so that a model learns to fill in their middle.

A text is cut into a prefix, a middle and a suffix between tokens: runs of the letters A-Z and a-z, and all
other characters one by one. The cuts fall on byte offsets; how many characters lie before one follows from an
index of the exceptions only, the characters that take more than one byte. Spans of plain ASCII need no
look-up: there, bytes and characters are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiverlake.llm.words import CHUNK_CHARS

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
ADDED = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


@dataclass(frozen=True)
class CharacterIndex:
    """The characters of some UTF-8 bytes that take several: where each starts and what they add up to.

    ``at`` holds their offsets in bytes, ``places`` the same in characters, and ``excess`` the bytes
    beyond one per character that they and those before them take.
    """

    at: np.ndarray
    places: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> "CharacterIndex":
        at = np.flatnonzero(data >= 0xC0)
        more = 1 + (data[at] >= 0xE0) + (data[at] >= 0xF0).astype(np.int64)
        excess = np.cumsum(more)
        return cls(at, at - (excess - more), excess)

    def characters(self, offsets: np.ndarray) -> np.ndarray:
        """How many characters begin before each offset, which must not lie inside one."""
        return offsets - self._before(self.at, offsets)

    def offsets(self, characters: np.ndarray) -> np.ndarray:
        """The offset of each character, given by its number."""
        return characters + self._before(self.places, characters)

    def _before(self, starts: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros_like(cuts)
        return np.concatenate([[0], self.excess])[np.searchsorted(starts, cuts)]


def token_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Offsets at which tokens begin in the bytes of several texts, which start at ``text_starts``."""
    letter = _LETTER[data]
    inside = np.zeros(len(data), bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[text_starts[text_starts < len(data)]] = False
    return np.flatnonzero(~inside & ((data & 0xC0) != 0x80))


def _pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row offsets of pieces of a binary column with about ``CHUNK_CHARS`` bytes, or one longer row."""
    column = column.cast(pa.large_binary())
    limits = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(limits, limits[first] + CHUNK_CHARS, "right")) - 1)
        yield first, data[limits[first] : limits[last]], limits[first : last + 1] - limits[first]
        first = last


def _rearrange(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        draws = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("_first", "_second", "_keep", "_order")]
        kept = pa.RecordBatch.from_arrays([batch.column(c) for c in names], names)
        for first, data, limits in _pieces(batch.column("_text")):
            one, two, plain, swapped = (d[first : first + len(limits) - 1] for d in draws)
            starts, index = token_starts(data, limits[:-1]), CharacterIndex.of(data)
            bounds = np.searchsorted(starts, limits)
            n = np.diff(bounds)
            # A cut after all tokens falls on the text's end, which is where the next text's tokens start.
            ends = np.append(starts, len(data))
            low, high = (np.minimum(ends[bounds[:-1] + cut], limits[1:]) for cut in (np.minimum(one % (n + 1), two % (n + 1)), np.maximum(one % (n + 1), two % (n + 1))))
            begin, left, right = index.characters(limits[:-1]), index.characters(low), index.characters(high)
            forms, outputs = [], []
            raw = data.tobytes()
            for a, b, c, d, asis, turned in zip(limits[:-1].tolist(), low.tolist(), high.tolist(), limits[1:].tolist(), plain.tolist(), swapped.tolist()):
                text = raw[a:d]
                if asis or not text or any(m.encode() in text for m in MARKS):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                parts = [PREFIX.encode() + raw[a:b], SUFFIX.encode() + raw[c:d]]
                forms.append("spm" if turned else "psm")
                outputs.append(b"".join([*(reversed(parts) if turned else parts), MIDDLE.encode(), raw[b:c]]))
            whole = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [
                    *kept.slice(first, len(n)).columns,
                    pa.array(n.astype(np.int64)),
                    pa.array(forms, pa.string()),
                    pa.array(left - begin, mask=whole),
                    pa.array(right - left, mask=whole),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                [*names, *(a.split()[0] for a in ADDED.split(", "))],
            )


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", plain_percent: int = 10, swapped_percent: int = 20, seed: int = 1) -> DataFrame:
    """``key`` and the rearranged ``text`` of every row of ``docs``, in the same partitions.

    Adds ``n`` (tokens of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (characters; null for
    ``plain``) and ``output``. Form ``psm`` has the prefix, then the suffix, then the middle, each after its mark;
    ``spm``, given to ``swapped_percent`` of the rearranged texts, has the suffix first. ``plain_percent`` of
    all texts stay as they are (``plain``), and so do empty texts and those that hold a mark themselves. A null text
    counts as empty. The choices depend on ``seed`` and the key alone, so equal rows give equal results.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    one, two, three, four = (F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4))
    drawn = docs.select(
        key,
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"),
        one.alias("_first"),
        two.alias("_second"),
        (three % 100 >= 100 - plain_percent).alias("_keep"),
        (four % 100 < swapped_percent).alias("_order"),
    )
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, {ADDED}"
    return drawn.mapInArrow(lambda batches: _rearrange(batches, [key]), schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""

    def part(mark: str) -> Column:
        found = F.substring_index(output, mark, -1)
        for other in MARKS:
            found = F.substring_index(found, other, 1)
        return found

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))
