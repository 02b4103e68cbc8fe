"""Hashes of words and word shingles, computed with numpy over whole batches.

A word is a run of bytes other than ASCII white space, with A-Z in lower case.
Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.RandomState(7).randint(1, 1 << 62, 256, dtype=np.int64).view(np.uint64)
PLACES = np.random.RandomState(11).randint(1, 1 << 62, 64, dtype=np.int64).view(np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

CHUNK_CHARS = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors))
    return out[0], out[1]


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the number of words of each text."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]).lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    stops = np.cumsum([len(x) + 1 for x in raw])
    return hashes, np.diff(np.searchsorted(starts, stops), prepend=0)


def hash_shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and their number per text.

    A text with fewer words, but at least one, has its whole sequence as its one shingle.
    """
    if not len(hashes):
        return hashes, np.zeros(len(counts), np.int64)
    starts = np.cumsum(counts) - counts
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for place in range(width):
        total += padded[place : place + len(hashes)] * PLACES[place]
    for k in np.flatnonzero((counts > 0) & (counts < width)):
        own = hashes[starts[k] : starts[k] + counts[k]]
        total[starts[k]] = (own * PLACES[: len(own)]).sum() + np.uint64(len(own))
    kept = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    within = np.arange(len(hashes)) - np.repeat(starts, counts)
    return mix(total[within < np.repeat(kept, counts)]), kept


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    values, counts = hash_shingles(*hash_words(texts), width)
    return [np.unique(x) for x in np.split(values, np.cumsum(counts)[:-1])] if len(texts) else []


def text_chunks(
    batches: Iterator[pa.RecordBatch], text: str = "text", chars: int = CHUNK_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Cut Arrow batches so that each piece holds about ``chars`` of text, or one longer text.

    Only one piece's texts are held as strings at a time."""
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_pylist()
        start = size = 0
        for k, n in enumerate(lengths):
            size += n
            if size >= chars or k == len(lengths) - 1:
                piece = batch.slice(start, k + 1 - start)
                yield piece, piece.column(text).to_pylist()
                start, size = k + 1, 0


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column of bigint arrays from unsigned hashes."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    flat = np.concatenate([*arrays, np.zeros(0, np.uint64)]).astype(np.uint64, copy=False)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))
