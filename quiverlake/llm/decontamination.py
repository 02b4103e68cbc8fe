"""Find benchmark passages in documents by spaced-seed hashing.

Fixed masks hash some of the words in a short window and ignore the others, so a copied
passage still meets its benchmark item where single words were replaced. A bitmap made from
the benchmark's hashes lets through the document positions worth joining. Each joined pair
of positions tells how document and item line up; along every such alignment the words are
compared one by one. Items shorter than a window are found by one hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiverlake.llm.id_filter import collect_bits, perhaps_with_ids
from quiverlake.llm.storage import saved
from quiverlake.llm.words import PLACES, hash_words, lists, mix, text_chunks

#: Word positions that count, in a window of eight words. Wherever a fifth of 8 to 20 words is replaced, one of
#: these masks still meets its item somewhere: the replaced words fall on positions that it ignores.
MASKS = ((0, 1, 2, 4, 7), (2, 3, 5, 6, 7), (0, 1, 4, 5, 6), (2, 4, 5, 6, 7))
SPAN = 8
#: A leak is this many aligned words (or the whole item, if shorter) of which SIMILARITY are equal.
OVERLAP = 20
SIMILARITY = 0.8
#: The bitmap has so many bits for each benchmark hash, as long as it stays below 2 ** MOST_BITS (32 MB).
BITS_PER_SEED, LEAST_BITS, MOST_BITS = 16, 20, 28


def _seeds(texts: list[str | None], spans: set[int] | None = None, bits: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Per mask: hashes, the texts they lie in, the places of their first words, and the mask's span.

    Documents give the ``spans`` to look for and the bitmap. Without them the texts are items.
    """
    hashes, counts = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.cumsum(counts) - counts
    masks = [*((SPAN, mask) for mask in MASKS), *((span, range(span)) for span in range(1, SPAN))]
    for number, (span, mask) in enumerate(masks, 1):
        size = len(hashes) - span + 1
        if size < 1 or spans is not None and span not in spans:
            continue
        total = np.full(size, number, np.uint64)
        for place, at in enumerate(mask):
            total += hashes[at : at + size] * PLACES[place]
        keys = mix(total)
        good = owner[:size] == owner[span - 1 :]
        if spans is None and span < SPAN:
            good &= counts[owner[:size]] == span
        if bits is not None:
            slots = keys & np.uint64(8 * len(bits) - 1)
            good &= (bits[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        at = np.flatnonzero(good)
        yield keys[at], owner[at], at - starts[owner[at]], span


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_chunks(batches):
        for keys, owner, at, span in _seeds(texts):
            columns = [batch.column("item_id").take(pa.array(owner)), pa.array(keys.view(np.int64)), pa.array(at), pa.array(np.full(len(at), span))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "seed", "item_at", "span"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_chunks(batches):
        hashes, counts = hash_words(texts)
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), lists(np.split(hashes, np.cumsum(counts)[:-1]))], ["same_id", "words"])


def _equal_words(own: np.ndarray, item: np.ndarray, shift: int, need: int) -> int:
    """The most equal words in a stretch of ``need`` words, if the item's first word lies at ``shift`` of the text."""
    first, last = max(0, -shift), min(len(item), len(own) - shift)
    if last - first < need:
        return 0
    equal = np.concatenate([[0], np.cumsum(own[first + shift : last + shift] == item[first:last])])
    return int((equal[need:] - equal[:-need]).max())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the alignments with enough equal words in a stretch."""
    for batch, texts in text_chunks(batches):
        hashes, counts = hash_words(texts)
        found = []
        for doc_id, own, places in zip(batch.column("doc_id").to_pylist(), np.split(hashes.view(np.int64), np.cumsum(counts)[:-1]), batch.column("places")):
            items, shifts, words = places.values.flatten()
            for item_id, shift, item in zip(items.to_pylist(), shifts.to_pylist(), words):
                need = min(len(item.values), OVERLAP)
                equal = _equal_words(own, item.values.to_numpy(), shift, need)
                if equal and equal >= SIMILARITY * need:
                    found.append((doc_id, item_id, equal))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(3)], ["doc_id", "item_id", "equal_words"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id, item_id, equal_words``, one row per pair.

    ``equal_words`` is the most equal words found in one aligned stretch of ``OVERLAP`` words.
    Items of fewer than ``SPAN`` words must be there word for word. Null and empty texts match nothing.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("bigint"), "text")
    items = saved(benchmark.mapInArrow(_item_seeds, "item_id bigint, seed bigint, item_at bigint, span bigint"))
    sums = items.agg(F.count("*").alias("seeds"), F.collect_set("span").alias("spans")).first()
    size = 1 << min(max((BITS_PER_SEED * sums.seeds).bit_length(), LEAST_BITS), MOST_BITS)
    slots = items.select(F.expr(f"(seed & {size - 1}L) + 1").alias("slot"))
    shared = docs.sparkSession.sparkContext.broadcast(collect_bits(slots, size))
    spans = set(sums.spans)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            for keys, owner, at, _ in _seeds(texts, spans, shared.value):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), pa.array(keys.view(np.int64)), pa.array(at)], ["doc_id", "seed", "doc_at"])

    hits = docs.mapInArrow(search, "doc_id bigint, seed bigint, doc_at bigint")
    lined_up = saved(hits.join(items, "seed").select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct())
    words = benchmark.mapInArrow(_item_words, "same_id bigint, words array<bigint>")
    places = lined_up.join(words, F.col("item_id").eqNullSafe(F.col("same_id"))).groupBy(F.col("doc_id").alias("found_id"))
    places = places.agg(F.collect_list(F.struct("item_id", "shift", "words")).alias("places"))
    both = perhaps_with_ids(docs, lined_up.select("doc_id").distinct()).join(places, F.col("doc_id").eqNullSafe(F.col("found_id"))).select("doc_id", "text", "places")
    found = both.mapInArrow(_compare, "doc_id bigint, item_id bigint, equal_words bigint")
    return found.groupBy("doc_id", "item_id").agg(F.max("equal_words").alias("equal_words"))
