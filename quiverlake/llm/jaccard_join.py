"""Near-copies of documents by the Jaccard similarity of their word shingles.

1. Documents with equal shingle sets become one text.
2. Min-hash bands bring similar texts together: each text joins the cell of the first
   text of every band it is in, so two texts that share a band share a cell.
3. Within a cell, texts are put into small groups of similar ones and each group keeps
   the union of its shingles. The shingles that a text has in a group's union bound its
   overlap with every member, so only groups whose bound reaches the threshold are
   opened, and the text is compared with their members.
4. Cells are bounded. A larger one is cut into blocks around its first text; only texts
   that stay apart from that text's component are then compared with the other blocks.

Every link is checked on the full sets of 64-bit shingle hashes. A pair exactly at the
threshold shares no band, and so is missed, with a probability under 1 in 10 million;
closer pairs far less often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiverlake.llm.components import connected_components
from quiverlake.llm.storage import saved
from quiverlake.llm.words import lists, mix, shingle_sets, text_chunks

BAND_ROWS = 4
MISS_PROBABILITY = 1e-7
CELL_TEXTS = 2048
GROUP_TEXTS = 64
GROUP_SHINGLES = 100_000
OPEN_VALUES = 1 << 24


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold shares one, but for ``MISS_PROBABILITY``."""
    return math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _sketches(width: int, percent: int):
    """Per document: size and fingerprint of its shingle set, and its band keys."""
    bands = band_count(percent)
    factors = np.random.RandomState(23).randint(1, 1 << 62, bands * BAND_ROWS, dtype=np.int64).view(np.uint64) | np.uint64(1)
    alone = percent / max(100 - percent, 1)  # a smaller set has no other set within the threshold

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            sets = shingle_sets(texts, width)
            sizes = np.array([len(x) for x in sets])
            flat = np.concatenate(sets)
            full = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[full]
            prints = np.zeros((2, len(sets)), np.uint64)
            keys = np.zeros((len(sets), bands), np.uint64)
            if len(full):
                prints[0, full] = np.add.reduceat(flat, starts)
                prints[1, full] = np.add.reduceat(mix(flat ^ np.uint64(0x5BF03635)), starts)
                for band in range(bands):
                    key = np.full(len(full), band + 1, np.uint64)
                    for factor in factors[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
                        key = mix(key ^ np.minimum.reduceat(flat * factor, starts))
                    keys[full, band] = key
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    lists([k if n >= alone else k[:0] for k, n in zip(keys, sizes)]),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )

    return run, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>"


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), lists(shingle_sets(texts, width))], ["id", "shingles"])

    return run, "id bigint, shingles array<bigint>"


def _groups(sizes: np.ndarray) -> list[slice]:
    """Cut a cell's texts into runs of at most GROUP_TEXTS texts and about GROUP_SHINGLES shingles."""
    cuts, shingles = [0], 0
    for k, size in enumerate(sizes):
        if k > cuts[-1] and (k - cuts[-1] == GROUP_TEXTS or shingles + size > GROUP_SHINGLES):
            cuts.append(k)
            shingles = 0
        shingles += size
    return [slice(*x) for x in zip(cuts, [*cuts[1:], len(sizes)])]


def linked_texts(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each of a cell's texts: the place of one of its members in ``sets``."""
    order = sorted(range(len(sets)), key=lambda k: int(sets[k][0]))  # similar texts mostly share their lowest hash
    sizes = np.array([len(sets[k]) for k in order])
    starts = np.cumsum(sizes) - sizes
    tokens, flat = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    label = np.arange(len(order))
    for group in _groups(sizes):
        own = flat[starts[group.start] : starts[group.stop - 1] + sizes[group.stop - 1]]
        column = np.full(len(tokens), -1)
        union = np.unique(own)
        column[union] = np.arange(len(union))
        members = np.zeros((group.stop - group.start, len(union)), np.float32)
        members[owner[starts[group.start] : starts[group.start] + len(own)] - group.start, column[own]] = 1
        rest = flat[starts[group.start] :]
        bound = np.add.reduceat(column[rest] >= 0, starts[group.start :] - starts[group.start], dtype=np.int64)
        opens = group.start + np.flatnonzero(100 * bound >= percent * sizes[group.start :])
        step = max(1, OPEN_VALUES // len(union))
        for queries in (opens[k : k + step] for k in range(0, len(opens), step)):
            rows = np.zeros((len(queries), len(union)), np.float32)
            for row, q in enumerate(queries):
                at = column[flat[starts[q] : starts[q] + sizes[q]]]
                rows[row, at[at >= 0]] = 1
            shared = np.rint(rows @ members.T).astype(np.int64)
            near = 100 * shared >= percent * (sizes[queries][:, None] + sizes[group][None, :] - shared)
            for member in np.flatnonzero(near.any(axis=0)):
                joined = np.unique(label[[*queries[near[:, member]], group.start + member]])
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
    out = np.empty(len(order), np.int64)
    out[order] = np.array(order)[label]
    return out


def _cell_links(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar texts of every cell (columns cell, id)."""

    def links(ids: list[int], shingles: list[np.ndarray]) -> list[tuple[int, int]]:
        return [(a, ids[k]) for a, k in zip(ids, linked_texts(shingles, percent)) if a != ids[k]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, shingles = None, [], []
        for batch in batches:
            found = []
            values = batch.column("shingles")
            flat, offsets = values.values.to_numpy().view(np.uint64), values.offsets.to_numpy()
            for k, (key, own) in enumerate(zip(batch.column("cell").to_pylist(), batch.column("id").to_pylist())):
                if key != cell:
                    found += links(ids, shingles) if len(ids) > 1 else []
                    cell, ids, shingles = key, [], []
                ids.append(own)
                shingles.append(flat[offsets[k] : offsets[k + 1]])
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])
        found = links(ids, shingles) if len(ids) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    filled = cells.join(sets, "id").select("cell", "id", "shingles")
    return filled.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a bigint, b bigint")


def _block(column: str, count: str) -> Column:
    return F.pmod(F.xxhash64(column), F.ceil(F.col(count) / CELL_TEXTS).cast("bigint"))


def _large_cell_links(large: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links across the blocks of large cells (first, id, n), beyond those found within blocks.

    Texts already connected with the cell's first text need no more links among themselves.
    """
    labels = connected_components(links)
    large = large.join(labels, "id", "left").withColumn("label", F.coalesce("component", "id"))
    firsts = saved(large.where("id = first").select("first", F.col("label").alias("main")))
    large = saved(large.join(firsts, "first").select("first", "id", "n", "label", "main"))
    apart = large.where("label <> main")
    counts = saved(apart.groupBy("first").agg(F.count("*").alias("apart")))
    blocks = lambda count: F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / CELL_TEXTS) - 1))
    queries = apart.join(counts, "first").select("first", "id", _block("id", "apart").alias("i"), blocks("n").alias("j"))
    others = large.join(counts, "first").select("first", "id", blocks("apart").alias("i"), _block("id", "n").alias("j"))
    cells = queries.union(others).distinct().select(F.xxhash64("first", "i", "j").alias("cell"), "id")
    return _cell_links(cells, sets, percent)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar word shingles.

    Two documents link when ``100 * shared >= percent * all`` over their sets of distinct
    ``width``-word shingles. Returns ``doc_id, n_shingles, component_id``: one row per row of
    ``docs``, with the smallest doc_id reachable over links (its own, if none). A text of
    fewer words is one shingle; a null, empty or blank text has none and links with nothing.
    Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    run, schema = _sketches(width, percent)
    sketches = saved(docs.mapInArrow(run, schema))
    same = ["print_a", "print_b", "n_shingles"]
    texts = saved(sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("id")))
    banded = sketches.join(texts.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    banded = saved(banded.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id")).distinct())
    firsts = saved(banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    cells = saved(banded.join(firsts, "band").select("first", "id").distinct())
    counts = saved(cells.groupBy("first").agg(F.count("*").alias("n")))
    cells = saved(cells.join(counts, "first"))
    run, schema = _sets(width)
    sets = saved(docs.join(cells.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(run, schema))
    blocks = F.sequence(F.lit(0), F.ceil(F.col("n") / CELL_TEXTS) - 1)  # the first text is in every block
    own = F.when(F.col("id") == F.col("first"), blocks).otherwise(F.array(_block("id", "n")))
    blocked = cells.select("first", "id", F.explode(own).alias("block")).select(F.xxhash64("first", "block").alias("cell"), "id")
    links = saved(_cell_links(blocked, sets, percent))
    large = cells.where(F.col("n") > CELL_TEXTS)
    if not large.isEmpty():
        links = links.union(_large_cell_links(large, links, sets, percent))
    groups = connected_components(links)
    classes = saved(texts.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id")))
    return sketches.join(classes, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
