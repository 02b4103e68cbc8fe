"""Near-copies among embeddings by an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells. Every vector lies in the
cell of its nearest centres. A multi-sequence traversal visits the cells from the nearest on, and
stops at a distance beyond which fewer than one in a hundred of the farthest links would lie.
Cosines are then computed in double precision, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiverlake.llm.components import connected_components
from quiverlake.llm.storage import saved

#: Vectors that the codebooks are fitted to at most; all vectors are indexed.
SAMPLE = 20_000
#: Share of the links just at the threshold that the traversal reaches; of closer ones it reaches more.
RECALL = 0.99
#: Codes per half of the vectors; between these bounds the cells grow in number with the vectors.
FEWEST_CODES, MOST_CODES = 16, 512
BLOCK = 4096


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every centre."""
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    parts = (points[k : k + BLOCK] for k in range(0, len(points), BLOCK))
    return np.concatenate([_squares(part, centres).argmin(1) for part in parts])


def fit_codebook(points: np.ndarray, codes: int = FEWEST_CODES, rounds: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means; fewer if there are fewer different points."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.RandomState(5).permutation(len(centres))[:codes]]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        centres = np.array([points[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return np.unique(centres, axis=0)


def nearest_cells(first: np.ndarray, second: np.ndarray, margin: float) -> list[int]:
    """Cells in the order of their distance, up to ``margin`` beyond the nearest one.

    ``first`` and ``second`` hold a vector's squared distances from the centres of either codebook; a
    cell's distance is the sum of two. The queue holds the next cell of each row that was entered.
    """
    rows, columns = first.argsort(), second.argsort()
    a, b = first[rows].tolist(), second[columns].tolist()
    queue, found = [(a[0] + b[0], 0, 0)], []
    limit = a[0] + b[0] + margin
    while queue and queue[0][0] <= limit:
        _, i, j = heappop(queue)
        found.append(int(rows[i]) * len(b) + int(columns[j]))
        if j + 1 < len(b):
            heappush(queue, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(queue, (a[i + 1] + b[0], i + 1, 0))
    return found


def stop_margin(units: np.ndarray, books: tuple[np.ndarray, np.ndarray], similarity: float, recall: float = RECALL) -> float:
    """How far beyond the nearest cell a traversal must go to reach this share of the farthest links.

    Each sampled unit vector gets a partner just at the threshold, moved in a random direction in
    which every dimension counts by its spread in the sample. The traversal also reaches every link
    between two sampled vectors, so it misses none while all vectors are in the sample.
    """
    r, half = np.random.RandomState(7), books[0].shape[1]
    spread, excess = units.std(0) + 1e-9, []
    for k in range(0, len(units), BLOCK):
        own = units[k : k + BLOCK]
        aside = r.standard_normal(own.shape) * spread
        aside -= (aside * own).sum(1, keepdims=True) * own
        aside /= np.maximum(np.sqrt((aside**2).sum(1, keepdims=True)), 1e-12)
        partner = similarity * own + np.sqrt(max(0, 1 - similarity**2)) * aside
        beyond = 0.0
        for part, book in ((slice(None, half), books[0]), (slice(half, None), books[1])):
            squares = _squares(own[:, part], book)
            beyond = beyond + squares[np.arange(len(own)), _nearest(partner[:, part], book)] - squares.min(1)
        excess.append(beyond)
    margin = np.quantile(np.concatenate(excess), recall)
    first, second = _nearest(units[:, :half], books[0]), _nearest(units[:, half:], books[1])
    for k in range(0, len(units), 128):
        own = units[k : k + 128]
        one, two = _squares(own[:, :half], books[0]), _squares(own[:, half:], books[1])
        a, b = np.nonzero(own @ units.T >= similarity - 1e-9)
        margin = max(margin, (one[a, first[b]] + two[a, second[b]] - one.min(1)[a] - two.min(1)[a]).max(initial=0))
    return float(margin) + 1e-9


def _units(column: pa.Array, size: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors end in zeros."""
    rows = np.zeros((len(column), size))
    for k, values in enumerate(column.to_pylist()):
        rows[k, : len(values)] = values
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _compare(size: int, similarity: float):
    """Per block: how many vectors each query links with, and links that connect them all."""

    def links(members: list[tuple], queries: list[tuple], found: list[tuple]) -> None:
        ids, weights = np.array([m[0] for m in members]), np.array([m[1] for m in members])
        asked = np.array([q[0] for q in queries])
        near = np.array([q[2] for q in queries]) @ np.array([m[2] for m in members]).T >= similarity
        near &= asked[:, None] != ids
        nodes, places = np.unique(np.concatenate([asked, ids]), return_inverse=True)
        label = np.arange(len(nodes))
        for m in np.flatnonzero(near.any(axis=0)):
            joined = np.unique(label[[*places[: len(asked)][near[:, m]], places[len(asked) + m]]])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
        found += [(int(a), None, int(n)) for a, n in zip(asked, near @ weights) if n]
        found += [(int(nodes[k]), int(nodes[r]), 0) for k, r in enumerate(label) if k != r]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members, queries = None, [], []
        for batch in batches:
            found: list[tuple] = []
            units = _units(batch.column("embedding"), size)
            columns = (batch.column(c).to_pylist() for c in ("block", "is_query", "id", "weight"))
            for unit, key, is_query, own, weight in zip(units, *columns):
                if queries and (key != block or len(queries) == BLOCK):
                    links(members, queries, found)
                    queries = []
                if key != block:
                    block, members = key, []
                if not is_query:
                    members.append((own, weight, unit))
                elif members:
                    queries.append((own, weight, unit))
            yield rows(found)
        found = []
        if queries:
            links(members, queries, found)
        yield rows(found)

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(3)], ["a", "b", "links"])

    return run


def similar_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Link vectors of equal label with at least this cosine.

    ``vectors`` has ``vec_id, embedding, label``. Returns ``vec_id, n_links, component_id, kept``,
    one row per row: the number of other vectors linked directly, the smallest vec_id reachable over
    links, and whether that is its own. Vectors without label, and those that are null, empty,
    zero or hold null or non-finite values, link with nothing. Links are found with a recall of
    ``RECALL`` at least, and none is below ``similarity``.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    texts = saved(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    size, texts_found = texts.agg(F.max(F.size("embedding")), F.count("*")).first()
    if size is None:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = _units(texts.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toArrow().column(0).combine_chunks(), size)
    half = (size + 1) // 2
    codes = int(np.clip(np.sqrt(texts_found / BLOCK), FEWEST_CODES, MOST_CODES))
    books = fit_codebook(sample[:, :half], codes), fit_codebook(sample[:, half:], codes)
    margin = stop_margin(sample, books, similarity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                units = _units(part.column("embedding"), size)
                near = zip(_squares(units[:, :half], books[0]), _squares(units[:, half:], books[1]))
                seen = [nearest_cells(first, second, margin) for first, second in near]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([x[0] for x in seen], pa.int64()), pa.array(seen, pa.list_(pa.int64()))], [*part.schema.names, "own", "seen"])

    columns = ["id", "weight", "embedding", "label"]
    kind = texts.schema["label"].dataType.simpleString()
    placed = saved(texts.select(columns).mapInArrow(place, f"id bigint, weight bigint, embedding array<double>, label {kind}, own bigint, seen array<bigint>"))
    counts = saved(placed.groupBy("label", F.col("own").alias("cell")).agg(F.ceil(F.count("*") / BLOCK).cast("bigint").alias("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    mine = F.pmod(F.xxhash64("id"), "blocks")
    members = placed.withColumn("cell", F.col("own")).join(counts, ["label", "cell"]).withColumn("i", mine).withColumn("j", every).withColumn("is_query", F.lit(False))
    queries = placed.withColumn("cell", F.explode("seen")).join(counts, ["label", "cell"]).withColumn("j", mine).withColumn("i", every).withColumn("is_query", F.lit(True))
    dealt = members.unionByName(queries).select(F.xxhash64("label", "cell", "i", "j").alias("block"), "is_query", "id", "weight", "embedding")
    dealt = dealt.repartition("block").sortWithinPartitions("block", "is_query")
    found = saved(dealt.mapInArrow(_compare(size, similarity), "a bigint, b bigint, links bigint"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    links = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = saved(texts.join(links, "id", "left").join(groups, "id", "left").select("label", "embedding", F.coalesce("component", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    out = vectors.join(classes, ["label", "embedding"], "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
