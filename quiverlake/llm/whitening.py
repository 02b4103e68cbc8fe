"""Whiten embeddings by their exact covariance, counted from bit planes.

Every entry is scaled to an integer. Across a block of rows, each bit of a dimension (shifted so that its
smallest value is zero) is packed into 64-bit words, one bit per row. The number of rows in which two
planes both have their bit is a popcount of their AND; weighted by the planes' powers of two, these counts
add up to the exact cross-products of the dimensions. The sums stay integers until they are centred, so the
covariance has no rounding of its own, in whatever order and in however many tasks the rows are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An entry counts as the integer floor(SCALE * entry).
SCALE = 256
#: Rows per block: its bit planes take BLOCK / 8 bytes each.
BLOCK = 1 << 16
#: Sums leave a task in parts of so many bits, which Spark can add without overflow.
PART_BITS = 32


def scaled_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with an array ``x`` of integers in place of ``vector``.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are left out. Entries
    too large for 64 bits are held at the ends of their range.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    kept = rows.where(F.coalesce(usable & (F.size(vector) > 0), F.lit(False)))
    return kept.withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))).drop(vector)


def bit_planes(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The non-empty bit planes of a block of int64 rows, packed into words.

    Also each plane's dimension and power of two, and the shift of each dimension.
    """
    shift = block.min(axis=0)
    above = (block - shift).view(np.uint64)  # wraps around to the right distance, however far apart the values are
    planes, dims, powers = [], [], []
    for d, column in enumerate(np.ascontiguousarray(above.T)):
        for bit in range(int(column.max()).bit_length()):
            plane = np.packbits((column >> np.uint64(bit)) & np.uint64(1) != 0)
            if plane.any():
                planes.append(np.pad(plane, (0, -len(plane) % 8)).view(np.uint64))
                dims.append(d)
                powers.append(bit)
    words = np.array(planes, np.uint64).reshape(len(planes), -(-len(block) // 64))
    return words, np.array(dims, np.int64), np.array(powers, np.int64), shift


def cross_products(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums (per dimension) and cross-products (of all pairs of dimensions) as Python integers."""
    rows, width = block.shape
    words, dims, powers, shift = bit_planes(block)
    weights = np.array([1 << int(p) for p in powers], object)
    sums, products = np.zeros(width, object), np.zeros((width, width), object)
    np.add.at(sums, dims, np.bitwise_count(words).sum(axis=1).astype(object) * weights)
    for k in range(len(words)):
        both = np.bitwise_count(words[k:] & words[k]).sum(axis=1).astype(object) * weights[k:] * weights[k]
        np.add.at(products[dims[k]], dims[k:], both)
        np.add.at(products[:, dims[k]], dims[k + 1 :], both[1:])
    low = shift.astype(object)
    products = products + np.outer(sums, low) + np.outer(low, sums) + rows * np.outer(low, low)
    return sums + rows * low, products


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of a partition's rows: row count, sums and cross-products, cut into parts."""
    total: dict[int, list] = {}

    def add(block: np.ndarray) -> None:
        sums, products = cross_products(block)
        own = total.setdefault(block.shape[1], [0, 0, 0])
        total[block.shape[1]] = [own[0] + len(block), own[1] + sums, own[2] + products]

    waiting: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for width, block in matrices(batch.column("x")):
            found = waiting.setdefault(width, [])
            found.append(block[1])
            if sum(map(len, found)) >= BLOCK:
                joined = np.concatenate(waiting.pop(width))
                for at in range(0, len(joined), BLOCK):
                    add(joined[at : at + BLOCK])
    for found in waiting.values():
        add(np.concatenate(found))
    for width, (n, sums, products) in total.items():
        numbers = [n, *sums, *products[np.triu_indices(width)]]
        cells, parts, values = [], [], []
        for cell, number in enumerate(numbers):
            sign, size, part = (-1 if number < 0 else 1), abs(int(number)), 0
            while size:
                cells.append(cell)
                parts.append(part)
                values.append(sign * (size & ((1 << PART_BITS) - 1)))
                size, part = size >> PART_BITS, part + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([width] * len(cells), pa.int32()), pa.array(cells, pa.int64()), pa.array(parts, pa.int32()), pa.array(values, pa.int64())],
            ["width", "cell", "part", "value"],
        )


def matrices(column: pa.ListArray) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """A column of integer arrays as matrices, one per length of array, each with its row numbers."""
    widths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(widths) - widths
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        yield int(width), (own, values[starts[own][:, None] + np.arange(width)])


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length: exact row count and sums, and one column of ``weights`` per component.

    A component without variance has weights of NaN and no share of the variance.
    """

    n: int
    sums: tuple[int, ...]
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float


def whitening_of(n: int, sums: list[int], products: list[list[int]], components: int) -> Whitening:
    """Principal components from exact sums; the covariance is centred as integers and then rounded once."""
    width = len(sums)
    covariance = np.array([[float(Fraction(n * products[i][j] - sums[i] * sums[j], n * n)) for j in range(width)] for i in range(width)])
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(values)[::-1][:components]
    values, vectors, total = values[order], vectors[:, order], float(np.trace(covariance))
    real = values > total * width * np.finfo(float).eps
    weights = vectors / np.sqrt(np.where(real, values, np.nan))
    own = weights[:, real]
    error = float(np.abs(own.T @ covariance @ own - np.eye(own.shape[1])).max(initial=0.0))
    return Whitening(n, tuple(sums), weights, np.where(real, values, 0) / (total or 1.0), error)


def fit_whitening(vectors: DataFrame, components: int = 4) -> dict[int, Whitening]:
    """Fit on each distinct array ``x`` once; one result per length of array.

    Only the sums reach the driver: their number depends on the vectors' length alone.
    """
    counted = vectors.select("x").distinct().mapInArrow(_count, "width int, cell bigint, part int, value bigint")
    rows = counted.groupBy("width", "cell", "part").agg(F.sum("value").alias("value")).collect()
    numbers: dict[int, dict[int, int]] = {}
    for r in rows:
        own = numbers.setdefault(r.width, {})
        own[r.cell] = own.get(r.cell, 0) + (r.value << (PART_BITS * r.part))
    found = {}
    for width, own in numbers.items():
        sums = [own.get(1 + k, 0) for k in range(width)]
        products = [[0] * width for _ in range(width)]
        for cell, (i, j) in enumerate(zip(*np.triu_indices(width)), 1 + width):
            products[i][j] = products[j][i] = own.get(cell, 0)
        found[width] = whitening_of(own[0], sums, products, components)
    return found


def whiten(rows: DataFrame, components: int = 4, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The leading whitened components of every usable vector, one row per vector and component.

    Returns ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors fitted), ``deviation``
    (squared distance from the mean, both times n, as an exact decimal; null beyond 38 digits), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the whitened covariance is from the
    identity). Vectors of different lengths are fitted apart. A component without variance has a null ``whitened``.
    Unusable vectors (see ``scaled_vectors``) give no rows, repeated rows one set of rows each.
    """
    usable = scaled_vectors(rows.select(key, vector), vector)
    fits = fit_whitening(usable, components)
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, (own, block) in matrices(batch.column("x")):
                fit = fits[width]
                sums = np.array(fit.sums, object)
                centred = fit.n * block.astype(object) - sums
                k = fit.weights.shape[1]
                values = (centred / fit.n).astype(float) @ fit.weights
                repeated = pa.array(np.repeat(own, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(key).take(repeated),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(own))),
                        pa.array(np.full(len(own) * k, fit.n)),
                        pa.array([d if d < 10**38 else None for d in np.repeat((centred * centred).sum(axis=1), k)], pa.decimal128(38, 0)),
                        pa.array(values.ravel(), from_pandas=True),
                        pa.array(np.tile(fit.explained, len(own))),
                        pa.array(np.full(len(own) * k, fit.identity_error)),
                    ],
                    [part.split()[0] for part in schema.split(", ")],
                )

    return usable.select(key, "x").mapInArrow(project, schema)
