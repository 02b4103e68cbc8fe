"""Find rows by their ``doc_id`` without moving their texts between machines.

A bitmap made from the ids lets through, where they lie, all rows that have one of them and a few others.
Those others are found by their ids alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiverlake.llm.storage import saved

#: The bitmap has at least so many bits for each id, as long as it stays below 2 ** MOST_BITS (32 MB). Beyond
#: that more rows get through by chance, and are still told apart.
BITS_PER_ID, LEAST_BITS, MOST_BITS = 16, 20, 28
#: Each id sets one bit for each of these parts of its hash.
SHIFTS = (0, 18, 36)


def collect_bits(slots: DataFrame, size: int) -> np.ndarray:
    """``size`` bits as bytes, of which those named by the column ``slot`` (from 1) are set."""
    parts = slots.groupBy(F.bitmap_bucket_number("slot").alias("part"))
    packed = np.zeros((size // 32768, 4096), np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect():
        packed[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return packed.reshape(-1)


def perhaps_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows whose ``doc_id`` is among ``ids`` (null counts as an id), and a few others."""
    key = F.xxhash64(F.col("doc_id").cast("bigint"))
    size = 1 << min(max((BITS_PER_ID * ids.count()).bit_length(), LEAST_BITS), MOST_BITS)
    slots = [(F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(size - 1)) + 1) for shift in SHIFTS]
    shared = rows.sparkSession.sparkContext.broadcast(collect_bits(ids.select(F.explode(F.array(*slots)).alias("slot")), size))

    @F.pandas_udf("boolean")
    def let_through(keys: pd.Series) -> pd.Series:
        hashes, found = keys.to_numpy().view(np.uint64), np.ones(len(keys), bool)
        for shift in SHIFTS:
            at = hashes >> np.uint64(shift) & np.uint64(size - 1)
            found &= (shared.value[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return pd.Series(found)

    return rows.where(let_through(key))


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Exactly the rows whose ``doc_id`` is among ``ids``; null is no id."""
    ids = saved(ids.select("doc_id").where("doc_id is not null"))
    found = perhaps_with_ids(rows.where("doc_id is not null"), ids)
    others = saved(found.select("doc_id").join(ids, "doc_id", "left_anti").distinct())
    return found.join(others, "doc_id", "left_anti")
