"""Invariants of the published tables on the test folders."""

import os

import pytest
from pyspark.sql import functions as F

from quiverlake import jobs
from quiverlake.plans import overview
from quiverlake.schemas import CHILD_SCHEMAS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    return jobs.tables(spark, os.path.join(data_dir, request.param))


def test_keys_are_unique(tables):
    assert tables.players.groupBy("user_id").count().filter("count > 1").count() == 0
    for name, (_, key) in CHILD_SCHEMAS.items():
        df = tables.child(name)
        assert df.groupBy(*key).count().filter("count > 1").count() == 0, name
        assert df.filter(" OR ".join(f"{k} IS NULL" for k in key)).count() == 0, name


def test_no_orphan_children(tables):
    with_data = tables.players.filter(F.col("data").isNotNull()).select("user_id")
    for name in CHILD_SCHEMAS:
        assert tables.child(name).join(with_data, "user_id", "left_anti").count() == 0, name


def test_histogram_totals_are_conserved(tables):
    clean = overview.cohort_rows(tables)
    for col in overview.BUCKET_LABELS:
        total = clean.select(F.aggregate(col, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("s")).agg(
            F.coalesce(F.sum("s"), F.lit(0))
        ).first()[0]
        buckets = sum(r.n for r in overview.bucket_totals(tables, col).collect())
        assert buckets == total, col
        assert clean.filter(F.size(col) != 6).count() == 0


def test_status_partition(tables):
    counts = {r.s: r.c for r in overview.status_counts(tables).collect()}
    assert sum(counts.values()) == tables.players.count()
    assert set(counts) <= {"ok", "empty", "failed", "unfetched"}
