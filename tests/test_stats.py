"""Aggregate building blocks against brute-force answers."""

import random

import numpy as np
import pytest

from quiverlake.functions.stats import count_at_most, exact_percentiles, round_half_even

FRACTIONS = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def make_values(seed, n):
    rng = random.Random(seed)
    # Mostly spread values, plus one hot value holding about a third of the rows.
    return [7 if rng.random() < 0.33 else rng.randint(-50, 100000) for _ in range(n)]


@pytest.mark.parametrize("seed, n", [(1, 1), (2, 2), (3, 17), (4, 3000)])
def test_percentiles_match_numpy(spark, seed, n):
    vals = make_values(seed, n)
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v bigint")
    row = exact_percentiles(df, FRACTIONS).first()
    assert row._n == n
    assert np.allclose(row._p, np.percentile(vals, [f * 100 for f in FRACTIONS]))


@pytest.mark.parametrize("kind", ["spread", "hot", "few", "doubles"])
def test_percentiles_of_many_values(spark, kind):
    """More values than the sketch keeps, so that brackets matter."""
    r = np.random.default_rng(7)
    n = 60_001
    vals = {"spread": r.integers(-(10**12), 10**12, n), "hot": np.where(r.random(n) < 0.5, 7, r.integers(0, 10**6, n)), "few": r.integers(0, 5, n), "doubles": r.normal(size=n)}[kind]
    df = spark.createDataFrame([(v,) for v in vals.tolist()], "v double" if kind == "doubles" else "v bigint").repartition(9)
    fractions = [0.0, *FRACTIONS, 1.0]
    assert np.allclose(exact_percentiles(df, fractions).first()._p, np.percentile(vals, [100 * f for f in fractions]), rtol=1e-12)


def test_grouped_distributed_percentiles(spark):
    data = [("a", v) for v in make_values(5, 500)] + [("b", v) for v in make_values(6, 3)]
    df = spark.createDataFrame(data, "g string, v bigint")
    got = {r.g: r._p for r in exact_percentiles(df, [0.5, 0.9], ["g"]).collect()}
    for g in ("a", "b"):
        vals = [v for k, v in data if k == g]
        assert np.allclose(got[g], np.percentile(vals, [50, 90]))


def test_count_at_most_matches_brute_force(spark):
    vals = make_values(9, 2000)
    probes = [None, -100, 7, 8, 50000, 10**6] + vals[:20]
    vdf = spark.createDataFrame([(v,) for v in vals], "v bigint")
    pdf = spark.createDataFrame([(i, p) for i, p in enumerate(probes)], "pid int, v bigint")
    got = {r.pid: r.n_at_most for r in count_at_most(vdf, pdf).collect()}
    for i, p in enumerate(probes):
        want = None if p is None else sum(1 for v in vals if v <= p)
        if want == 0:
            assert got[i] in (0, None)
        else:
            assert got[i] == want


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (12.5 / 2,), (2.675,)], "x double")
    got = [r.y for r in df.select(round_half_even(df.x, 1).alias("y")).collect()]
    assert got == [float(np.round(x, 1)) for x in (0.25, 0.35, 6.25, 2.675)]


def test_count_at_most_by_key(spark):
    vals = make_values(11, 500)
    vdf = spark.createDataFrame([("m", v) for v in vals], "k string, v bigint")
    pdf = spark.createDataFrame([("m", p) for p in (7, 8, 99999, -1000)], "k string, v bigint")
    got = {r.v: r.n_at_most for r in count_at_most(vdf, pdf, ["k"]).collect()}
    for p in (7, 8, 99999):
        assert got[p] == sum(1 for v in vals if v <= p)
    assert got[-1000] in (0, None)
