"""Shared aggregate building blocks for the analytics.

All helpers return Spark expressions or DataFrames; nothing is collected
except where a size bound is stated (range boundaries of a rank lookup).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, as NumPy/pandas do
    (``rint(x * 10^d) / 10^d``)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator, denominator)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def unpivot_row(row_structs: Sequence[Column]) -> Column:
    """Turn a one-row aggregate into rows: ``inline(array(struct, ...))``."""
    return F.inline(F.array(*row_structs))


def first_per_player(rows: DataFrame, order: str = "idx") -> DataFrame:
    """Each player's row with the smallest ``order`` value.

    Written as ``min_by`` of a struct, so it is a partially aggregated group-by
    (skew-safe) rather than a window that ships every row of a player to one
    task before picking one.
    """
    cols = [c for c in rows.columns if c != "user_id"]
    return (
        rows.groupBy("user_id")
        .agg(F.min_by(F.struct(*cols), F.col(order)).alias("_first"))
        .select("user_id", "_first.*")
    )


def _single_group_key() -> Column:
    """One group for ungrouped input. It is computed from the data (1 for every
    non-NULL value) rather than a literal, so joins between the derived frames
    stay keyed equi-joins instead of being folded into cartesian products."""
    return F.col("v").isNotNull().cast("int")


def _with_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped frame a single group key so every step can group by keys."""
    keys = list(keys)
    if keys:
        return df, keys
    return df.withColumn("_k", _single_group_key()), ["_k"]


def _ranged_counts(values: DataFrame, keys: list[str], n_ranges: int, probes: DataFrame | None = None):
    """Distinct-value counts split into ordered ranges with global cumulative counts.

    Returns ``(rows, ranges)``. ``rows`` has keys, ``v``, ``_c`` (rows with that
    value; 0 for probe rows), ``_is_probe``, ``_r`` (range id) and ``_cum``
    (rows with a value at most ``v``, over the whole key group). ``ranges`` has
    keys, ``_r``, ``_off`` (rows before the range) and ``_tot`` (rows in it): at
    most ``n_ranges`` rows per key.

    One hot value is one row after the first aggregation, and range boundaries
    are approximate quantiles of the distinct values (a bounded array per key,
    broadcast), so every range holds a similar number of distinct values.
    """
    dist = values.filter(F.col("v").isNotNull()).groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("_c"))
    fracs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = dist.groupBy(*keys).agg(F.percentile_approx(F.col("v").cast("double"), fracs, 1000).alias("_b"))

    def with_range(df: DataFrame) -> DataFrame:
        vd = F.col("v").cast("double")
        return (
            df.join(F.broadcast(bounds), keys, "left")
            .withColumn("_r", F.coalesce(F.size(F.filter("_b", lambda b: b < vd)), F.lit(0)))
            .drop("_b")
        )

    u = with_range(dist.select(*keys, "v", "_c", F.lit(0).alias("_is_probe")))
    if probes is not None:
        u = u.unionByName(
            with_range(probes.select(*keys, "v", F.lit(0).cast("bigint").alias("_c"), F.lit(1).alias("_is_probe")))
        )
    totals = u.groupBy(*keys, "_r").agg(F.sum("_c").alias("_tot"))
    before = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    upto = Window.partitionBy(*keys, "_r").orderBy("v", "_is_probe").rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        u.withColumn("_in_range", F.sum("_c").over(upto))
        .join(ranges.select(*keys, "_r", "_off"), [*keys, "_r"], "left")
        .withColumn("_cum", F.col("_in_range") + F.col("_off"))
        .drop("_in_range", "_off")
    )
    return rows, ranges


def count_at_most(
    values: DataFrame,
    probes: DataFrame,
    keys: Sequence[str] = (),
    n_ranges: int = 64,
) -> DataFrame:
    """For each probe row, how many ``values`` rows (with the same ``keys``)
    have ``v`` at most the probe's ``v``. Exact and fully distributed.

    Values are split into ``n_ranges`` ranges, so no task orders a whole key's values.

    ``values`` has columns ``keys + [v]``; ``probes`` has ``keys + [v]`` plus
    any others, which are kept, and gains ``n_at_most``. Probes with a NULL
    ``v`` get a NULL count. No probe is paired with any value row: probes are
    placed among the value counts in value order (see :func:`_ranged_counts`).
    """
    had_keys = bool(keys)
    values, keys = _with_key(values, keys)
    if not had_keys:
        probes = probes.withColumn("_k", _single_group_key())
    probe_values = probes.filter(F.col("v").isNotNull()).select(*keys, "v").distinct()
    rows, _ = _ranged_counts(values, keys, n_ranges, probe_values)
    counted = rows.filter(F.col("_is_probe") == 1).select(*keys, "v", F.col("_cum").alias("n_at_most"))
    out = probes.join(counted, [*keys, "v"], "left")
    return out if had_keys else out.drop("_k")


#: Ranks that a sketch finds are right to one in so many rows; brackets around a percentile leave room for several times that.
SKETCH_ACCURACY, SKETCH_MARGIN = 10_000, 4


def exact_percentiles(values: DataFrame, fractions: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """Exact continuous percentiles (linear interpolation between the two
    closest ranks) of ``v`` per key group, from two passes over ``values``.

    Returns keys, ``_n`` (non-NULL values) and ``_p``: an array of doubles in
    the order of ``fractions``. Groups without values are absent.

    The first pass brackets each percentile between two values with a sketch of
    fixed size. The second counts the few values inside each bracket one by one, and those on
    either side only as a whole, before anything is shuffled. So no task ever holds a group's values.
    """
    had_keys = bool(keys)
    values, keys = _with_key(values.filter(F.col("v").isNotNull()), keys)
    fractions = [float(f) for f in fractions]
    margin = SKETCH_MARGIN / SKETCH_ACCURACY
    ends = [end for f in fractions for end in (max(0.0, f - margin), min(1.0, f + margin))]
    bounds = values.groupBy(*keys).agg(F.count("v").alias("_n"), F.percentile_approx("v", ends, SKETCH_ACCURACY).alias("_b"))
    brackets = F.inline(F.array(*[F.struct(F.lit(i).alias("_i"), F.get("_b", 2 * i).alias("_lo"), F.get("_b", 2 * i + 1).alias("_hi")) for i in range(len(fractions))]))
    side = F.when(F.col("v") < F.col("_lo"), -1).when(F.col("v") > F.col("_hi"), 1).otherwise(0)
    counted = (
        values.select(*keys, "v")
        .join(bounds if had_keys else F.broadcast(bounds), keys)
        .select(*keys, "_n", "v", brackets)
        .select(*keys, "_n", "_i", "v", side.alias("_side"))
        .groupBy(*keys, "_n", "_i", "_side", F.when(F.col("_side") == 0, F.col("v")).alias("_v"))
        .agg(F.count("v").alias("_c"), F.min("v").alias("_min"), F.max("v").alias("_max"))
    )
    upto = Window.partitionBy(*keys, "_i").orderBy("_side", "_v").rowsBetween(Window.unboundedPreceding, 0)
    place = F.element_at(F.array(*[F.lit(f) for f in fractions]), F.col("_i") + 1) * (F.col("_n") - 1)
    ranked = counted.withColumn("_end", F.sum("_c").over(upto)).withColumn("_at", place)

    def value_at(rank: Column) -> Column:
        """The value of this rank (from 0). Outside the bracket, only the closest value on either side is known."""
        here = (rank >= F.col("_end") - F.col("_c")) & (rank < F.col("_end"))
        known = F.when(F.col("_side") < 0, rank == F.col("_end") - 1).when(F.col("_side") > 0, rank == F.col("_end") - F.col("_c")).otherwise(F.lit(True))
        found = F.when(F.col("_side") < 0, F.col("_max")).otherwise(F.col("_min")).cast("double")
        return F.max(F.when(here, F.when(known, found).otherwise(F.raise_error(F.lit("a percentile lies outside its bracket")).cast("double"))))

    both = ranked.groupBy(*keys, "_n", "_i").agg(
        F.first("_at").alias("_at"), value_at(F.floor("_at")).alias("_low"), value_at(F.ceil("_at")).alias("_high")
    )
    value = F.col("_low") + (F.col("_high") - F.col("_low")) * (F.col("_at") - F.floor("_at"))
    out = both.groupBy(*keys, "_n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", value.alias("_value")))), lambda x: x["_value"]).alias("_p")
    )
    return out if had_keys else out.drop("_k")


def with_percentiles(
    base: DataFrame,
    values: DataFrame,
    fractions: Sequence[float],
    names: Sequence[str],
    keys: Sequence[str] = (),
    default: float | None = None,
) -> DataFrame:
    """``base`` with exact percentiles of ``values.v`` added as columns ``names``.

    Without ``keys``, ``base`` is a one-row aggregate; with keys, ``base`` has
    one row per group and every group of ``values`` is one of them. The two are
    combined by a union and a group-by (at most one row per key on each side),
    not by a join. Groups without values get ``default`` (NULL when None).
    """
    found = exact_percentiles(values, fractions, keys)
    return _with_columns(base, found.select(*keys, *[F.get("_p", i).alias(name) for i, name in enumerate(names)]), keys, default)


def with_medians(base: DataFrame, rows: DataFrame, medians: dict[str, Column], default: float | None = None) -> DataFrame:
    """The one-row aggregate ``base`` with the exact median of each of several expressions over ``rows``.

    All medians come from the same two passes; NULL values don't count.
    """
    kinds = [F.struct(F.lit(name).alias("_name"), c.cast("bigint").alias("v")) for name, c in medians.items()]
    found = exact_percentiles(rows.select(F.inline(F.array(*kinds))), [0.5], ["_name"])
    row = found.agg(*[F.max(F.when(F.col("_name") == name, F.get("_p", 0))).alias(name) for name in medians])
    return _with_columns(base, row, [], default)


def _with_columns(base: DataFrame, more: DataFrame, keys: Sequence[str], default: float | None) -> DataFrame:
    names = [c for c in more.columns if c not in keys]
    both = base.unionByName(more, allowMissingColumns=True)
    grouped = both.groupBy(*keys).agg(*[F.first(c, ignorenulls=True).alias(c) for c in both.columns if c not in keys])
    filled = [(F.coalesce(c, F.lit(default)) if default is not None else F.col(c)).alias(c) for c in names]
    return grouped.select(*base.columns, *filled)
