"""Overview analytics: status counts, headline KPIs, funnels, daily series,
histogram totals and aim totals.

Each function takes :class:`~quiverlake.tables.PlayerTables` and a
:class:`~quiverlake.operators.cohort.Cohort` and returns a lazy DataFrame.
Summaries are single aggregations (one scan, partial aggregation per task);
multi-row summaries are unpivoted from that one row with ``inline``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiverlake.functions.stats import round_half_even, unpivot_row, utc_date, with_medians
from quiverlake.operators.cohort import (
    NO_COHORT,
    PLAUSIBLE_PLAYTIME_LIMIT,
    Cohort,
    cohort_players,
    inventory_openers,
    z,
)
from quiverlake.tables import PlayerTables


def cohort_rows(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Clean players of the cohort."""
    return cohort_players(t.players, t.screen_opens, cohort)


def flagged_players(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """All players with ``_clean`` and ``_in_c`` flags, so unfiltered and
    cohort totals come from one scan."""
    p = t.players
    clean = (F.col("status") == "ok") & (z("playtime_seconds") < PLAUSIBLE_PLAYTIME_LIMIT)
    in_c = clean & cohort.predicate() if cohort.is_active() else clean
    if cohort.opened_inventory:
        openers = inventory_openers(t.screen_opens).withColumn("_opener", F.lit(True))
        p = p.join(openers, "user_id", "left")
        in_c = in_c & F.coalesce(F.col("_opener"), F.lit(False))
    return p.withColumn("_clean", clean).withColumn("_in_c", in_c)


def status_counts(t: PlayerTables) -> DataFrame:
    """Players per fetch status (NULL reported as ``unfetched``); never filtered."""
    return (
        t.players.groupBy(F.coalesce("status", F.lit("unfetched")).alias("s"))
        .agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.desc("c"), "s")
    )


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _positive(c: str, in_c: Column) -> Column:
    return F.when(in_c & (F.col(c) > 0), F.col(c))


def kpi_aggregates(as_of: dt.datetime) -> list[Column]:
    """Aggregate expressions of the KPI row over ``flagged_players``."""
    in_c = F.col("_in_c")
    ts = F.lit(as_of)
    last = F.col("last_join_at")

    def cnt(cond: Column) -> Column:
        return _count_if(in_c & cond)

    def tot(c: str) -> Column:
        return _sum0(F.when(in_c, F.col(c)))

    return [
        F.count(F.lit(1)).alias("total_known"),
        _count_if(F.col("status") == "ok").alias("total_fetched"),
        _count_if(F.col("_clean")).alias("total_clean"),
        _count_if(in_c).alias("cohort_n"),
        cnt(z("matches_played") >= 1).alias("played_1"),
        cnt(z("matches_played") >= 5).alias("played_5"),
        cnt(z("wins") >= 1).alias("won_1"),
        cnt(z("pvp_matches") >= 1).alias("pvp_1"),
        cnt(z("robux_purchases") > 0).alias("paying_players"),
        cnt(last > ts - F.expr("INTERVAL 7 DAYS")).alias("active_7d"),
        cnt(last > ts - F.expr("INTERVAL 24 HOURS")).alias("active_1d"),
        tot("matches_played").alias("total_matches"),
        tot("wins").alias("total_wins"),
        tot("arrows_fired").alias("total_arrows_fired"),
        tot("arrows_hit").alias("total_arrows_hit"),
        tot("coins").alias("total_coins"),
        tot("robux_purchases").alias("total_robux_purchases"),
        tot("playtime_seconds").alias("total_playtime_sec"),
        F.coalesce(F.avg(_positive("playtime_seconds", in_c)), F.lit(0.0)).alias("avg_playtime_sec"),
        F.coalesce(F.avg(_positive("matches_played", in_c)), F.lit(0.0)).alias("avg_matches"),
    ]


KPI_COLUMNS = (
    "total_known", "total_fetched", "total_clean", "cohort_n", "played_1", "played_5", "won_1", "pvp_1",
    "paying_players", "active_7d", "active_1d", "total_matches", "total_wins", "total_arrows_fired",
    "total_arrows_hit", "total_coins", "total_robux_purchases", "total_playtime_sec", "avg_playtime_sec",
    "median_playtime_sec", "avg_matches", "median_matches",
)


def aim_aggregates(in_c: Column) -> list[Column]:
    return [
        _sum0(F.when(in_c, F.col("aim_count"))).alias("shots"),
        _sum0(F.when(in_c, F.col("aim_tap_fires"))).alias("tap_fires"),
        _sum0(F.when(in_c, F.col("aim_with_aim_shots"))).alias("with_aim"),
        _count_if(in_c & (F.col("aim_count") > 0)).alias("players_with_aim_data"),
    ]


def kpi_summary(t: PlayerTables, cohort: Cohort = NO_COHORT, as_of: dt.datetime | None = None) -> DataFrame:
    """One row of headline counts, totals, means and medians."""
    as_of = t.resolve_as_of(as_of)
    flagged = flagged_players(t, cohort)
    medians = {
        "median_playtime_sec": _positive("playtime_seconds", F.col("_in_c")),
        "median_matches": _positive("matches_played", F.col("_in_c")),
    }
    return with_medians(flagged.agg(*kpi_aggregates(as_of)), flagged, medians, default=0.0).select(*KPI_COLUMNS)


def aim_summary(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Totals of shots with aim data, tap-fires, aimed shots, and players with aim data."""
    return cohort_rows(t, cohort).agg(*aim_aggregates(F.lit(True)))


def headline_ratios(
    t: PlayerTables, cohort: Cohort = NO_COHORT, as_of: dt.datetime | None = None
) -> DataFrame:
    """Home-page ratios from the KPI and aim rows, computed in one scan."""
    as_of = t.resolve_as_of(as_of)
    row = flagged_players(t, cohort).agg(*kpi_aggregates(as_of), *aim_aggregates(F.col("_in_c")))
    n = F.greatest(F.col("cohort_n"), F.lit(1))
    shots = F.col("shots")
    return row.select(
        (F.lit(100.0) * F.col("active_7d") / n).alias("active_7d_pct"),
        (F.lit(100.0) * F.col("active_1d") / n).alias("active_1d_pct"),
        (F.lit(100.0) * F.col("paying_players") / n).alias("payers_pct"),
        F.when(
            F.col("total_arrows_fired") != 0,
            F.lit(100.0) * F.col("total_arrows_hit") / F.col("total_arrows_fired"),
        )
        .otherwise(F.lit(0.0))
        .alias("accuracy_pct"),
        F.when(shots > 0, F.lit(100.0) * F.col("tap_fires") / shots).alias("tap_pct"),
        F.when(shots > 0, F.lit(100.0) * F.col("with_aim") / shots).alias("aimed_pct"),
    )


# Steps of the match funnel: (step, label).
MATCH_FUNNEL_STEPS = (
    ("Fetched", "Account exists"),
    ("Clicked play", "Clicked play/bot"),
    ("1 match", "Played ≥ 1 match"),
    ("1 win", "Won ≥ 1 match"),
    ("5 matches", "Played ≥ 5 matches"),
    ("PvP", "Played ≥ 1 PvP match"),
    ("PvP win", "Won ≥ 1 PvP match"),
)


def match_funnel(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Seven independent milestone counts with their share of the largest."""
    conds = [
        F.lit(True),
        (z("play_match_clicks") > 0) | (z("bot_match_clicks") > 0),
        z("matches_played") >= 1,
        z("wins") >= 1,
        z("matches_played") >= 5,
        z("pvp_matches") >= 1,
        z("pvp_wins") >= 1,
    ]
    names = [f"_n{i}" for i in range(len(conds))]
    row = cohort_rows(t, cohort).agg(*[_count_if(c).alias(n) for c, n in zip(conds, names)])
    top = F.greatest(*[F.col(n) for n in names], F.lit(1))
    rows = unpivot_row(
        [
            F.struct(
                F.lit(step).alias("step"),
                F.lit(label).alias("label"),
                F.col(n).alias("n"),
                round_half_even(F.lit(100.0) * F.col(n) / top, 1).alias("pct"),
            )
            for (step, label), n in zip(MATCH_FUNNEL_STEPS, names)
        ]
    )
    return row.select(rows)


def click_funnel(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Play-button clicks versus matches joined, for the PvP and bot paths."""
    row = cohort_rows(t, cohort).agg(
        _sum0(F.col("play_match_clicks")).alias("pc"),
        _sum0(F.col("play_match_successful")).alias("ps"),
        _sum0(F.col("bot_match_clicks")).alias("bc"),
        _sum0(F.col("bot_match_successful")).alias("bs"),
    )
    return row.select(
        unpivot_row(
            [
                F.struct(F.lit("PvP").alias("path"), F.col("pc").alias("clicks"), F.col("ps").alias("claimed")),
                F.struct(F.lit("Bot").alias("path"), F.col("bc").alias("clicks"), F.col("bs").alias("claimed")),
            ]
        )
    )


def signup_window(c: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Rows whose join date is after the UTC date of ``as_of`` minus ``days``."""
    start = F.date_sub(utc_date(F.lit(as_of)), days)
    return c.filter(F.col("join_date").isNotNull() & (F.col("join_date") > start))


def daily_signups(
    t: PlayerTables, cohort: Cohort = NO_COHORT, as_of: dt.datetime | None = None, days: int = 60
) -> DataFrame:
    """New players per signup day over a trailing window (no upper bound)."""
    as_of = t.resolve_as_of(as_of)
    return (
        signup_window(cohort_rows(t, cohort), as_of, days)
        .groupBy(F.col("join_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_players"))
        .orderBy("day")
    )


def daily_active(
    t: PlayerTables, cohort: Cohort = NO_COHORT, as_of: dt.datetime | None = None, days: int = 30
) -> DataFrame:
    """Players counted once, on the UTC date of their last join, over a trailing window."""
    as_of = t.resolve_as_of(as_of)
    since = F.lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (
        cohort_rows(t, cohort)
        .filter(F.col("last_join_at") > since)
        .groupBy(utc_date(F.col("last_join_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("active"))
        .orderBy("day")
    )


# Bucket labels of the five six-cell histograms, in cell order.
BUCKET_LABELS = {
    "aim_buckets": ("≤0.15s (tap)", "≤0.4s", "≤0.8s", "≤1.5s", "≤3.0s", "3.0s+"),
    "shoot_delay_bot_buckets": ("≤1s", "≤2s", "≤4s", "≤7s", "≤12s", "12s+"),
    "shoot_delay_pvp_buckets": ("≤1s", "≤2s", "≤4s", "≤7s", "≤12s", "12s+"),
    "match_length_buckets": ("≤30s", "≤60s", "≤2m", "≤4m", "≤8m", "8m+"),
    "load_buckets": ("≤2s", "≤4s", "≤7s", "≤12s", "≤20s", "20s+"),
}


def bucket_totals(t: PlayerTables, col: str, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Element-wise sum of one histogram column; six labelled rows, always."""
    if col not in BUCKET_LABELS:
        raise ValueError(f"unknown histogram column {col!r}")
    labels = BUCKET_LABELS[col]
    row = cohort_rows(t, cohort).agg(
        *[_sum0(F.get(F.col(col), i)).alias(f"_b{i}") for i in range(len(labels))]
    )
    return row.select(
        unpivot_row(
            [
                F.struct(
                    F.lit(i + 1).alias("ord"), F.lit(label).alias("bucket"), F.col(f"_b{i}").alias("n")
                )
                for i, label in enumerate(labels)
            ]
        )
    )
