"""Engagement, retention and player-profile analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiverlake.functions.stats import count_at_most, round_half_even, unpivot_row
from quiverlake.operators.cohort import NO_COHORT, Cohort, cohort_child_rows, players_clean, z
from quiverlake.plans.overview import cohort_rows, _count_if, signup_window
from quiverlake.tables import PlayerTables

# Playtime thresholds (seconds) of the survival curve.
SURVIVAL_THRESHOLDS = (
    0, 30, 60, 90, 120, 180, 240, 300, 420, 600, 900, 1200, 1500, 1800, 2400, 3000, 3600, 4800, 6000,
)

# Metrics a player's percentile rank can be reported for.
RANK_METRICS = (
    "wins",
    "matches_played",
    "arrows_hit",
    "headshots",
    "longest_win_streak",
    "playtime_seconds",
    "coins",
    "pvp_wins",
)


def screen_open_aggregates(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Per screen: total opens, players with a counter, mean opens per such player."""
    rows = cohort_child_rows(t.screen_opens, t.players, t.screen_opens, cohort)
    return (
        rows.groupBy("screen")
        .agg(
            F.sum("opens").cast("bigint").alias("total_opens"),
            F.count(F.lit(1)).alias("unique_users"),
            F.avg("opens").alias("avg_per_user"),
        )
        .orderBy(F.desc_nulls_first("total_opens"), "screen")
    )


def engagement_stats(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    return cohort_rows(t, cohort).select(
        "user_id",
        z("daily_login_claims").cast("int").alias("login_claims"),
        z("daily_quest_claims").cast("int").alias("quest_claims"),
        z("sessions_count").cast("int").alias("sessions"),
        z("days_played").cast("int").alias("days_played"),
        z("playtime_seconds").cast("bigint").alias("playtime"),
        z("longest_session_sec").cast("int").alias("longest_session"),
    )


def playtime_survival(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Share of the cohort whose lifetime playtime reaches each threshold.

    One aggregation computes all 19 tail counts; there is no per-threshold scan.
    """
    play = z("playtime_seconds")
    row = cohort_rows(t, cohort).agg(
        F.count(F.lit(1)).alias("_n"),
        *[_count_if(play >= s).alias(f"_r{i}") for i, s in enumerate(SURVIVAL_THRESHOLDS)],
    )
    n = F.col("_n")
    return row.select(
        unpivot_row(
            [
                F.struct(
                    F.lit(s).cast("int").alias("seconds"),
                    round_half_even(F.lit(s / 60.0), 2).alias("minutes"),
                    F.col(f"_r{i}").alias("remaining"),
                    F.when(n > 0, round_half_even(F.lit(100.0) * F.col(f"_r{i}") / n, 1)).alias("pct"),
                )
                for i, s in enumerate(SURVIVAL_THRESHOLDS)
            ]
        )
    )


def retention_by_signup(
    t: PlayerTables, cohort: Cohort = NO_COHORT, as_of: dt.datetime | None = None, days: int = 60
) -> DataFrame:
    """Per signup day: players, those who played on a second day, those who played a match."""
    as_of = t.resolve_as_of(as_of)
    return (
        signup_window(cohort_rows(t, cohort), as_of, days)
        .groupBy(F.col("join_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            _count_if(z("days_played") >= 2).alias("returned"),
            _count_if(z("matches_played") >= 1).alias("played"),
        )
        .orderBy("day")
    )


def player_search(t: PlayerTables, q: str = "", limit: int = 30, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Cohort players whose name contains ``q`` (case-insensitive; ``%`` and ``_``
    act as wildcards) or whose id equals ``q``; top ``limit`` by playtime."""
    c = cohort_rows(t, cohort)
    if q:
        pattern = "%" + q.replace("\\", "\\\\") + "%"
        c = c.filter(
            F.coalesce(F.col("username").ilike(pattern), F.lit(False))
            | F.coalesce(F.col("display_name").ilike(pattern), F.lit(False))
            | (F.col("user_id").cast("string") == F.lit(q))
        )
    return (
        c.orderBy(F.desc_nulls_last("playtime_seconds"), "user_id")
        .limit(limit)
        .select(
            "user_id", "username", "display_name", "last_fetched_at", "playtime_seconds", "wins", "matches_played"
        )
    )


def requested_ids(ids: DataFrame) -> DataFrame:
    return ids.select("user_id").filter(F.col("user_id").isNotNull()).distinct()


def only_requested(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``user_id`` is requested."""
    return table.join(requested_ids(ids), "user_id", "left_semi")


def player_full(t: PlayerTables, ids: DataFrame) -> DataFrame:
    """All players columns of the requested ids that are clean; the cohort is ignored."""
    return players_clean(only_requested(t.players, ids))


def player_equipment(t: PlayerTables, ids: DataFrame) -> DataFrame:
    """Equipment of the requested players, whatever their status."""
    return only_requested(t.equipment, ids).orderBy(
        "user_id", F.asc_nulls_last("equipped_slot"), "item_id", "instance_id"
    )


def player_screen_opens(t: PlayerTables, ids: DataFrame) -> DataFrame:
    """Screen-open counters of the requested players, whatever their status."""
    return only_requested(t.screen_opens, ids).orderBy(
        "user_id", F.desc_nulls_first("opens"), "screen"
    )


def profile_percentiles(
    t: PlayerTables,
    ids: DataFrame,
    metrics: tuple[str, ...] = RANK_METRICS,
    cohort: Cohort = NO_COHORT,
) -> DataFrame:
    """Inclusive percentile rank of each requested player on each metric.

    ``pct`` = 100 × (cohort values ≤ the player's value) / (cohort values), over
    non-NULL values. 0 when the player's value is NULL; NULL when the player is
    not clean or the cohort has no values. Requested players need not be in the
    cohort. Counting is exact and distributed (no pairing of players).
    """
    metrics = tuple(metrics)
    req = requested_ids(ids)
    ok_metrics = [m for m in metrics if m in RANK_METRICS]

    def long(df: DataFrame) -> DataFrame:
        if not ok_metrics:
            none = [F.lit(None).cast("string").alias("metric"), F.lit(None).cast("bigint").alias("v")]
            return df.select("user_id", *none).filter(F.lit(False))
        stacked = F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("v")) for m in ok_metrics])
        )
        return df.select("user_id", stacked)

    cohort_vals = long(cohort_rows(t, cohort)).select("metric", "v")
    totals = cohort_vals.filter(F.col("v").isNotNull()).groupBy("metric").agg(F.count(F.lit(1)).alias("_total"))
    clean = players_clean(only_requested(t.players, req))
    subject = long(clean).withColumn("_clean", F.lit(True))
    metric_list = F.array(*[F.lit(m) for m in metrics]) if metrics else F.array().cast("array<string>")
    grid = req.select("user_id", F.explode(metric_list).alias("metric"))
    probes = grid.join(subject, ["user_id", "metric"], "left")
    ranked = count_at_most(cohort_vals, probes, keys=["metric"]).join(totals, "metric", "left")
    allowed = F.col("metric").isin(*RANK_METRICS)
    no_rank = ~allowed | F.col("_clean").isNull() | (F.coalesce(F.col("_total"), F.lit(0)) == 0)
    pct = (
        F.when(no_rank, F.lit(None))
        .when(F.col("v").isNull(), F.lit(0.0))
        .otherwise(F.lit(100.0) * F.coalesce(F.col("n_at_most"), F.lit(0)) / F.col("_total"))
    )
    return ranked.select("user_id", "metric", pct.cast("double").alias("pct"))


def player_percentile(
    t: PlayerTables, ids: DataFrame, metric: str, cohort: Cohort = NO_COHORT
) -> DataFrame:
    """One requested metric's percentile rank for each requested player; NULL
    for every player when the metric is not a ranking metric."""
    return profile_percentiles(t, ids, (metric,), cohort).select("user_id", "pct")
