"""Combat, leaderboard and load-time analytics over the cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiverlake.operators.cohort import NO_COHORT, Cohort, z
from quiverlake.plans.overview import cohort_rows, _count_if, _sum0
from quiverlake.functions.stats import unpivot_row, with_percentiles
from quiverlake.tables import PlayerTables

# Metrics with an exact percentile summary.
PERCENTILE_METRICS = (
    "wins",
    "losses",
    "matches_played",
    "arrows_fired",
    "arrows_hit",
    "headshots",
    "longest_win_streak",
    "playtime_seconds",
    "coins",
    "crystals",
    "pvp_matches",
    "pvp_wins",
    "robux_purchases",
    "items_owned",
)

# Metrics a leaderboard may rank by.
LEADERBOARD_METRICS = PERCENTILE_METRICS + ("current_win_streak", "sessions_count", "days_played")

PERCENTILE_FRACTIONS = (0.10, 0.25, 0.50, 0.75, 0.90, 0.99)
PERCENTILE_NAMES = ("p10", "p25", "p50", "p75", "p90", "p99")


def display_name(user_id: str = "user_id") -> Column:
    """``coalesce(username, display_name, user_id as text)``."""
    return F.coalesce(F.col("username"), F.col("display_name"), F.col(user_id).cast("string"))


def combat_stats(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Per-player combat record, zero-filled, with accuracy and win rate."""
    def ratio(num: str, den: str) -> Column:
        return F.when(
            (F.col(den) > 0) & F.col(num).isNotNull(), F.lit(100.0) * F.col(num) / F.col(den)
        )

    return cohort_rows(t, cohort).select(
        "user_id",
        display_name().alias("name"),
        z("wins").cast("int").alias("wins"),
        z("losses").cast("int").alias("losses"),
        z("matches_played").cast("int").alias("matches"),
        z("arrows_fired").cast("bigint").alias("arrows_fired"),
        z("arrows_hit").cast("bigint").alias("arrows_hit"),
        z("headshots").cast("bigint").alias("headshots"),
        z("current_win_streak").cast("int").alias("current_streak"),
        z("longest_win_streak").cast("int").alias("longest_streak"),
        z("bot_matches").cast("int").alias("bot_matches"),
        z("pvp_matches").cast("int").alias("pvp_matches"),
        z("pvp_wins").cast("int").alias("pvp_wins"),
        z("pvp_losses").cast("int").alias("pvp_losses"),
        z("playtime_seconds").cast("bigint").alias("playtime"),
        ratio("arrows_hit", "arrows_fired").alias("accuracy"),
        ratio("wins", "matches_played").alias("winrate"),
    )


def mode_split(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Lifetime bot versus PvP matches, wins and losses; two rows, always."""
    row = cohort_rows(t, cohort).agg(
        *[
            _sum0(F.col(f"{m}_{k}")).alias(f"{m}_{k}")
            for m in ("bot", "pvp")
            for k in ("matches", "wins", "losses")
        ]
    )
    return row.select(
        unpivot_row(
            [
                F.struct(
                    F.lit(label).alias("mode"),
                    F.col(f"{m}_matches").alias("matches"),
                    F.col(f"{m}_wins").alias("wins"),
                    F.col(f"{m}_losses").alias("losses"),
                )
                for label, m in (("Bot", "bot"), ("PvP", "pvp"))
            ]
        )
    )


def _check_metric(metric: str, allowed: tuple[str, ...]) -> None:
    if metric not in allowed:
        raise ValueError(f"metric {metric!r} is not one of {', '.join(allowed)}")


def metric_percentiles(t: PlayerTables, metric: str, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Exact, linearly interpolated percentiles, extremes and mean of a metric
    over its positive values in the cohort; every column 0 when there are none.

    Percentiles are computed by the distributed exact method of
    :func:`~quiverlake.functions.stats.exact_percentiles`, so no task holds
    every distinct value of the metric.
    """
    _check_metric(metric, PERCENTILE_METRICS)
    c = cohort_rows(t, cohort)
    v = F.when(F.col(metric) > 0, F.col(metric))
    base = [
        F.coalesce(F.min(v).cast("double"), F.lit(0.0)).alias("p_min"),
        F.coalesce(F.max(v).cast("double"), F.lit(0.0)).alias("p_max"),
        F.coalesce(F.avg(v), F.lit(0.0)).alias("avg"),
    ]
    row = c.agg(*base)
    positive = c.filter(F.col(metric) > 0).select(F.col(metric).alias("v"))
    row = with_percentiles(row, positive, PERCENTILE_FRACTIONS, PERCENTILE_NAMES, default=0.0)
    return row.select("p_min", *PERCENTILE_NAMES, "p_max", "avg")


def approx_metric_percentiles(
    t: PlayerTables, metric: str, cohort: Cohort = NO_COHORT, accuracy: int = 10_000
) -> DataFrame:
    """Like :func:`metric_percentiles`, but each percentile is a value present
    in the data whose rank is within ``1/accuracy`` of the exact rank, from a
    fixed-size sketch per task. Extremes and mean stay exact."""
    _check_metric(metric, PERCENTILE_METRICS)
    v = F.when(F.col(metric) > 0, F.col(metric))
    row = cohort_rows(t, cohort).agg(
        F.min(v).cast("double").alias("p_min"),
        F.percentile_approx(v, list(PERCENTILE_FRACTIONS), accuracy).alias("_p"),
        F.max(v).cast("double").alias("p_max"),
        F.avg(v).alias("avg"),
    )
    return row.select(
        F.coalesce(F.col("p_min"), F.lit(0.0)).alias("p_min"),
        *[
            F.coalesce(F.get(F.col("_p"), i).cast("double"), F.lit(0.0)).alias(name)
            for i, name in enumerate(PERCENTILE_NAMES)
        ],
        F.coalesce(F.col("p_max"), F.lit(0.0)).alias("p_max"),
        F.coalesce(F.col("avg"), F.lit(0.0)).alias("avg"),
    )


def top_players(t: PlayerTables, metric: str, n: int = 20, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Leaderboard: the top ``n`` by a metric, ties by ``user_id``.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by a merge of
    at most n rows per task.
    """
    _check_metric(metric, LEADERBOARD_METRICS)
    return (
        cohort_rows(t, cohort)
        .filter(F.col(metric).isNotNull())
        .orderBy(F.col(metric).desc(), F.col("user_id").asc())
        .limit(n)
        .select(
            "user_id",
            display_name().alias("name"),
            F.col(metric).cast("bigint").alias("value"),
            "last_join_at",
            z("matches_played").cast("int").alias("matches"),
            z("wins").cast("int").alias("wins"),
        )
    )


def load_summary(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Load samples and the mean, median and 90th percentile of the last load time."""
    c = cohort_rows(t, cohort)
    last = F.when(F.col("load_last_ms") > 0, F.col("load_last_ms"))
    base = [
        _count_if(F.col("load_count") > 0).alias("players_with_load"),
        _sum0(F.col("load_count")).alias("total_samples"),
        F.coalesce(F.avg(last), F.lit(0.0)).alias("avg_last_ms"),
    ]
    names = ["median_last_ms", "p90_last_ms"]
    positive = c.filter(F.col("load_last_ms") > 0).select(F.col("load_last_ms").alias("v"))
    return with_percentiles(c.agg(*base), positive, [0.5, 0.9], names, default=0.0)


def metric_percentiles_all(
    t: PlayerTables, cohort: Cohort = NO_COHORT, metrics: tuple[str, ...] = PERCENTILE_METRICS
) -> DataFrame:
    """:func:`metric_percentiles` for every metric at once: one row per metric.

    The metrics are stacked into (metric, value) rows in one scan and the
    percentiles are grouped by metric, so the whole table is read once.
    """
    for m in metrics:
        _check_metric(m, PERCENTILE_METRICS)
    c = cohort_rows(t, cohort)
    stacked = F.inline(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])
    )
    positive = c.select(stacked).filter(F.col("v") > 0)
    stats = positive.groupBy("metric").agg(
        F.min("v").alias("_min"), F.max("v").alias("_max"), F.avg("v").alias("_avg")
    )
    names = t.players.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    base = names.join(stats, "metric", "left").select(
        "metric",
        F.coalesce("_min", F.lit(0.0)).alias("p_min"),
        F.coalesce("_max", F.lit(0.0)).alias("p_max"),
        F.coalesce("_avg", F.lit(0.0)).alias("avg"),
    )
    row = with_percentiles(base, positive, PERCENTILE_FRACTIONS, PERCENTILE_NAMES, keys=["metric"], default=0.0)
    return row.select("metric", "p_min", *PERCENTILE_NAMES, "p_max", "avg")
