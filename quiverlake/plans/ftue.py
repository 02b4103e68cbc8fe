"""First-time user experience: first sessions, first matches, reach and
early matchmaking.

"First" is each player's retained row with the smallest ``idx`` (which need
not be 1), taken with a partially aggregated ``min_by`` rather than a window.
"First n" means ``idx <= n``. A bot + PvP sum is NULL when either side is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiverlake.functions.stats import (
    first_per_player,
    pct,
    round_half_even,
    unpivot_row,
    with_medians,
    with_percentiles,
)
from quiverlake.operators.cohort import NO_COHORT, Cohort, inventory_openers, z
from quiverlake.plans.overview import cohort_rows, _count_if
from quiverlake.tables import PlayerTables

# First-session duration bins: (exclusive upper bound in seconds, label); the
# last bin also takes NULL durations.
DURATION_BINS = ((60, "0–1m"), (120, "1–2m"), (300, "2–5m"), (600, "5–10m"), (1200, "10–20m"))
DURATION_OVERFLOW = "20m+"

# Server-population bins: (inclusive upper bound, label).
POPULATION_BINS = ((1, "1 (alone)"), (4, "2–4"), (8, "5–8"), (12, "9–12"), (16, "13–16"))
POPULATION_OVERFLOW = "17+"

# First-match outcome labels by result.
OUTCOME_WON = "Won 1st match"
OUTCOME_LOST = "Lost 1st match"
OUTCOME_TIED = "Tied 1st"

# Reach-funnel stages, in order.
REACH_STAGES = (
    "Joined",
    "Played 1 match",
    "Played 3 matches",
    "Won a match",
    "Tried PvP",
    "Opened inventory",
    "Got a chest",
    "Returned (day 2)",
)

# Player groups compared by stayers_vs_quitters.
GROUP_STAYERS = "Stayers (≥2 days)"
GROUP_ONE_AND_DONE = "One-and-done"
GROUP_SAME_DAY = "Same-day returners"


def games(bot: str = "games_bot", pvp: str = "games_pvp") -> Column:
    return F.col(bot) + F.col(pvp)


def cohort_ids(t: PlayerTables, cohort: Cohort) -> DataFrame:
    return cohort_rows(t, cohort).select("user_id")


def first_sessions(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """``F``: each cohort player's session with the smallest ``idx``."""
    rows = t.sessions.join(cohort_ids(t, cohort), "user_id", "left_semi")
    return first_per_player(rows, "idx")


def first_matches(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    rows = t.matches.join(cohort_ids(t, cohort), "user_id", "left_semi")
    return first_per_player(rows, "idx")


def ftue_summary(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """One row summarising first sessions; 0 players and NULLs when there are none."""
    f = first_sessions(t, cohort)
    n = F.count(F.lit(1))
    g = games()
    base = [
        n.alias("players"),
        F.avg("duration_s").alias("avg_dur"),
        F.avg(g).alias("avg_games"),
        pct(_count_if(F.col("games_pvp") > 0), n).alias("pct_pvp"),
        pct(_count_if((F.col("wins_bot") + F.col("wins_pvp")) > 0), n).alias("pct_won"),
        pct(_count_if(F.col("ended_after_loss")), n).alias("pct_ended_loss"),
        pct(_count_if(F.col("left_mid_match")), n).alias("pct_left_mid"),
        F.avg("aim_shots").alias("avg_aim_shots"),
        F.avg("players_on_leave").alias("avg_players_on_leave"),
    ]
    row = f.agg(*base)
    row = with_medians(row, f, {"median_dur": F.col("duration_s"), "median_games": g})
    return row.select(
        "players", "avg_dur", "median_dur", "avg_games", "median_games", "pct_pvp", "pct_won",
        "pct_ended_loss", "pct_left_mid", "avg_aim_shots", "avg_players_on_leave",
    )


def first_day_summary(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """First-24-hour rollup over cohort players whose first day was recorded."""
    rows = cohort_rows(t, cohort).filter(F.col("first_day_recorded"))
    return rows.agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("first_day_playtime_s").alias("avg_playtime"),
        F.avg("first_day_sessions").alias("avg_sessions"),
        F.avg(games("first_day_games_bot", "first_day_games_pvp")).alias("avg_games"),
        F.avg(games("first_day_wins_bot", "first_day_wins_pvp")).alias("avg_wins"),
    )


def _binned(value: Column, bins, overflow: str, inclusive: bool) -> tuple[Column, Column]:
    label = None
    order = None
    for i, (edge, name) in enumerate(bins):
        cond = value <= edge if inclusive else value < edge
        label = (F.when(cond, name) if label is None else label.when(cond, name))
        order = (F.when(cond, i) if order is None else order.when(cond, i))
    return label.otherwise(overflow), order.otherwise(len(bins))


def first_session_duration_dist(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """First sessions per duration bin; empty bins omitted."""
    bucket, order = _binned(F.col("duration_s"), DURATION_BINS, DURATION_OVERFLOW, inclusive=False)
    return (
        first_sessions(t, cohort)
        .groupBy(bucket.alias("bucket"), order.cast("int").alias("ord"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("ord")
    )


def first_session_games_dist(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """First sessions per games played, capped at six (NULL counts as six)."""
    return (
        first_sessions(t, cohort)
        .groupBy(F.least(games(), F.lit(6)).cast("int").alias("games"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("games")
    )


def _winrate(n: Column) -> Column:
    return pct(_count_if(F.col("result") == 1), n)


def ftue_first_matches(t: PlayerTables, n_first: int = 3, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Win rate of cohort players' matches with ``idx <= n_first``, per map and mode."""
    rows = t.matches.filter(F.col("idx") <= n_first).join(cohort_ids(t, cohort), "user_id", "left_semi")
    n = F.count(F.lit(1))
    return (
        rows.groupBy("map", "mode")
        .agg(n.alias("n"), _winrate(n).alias("winrate"))
        .orderBy(F.desc("n"), F.asc_nulls_last("map"), F.asc_nulls_last("mode"))
    )


def first_match_outcome_retention(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Retention and activity grouped by the result of each player's first logged match."""
    fm = first_matches(t, cohort).select("user_id", "result")
    rows = fm.join(cohort_rows(t, cohort).select("user_id", "days_played", "matches_played", "playtime_seconds"), "user_id")
    r = F.col("result")
    outcome = F.when(r == 1, OUTCOME_WON).when(r == -1, OUTCOME_LOST).otherwise(OUTCOME_TIED)
    n = F.count(F.lit(1))
    return (
        rows.groupBy(outcome.alias("outcome"), r.cast("int").alias("ord"))
        .agg(
            n.alias("players"),
            pct(_count_if(z("days_played") >= 2), n).alias("pct_returned"),
            F.avg(z("matches_played")).alias("avg_matches"),
            F.avg(z("playtime_seconds")).alias("avg_playtime"),
        )
        .orderBy(F.desc_nulls_first("ord"))
    )


def with_opener_flag(c: DataFrame, t: PlayerTables) -> DataFrame:
    """Add ``_inv``: whether the player has an ``Inventory`` screen row."""
    openers = inventory_openers(t.screen_opens).withColumn("_inv", F.lit(True))
    return c.join(openers, "user_id", "left").withColumn("_inv", F.coalesce("_inv", F.lit(False)))


def ftue_reach_funnel(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Eight independent reach counts with their share of those who joined."""
    c = with_opener_flag(cohort_rows(t, cohort), t)
    conds = [
        F.lit(True),
        z("matches_played") >= 1,
        z("matches_played") >= 3,
        z("wins") >= 1,
        z("pvp_matches") >= 1,
        F.col("_inv"),
        z("chest_opens_total") >= 1,
        z("days_played") >= 2,
    ]
    row = c.agg(*[_count_if(cond).alias(f"_s{i}") for i, cond in enumerate(conds)])
    base = F.greatest(F.col("_s0"), F.lit(1))
    return row.select(
        unpivot_row(
            [
                F.struct(
                    F.lit(stage).alias("stage"),
                    F.col(f"_s{i}").alias("n"),
                    round_half_even(F.lit(100.0) * F.col(f"_s{i}") / base, 1).alias("pct"),
                )
                for i, stage in enumerate(REACH_STAGES)
            ]
        )
    )


def stayers_vs_quitters(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Stayers, one-and-done players and same-day returners compared."""
    c = with_opener_flag(cohort_rows(t, cohort), t)
    fs = first_sessions(t, cohort).select(
        "user_id", F.col("duration_s").alias("_fdur"), games().alias("_fgames")
    )
    rows = c.join(fs, "user_id", "left")
    grp = (
        F.when(z("days_played") >= 2, GROUP_STAYERS)
        .when(z("sessions_count") <= 1, GROUP_ONE_AND_DONE)
        .otherwise(GROUP_SAME_DAY)
    )
    n = F.count(F.lit(1))
    return (
        rows.groupBy(grp.alias("grp"))
        .agg(
            n.alias("players"),
            F.avg(z("playtime_seconds")).alias("avg_playtime"),
            F.avg(z("matches_played")).alias("avg_matches"),
            pct(_count_if(z("pvp_matches") > 0), n).alias("pct_pvp"),
            pct(_count_if(z("wins") > 0), n).alias("pct_won"),
            pct(_count_if(F.col("_inv")), n).alias("pct_inv"),
            pct(_count_if(z("chest_opens_total") > 0), n).alias("pct_chest"),
            F.coalesce(F.avg("_fdur"), F.lit(0.0)).alias("avg_first_dur"),
            F.coalesce(F.avg("_fgames"), F.lit(0.0)).alias("avg_first_games"),
        )
        .orderBy("grp")
    )


def early_match_matchmaking(t: PlayerTables, n_first: int = 5, cohort: Cohort = NO_COHORT) -> DataFrame:
    """Mean powers, power gap and win rate of early matches per match number and mode."""
    rows = t.matches.filter(
        (F.col("idx") <= n_first) & (F.col("my_power") > 0) & (F.col("opp_power") > 0)
    ).join(cohort_ids(t, cohort), "user_id", "left_semi")
    n = F.count(F.lit(1))
    return (
        rows.groupBy(F.col("idx").alias("match_no"), "mode")
        .agg(
            n.alias("n"),
            F.avg("my_power").alias("my_power"),
            F.avg("opp_power").alias("opp_power"),
            F.avg(F.col("opp_power") - F.col("my_power")).alias("power_gap"),
            _winrate(n).alias("winrate"),
        )
        .orderBy("match_no", F.asc_nulls_last("mode"))
    )


def session_length_by_server_pop(t: PlayerTables, cohort: Cohort = NO_COHORT) -> DataFrame:
    """All cohort sessions binned by players on the server at leave time."""
    rows = t.sessions.filter(
        F.col("players_on_leave").isNotNull() & F.col("duration_s").isNotNull()
    ).join(cohort_ids(t, cohort), "user_id", "left_semi")
    bucket, order = _binned(F.col("players_on_leave"), POPULATION_BINS, POPULATION_OVERFLOW, inclusive=True)
    binned = rows.select(bucket.alias("bucket"), order.cast("int").alias("ord"), "duration_s", games().alias("_g"))
    stats = binned.groupBy("bucket", "ord").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_s").alias("avg_dur"),
        F.avg("_g").alias("avg_games"),
    )
    durations = binned.select("bucket", "ord", F.col("duration_s").alias("v"))
    out = with_percentiles(stats, durations, [0.5], ["median_dur"], keys=["bucket", "ord"])
    return out.select("bucket", "ord", "sessions", "avg_dur", "median_dur", "avg_games").orderBy("ord")
