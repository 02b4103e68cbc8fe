"""Materialise every cohort analytic of the dashboard in one run.

The cohort's clean players are computed once and persisted, then each
analytic is written as its own Parquet result table under one output folder.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quiverlake.operators.cohort import NO_COHORT, Cohort
from quiverlake.plans import combat, economy, engagement, ftue, overview
from quiverlake.tables import PlayerTables


def dashboard_results(t: PlayerTables, products: DataFrame, cohort: Cohort = NO_COHORT) -> dict[str, DataFrame]:
    """Name -> lazy result of every cohort analytic with default parameters."""
    out = {
        "status_counts": overview.status_counts(t),
        "kpi_summary": overview.kpi_summary(t, cohort),
        "headline_ratios": overview.headline_ratios(t, cohort),
        "match_funnel": overview.match_funnel(t, cohort),
        "click_funnel": overview.click_funnel(t, cohort),
        "daily_signups": overview.daily_signups(t, cohort),
        "daily_active": overview.daily_active(t, cohort),
        "aim_summary": overview.aim_summary(t, cohort),
        "combat_stats": combat.combat_stats(t, cohort),
        "mode_split": combat.mode_split(t, cohort),
        "load_summary": combat.load_summary(t, cohort),
        "currency_stats": economy.currency_stats(t, cohort),
        "item_popularity": economy.item_popularity(t, cohort=cohort),
        "monetization_summary": economy.monetization_summary(t, cohort),
        "chest_opens_breakdown": economy.chest_opens_breakdown(t, cohort),
        "purchasers": economy.purchasers(t, cohort=cohort),
        "chest_progress_summary": economy.chest_progress_summary(t, cohort),
        "chest_progression": economy.chest_progression(t, cohort),
        "product_breakdown": economy.product_breakdown(t, cohort=cohort),
        "label_purchases": economy.label_purchases(t, products, cohort),
        "screen_open_aggregates": engagement.screen_open_aggregates(t, cohort),
        "engagement_stats": engagement.engagement_stats(t, cohort),
        "playtime_survival": engagement.playtime_survival(t, cohort),
        "retention_by_signup": engagement.retention_by_signup(t, cohort),
        "ftue_summary": ftue.ftue_summary(t, cohort),
        "first_day_summary": ftue.first_day_summary(t, cohort),
        "first_session_duration_dist": ftue.first_session_duration_dist(t, cohort),
        "first_session_games_dist": ftue.first_session_games_dist(t, cohort),
        "ftue_first_matches": ftue.ftue_first_matches(t, cohort=cohort),
        "first_match_outcome_retention": ftue.first_match_outcome_retention(t, cohort),
        "ftue_reach_funnel": ftue.ftue_reach_funnel(t, cohort),
        "stayers_vs_quitters": ftue.stayers_vs_quitters(t, cohort),
        "early_match_matchmaking": ftue.early_match_matchmaking(t, cohort=cohort),
        "session_length_by_server_pop": ftue.session_length_by_server_pop(t, cohort),
    }
    for col in overview.BUCKET_LABELS:
        out[f"bucket_totals__{col}"] = overview.bucket_totals(t, col, cohort)
    for slot in economy.SLOT_COLUMNS:
        out[f"equipped_breakdown__{slot.lower()}"] = economy.equipped_breakdown(t, slot, cohort)
    for metric in combat.PERCENTILE_METRICS:
        out[f"metric_percentiles__{metric}"] = combat.metric_percentiles(t, metric, cohort)
    for metric in combat.LEADERBOARD_METRICS:
        out[f"top_players__{metric}"] = combat.top_players(t, metric, cohort=cohort)
    return out


def materialise_dashboard(
    spark: SparkSession,
    t: PlayerTables,
    products: DataFrame,
    out_dir: str,
    cohort: Cohort = NO_COHORT,
    as_of: dt.datetime | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Write every dashboard result under ``out_dir``; return (table_name, row_count).

    All of them are reported as of one instant, by default the close of the export.

    The players table is persisted for the run since every analytic scans it,
    and up to ``parallelism`` results are computed at once.
    """
    players = t.players.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shared = PlayerTables(
            players=players,
            equipment=t.equipment,
            screen_opens=t.screen_opens,
            purchases=t.purchases,
            sessions=t.sessions,
            matches=t.matches,
            export_close=t.resolve_as_of(as_of),
        )
        def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
            name, df = item
            path = f"{out_dir}/{name}"
            df.write.mode("overwrite").parquet(path)
            return name, spark.read.parquet(path).count()

        # Results are independent: submit them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            counts = list(pool.map(write, dashboard_results(shared, products, cohort).items()))
    finally:
        players.unpersist()
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
