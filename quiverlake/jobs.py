"""Runnable jobs: each takes a SparkSession and a folder of landed tables.

A folder holds ``entries.parquet``, ``users.parquet``, ``products.parquet``
and ``watchlist.parquet``. The six latest-state player tables are built once
per distinct input (keyed by a fingerprint of the input files) and published
as a snapshot under the session's checkpoint folder; analytics then read the
published Parquet instead of re-parsing saves.

Defaults used when a job needs a parameter:

* ``as_of`` is the close of the export: the start of the UTC day after the
  latest ``fetched_at``, so results do not depend on the wall clock;
* the cohort is empty (all clean players);
* requested player ids come from the support ``watchlist``;
* windowed ingest jobs look at the export's last window (``fetch_pass``: the
  12 hours before the close; ``register_discovered`` and ``ingest_summary``:
  its last day).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiverlake.operators import cohort as cohort_ops
from quiverlake.operators import history, shred
from quiverlake.operators.cohort import NO_COHORT, Cohort
from quiverlake.plans import audit, combat, economy, engagement, ftue, ingest, overview, retention
from quiverlake.schemas import CHILD_SCHEMAS, CHILD_SHORT_NAMES
from quiverlake.sources import landed
from quiverlake.sources.snapshot import (
    Snapshot,
    SnapshotStore,
    max_fetched_micros,
    path_key,
    source_fingerprint,
    state_root,
)
from quiverlake.tables import PlayerTables, export_close_of

def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return landed.read_table(spark, source_dir, name)


def _source_key(source_dir: str) -> str:
    return path_key(os.path.abspath(source_dir))


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    paths = [os.path.join(source_dir, f"{n}.parquet") for n in ("entries", "users")]
    return source_fingerprint(spark, paths)


def store_for(spark: SparkSession, source_dir: str, purpose: str = "tables") -> SnapshotStore:
    return SnapshotStore(spark, state_root(spark, purpose, _source_key(source_dir)))


def published_snapshot(spark: SparkSession, source_dir: str) -> Snapshot:
    """The snapshot of the six tables for this input; built if missing or if the input files changed."""
    store = store_for(spark, source_dir)
    tag = "build:" + _fingerprint(spark, source_dir)
    return store.find(tag) or ingest.refresh_player_tables(
        store, read(spark, source_dir, "entries"), read(spark, source_dir, "users"), tag
    )


def tables(spark: SparkSession, source_dir: str) -> PlayerTables:
    return ingest.player_tables(published_snapshot(spark, source_dir))


def export_close(spark: SparkSession, source_dir: str) -> dt.datetime:
    """Read from the landed rows' times alone: jobs that keep tables of their own don't need the six built for it."""
    return export_close_of(max_fetched_micros(read(spark, source_dir, "entries")))


def _scratch(spark: SparkSession, source_dir: str, what: str) -> str:
    """A fresh output folder for one run of a writing job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return state_root(spark, what, _source_key(source_dir), stamp)


# ---------------------------------------------------------------- sources


def read_saves(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.read_saves(read(spark, source_dir, "entries"))


def discover_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.discover_players(read(spark, source_dir, "entries"))


def latest_save(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.latest_save(read(spark, source_dir, "entries"))


def classify_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.classify_fetch(read(spark, source_dir, "entries"))


def enrich_usernames(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.enrich_usernames(
        landed.discover_players(read(spark, source_dir, "entries")), read(spark, source_dir, "users")
    )


def store_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.store_catalog(read(spark, source_dir, "entries"))


def locate_player_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.locate_player_entries(
        read(spark, source_dir, "entries"), read(spark, source_dir, "watchlist")
    )


def export_saves(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _scratch(spark, source_dir, "exports")
    return ingest.export_saves(read(spark, source_dir, "entries"), out)


def inspect_player_saves(spark: SparkSession, source_dir: str) -> DataFrame:
    out = _scratch(spark, source_dir, "inspections")
    return ingest.inspect_player_saves(
        read(spark, source_dir, "entries"), read(spark, source_dir, "watchlist"), out
    )


# ---------------------------------------------------------------- tables


def _saves(spark: SparkSession, source_dir: str) -> DataFrame:
    players = tables(spark, source_dir).players
    return players.filter(F.col("data").isNotNull()).select("user_id", "data")


def flatten_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return shred.flatten_players(_saves(spark, source_dir))


def resolve_loadout(spark: SparkSession, source_dir: str) -> DataFrame:
    return shred.resolve_loadout(_saves(spark, source_dir))


def normalize_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    return shred.normalize_histograms(_saves(spark, source_dir))


def explode_equipment(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).equipment


def explode_screen_opens(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).screen_opens


def explode_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).purchases


def merge_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).sessions


def explode_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).matches


def upsert_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables(spark, source_dir).players


# Column holding each child table's row key (besides user_id).
CHILD_ROW_KEYS = {
    "player_equipment": "instance_id",
    "player_screen_opens": "screen",
    "player_purchases": "purchase_ix",
    "player_sessions": "idx",
    "player_matches": "idx",
}


def child_keys(children: dict[str, DataFrame]) -> DataFrame:
    """The five child tables reduced to (child, user_id, row_key)."""
    out = None
    for name in CHILD_SCHEMAS:
        part = children[name].select(
            F.lit(CHILD_SHORT_NAMES[name]).alias("child"),
            "user_id",
            F.col(CHILD_ROW_KEYS[name]).cast("string").alias("row_key"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def replace_children(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return child_keys({n: t.child(n) for n in CHILD_SCHEMAS})


def refresh_player_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build (or confirm) the six tables for the folder's current files and
    return the players bookkeeping."""
    snap = published_snapshot(spark, source_dir)
    return ingest.players_bookkeeping(snap.table("players"))


def write_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.write_tables_report(spark, published_snapshot(spark, source_dir))


def record_failed_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.record_failed_fetch(tables(spark, source_dir).players)


def refresh_backlog(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime | None = None,
    refresh_after_hours: float = 12,
    limit: int = 100,
) -> DataFrame:
    t = tables(spark, source_dir)
    return ingest.refresh_backlog(t.players, t.resolve_as_of(as_of), refresh_after_hours, limit)


def ingest_summary(
    spark: SparkSession,
    source_dir: str,
    window_from: dt.datetime | None = None,
    window_to: dt.datetime | None = None,
) -> DataFrame:
    """Attempt counts of a batch window (default: the export's last UTC day)."""
    close = export_close(spark, source_dir)
    window_to = window_to or close
    window_from = window_from or window_to - dt.timedelta(days=1)
    return ingest.ingest_summary(spark, read(spark, source_dir, "entries"), window_from, window_to)


def register_discovered(spark: SparkSession, source_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Register the ids seen at or after ``cutoff`` (default: the start of
    the export's last UTC day) and publish the players table with stubs for the new ones.

    New are ids that the table published last doesn't hold. Before the first
    run, that table is built from the rows before ``cutoff``."""
    cutoff = cutoff or export_close(spark, source_dir) - dt.timedelta(days=1)
    entries = read(spark, source_dir, "entries")
    users = read(spark, source_dir, "users")
    store = store_for(spark, source_dir, "registrations")
    base = store.latest() or ingest.refresh_player_tables(
        store, entries.filter(F.col("fetched_at") < F.lit(cutoff)), users, f"before:{cutoff.isoformat()}"
    )
    report, stubs = ingest.register_discovered(entries, cutoff, base.table("players"))
    if not stubs.isEmpty():
        tag = f"register:{base.version}:{cutoff.isoformat()}"
        players = ingest.append_stubs(base.table("players"), stubs)
        tabs: dict = {"players": players}
        for n in CHILD_SCHEMAS:
            tabs[n] = base.table(n)
        store.publish(tabs, tag, base.max_fetched_micros, base=base)
    return report


def fetch_pass(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime | None = None,
    window: dt.timedelta = dt.timedelta(hours=12),
    refresh_after_hours: float = 12,
    limit: int | None = None,
) -> DataFrame:
    """One refresh pass at ``as_of`` (default: 12 hours before the export's close)."""
    as_of = as_of or export_close(spark, source_dir) - dt.timedelta(hours=12)
    store = store_for(spark, source_dir, "fetch_passes")
    _, out = ingest.fetch_pass(
        store,
        read(spark, source_dir, "entries"),
        read(spark, source_dir, "users"),
        as_of,
        window,
        refresh_after_hours,
        limit,
        _fingerprint(spark, source_dir),
    )
    return out


# ---------------------------------------------------------------- cohort


def players_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_ops.players_clean(tables(spark, source_dir).players)


def cohort_filter(spark: SparkSession, source_dir: str, cohort: Cohort = NO_COHORT) -> DataFrame:
    t = tables(spark, source_dir)
    return cohort_ops.cohort_players(t.players, t.screen_opens, cohort).select("user_id")


def cohort_opened_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    t = tables(spark, source_dir)
    return cohort_ops.cohort_opened_inventory(t.players, t.screen_opens)


def cohort_child_rows(spark: SparkSession, source_dir: str, cohort: Cohort = NO_COHORT) -> DataFrame:
    t = tables(spark, source_dir)
    rows = {
        n: cohort_ops.cohort_child_rows(t.child(n), t.players, t.screen_opens, cohort)
        for n in CHILD_SCHEMAS
    }
    return child_keys(rows)


# A parameterised read-only query over the six tables that also reads a JSON
# path left in the raw save (first purchase time).
DEFAULT_ADHOC_SQL = """
SELECT p.status,
       count(*) AS players,
       count_if(try_variant_get(p.data, '$.METRICS.monetization.firstPurchaseAt', 'bigint') > 0)
           AS with_first_purchase,
       sum(e.n) AS equipment_rows
FROM players p
LEFT JOIN (SELECT user_id, count(*) AS n FROM player_equipment GROUP BY user_id) e
  ON e.user_id = p.user_id
WHERE p.discovered_at < :as_of
GROUP BY p.status
"""


def adhoc_sql(spark: SparkSession, source_dir: str, sql: str = DEFAULT_ADHOC_SQL, args: dict | None = None) -> DataFrame:
    from quiverlake.plans.adhoc import run_sql

    t = tables(spark, source_dir)
    if args is None:
        args = {"as_of": t.resolve_as_of(None)}
    return run_sql(spark, t, sql, args)


# ---------------------------------------------------------------- analytics
# Keyword parameters (cohort=Cohort(...), as_of=..., n=..., ...) pass through
# to the analytic of the same name in quiverlake.plans.


def _t(spark, source_dir) -> PlayerTables:
    return tables(spark, source_dir)


def status_counts(spark, source_dir, **params):
    return overview.status_counts(_t(spark, source_dir), **params)


def kpi_summary(spark, source_dir, **params):
    return overview.kpi_summary(_t(spark, source_dir), **params)


def headline_ratios(spark, source_dir, **params):
    return overview.headline_ratios(_t(spark, source_dir), **params)


def match_funnel(spark, source_dir, **params):
    return overview.match_funnel(_t(spark, source_dir), **params)


def click_funnel(spark, source_dir, **params):
    return overview.click_funnel(_t(spark, source_dir), **params)


def daily_signups(spark, source_dir, **params):
    return overview.daily_signups(_t(spark, source_dir), **params)


def daily_active(spark, source_dir, **params):
    return overview.daily_active(_t(spark, source_dir), **params)


def bucket_totals(spark, source_dir, col: str = "aim_buckets", **params):
    return overview.bucket_totals(_t(spark, source_dir), col, **params)


def aim_summary(spark, source_dir, **params):
    return overview.aim_summary(_t(spark, source_dir), **params)


def combat_stats(spark, source_dir, **params):
    return combat.combat_stats(_t(spark, source_dir), **params)


def mode_split(spark, source_dir, **params):
    return combat.mode_split(_t(spark, source_dir), **params)


def metric_percentiles(spark, source_dir, metric: str = "playtime_seconds", **params):
    return combat.metric_percentiles(_t(spark, source_dir), metric, **params)


def metric_percentiles_all(spark, source_dir, **params):
    return combat.metric_percentiles_all(_t(spark, source_dir), **params)


def approx_metric_percentiles(spark, source_dir, metric: str = "playtime_seconds", **params):
    return combat.approx_metric_percentiles(_t(spark, source_dir), metric, **params)


def top_players(spark, source_dir, metric: str = "wins", n: int = 20, **params):
    return combat.top_players(_t(spark, source_dir), metric, n, **params)


def load_summary(spark, source_dir, **params):
    return combat.load_summary(_t(spark, source_dir), **params)


def currency_stats(spark, source_dir, **params):
    return economy.currency_stats(_t(spark, source_dir), **params)


def equipped_breakdown(spark, source_dir, slot: str = "Bow", **params):
    return economy.equipped_breakdown(_t(spark, source_dir), slot, **params)


def item_popularity(spark, source_dir, **params):
    return economy.item_popularity(_t(spark, source_dir), **params)


def monetization_summary(spark, source_dir, **params):
    return economy.monetization_summary(_t(spark, source_dir), **params)


def chest_opens_breakdown(spark, source_dir, **params):
    return economy.chest_opens_breakdown(_t(spark, source_dir), **params)


def purchasers(spark, source_dir, **params):
    return economy.purchasers(_t(spark, source_dir), **params)


def chest_progress_summary(spark, source_dir, **params):
    return economy.chest_progress_summary(_t(spark, source_dir), **params)


def chest_progression(spark, source_dir, **params):
    return economy.chest_progression(_t(spark, source_dir), **params)


def product_breakdown(spark, source_dir, **params):
    return economy.product_breakdown(_t(spark, source_dir), **params)


def label_purchases(spark, source_dir, **params):
    return economy.label_purchases(_t(spark, source_dir), read(spark, source_dir, "products"), **params)


def screen_open_aggregates(spark, source_dir, **params):
    return engagement.screen_open_aggregates(_t(spark, source_dir), **params)


def engagement_stats(spark, source_dir, **params):
    return engagement.engagement_stats(_t(spark, source_dir), **params)


def playtime_survival(spark, source_dir, **params):
    return engagement.playtime_survival(_t(spark, source_dir), **params)


def retention_by_signup(spark, source_dir, **params):
    return engagement.retention_by_signup(_t(spark, source_dir), **params)


def player_search(spark, source_dir, q: str = "", **params):
    return engagement.player_search(_t(spark, source_dir), q, **params)


def _watchlist(spark, source_dir) -> DataFrame:
    return read(spark, source_dir, "watchlist")


def player_full(spark, source_dir):
    return engagement.player_full(_t(spark, source_dir), _watchlist(spark, source_dir))


def player_equipment(spark, source_dir):
    return engagement.player_equipment(_t(spark, source_dir), _watchlist(spark, source_dir))


def player_screen_opens(spark, source_dir):
    return engagement.player_screen_opens(_t(spark, source_dir), _watchlist(spark, source_dir))


def player_percentile(spark, source_dir, metric: str = "wins", **params):
    return engagement.player_percentile(_t(spark, source_dir), _watchlist(spark, source_dir), metric, **params)


def profile_percentiles(spark, source_dir, **params):
    return engagement.profile_percentiles(_t(spark, source_dir), _watchlist(spark, source_dir), **params)


def ftue_summary(spark, source_dir, **params):
    return ftue.ftue_summary(_t(spark, source_dir), **params)


def first_day_summary(spark, source_dir, **params):
    return ftue.first_day_summary(_t(spark, source_dir), **params)


def first_session_duration_dist(spark, source_dir, **params):
    return ftue.first_session_duration_dist(_t(spark, source_dir), **params)


def first_session_games_dist(spark, source_dir, **params):
    return ftue.first_session_games_dist(_t(spark, source_dir), **params)


def ftue_first_matches(spark, source_dir, **params):
    return ftue.ftue_first_matches(_t(spark, source_dir), **params)


def first_match_outcome_retention(spark, source_dir, **params):
    return ftue.first_match_outcome_retention(_t(spark, source_dir), **params)


def ftue_reach_funnel(spark, source_dir, **params):
    return ftue.ftue_reach_funnel(_t(spark, source_dir), **params)


def stayers_vs_quitters(spark, source_dir, **params):
    return ftue.stayers_vs_quitters(_t(spark, source_dir), **params)


def early_match_matchmaking(spark, source_dir, **params):
    return ftue.early_match_matchmaking(_t(spark, source_dir), **params)


def session_length_by_server_pop(spark, source_dir, **params):
    return ftue.session_length_by_server_pop(_t(spark, source_dir), **params)


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.active_users(_t(spark, source_dir))


def retention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.retention_curve(_t(spark, source_dir))


def return_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.return_prediction(_t(spark, source_dir))


def audit_saves(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.audit_saves(_t(spark, source_dir))


# ---------------------------------------------------------------- history


def player_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.player_history(read(spark, source_dir, "entries"))


def play_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the archive's ``matches`` and ``sessions`` tables and return what they hold in short."""
    out = _scratch(spark, source_dir, "archives")
    written = {}
    for name, rows in history.play_archive(read(spark, source_dir, "entries")).items():
        rows.write.parquet(f"{out}/{name}")
        written[name] = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
    return history.archive_summary(written)


# ---------------------------------------------------------------- streams


def _stream_root(spark: SparkSession, source_dir: str, what: str) -> str:
    return state_root(spark, "streams", what, _source_key(source_dir))


def _entry_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    from quiverlake.streaming.ingest import read_entry_stream

    return read_entry_stream(spark, source_dir, "entries.parque[t]")


def stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the table stream over everything landed so far (resuming from its
    checkpoint) and return the players bookkeeping of the latest snapshot."""
    from quiverlake.streaming.ingest import start_table_stream

    root = _stream_root(spark, source_dir, "tables")
    store = SnapshotStore(spark, root + "/snapshots")
    q = start_table_stream(
        _entry_stream(spark, source_dir), read(spark, source_dir, "users"), store, root + "/checkpoint"
    )
    q.awaitTermination()
    return ingest.players_bookkeeping(store.latest().table("players"))


def stream_ingest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from quiverlake.streaming.ingest import attempt_status_counts, start_attempt_stream

    root = _stream_root(spark, source_dir, "attempts")
    q = start_attempt_stream(_entry_stream(spark, source_dir), root + "/attempts", root + "/checkpoint")
    q.awaitTermination()
    return attempt_status_counts(spark, root + "/attempts")


def stream_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    from quiverlake.streaming.ingest import discovered_players, start_discovery_stream

    root = _stream_root(spark, source_dir, "discovery")
    q = start_discovery_stream(_entry_stream(spark, source_dir), root + "/discovered", root + "/checkpoint")
    q.awaitTermination()
    return discovered_players(spark, root + "/discovered")


def dashboard_snapshot(spark, source_dir, cohort: Cohort = NO_COHORT, as_of: dt.datetime | None = None):
    from quiverlake.plans.dashboard import materialise_dashboard

    t = _t(spark, source_dir)
    out = _scratch(spark, source_dir, "dashboards")
    return materialise_dashboard(spark, t, read(spark, source_dir, "products"), out, cohort, as_of)
