"""Ingest jobs: landed rows and the user directory to published player tables.

* :func:`refresh_player_tables` builds all six tables from every landed row.
* :func:`apply_batch` merges a batch of landed rows into the latest snapshot
  (only touched players are re-derived; only changed saves are re-shredded).
* The remaining functions report on or maintain the fetch state.

Tables are published through :class:`~quiverlake.sources.snapshot.SnapshotStore`
so readers always see a parent and its children from the same run, and a
re-run with the same tag is a no-op.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiverlake.operators import state
from quiverlake.schemas import CHILD_SCHEMAS, PLAYERS_SCHEMA, PLAYER_COLUMNS, TABLE_NAMES
from quiverlake.sources.landed import (
    PLAYER_STORE_PREFIX,
    discover_players,
    export_document,
    latest_entries,
    latest_save,
    locate_player_entries,
    player_store_rows,
    export_label,
    classify_fetch,
)
from quiverlake.sources.snapshot import Snapshot, SnapshotStore, max_fetched_micros, path_key
from quiverlake.tables import PlayerTables, export_close_of, utc_instant

STATUSES = ("ok", "empty", "failed", "unfetched")


def _child_cols(name: str) -> list[str]:
    return [p.strip().split(" ")[0] for p in CHILD_SCHEMAS[name][0].split(",")]


def refresh_player_tables(
    store: SnapshotStore, entries: DataFrame, users: DataFrame, tag: str
) -> Snapshot:
    """Build and publish the six tables from all landed rows.

    The players table (with the decoded save) is written first; the child
    tables are then shredded from the written ``data`` column, so each save is
    parsed once.
    """
    players = state.build_players(entries, users).select(*PLAYERS_SCHEMA.fieldNames())
    # Sorted by id within each file (no shuffle), so Parquet row-group ranges
    # let look-ups of a few players skip most of the table.
    tables: dict = {"players": players.sortWithinPartitions("user_id")}
    for name in CHILD_SCHEMAS:
        def build(snap: Snapshot, n: str = name) -> DataFrame:
            return state.build_child(snap.table("players"), n)
        tables[name] = build
    return store.publish(tables, tag, max_fetched_micros(entries), state.attempt_register(entries))


def apply_batch(
    store: SnapshotStore,
    batch_entries: DataFrame,
    users: DataFrame,
    tag: str,
    base: Snapshot | None = None,
) -> Snapshot:
    """Merge a batch of landed rows into the latest snapshot and publish the result.

    ``base`` is the snapshot to merge into (default: the latest). With no
    prior snapshot this is a full build. Attempts are placed by their
    ``fetched_at``, so batches may arrive in any order; a replayed tag is a no-op.
    """
    done = store.find(tag)
    if done is not None:
        return done
    prior = base if base is not None else store.latest()
    if prior is None:
        return refresh_player_tables(store, batch_entries, users, tag)
    register = state.attempt_register(batch_entries)
    applied = prior.applied_attempts()
    if applied is not None:  # only the batch's own time span is read
        first, last = batch_entries.select(F.unix_micros("fetched_at").alias("at")).agg(F.min("at"), F.max("at")).first()
        applied = applied.where(F.col("fetched_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
    players, changed = state.merge_players(prior.table("players"), batch_entries, users, applied)
    # The ids whose save changed feed all six writes: materialise them once
    # (a small table on shared storage) instead of re-deriving them per write.
    changed_path = f"{store.root}/_batches/{path_key(tag)}/changed"
    changed.write.mode("overwrite").parquet(changed_path)
    changed = store.spark.read.schema("user_id bigint").parquet(changed_path)
    batch_max = max_fetched_micros(batch_entries)
    candidates = [m for m in (prior.max_fetched_micros, batch_max) if m is not None]
    newest = max(candidates) if candidates else None
    tables: dict = {"players": players.select(*PLAYERS_SCHEMA.fieldNames()).sortWithinPartitions("user_id")}
    for name in CHILD_SCHEMAS:
        def build(snap: Snapshot, n: str = name) -> DataFrame:
            # Shred changed saves from the players table just written.
            written = snap.table("players")
            fresh = state.build_child(written.join(changed, "user_id", "left_semi"), n)
            kept = prior.table(n).join(changed, "user_id", "left_anti")
            return kept.select(*_child_cols(n)).unionByName(fresh.select(*_child_cols(n)))
        tables[name] = build
    return store.publish(tables, tag, newest, register, prior)


def player_tables(snap: Snapshot) -> PlayerTables:
    return PlayerTables.from_dict(snap.tables(), export_close_of(snap.max_fetched_micros))


def players_bookkeeping(players: DataFrame) -> DataFrame:
    return players.select(
        "user_id", "username", "display_name", "discovered_at", "last_fetched_at", "status"
    )


def write_tables_report(spark: SparkSession, snap: Snapshot) -> DataFrame:
    """Row count per published table, as recorded in the snapshot manifest."""
    rows = [(n, int(snap.row_counts.get(n, 0))) for n in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def due_players(players: DataFrame, as_of: dt.datetime, refresh_after_hours: float = 12) -> DataFrame:
    """Players due a (re)fetch, with their priority ``tier`` and the time ``_ts`` that orders it.

    Tier 1: never fetched (NULL status or fetch time), by discovery time.
    Tier 2: last fetch failed, by fetch time. Tier 3 (only when
    ``refresh_after_hours`` > 0): ok or empty and fetched before the cutoff.
    """
    as_of = utc_instant(as_of)
    st, last = F.col("status"), F.col("last_fetched_at")
    tier = F.when(st.isNull() | last.isNull(), 1).when(st == "failed", 2)
    if refresh_after_hours and refresh_after_hours > 0:
        cutoff = F.lit(as_of) - F.make_dt_interval(secs=F.lit(float(refresh_after_hours) * 3600))
        tier = tier.when(st.isin("ok", "empty") & (last < cutoff), 3)
    ts = F.when(F.col("tier") == 1, F.col("discovered_at")).otherwise(last)
    return players.withColumn("tier", tier).filter(F.col("tier").isNotNull()).withColumn("_ts", ts)


def refresh_backlog(
    players: DataFrame, as_of: dt.datetime, refresh_after_hours: float = 12, limit: int = 100
) -> DataFrame:
    """The first ``limit`` players that are due (see :func:`due_players`), ranked."""
    due = due_players(players, as_of, refresh_after_hours)
    top = due.orderBy("tier", F.asc_nulls_first("_ts"), "user_id").limit(limit)
    # At most ``limit`` rows remain, so one ordered window over them is bounded.
    w = Window.orderBy("tier", F.asc_nulls_first("_ts"), "user_id")
    return top.select("user_id", F.col("tier").cast("int").alias("tier"), F.row_number().over(w).cast("int").alias("rank"))


def _status_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in STATUSES], "status string")


def ingest_summary(
    spark: SparkSession, entries: DataFrame, window_from: dt.datetime, window_to: dt.datetime
) -> DataFrame:
    """A batch window's attempt counts per status beside all-time player counts
    (state built from rows before the window end), plus a ``total`` row."""
    window_from, window_to = utc_instant(window_from), utc_instant(window_to)
    in_batch = (F.col("fetched_at") >= F.lit(window_from)) & (F.col("fetched_at") < F.lit(window_to))
    batch = (
        classify_fetch(entries.filter(in_batch))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("batch_n"))
    )
    all_time = (
        state.player_states(entries.filter(F.col("fetched_at") < F.lit(window_to)))
        .groupBy(F.coalesce("status", F.lit("unfetched")).alias("status"))
        .agg(F.count(F.lit(1)).alias("all_time_n"))
    )
    rows = (
        _status_frame(spark)
        .join(batch, "status", "left")
        .join(all_time, "status", "left")
        .select(
            "status",
            F.coalesce("batch_n", F.lit(0)).cast("bigint").alias("batch_n"),
            F.coalesce("all_time_n", F.lit(0)).cast("bigint").alias("all_time_n"),
        )
    )
    total = rows.agg(
        F.lit("total").alias("status"),
        F.sum("batch_n").cast("bigint").alias("batch_n"),
        F.sum("all_time_n").cast("bigint").alias("all_time_n"),
    )
    return rows.unionByName(total)


def register_discovered(entries: DataFrame, cutoff: dt.datetime, players: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Register ids discovered at or after ``cutoff`` against those known before it.

    Known are the ids of the stored ``players`` table, or without one those seen before ``cutoff``.
    Returns ``(report, stubs)``: one report row per id found in the batch
    (``is_new``, and ``discovered_at`` after the merge), and the stub rows to
    append to the players table for new ids.
    """
    t = F.lit(utc_instant(cutoff))
    known = discover_players(entries.filter(F.col("fetched_at") < t)) if players is None else players
    known = known.select("user_id", F.col("discovered_at").alias("_known_at"))
    batch = discover_players(entries.filter(F.col("fetched_at") >= t))
    report = batch.join(known, "user_id", "left").select(
        "user_id",
        F.isnull("_known_at").alias("is_new"),
        F.coalesce("_known_at", "discovered_at").alias("discovered_at"),
    )
    stubs = report.filter("is_new").select("user_id", "discovered_at")
    return report, stubs


def append_stubs(players: DataFrame, stubs: DataFrame) -> DataFrame:
    """Players table plus stub rows for ids it does not hold yet."""
    new = stubs.join(players.select("user_id"), "user_id", "left_anti")
    return players.unionByName(new, allowMissingColumns=True).select(*PLAYERS_SCHEMA.fieldNames())


def record_failed_fetch(players: DataFrame) -> DataFrame:
    """Players whose last attempt failed or came back empty; their earlier data
    and child rows are kept, and they are outside the clean view."""
    return players.filter(F.col("status").isin("failed", "empty")).select(
        "user_id",
        "status",
        "last_fetched_at",
        "username",
        "display_name",
        F.col("data").isNotNull().alias("has_data"),
    )


def evolve_schema(players: DataFrame) -> DataFrame:
    """Conform a players snapshot of any earlier table version to the current
    schema: missing columns are added as NULL, present ones cast. Idempotent."""
    have = set(players.columns)
    return players.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in PLAYERS_SCHEMA.fields
        ]
    )


LATER_COLUMNS = tuple(c.name for c in PLAYER_COLUMNS if c.later)


def fetch_pass(
    store: SnapshotStore,
    entries: DataFrame,
    users: DataFrame,
    as_of: dt.datetime,
    window: dt.timedelta = dt.timedelta(hours=12),
    refresh_after_hours: float = 12,
    limit: int | None = None,
    source: str = "",
) -> tuple[Snapshot, DataFrame]:
    """One refresh pass.

    Prior state is built from rows before ``as_of``; targets are that state's
    refresh backlog; attempts in ``[as_of, as_of + window)`` are applied to the
    targets only. ``source`` identifies the input, so that a grown export
    makes a new pass. Returns the published snapshot and the targets' bookkeeping.
    """
    as_of = utc_instant(as_of)
    t0, t1 = F.lit(as_of), F.lit(as_of + window)
    tag = f"fetch-pass:{as_of.isoformat()}:{window.total_seconds()}:{refresh_after_hours}:{limit}:{source}"
    prior = refresh_player_tables(store, entries.filter(F.col("fetched_at") < t0), users, tag + ":prior")
    if limit is None:
        targets = due_players(prior.table("players"), as_of, refresh_after_hours).select("user_id")
    else:
        targets = refresh_backlog(prior.table("players"), as_of, refresh_after_hours, limit).select("user_id")
    window_rows = entries.filter((F.col("fetched_at") >= t0) & (F.col("fetched_at") < t1))
    # Attempts of target players only (any store name mapping to their id).
    batch = player_store_rows(window_rows).join(targets, "user_id", "left_semi").drop("user_id")
    snap = apply_batch(store, batch, users, tag, base=prior)
    out = players_bookkeeping(snap.table("players")).join(targets, "user_id", "left_semi")
    return snap, out


def export_saves(entries: DataFrame, out_dir: str, store_prefix: str = PLAYER_STORE_PREFIX) -> DataFrame:
    """Write the latest stored payload of each (store, key) under a store prefix
    as one JSON document per line to ``out_dir``; return what was written.

    The payloads are picked once and kept beside ``out_dir``, for the documents and for the rows returned.
    The documents are compressed, as they repeat the same names over and over.
    """
    picked = latest_entries(entries, store_prefix)
    rows_dir = out_dir.rstrip("/") + "-rows"
    picked.write.mode("overwrite").option("compression", "zstd").parquet(rows_dir)
    rows = entries.sparkSession.read.schema(picked.schema).parquet(rows_dir)
    doc = export_document(F.col("label"), F.col("store_name"), F.col("entry_key"), F.col("payload"))
    rows.select(doc.alias("value")).write.mode("overwrite").option("compression", "gzip").text(out_dir)
    return rows


def inspect_player_saves(entries: DataFrame, ids: DataFrame, out_dir: str) -> DataFrame:
    """Support lookup for a list of player ids: the current save of each id's
    ``DATA/<id>`` store plus entries stored under per-player key templates,
    one row per (user_id, store, key) at its latest fetch, exported as JSON."""
    req = ids.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    latest = latest_save(entries).join(req, "user_id", "left_semi")
    latest = latest.filter(
        F.col("store_name") == F.concat(F.lit(PLAYER_STORE_PREFIX), F.col("user_id").cast("string"))
    )
    current = (
        latest.groupBy("user_id", "store_name")
        .agg(F.max_by(F.struct("fetched_at", "entry_key", "payload"), "fetched_at").alias("_l"))
        .select("user_id", "store_name", "_l.entry_key", "_l.fetched_at", "_l.payload")
        .filter(F.col("payload").isNotNull())
    )
    located = locate_player_entries(entries, req).select(
        "user_id", "store_name", "entry_key", "fetched_at", "payload"
    )
    rows = (
        current.unionByName(located)
        .groupBy("user_id", "store_name", "entry_key")
        .agg(F.max_by(F.struct("fetched_at", "payload"), "fetched_at").alias("_l"))
        .select(
            "user_id",
            "store_name",
            "entry_key",
            F.col("_l.fetched_at").alias("fetched_at"),
            export_label(F.col("store_name"), F.col("entry_key")).alias("label"),
            F.col("_l.payload").alias("payload"),
        )
    )
    doc = export_document(F.col("label"), F.col("store_name"), F.col("entry_key"), F.col("payload"))
    rows.select(doc.alias("value")).write.mode("overwrite").text(out_dir)
    return rows
