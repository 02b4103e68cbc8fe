"""Saves are large, so each is decoded, picked and taken apart only once."""

import glob

import pyarrow.parquet as pq
from conftest import entries_df, entry, ts, users_df

from quiverlake import jobs
from quiverlake.operators import shred, state
from quiverlake.plans import ingest
from quiverlake.sources.snapshot import SPLIT_VARIANTS, SnapshotStore

SAVE = {"METRICS": {"matchLog": [{"idx": 1, "result": 1}, {"idx": 1, "result": -1}, [], {"idx": 2}]}}
ROWS = [entry("DATA/10001", "1", SAVE, ts(1)), entry("DATA/10001", "2", {"a": 1}, ts(1)), entry("DATA/10002", "1", SAVE, ts(2)), entry("DATA/10003", "1", "{broken", ts(2))]


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_saves_are_stored_whole(spark, tmp_path):
    before = spark.conf.get(SPLIT_VARIANTS)
    snap = ingest.refresh_player_tables(SnapshotStore(spark, str(tmp_path)), entries_df(spark, ROWS), users_df(spark), "t")
    assert spark.conf.get(SPLIT_VARIANTS) == before
    for file in glob.glob(f"{snap.path}/players/*.parquet"):
        assert {f.name for f in pq.read_schema(file).field("data").type} == {"value", "metadata"}
    assert sorted(tuple(x) for x in snap.table("player_matches").select("user_id", "idx", "result").collect()) == [(10002, 1, 1), (10002, 2, None)]


def test_positions_of_a_log_are_read_once_per_save(spark):
    saves = spark.sql("select 1L as user_id, parse_json(j) as data from values ('{}') t(j)").repartition(1)
    for rows in (shred.explode_matches(saves), shred.merge_sessions(saves)):
        above = plan(rows).split("Generate")[0]
        assert "lambdafunction" not in above


def test_exported_payloads_are_picked_once(spark, tmp_path):
    rows = ingest.export_saves(entries_df(spark, ROWS), str(tmp_path / "out"))
    assert "Aggregate" not in plan(rows)
    assert rows.count() == spark.read.text(str(tmp_path / "out")).count() == 4


def test_jobs_with_their_own_tables_do_not_build_the_six_first(spark, tmp_path):
    folder = str(tmp_path)
    entries_df(spark, ROWS).write.parquet(f"{folder}/entries.parquet")
    users_df(spark).write.parquet(f"{folder}/users.parquet")
    assert jobs.export_close(spark, folder) == ts(3)
    found = {r.user_id: r.is_new for r in jobs.register_discovered(spark, folder).collect()}
    assert found == {10002: True, 10003: True}
    assert jobs.fetch_pass(spark, folder, as_of=ts(2)).count() == 1
    assert jobs.store_for(spark, folder).latest() is None


def test_only_wanted_saves_are_moved(spark):
    older = [entry("DATA/10001", "9", {"a": 0}, ts(1)), entry("DATA/10001", "10", {"a": 1}, ts(1)), entry("DATA/10001", "3", {"a": 2}, ts(2))]
    # Made up for this test: the last attempt's save is broken, so the one before it stays.
    rows = [*older, entry("DATA/10001", "4", "{broken", ts(3)), entry("DATA/10002", None, None, ts(1))]
    found = state.player_partials(entries_df(spark, rows + rows))
    assert not [line for line in plan(found).splitlines() if "Aggregate" in line and "max_by" in line and "payload" in line]
    got = found.selectExpr("user_id", "status", "to_json(data)", "data_fetched_at").collect()
    assert sorted(tuple(x)[:3] for x in got) == [(10001, "failed", '{"a":2}'), (10002, None, None)]
    moved = state.with_saves(state.player_states(entries_df(spark, rows)), entries_df(spark, rows))
    assert moved.count() == 2


def test_integers_of_a_save_are_read_in_one_pass(spark):
    save = '{"INVENTORY": {"currencies": {"coins": " 7\u00a0", "crystals": 2.9}}, "STATS": {"aggregate": {"wins": true, "losses": 3e9}}, "METRICS": []}'
    saves = spark.createDataFrame([(1, save)], "user_id bigint, text string").selectExpr("user_id", "parse_json(text) as data")
    flat = shred.flatten_players(saves)
    row = flat.first()
    assert (row.coins, row.crystals, row.wins, row.losses, row.sessions_count) == (7, 2, 1, None, None)
    assert "currencies.coins, LongType" not in plan(flat)
    assert ".gamesBot, IntegerType" not in plan(shred.merge_sessions(saves))
