"""Discovery, version choice, fetch classification and latest-state merges."""

import pytest

from conftest import entries_df, entry, ts, users_df
from quiverlake.operators import state
from quiverlake.plans import ingest
from quiverlake.sources import landed
from quiverlake.sources.snapshot import SnapshotStore


def test_discovery_accepts_only_player_stores(spark):
    rows = [
        entry("DATA/12345", "1", {"x": 1}, ts(1)),
        entry("DATA/1234", "1", {"x": 1}, ts(1)),
        entry("data/22345", "1", {"x": 1}, ts(1)),
        entry("DATA/32345/backup", "1", {"x": 1}, ts(1)),
        entry("DATA/0042345", None, None, ts(2)),
        entry("DATA/42345", "1", {"x": 1}, ts(3)),
        entry("DATA/99999999999999999999", "1", {"x": 1}, ts(1)),
        entry("GlobalConfig", "Player_12345", {"x": 1}, ts(1)),
    ]
    got = {r.user_id: r.discovered_at for r in landed.discover_players(entries_df(spark, rows)).collect()}
    assert set(got) == {12345, 42345}
    # The zero-padded store maps to the same id; its listing row is the earliest sighting.
    assert got[42345] == ts(2).replace(tzinfo=None)


def test_numeric_version_wins_and_non_numeric_store_fails(spark):
    rows = [
        entry("DATA/11111", "9", {"v": 9}, ts(1)),
        entry("DATA/11111", "10", {"v": 10}, ts(1)),
        entry("DATA/11111", "meta", {"v": "m"}, ts(1)),
        entry("DATA/22222", "meta", {"v": "m"}, ts(1)),
        entry("DATA/33333", "012", {"v": 12}, ts(1)),
        entry("DATA/33333", "9", {"v": 9}, ts(1)),
        entry("DATA/44444", None, None, ts(1)),
    ]
    latest = {r.user_id: r for r in landed.latest_save(entries_df(spark, rows)).collect()}
    assert set(latest) == {11111, 22222, 33333}
    assert (latest[11111].version, latest[11111].entry_key) == (10, "10")
    assert latest[22222].version is None and latest[22222].payload is None
    assert (latest[33333].version, latest[33333].entry_key) == (12, "012")
    status = {r.user_id: r.status for r in landed.classify_fetch(entries_df(spark, rows)).collect()}
    assert status[22222] == "failed"


@pytest.mark.parametrize(
    "payload, expected",
    [
        ('{"x":1}', "ok"), ('  {"x": 1}\n', "ok"), ("{}", "empty"), ("[]", "empty"), ("[1,2]", "empty"),
        ("7", "empty"), ('"{}"', "empty"), ("true", "empty"), ("null", "failed"), ("", "failed"),
        ('{"x":', "failed"), ('{"a":1,"a":2}', "failed"), (None, "failed"),
    ],
)
def test_fetch_status(spark, payload, expected):
    rows = [("DATA/55555", "1", payload, ts(1))]
    assert landed.classify_fetch(entries_df(spark, rows)).first().status == expected


def test_read_saves_kinds_and_unwrap(spark):
    rows = [
        ("S", "a", '{"x":3.9}', ts(1)),
        ("S", "b", '"{\\"y\\":1}"', ts(1)),
        ("S", "c", "nope", ts(1)),
        ("S", "d", "null", ts(1)),
    ]
    plain = {r.entry_key: r.kind for r in landed.read_saves(entries_df(spark, rows)).collect()}
    assert plain == {"a": "object", "b": "string", "c": None, "d": "null"}
    unwrapped = {r.entry_key: r.kind for r in landed.read_saves(entries_df(spark, rows), unwrap_string=True).collect()}
    assert unwrapped["b"] == "object"


UID = 777777
STORE = f"DATA/{UID}"


def save(wins, items):
    return {"STATS": {"aggregate": {"wins": wins}}, "INVENTORY": {"equipment": items}}


# One player's history: discovered, ok (3 wins, 2 items), failed, ok (4 wins,
# no items), discovered again.
HISTORY = [
    [entry(STORE, None, None, ts(1))],
    [entry(STORE, "1", save(3, {"i1": {"item_id": "bow"}, "i2": {"item_id": "axe"}}), ts(2))],
    [entry(STORE, "2", None, ts(3))],
    [entry(STORE, "3", save(4, []), ts(4))],
    [entry(STORE, None, None, ts(5))],
]
EXPECTED = [
    (None, None, None, 0),
    ("ok", "kit", 3, 2),
    ("failed", "kit", 3, 2),
    ("ok", "kit", 4, 0),
    ("ok", "kit", 4, 0),
]


def _state(snap):
    p = snap.table("players").collect()[0]
    eq = snap.table("player_equipment").count()
    return (p.status, p.username, p.wins, eq), p.discovered_at


def test_merge_scenario_step_by_step_equals_one_batch(spark, tmp_path):
    users = users_df(spark, [(UID, "kit", None)])
    store = SnapshotStore(spark, str(tmp_path / "steps"))
    for i, rows in enumerate(HISTORY):
        snap = ingest.apply_batch(store, entries_df(spark, rows), users, f"step:{i}")
        got, discovered = _state(snap)
        assert got == EXPECTED[i], f"after step {i + 1}"
        assert discovered == ts(1).replace(tzinfo=None)
    # Replaying a step is a no-op.
    again = ingest.apply_batch(store, entries_df(spark, HISTORY[1]), users, "step:1")
    assert again.version == 2 and store.latest().version == len(HISTORY)
    whole = SnapshotStore(spark, str(tmp_path / "whole"))
    all_rows = [r for rows in HISTORY for r in rows]
    one = ingest.refresh_player_tables(whole, entries_df(spark, all_rows), users, "all")
    assert _state(one)[0] == EXPECTED[-1]


def test_late_arrivals_are_placed_by_fetch_time(spark, tmp_path):
    users = users_df(spark, [(UID, "kit", None)])
    store = SnapshotStore(spark, str(tmp_path / "reverse"))
    for i, rows in enumerate(reversed(HISTORY)):
        snap = ingest.apply_batch(store, entries_df(spark, rows), users, f"rev:{i}")
    got, discovered = _state(snap)
    assert got == EXPECTED[-1]
    assert discovered == ts(1).replace(tzinfo=None)


def test_players_without_attempts_have_no_names(spark):
    rows = [entry("DATA/88888", None, None, ts(1))]
    p = state.build_players(entries_df(spark, rows), users_df(spark, [(88888, "ghost", "G")])).first()
    assert (p.username, p.display_name, p.status, p.last_fetched_at) == (None, None, None, None)


def test_duplicate_rows_count_once(spark):
    rows = [entry("DATA/12121", "1", save(1, {}), ts(1))] * 3 + [entry("DATA/12121", "2", save(2, {}), ts(2))] * 2
    attempts = landed.classify_fetch(entries_df(spark, rows))
    assert attempts.count() == 2
    assert state.build_players(entries_df(spark, rows), users_df(spark)).first().wins == 2


def test_refresh_backlog_tiers(spark):
    rows = [
        entry("DATA/10001", None, None, ts(1)),
        entry("DATA/10002", "1", None, ts(2)),
        entry("DATA/10003", "1", {"x": 1}, ts(3)),
        entry("DATA/10004", "1", {"x": 1}, ts(10, 20)),
        entry("DATA/10005", "1", "[]", ts(4)),
    ]
    players = state.build_players(entries_df(spark, rows), users_df(spark))
    got = [tuple(r) for r in ingest.refresh_backlog(players, ts(11), 12, 100).collect()]
    assert got == [(10001, 1, 1), (10002, 2, 2), (10003, 3, 3), (10005, 3, 4)]
    assert [r.user_id for r in ingest.refresh_backlog(players, ts(11), 0, 100).collect()] == [10001, 10002]
    assert ingest.refresh_backlog(players, ts(11), 12, 2).count() == 2


def test_evolve_schema_is_idempotent(spark):
    rows = [entry("DATA/10101", "1", {"METRICS": {"firstDay": {"recorded": True}}}, ts(1))]
    players = state.build_players(entries_df(spark, rows), users_df(spark))
    older = players.drop(*ingest.LATER_COLUMNS)
    once = ingest.evolve_schema(older)
    twice = ingest.evolve_schema(once)
    def shape(df):
        return [(f.name, f.dataType) for f in df.schema.fields]

    assert shape(once) == shape(twice) == shape(players.select(*once.columns))
    assert once.first().first_day_recorded is None


def test_flattened_columns_are_null_without_a_save(spark):
    rows = [entry("DATA/31313", None, None, ts(1)), entry("DATA/32323", "1", "[]", ts(1))]
    for p in state.build_players(entries_df(spark, rows), users_df(spark)).collect():
        assert p.data is None
        assert (p.items_owned, p.chest_opens_total, p.first_day_recorded, p.aim_buckets) == (None,) * 4
