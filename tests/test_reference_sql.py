"""Every query with reference SQL (DuckDB) against that SQL on the test tables."""

import datetime as dt
import os

import duckdb
import pytest

from quiverlake.sources import landed
from quiverlake.operators.shred import flatten_players
from quiverlake.operators.cohort_sql import COHORT_SQL
from quiverlake.operators.players_sql import PLAYERS_SQL
from quiverlake.operators.shred_sql import SHRED_SQL
from quiverlake.plans import ingest_sql
from quiverlake.sources.landed_sql import LANDED_SQL
from quiverlake.plans.overview import status_counts
from quiverlake.operators import state
from quiverlake.tables import PlayerTables

FOLDERS = ("sf0.01", "odd")


def norm(v):
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")
    for name in ("entries", "users", "watchlist", "products"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(spark, folder, name):
    entries = landed.read_table(spark, folder, "entries")
    users = landed.read_table(spark, folder, "users")
    watch = landed.read_table(spark, folder, "watchlist")
    if name == "discover_players":
        return landed.discover_players(entries)
    if name == "latest_save":
        return landed.latest_save(entries)
    if name == "classify_fetch":
        return landed.classify_fetch(entries)
    if name == "enrich_usernames":
        return landed.enrich_usernames(landed.discover_players(entries), users)
    if name == "store_catalog":
        return landed.store_catalog(entries)
    if name == "locate_player_entries":
        return landed.locate_player_entries(entries, watch)
    if name == "status_counts":
        players = state.build_players(entries, users)
        return status_counts(PlayerTables(players, *([players] * 5)))
    children = {
        "explode_equipment": "player_equipment",
        "explode_screen_opens": "player_screen_opens",
        "explode_purchases": "player_purchases",
        "explode_matches": "player_matches",
        "merge_sessions": "player_sessions",
    }
    if name in children:
        return state.build_child(state.build_players(entries, users), children[name])
    if name == "upsert_players":
        return state.build_players(entries, users)
    if name == "flatten_players":
        players = state.build_players(entries, users)
        return flatten_players(players.filter("data IS NOT NULL").select("user_id", "data"))
    from quiverlake import jobs

    return getattr(jobs, name)(spark, folder)


REFERENCE_SQL = {
    **LANDED_SQL,
    **SHRED_SQL,
    **COHORT_SQL,
    **PLAYERS_SQL,
    **ingest_sql.SQL,
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    cols, expected = duck(path, REFERENCE_SQL[name])
    got = spark_rows(spark, path, name).select(*cols).collect()
    assert bag(got) == bag(expected)
