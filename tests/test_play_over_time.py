"""Histories, archives and retention against plain Python versions on the small tables, and on hand-made rows."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pytest

from conftest import build_tables, entries_df, entry, ts
from quiverlake import jobs
from quiverlake.plans import audit, retention

FOLDERS = ["odd", "sf0.001"]
DAY = dt.timedelta(days=1)


def save(days=(), joined=None, **sessions):
    """A made-up save."""
    found = {"totalPlaytime": 60, "daysPlayedSet": {d: True for d in days}, **sessions}
    if joined:
        found["firstJoinDate"] = int(joined.timestamp())
    return {"METRICS": {"sessions": found}}


def clean_saves(spark, folder):
    """Clean players with their save as Python objects."""
    rows = jobs.players_clean(spark, folder).selectExpr("user_id", "join_date", "first_join_at", "last_fetched_at", "days_played", "to_json(data) AS data")
    for r in rows.collect():
        played = (json.loads(r.data).get("METRICS") or {})
        played = played.get("sessions") if isinstance(played, dict) else None
        played = played.get("daysPlayedSet") if isinstance(played, dict) else None
        days = set()
        for name in played if isinstance(played, dict) else ():
            try:
                if len(name) == 10 and name.isascii():
                    days.add(dt.date.fromisoformat(name))
            except ValueError:
                pass
        yield r, days


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_users(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    active = defaultdict(set)
    for r, days in clean_saves(spark, folder):
        for day in days:
            if day <= r.last_fetched_at.date():
                active[day].add(r.user_id)
    want, day = [], min(active)
    while day <= max(active):
        sizes = [len(set().union(*(active.get(day - k * DAY, set()) for k in range(width)))) for width in (1, 7, 30)]
        if sizes[2]:
            want.append((day, *sizes, sizes[0] / sizes[2]))
        day += DAY
    assert sorted(map(tuple, jobs.active_users(spark, folder).collect())) == want


def test_active_users_by_hand(spark):
    rows = [entry("DATA/11111", "1", save(["2026-01-01", "2026-01-03", "2026-03-05", "2026-02-30", "x", "2027-01-01"]), ts(1)), entry("DATA/22222", "1", save([]), ts(1))]
    got = {str(r.day): (r.dau, r.wau, r.mau) for r in retention.active_users(build_tables(spark, rows)).collect()}
    assert got["2026-01-01"] == (1, 1, 1) and got["2026-01-02"] == (0, 1, 1) and got["2026-01-03"] == (1, 1, 1)
    assert got["2026-01-09"] == (0, 1, 1) and got["2026-01-10"] == (0, 0, 1) and max(got) == "2026-03-05"
    assert "2026-02-01" in got and "2026-02-02" not in got and len(got) == 33
    assert retention.active_users(build_tables(spark, rows[1:])).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_retention_curve(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    players, active = defaultdict(int), defaultdict(int)
    for r, days in clean_saves(spark, folder):
        if r.join_date:
            week = r.join_date - r.join_date.weekday() * DAY
            for n in range((r.last_fetched_at.date() - r.join_date).days):
                players[week, n] += 1
                active[week, n] += r.join_date + n * DAY in days
    got = {(r.week, r.day_n): (r.players, r.active, r.pct) for r in jobs.retention_curve(spark, folder).collect()}
    assert got == {k: (n, active[k], 100 * active[k] / n) for k, n in players.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_return_prediction_is_calibrated(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    got = {r.user_id: r for r in jobs.return_prediction(spark, folder).collect()}
    sessions = {r.user_id: tuple(r)[3:] for r in jobs.merge_sessions(spark, folder).where("idx = 1").collect()}
    known = {}
    for r, _ in clean_saves(spark, folder):
        if r.user_id in sessions:
            seen = r.first_join_at and r.last_fetched_at - r.first_join_at >= 2 * DAY
            known[r.user_id] = (r.days_played or 0) >= 2 if seen else None
    assert {k: r.returned for k, r in got.items()} == known
    rows = [r for r in got.values() if r.returned is not None]
    share = sum(r.returned for r in rows) / len(rows)
    loss = lambda p, y: -math.log(min(max(p if y else 1 - p, 1e-6), 1 - 1e-6))
    assert abs(sum(r.p_return for r in rows) / len(rows) - share) < 0.02
    assert sum(loss(r.p_return, r.returned) - loss(share, r.returned) for r in rows) / len(rows) < 0.001
    by_session = defaultdict(set)
    for k, r in got.items():
        by_session[sessions[k]].add(r.p_return)
    assert all(len(chances) == 1 for chances in by_session.values())


def test_return_prediction_without_a_choice(spark):
    def rows(*days):
        first = {"METRICS": {"sessions": {"totalPlaytime": 9, "daysPlayed": None}, "firstSession": {"idx": 1, "durationS": 5}}}
        for k, (played, joined) in enumerate(days):
            own = json.loads(json.dumps(first))
            own["METRICS"]["sessions"] |= {"daysPlayed": played, "firstJoinDate": joined and int(joined.timestamp())}
            yield entry(f"DATA/{11111 + k}", "1", own, ts(9))

    agreed = build_tables(spark, list(rows((1, ts(1)), (None, ts(2)), (5, ts(8)), (5, None))))
    assert [(r.returned, r.p_return) for r in retention.return_prediction(agreed).orderBy("user_id").collect()] == [(False, 0.0), (False, 0.0), (None, 0.0), (None, 0.0)]
    unknown = build_tables(spark, list(rows((5, ts(8)))))
    assert [(r.returned, r.p_return) for r in retention.return_prediction(unknown).collect()] == [(None, 0.5)]


def history_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


def test_audit_by_hand(spark):
    cheat = {
        "STATS": {"aggregate": {"arrowsHit": 5, "arrowsFired": 4, "headshots": 5, "wins": 3, "losses": 3, "matchesPlayed": 5}},
        "METRICS": {"sessions": {"totalPlaytime": 90_000, "firstJoinDate": int(ts(1).timestamp()), "daysPlayed": 3}, "monetization": {"purchaseLog": [{"pid": 1}, {"pid": 2}, 7], "robuxPurchases": 1}},
        "INVENTORY": {"equipment": {"a": {}}, "equipped": {"Bow": "a", "Axe": "A", "Spear": 7}},
    }
    rows = [entry("DATA/11111", "1", cheat, ts(2)), entry("DATA/11111", "2", "null", ts(9)), entry("DATA/22222", "1", {"x": 1}, ts(2))]
    got = {r.rule: (r.user_id, r.observed, r.allowed) for r in audit.audit_saves(build_tables(spark, rows)).collect()}
    want = {"playtime": (90_000, 86_400), "slots": (2, 0), "hits": (5, 4), "results": (6, 5), "days": (3, 2), "receipts": (2, 1)}
    assert got == {k: (11111, *v) for k, v in want.items()}


def test_absurd_counts_do_not_stop_the_build(spark):
    chests = {"METRICS": {"monetization": {"chestOpens": {"a": 9 * 10**18, "b": 9 * 10**18, "c": "x"}}}}
    rows = [entry("DATA/11111", "1", chests, ts(1)), entry("DATA/22222", "1", {"METRICS": {"monetization": {"chestOpens": {"a": 2, "b": None, "c": True}}}}, ts(1))]
    got = {r.user_id: r.chest_opens_total for r in build_tables(spark, rows).players.collect()}
    assert got == {11111: None, 22222: 3}


def test_registration_reads_the_stored_table(spark, tmp_path):
    """An id stored by one run is known to the next, although it was never seen before the cutoff."""
    folder = str(tmp_path)
    cutoff = ts(5)

    def land(rows):
        entries_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/entries.parquet")
        return {r.user_id: (r.is_new, r.discovered_at.day) for r in jobs.register_discovered(spark, folder, cutoff).collect()}

    spark.createDataFrame([(11111, "a", "A")], "user_id bigint, username string, display_name string").write.parquet(f"{folder}/users.parquet")
    first = land([entry("DATA/11111", "1", {"x": 1}, ts(1)), entry("DATA/11111", "2", {"x": 1}, ts(6)), entry("DATA/22222", None, None, ts(7))])
    assert first == {11111: (False, 1), 22222: (True, 7)}
    assert land([entry("DATA/33333", "1", {"x": 1}, ts(6))]) == {11111: (False, 1), 22222: (False, 7), 33333: (True, 6)}
