"""Cohort analytics on small hand-built populations."""

import datetime as dt

import pytest

from conftest import UTC, build_tables, entry, ts
from quiverlake.operators.cohort import Cohort, cohort_child_rows, cohort_players, players_clean
from quiverlake.plans import combat, engagement, ftue, overview


def psave(playtime=None, wins=None, matches=None, pvp=None, last_join=None, join=None, **extra):
    sessions = {}
    if playtime is not None:
        sessions["totalPlaytime"] = playtime
    if last_join is not None:
        sessions["lastJoinDate"] = last_join
    if join is not None:
        sessions["firstJoinDate"] = join
    agg = {}
    if wins is not None:
        agg["wins"] = wins
    if matches is not None:
        agg["matchesPlayed"] = matches
    out = {"STATS": {"aggregate": agg, "perMode": {"pvp": {"matchesPlayed": pvp}} if pvp is not None else {}},
           "METRICS": {"sessions": sessions, **extra.get("metrics", {})}, "INVENTORY": extra.get("inventory", {})}
    out["X"] = 1
    return out


def population(spark, saves, export_close=ts(16)):
    rows = [entry(f"DATA/{100000 + i}", "1", s, ts(1)) for i, s in enumerate(saves)]
    return build_tables(spark, rows, export_close=export_close)


@pytest.fixture(scope="module")
def five(spark):
    """wins NULL, 0, 1, 2, 10 (ids 100000..100004)."""
    return population(spark, [psave(wins=w) for w in (None, 0, 1, 2, 10)])


def test_metric_percentiles_example(five):
    r = combat.metric_percentiles(five, "wins").first()
    assert (r.p_min, r.p25, r.p50, r.p75, r.p_max) == (1.0, 1.5, 2.0, 6.0, 10.0)
    assert r.avg == pytest.approx(13 / 3)


def test_metric_percentiles_empty_and_bad_metric(five):
    r = combat.metric_percentiles(five, "wins", Cohort(min_matches=99)).first()
    assert tuple(r) == (0.0,) * 9
    with pytest.raises(ValueError):
        combat.metric_percentiles(five, "data")


def test_approx_percentiles_are_present_values(five):
    r = combat.approx_metric_percentiles(five, "wins").first()
    assert {r.p10, r.p25, r.p50, r.p75, r.p90, r.p99} <= {1.0, 2.0, 10.0}
    assert (r.p_min, r.p_max) == (1.0, 10.0)


def test_player_percentile_example(spark, five):
    ids = spark.createDataFrame([(100003,), (100000,), (424242,), (100003,)], "user_id bigint")
    got = {r.user_id: r.pct for r in engagement.player_percentile(five, ids, "wins").collect()}
    assert got == {100003: 75.0, 100000: 0.0, 424242: None}
    bad = {r.user_id: r.pct for r in engagement.player_percentile(five, ids, "losses").collect()}
    assert set(bad.values()) == {None}


def test_profile_percentiles_rows(spark, five):
    ids = spark.createDataFrame([(100004,)], "user_id bigint")
    rows = engagement.profile_percentiles(five, ids).collect()
    assert len(rows) == 8
    assert {r.metric: r.pct for r in rows}["wins"] == 100.0


def test_rank_matches_brute_force(spark):
    values = [None, 0, 0, 3, 3, 3, 7, 9, 9, 12] * 7 + [5]
    t = population(spark, [psave(wins=w) for w in values])
    ids = spark.createDataFrame([(100000 + i,) for i in range(len(values))], "user_id bigint")
    got = {r.user_id: r.pct for r in engagement.player_percentile(t, ids, "wins").collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        want = 0.0 if v is None else 100.0 * sum(1 for x in present if x <= v) / len(present)
        assert got[100000 + i] == pytest.approx(want)


def test_playtime_survival_example(spark):
    t = population(spark, [psave(playtime=p) for p in (None, 30, 59, 60)])
    rows = {r.seconds: r for r in engagement.playtime_survival(t).collect()}
    assert len(rows) == 19
    assert [rows[s].remaining for s in (0, 30, 60, 90)] == [4, 3, 1, 0]
    assert rows[30].pct == 75.0 and rows[90].minutes == 1.5
    remaining = [rows[s].remaining for s in sorted(rows)]
    assert remaining == sorted(remaining, reverse=True)


def test_clean_view_and_cohort_playtime_bounds(spark):
    t = population(spark, [psave(playtime=p) for p in (None, 863999999, 864000000, 3600, 3601)])
    clean = {r.user_id for r in players_clean(t.players).collect()}
    assert clean == {100000, 100001, 100003, 100004}
    c = {r.user_id for r in cohort_players(t.players, t.screen_opens, Cohort(max_playtime_h=1)).collect()}
    assert c == {100003}


def test_activity_boundary_is_exclusive(spark):
    as_of = ts(16)
    week = int((as_of - dt.timedelta(days=7)).timestamp())
    t = population(spark, [psave(last_join=week), psave(last_join=week + 1)], export_close=as_of)
    r = overview.kpi_summary(t).first()
    assert (r.active_7d, r.active_1d, r.cohort_n) == (1, 0, 2)


def test_funnel_rounds_half_to_even(spark):
    saves = [psave(wins=1)] + [psave(wins=0)] * 15
    rows = {r.step: r for r in overview.match_funnel(population(spark, saves)).collect()}
    assert rows["1 win"].n == 1 and rows["1 win"].pct == 6.2


def test_top_players_ties_by_id(spark):
    t = population(spark, [psave(wins=w) for w in (5, 9, 5, None, 9)])
    assert [r.user_id for r in combat.top_players(t, "wins", 3).collect()] == [100001, 100004, 100000]


def test_player_search_wildcards_and_case(spark):
    rows = [entry(f"DATA/{100000 + i}", "1", psave(playtime=p), ts(1)) for i, p in enumerate((10, 20, 30))]
    users = [(100000, "Zoë_X", None), (100001, "zoe", "ZOËY"), (100002, None, None)]
    t = build_tables(spark, rows, users, ts(16))
    assert [r.user_id for r in engagement.player_search(t, "zoË").collect()] == [100001, 100000]
    assert [r.user_id for r in engagement.player_search(t, "z%x").collect()] == [100000]
    assert [r.user_id for r in engagement.player_search(t, "100002").collect()] == [100002]
    assert engagement.player_search(t, "").count() == 3


def test_opened_inventory_term(spark):
    screens = {"engagement": {"screenOpens": {"Inventory": None}}}
    other = {"engagement": {"screenOpens": {"inventory": 3}}}
    t = population(spark, [psave(playtime=5, metrics=screens), psave(playtime=5, metrics=other)])
    c = {r.user_id for r in cohort_players(t.players, t.screen_opens, Cohort(opened_inventory=True)).collect()}
    assert c == {100000}
    stages = {r.stage: r.n for r in ftue.ftue_reach_funnel(t).collect()}
    assert stages["Opened inventory"] == 1 and stages["Joined"] == 2


def test_daily_windows(spark):
    as_of = dt.datetime(2026, 6, 16, tzinfo=UTC)

    def day(d):
        return int(dt.datetime(2026, 6, d, 12, tzinfo=UTC).timestamp())

    t = population(spark, [psave(join=day(d), last_join=day(d)) for d in (1, 2, 3, 20)], export_close=as_of)
    signups = [r.day.day for r in overview.daily_signups(t, days=14).collect()]
    assert signups == [3, 20]
    # Activity compares instants: June 2 12:00 is after June 16 minus 14 days.
    active = [r.day.day for r in overview.daily_active(t, days=14).collect()]
    assert active == [2, 3, 20]
