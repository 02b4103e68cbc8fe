"""Every cohort analytic against a direct version in plain Python, over a small export with odd rows.

The six stored tables are read into lists; each query's result is then worked out row by row from its
definition, for four cohorts, one of which nobody is in.
"""

import datetime as dt
import os
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from quiverlake import jobs
from quiverlake.operators.cohort import NO_COHORT, Cohort
from quiverlake.plans import combat, engagement
from quiverlake.plans.dashboard import materialise_dashboard

AS_OF = dt.datetime(2026, 6, 16, tzinfo=dt.timezone.utc)
COHORTS = {
    "all": NO_COHORT,
    "fighters": Cohort(join_from=dt.date(2026, 2, 1), join_to=dt.date(2026, 5, 31), min_matches=3, played_pvp=True),
    "openers": Cohort(min_playtime_min=5, max_playtime_h=40, opened_inventory=True),
    "nobody": Cohort(min_matches=10**9),
}


class Export:
    """The stored tables as lists of rows."""

    def __init__(self, spark, folder):
        self.tables = jobs.tables(spark, folder)
        self.watchlist = jobs.read(spark, folder, "watchlist")
        self.players = self.tables.players.drop("data").collect()
        for name in ("equipment", "screen_opens", "purchases", "sessions", "matches"):
            setattr(self, name, self.tables.child(name).collect())
        self.openers = {r.user_id for r in self.screen_opens if r.screen == "Inventory"}
        self.asked = {r.user_id for r in self.watchlist.collect()}

    def clean(self):
        return [p for p in self.players if p.status == "ok" and (p.playtime_seconds or 0) < 864_000_000]

    def members(self, c):
        def fits(p):
            return (
                (not c.join_from or p.join_date and p.join_date >= c.join_from)
                and (not c.join_to or p.join_date and p.join_date <= c.join_to)
                and (not c.min_playtime_min or p.playtime_seconds is not None and p.playtime_seconds >= 60 * c.min_playtime_min)
                and (not c.max_playtime_h or p.playtime_seconds is not None and p.playtime_seconds <= 3600 * c.max_playtime_h)
                and (not c.min_matches or (p.matches_played or 0) >= c.min_matches)
                and (not c.played_pvp or (p.pvp_matches or 0) > 0)
                and (not c.opened_inventory or p.user_id in self.openers)
            )

        return [p for p in self.clean() if fits(p)]

    def rows(self, name, c, always=False):
        """Child rows of cohort members; without a cohort those of all players, unless ``always``."""
        ids = {p.user_id for p in self.members(c)}
        return [r for r in getattr(self, name) if r.user_id in ids or c is NO_COHORT and not always]

    def first(self, name, c):
        found = {}
        for r in self.rows(name, c, always=True):
            if r.user_id not in found or r.idx < found[r.user_id].idx:
                found[r.user_id] = r
        return found


@pytest.fixture(scope="module")
def export(spark, data_dir):
    return Export(spark, os.path.join(data_dir, "odd"))


def total(values):
    return sum(v for v in values if v is not None)


def mean(values, empty=None):
    found = [v for v in values if v is not None]
    return fmean(found) if found else empty


def quantile(values, q, empty=None):
    found = [v for v in values if v is not None]
    return float(np.percentile(found, q)) if found else empty


def positive(rows, name):
    return [getattr(r, name) for r in rows if (getattr(r, name) or 0) > 0]


def plus(a, b):
    return None if a is None or b is None else a + b


def groups(rows, key):
    found = defaultdict(list)
    for r in rows:
        found[key(r)].append(r)
    return found


def name_of(p):
    return next(x for x in (p.username, p.display_name, str(p.user_id)) if x is not None)


def share(part, whole):
    return 100 * part / whole if part is not None and (whole or 0) > 0 else None


def kpis(e, c):
    rows, since = e.members(c), lambda **age: (AS_OF - dt.timedelta(**age)).replace(tzinfo=None)
    count = lambda f, least: sum((getattr(p, f) or 0) >= least for p in rows)
    active = lambda **age: sum(p.last_join_at is not None and p.last_join_at > since(**age) for p in rows)
    sums = [total(getattr(p, f) for p in rows) for f in ("matches_played", "wins", "arrows_fired", "arrows_hit", "coins", "robux_purchases", "playtime_seconds")]
    time, matches = positive(rows, "playtime_seconds"), positive(rows, "matches_played")
    return (
        len(e.players), sum(p.status == "ok" for p in e.players), len(e.clean()), len(rows),
        count("matches_played", 1), count("matches_played", 5), count("wins", 1), count("pvp_matches", 1), count("robux_purchases", 1),
        active(days=7), active(hours=24), *sums, mean(time, 0), quantile(time, 50, 0), mean(matches, 0), quantile(matches, 50, 0),
    )


def aims(e, c):
    rows = e.members(c)
    return (*(total(getattr(p, f) for p in rows) for f in ("aim_count", "aim_tap_fires", "aim_with_aim_shots")), len(positive(rows, "aim_count")))


def ratios(e, c):
    k, (shots, taps, aimed, _) = kpis(e, c), aims(e, c)
    n = max(k[3], 1)
    return [(100 * k[9] / n, 100 * k[10] / n, 100 * k[8] / n, share(k[14], k[13]) or 0, share(taps, shots), share(aimed, shots))]


def modes(e, c):
    rows = e.members(c)
    return [(label, *(total(getattr(p, f"{m}_{f}") for p in rows) for f in ("matches", "wins", "losses"))) for label, m in (("Bot", "bot"), ("PvP", "pvp"))]


def clicks(e, c):
    rows = e.members(c)
    return [(label, *(total(getattr(p, f"{m}_match_{f}") for p in rows) for f in ("clicks", "successful"))) for label, m in (("PvP", "play"), ("Bot", "bot"))]


FIGHT = ("wins", "losses", "matches_played", "arrows_fired", "arrows_hit", "headshots", "current_win_streak", "longest_win_streak", "bot_matches", "pvp_matches", "pvp_wins", "pvp_losses", "playtime_seconds")


def fights(e, c):
    return [
        (p.user_id, name_of(p), *(getattr(p, f) or 0 for f in FIGHT), share(p.arrows_hit, p.arrows_fired), share(p.wins, p.matches_played))
        for p in e.members(c)
    ]


def loads(e, c):
    rows = e.members(c)
    last = positive(rows, "load_last_ms")
    return [(len(positive(rows, "load_count")), total(p.load_count for p in rows), mean(last, 0), quantile(last, 50, 0), quantile(last, 90, 0))]


def money(e, c):
    rows = e.members(c)
    paid = positive(rows, "robux_purchases")
    return [(len(rows), len(paid), total(p.robux_purchases for p in rows), total(p.chest_opens_total for p in rows), mean(paid, 0))]


def buyers(e, c):
    rows = sorted((p for p in e.members(c) if (p.robux_purchases or 0) > 0), key=lambda p: (-p.robux_purchases, p.user_id))
    return [(p.user_id, name_of(p), p.robux_purchases, p.chest_opens_total or 0, p.playtime_seconds or 0) for p in rows[:7]]


def chests(e, c):
    rows = e.members(c)
    wins = positive(rows, "lifetime_wins_for_chests")
    return [(len(rows), len(wins), mean(wins, 0), quantile(wins, 50, 0), max((p.lifetime_wins_for_chests for p in rows if p.lifetime_wins_for_chests is not None), default=0))]


def products(e, c):
    found = []
    for product, rows in groups(e.rows("purchases", c), lambda r: r.product_id).items():
        times = [r.purchased_at for r in rows if r.purchased_at]
        found.append((product, len(rows), len({r.user_id for r in rows}), min(times, default=None), max(times, default=None)))
    found.sort(key=lambda r: (-r[1], r[0] is not None, r[0]))
    return [("(unknown)" if r[0] is None else r[0], *r[1:]) for r in found]


def screens(e, c):
    found = groups(e.rows("screen_opens", c), lambda r: r.screen).items()
    return [(s, total(r.opens for r in rows) if any(r.opens is not None for r in rows) else None, len(rows), mean(r.opens for r in rows)) for s, rows in found]


def signups(e, c):
    start = AS_OF.date() - dt.timedelta(days=60)
    found = groups((p for p in e.members(c) if p.join_date and p.join_date > start), lambda p: p.join_date).items()
    return [(day, len(rows), sum((p.days_played or 0) >= 2 for p in rows), sum((p.matches_played or 0) >= 1 for p in rows)) for day, rows in found]


def first_days(e, c):
    rows = [p for p in e.members(c) if p.first_day_recorded]
    return [(
        len(rows), mean(p.first_day_playtime_s for p in rows), mean(p.first_day_sessions for p in rows),
        mean(plus(p.first_day_games_bot, p.first_day_games_pvp) for p in rows), mean(plus(p.first_day_wins_bot, p.first_day_wins_pvp) for p in rows),
    )]


def first_sessions(e, c):
    rows = list(e.first("sessions", c).values())
    games = [plus(r.games_bot, r.games_pvp) for r in rows]
    part = lambda test: 100 * sum(map(bool, map(test, rows))) / len(rows) if rows else None
    return [(
        len(rows), mean(r.duration_s for r in rows), quantile((r.duration_s for r in rows), 50), mean(games), quantile(games, 50),
        part(lambda r: (r.games_pvp or 0) > 0), part(lambda r: (plus(r.wins_bot, r.wins_pvp) or 0) > 0), part(lambda r: r.ended_after_loss), part(lambda r: r.left_mid_match),
        mean(r.aim_shots for r in rows), mean(r.players_on_leave for r in rows),
    )]


def stayers(e, c):
    def group(p):
        return "Stayers (≥2 days)" if (p.days_played or 0) >= 2 else "One-and-done" if (p.sessions_count or 0) <= 1 else "Same-day returners"

    first, found = e.first("sessions", c), []
    for name, rows in groups(e.members(c), group).items():
        part = lambda test: 100 * sum(map(bool, map(test, rows))) / len(rows)
        own = [first[p.user_id] for p in rows if p.user_id in first]
        found.append((
            name, len(rows), mean(p.playtime_seconds or 0 for p in rows), mean(p.matches_played or 0 for p in rows),
            part(lambda p: (p.pvp_matches or 0) > 0), part(lambda p: (p.wins or 0) > 0), part(lambda p: p.user_id in e.openers), part(lambda p: (p.chest_opens_total or 0) > 0),
            mean((r.duration_s for r in own), 0), mean((plus(r.games_bot, r.games_pvp) for r in own), 0),
        ))
    return found


def early(e, c):
    rows = [r for r in e.rows("matches", c, always=True) if r.idx <= 5 and (r.my_power or 0) > 0 and (r.opp_power or 0) > 0]
    return [
        (idx, mode, len(own), mean(r.my_power for r in own), mean(r.opp_power for r in own), mean(r.opp_power - r.my_power for r in own), 100 * sum(r.result == 1 for r in own) / len(own))
        for (idx, mode), own in groups(rows, lambda r: (r.idx, r.mode)).items()
    ]


def crowds(e, c):
    labels, found = ("1 (alone)", "2–4", "5–8", "9–12", "13–16", "17+"), []
    rows = [r for r in e.rows("sessions", c, always=True) if r.players_on_leave is not None and r.duration_s is not None]
    for place, own in groups(rows, lambda r: sum(r.players_on_leave > most for most in (1, 4, 8, 12, 16))).items():
        times = [r.duration_s for r in own]
        found.append((labels[place], place, len(own), mean(times), quantile(times, 50), mean(plus(r.games_bot, r.games_pvp) for r in own)))
    return found


def per_player(*fields):
    return lambda e, c: [(p.user_id, *(getattr(p, f) or 0 for f in fields)) for p in e.members(c)]


def percentiles(e, c):
    found = []
    for metric in combat.PERCENTILE_METRICS:
        v = positive(e.members(c), metric)
        found.append((metric, min(v, default=0), *(quantile(v, q, 0) for q in (10, 25, 50, 75, 90, 99)), max(v, default=0), mean(v, 0)))
    return found


def slots(slot):
    return lambda e, c: [(item, len(rows)) for item, rows in groups(e.members(c), lambda p: "none" if getattr(p, f"equipped_{slot}") is None else getattr(p, f"equipped_{slot}")).items()]


def assert_same_rows(got, want):
    """The same rows in any order; numbers may differ in their last digits."""

    def plain(rows):
        found = [tuple(float(x) if isinstance(x, (int, float)) else x for x in row) for row in rows]
        return sorted(found, key=lambda row: [f"{x:.6g}" if isinstance(x, float) else repr(x) for x in row])

    got, want = plain(got), plain(want)
    assert len(got) == len(want)
    for one, other in zip(got, want):
        assert len(one) == len(other)
        assert all(x == (pytest.approx(y, rel=1e-9) if isinstance(y, float) else y) for x, y in zip(one, other)), (one, other)


def test_rows_are_told_apart():
    assert_same_rows([(1, 0.3, None), (2, "a", 5)], [(2, "a", 5.0), (1, 0.1 + 0.2, None)])
    for other in ([(1, 0.3001)], [(1, None)], [(1, 0.3), (1, 0.3)]):
        with pytest.raises(AssertionError):
            assert_same_rows([(1, 0.3)], other)


def test_requested_players(export):
    t, asked = export.tables, export.asked
    full = engagement.player_full(t, export.watchlist)
    assert_same_rows(full.select("user_id", "status", "coins").collect(), [(p.user_id, p.status, p.coins) for p in export.clean() if p.user_id in asked])
    assert_same_rows(engagement.player_equipment(t, export.watchlist).select("user_id", "instance_id", "level").collect(), [(r.user_id, r.instance_id, r.level) for r in export.equipment if r.user_id in asked])
    assert_same_rows(engagement.player_screen_opens(t, export.watchlist).collect(), [tuple(r) for r in export.screen_opens if r.user_id in asked])


def test_dashboard_reports_one_instant(spark, export, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    products = jobs.read(spark, folder, "products")
    active = {}
    for day in (10, 16):
        out = str(tmp_path / str(day))
        written = {r.table_name for r in materialise_dashboard(spark, export.tables, products, out, as_of=AS_OF.replace(day=day)).collect()}
        assert {f"top_players__{m}" for m in combat.LEADERBOARD_METRICS} <= written and len(combat.LEADERBOARD_METRICS) == 17
        active[day] = spark.read.parquet(f"{out}/kpi_summary").first().active_7d
    late = lambda day: sum(p.last_join_at is not None and p.last_join_at > (AS_OF.replace(day=day) - dt.timedelta(days=7)).replace(tzinfo=None) for p in export.clean())
    assert active == {10: late(10), 16: late(16)} and active[10] != active[16]
