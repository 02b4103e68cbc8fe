"""Shredding one deliberately messy save, and the coercion rules on odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import build_tables, entry, ts
from quiverlake.functions.coerce import histogram, int_rule, double_rule, truthy, ts_rule
from quiverlake.operators.cohort import cohort_opened_inventory

# A made-up save that exercises every tolerant rule at once.
MESSY_SAVE = {
    "INVENTORY": {
        "currencies": {"coins": "120", "crystals": 3.9},
        "equipment": {"a": {"item_id": "oak", "level": 2, "acquiredAt": 0}, "b": False},
        "equipped": {"Bow": "a", "Axe": "gone"},
    },
    "STATS": {"aggregate": {"wins": True, "losses": "3.9", "matchesPlayed": 4}, "perMode": []},
    "METRICS": {
        "sessions": {"totalPlaytime": 300, "firstJoinDate": 1704067200, "lastJoinDate": 1704067200000},
        "aim": {"buckets": [1, "2", None, 3.9]},
        "firstDay": {"recorded": "false"},
        "engagement": {"screenOpens": {"Inventory": 0, "Shop": "x"}},
        "monetization": {"chestOpens": {"Small": 2, "Event": 5}, "purchaseLog": [{"pid": 7}, False, {}]},
        "firstSession": False,
        "first7Days": [{"idx": 2, "durationS": 60, "gamesBot": 1}, {"durationS": 5}],
        "recentSessions": [{"idx": "2", "durationS": 999}, {"idx": 3, "lastMap": ""}],
        "matchLog": [{"idx": 4, "result": -1, "mode": ""}, {"idx": 4, "result": 1}, 9],
    },
}

UID = 123456


@pytest.fixture(scope="module")
def messy(spark):
    return build_tables(spark, [entry(f"DATA/{UID}", "1", MESSY_SAVE, ts(1))], [(UID, "kit", None)], ts(16))


def test_scalars_and_times(messy):
    p = messy.players.collect()[0]
    assert p.status == "ok"
    assert (p.coins, p.crystals, p.wins, p.losses, p.pvp_matches) == (120, 3, 1, None, None)
    assert p.first_day_recorded is True
    assert p.join_date == dt.date(2024, 1, 1)
    assert p.last_join_at is None
    assert (p.items_owned, p.equipped_bow, p.equipped_axe, p.chest_opens_total) == (2, "oak", None, 7)


def test_histograms(messy):
    p = messy.players.collect()[0]
    assert p.aim_buckets == [1, 2, 0, 3, 0, 0]
    for col in ("match_length_buckets", "shoot_delay_bot_buckets", "shoot_delay_pvp_buckets", "load_buckets"):
        assert p[col] == [0] * 6


def test_children(messy):
    eq = [tuple(r) for r in messy.equipment.select("instance_id", "equipped_slot", "acquired_at").collect()]
    assert eq == [("a", "Bow", None)]
    screens = sorted(tuple(r) for r in messy.screen_opens.select("screen", "opens").collect())
    assert screens == [("Inventory", 0), ("Shop", None)]
    buys = sorted(tuple(r) for r in messy.purchases.select("purchase_ix", "product_id").collect())
    assert buys == [(0, "7"), (2, None)]
    sessions = {r.idx: r for r in messy.sessions.collect()}
    assert sorted(sessions) == [2, 3]
    assert sessions[2].duration_s == 60 and sessions[3].last_map is None
    assert all(not (r.clicked_play or r.ended_after_loss or r.left_mid_match) for r in sessions.values())
    matches = [tuple(r) for r in messy.matches.select("idx", "result", "mode").collect()]
    assert matches == [(4, -1, None)]


def _one(spark, expr, value_json):
    df = spark.createDataFrame([(value_json,)], "j string").select(
        F.try_parse_json(F.concat(F.lit('{"a":'), F.col("j"), F.lit("}"))).alias("v")
    )
    return df.select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("12", 12), ('" 12 "', 12), ('"+12"', 12), ('"-7"', -7), ("3.9", 3), ("-3.9", -3),
        ("true", 1), ("false", 0), ('"3.9"', None), ('"x"', None), ("[]", None), ("{}", None),
        ("null", None), ("9999999999", None), ("1e3", 1000),
    ],
)
def test_integer_rule(spark, raw, expected):
    assert _one(spark, lambda v: int_rule(v, "$.a"), raw) == expected


@pytest.mark.parametrize(
    "raw, expected", [("1.5", 1.5), ('"2.5"', 2.5), ("true", 1.0), ('"x"', None), ("[1]", None)]
)
def test_double_rule(spark, raw, expected):
    assert _one(spark, lambda v: double_rule(v, "$.a"), raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1704067200", dt.datetime(2024, 1, 1)),
        ('"1704067200"', dt.datetime(2024, 1, 1)),
        ("0", None), ("-5", None), ("1704067200000", None), ('"soon"', None), ("253402300800", None),
    ],
)
def test_timestamp_rule(spark, raw, expected):
    got = _one(spark, lambda v: ts_rule(v, "$.a"), raw)
    assert got == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("null", False), ("false", False), ("0", False), ("0.0", False), ('""', False), ("[]", False),
        ("{}", False), ("true", True), ('"false"', True), ('"x"', True), ("2", True), ("[0]", True),
        ('{"k":0}', True),
    ],
)
def test_truthiness(spark, raw, expected):
    assert _one(spark, lambda v: truthy(v, "$.a"), raw) is expected


def test_truthiness_missing_is_false(spark):
    assert _one(spark, lambda v: truthy(v, "$.missing"), "1") is False


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("[1,2,3,4,5,6,7]", [1, 2, 3, 4, 5, 6]),
        ('[1,"x",null,2.9]', [1, 0, 0, 2, 0, 0]),
        ('{"0":1}', [0] * 6),
        ("5", [0] * 6),
    ],
)
def test_histogram_rule(spark, raw, expected):
    assert _one(spark, lambda v: histogram(v, "$.a"), raw) == expected


def test_instance_in_two_slots_and_odd_logs(spark):
    # Made-up save: one instance equipped in two slots (and a numeric slot value),
    # a purchase log sent as an object, and a match log that is not a list.
    save = {
        "INVENTORY": {
            "equipment": {"x": {"item_id": 42}, "5": {"item_id": "five"}},
            "equipped": {"Spear": "x", "Bow": "x", "Zeta": "x", "Axe": 5},
        },
        "METRICS": {"monetization": {"purchaseLog": {"0": {"pid": "1"}}}, "matchLog": {"idx": 1}},
    }
    t = build_tables(spark, [entry("DATA/654321", "1", save, ts(1))])
    p = t.players.first()
    assert (p.equipped_bow, p.equipped_spear, p.equipped_axe) == ("42", "42", None)
    slots = {r.instance_id: r.equipped_slot for r in t.equipment.collect()}
    assert slots == {"x": "Zeta", "5": None}
    assert t.purchases.count() == 0 and t.matches.count() == 0
