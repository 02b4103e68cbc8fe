"""Table schemas and the column map that drives save flattening.

Landed inputs are read with explicit schemas (nothing is inferred). The
``players`` table has bookkeeping columns, 64 flattened columns described by
:data:`PLAYER_COLUMNS`, and the whole save as a VARIANT. Child tables are
described by :data:`CHILD_SCHEMAS`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("store_name", T.StringType()),
        T.StructField("entry_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("display_name", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("note", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

INPUT_SCHEMAS = {
    "entries": ENTRIES_SCHEMA,
    "users": USERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
}


@dataclass(frozen=True)
class SaveColumn:
    """One flattened column: its name, Spark SQL type, JSON path and rule.

    ``rule`` is one of ``int``, ``bigint``, ``double``, ``ts``, ``date``,
    ``truthy``, ``histogram``, ``map_size``, ``map_int_sum`` or ``loadout``.
    ``later`` marks columns added after the first table version; older
    snapshots lack them until a refetch.
    """

    name: str
    sql_type: str
    path: str
    rule: str
    later: bool = False


def _c(name, sql_type, path, rule, later=False):
    return SaveColumn(name, sql_type, path, rule, later)


# Column map of the players table, in table order.
PLAYER_COLUMNS: tuple[SaveColumn, ...] = (
    _c("coins", "bigint", "$.INVENTORY.currencies.coins", "bigint"),
    _c("crystals", "bigint", "$.INVENTORY.currencies.crystals", "bigint"),
    _c("equipped_bow", "string", "Bow", "loadout"),
    _c("equipped_axe", "string", "Axe", "loadout"),
    _c("equipped_spear", "string", "Spear", "loadout"),
    _c("items_owned", "int", "$.INVENTORY.equipment", "map_size"),
    _c("wins", "int", "$.STATS.aggregate.wins", "int"),
    _c("losses", "int", "$.STATS.aggregate.losses", "int"),
    _c("matches_played", "int", "$.STATS.aggregate.matchesPlayed", "int"),
    _c("arrows_fired", "bigint", "$.STATS.aggregate.arrowsFired", "bigint"),
    _c("arrows_hit", "bigint", "$.STATS.aggregate.arrowsHit", "bigint"),
    _c("headshots", "bigint", "$.STATS.aggregate.headshots", "bigint"),
    _c("current_win_streak", "int", "$.STATS.aggregate.currentWinStreak", "int"),
    _c("longest_win_streak", "int", "$.STATS.aggregate.longestWinStreak", "int"),
    _c("bot_wins", "int", "$.STATS.perMode.bot.wins", "int"),
    _c("bot_losses", "int", "$.STATS.perMode.bot.losses", "int"),
    _c("bot_matches", "int", "$.STATS.perMode.bot.matchesPlayed", "int"),
    _c("pvp_wins", "int", "$.STATS.perMode.pvp.wins", "int"),
    _c("pvp_losses", "int", "$.STATS.perMode.pvp.losses", "int"),
    _c("pvp_matches", "int", "$.STATS.perMode.pvp.matchesPlayed", "int"),
    _c("lifetime_wins_for_chests", "int", "$.STATS.lifetimeWinsForChests", "int"),
    _c("playtime_seconds", "bigint", "$.METRICS.sessions.totalPlaytime", "bigint"),
    _c("sessions_count", "int", "$.METRICS.sessions.totalCount", "int"),
    _c("days_played", "int", "$.METRICS.sessions.daysPlayed", "int"),
    _c("longest_session_sec", "int", "$.METRICS.sessions.longestSession", "int"),
    _c("first_join_at", "timestamp", "$.METRICS.sessions.firstJoinDate", "ts"),
    _c("last_join_at", "timestamp", "$.METRICS.sessions.lastJoinDate", "ts"),
    _c("join_date", "date", "$.METRICS.sessions.firstJoinDate", "date"),
    _c("play_match_clicks", "int", "$.METRICS.clicks.playMatch", "int"),
    _c("play_match_successful", "int", "$.METRICS.clicks.playMatchSuccessful", "int"),
    _c("bot_match_clicks", "int", "$.METRICS.clicks.botMatch", "int"),
    _c("bot_match_successful", "int", "$.METRICS.clicks.botMatchSuccessful", "int"),
    _c("first_play_click_at", "int", "$.METRICS.clicks.firstPlayClickAt", "int"),
    _c("metrics_matches_played", "int", "$.METRICS.matches.played", "int"),
    _c("aim_count", "int", "$.METRICS.aim.count", "int"),
    _c("aim_tap_fires", "int", "$.METRICS.aim.tapFires", "int"),
    _c("aim_with_aim_shots", "int", "$.METRICS.aim.withAimShots", "int"),
    _c("shoot_delay_bot_count", "int", "$.METRICS.shootDelay.bot.count", "int"),
    _c("shoot_delay_pvp_count", "int", "$.METRICS.shootDelay.pvp.count", "int"),
    _c("load_count", "int", "$.METRICS.load.count", "int"),
    _c("load_last_ms", "int", "$.METRICS.load.lastMs", "int"),
    _c("daily_login_claims", "int", "$.METRICS.engagement.dailyLoginClaims", "int"),
    _c("daily_quest_claims", "int", "$.METRICS.engagement.dailyQuestClaims", "int"),
    _c("robux_purchases", "int", "$.METRICS.monetization.robuxPurchases", "int"),
    _c("chest_opens_total", "int", "$.METRICS.monetization.chestOpens", "map_int_sum"),
    _c("aim_buckets", "array<int>", "$.METRICS.aim.buckets", "histogram"),
    _c("shoot_delay_bot_buckets", "array<int>", "$.METRICS.shootDelay.bot.buckets", "histogram"),
    _c("shoot_delay_pvp_buckets", "array<int>", "$.METRICS.shootDelay.pvp.buckets", "histogram"),
    _c("match_length_buckets", "array<int>", "$.METRICS.matches.lengthBuckets", "histogram"),
    _c("load_buckets", "array<int>", "$.METRICS.load.buckets", "histogram"),
    # Columns added in a later table version.
    _c("players_on_leave", "int", "$.METRICS.sessions.playersOnLeave", "int", True),
    _c("first_any_click_at", "int", "$.METRICS.clicks.firstAnyClickAt", "int", True),
    _c("first_day_recorded", "boolean", "$.METRICS.firstDay.recorded", "truthy", True),
    _c("first_day_sessions", "int", "$.METRICS.firstDay.sessions", "int", True),
    _c("first_day_playtime_s", "int", "$.METRICS.firstDay.playtimeS", "int", True),
    _c("first_day_games_bot", "int", "$.METRICS.firstDay.gamesBot", "int", True),
    _c("first_day_games_pvp", "int", "$.METRICS.firstDay.gamesPvp", "int", True),
    _c("first_day_wins_bot", "int", "$.METRICS.firstDay.winsBot", "int", True),
    _c("first_day_wins_pvp", "int", "$.METRICS.firstDay.winsPvp", "int", True),
    _c("first_day_losses_bot", "int", "$.METRICS.firstDay.lossesBot", "int", True),
    _c("first_day_losses_pvp", "int", "$.METRICS.firstDay.lossesPvp", "int", True),
    _c("first_day_ties_bot", "int", "$.METRICS.firstDay.tiesBot", "int", True),
    _c("first_day_ties_pvp", "int", "$.METRICS.firstDay.tiesPvp", "int", True),
    _c("first_day_aim_time_s", "double", "$.METRICS.firstDay.aimTimeS", "double", True),
)

BOOKKEEPING_COLUMNS = (
    ("user_id", "bigint"),
    ("username", "string"),
    ("display_name", "string"),
    ("discovered_at", "timestamp"),
    ("last_fetched_at", "timestamp"),
    ("status", "string"),
)

# ``data_fetched_at`` records which attempt supplied ``data``; it lets a later
# batch be merged in any arrival order.
TRAILING_COLUMNS = (("data", "variant"), ("data_fetched_at", "timestamp"))

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "array<int>": T.ArrayType(T.IntegerType()),
    "variant": T.VariantType(),
}


def struct_of(columns) -> T.StructType:
    """A StructType from (name, sql type) pairs; no session needed."""
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in columns])


def ddl_columns(ddl: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in ddl.split(",")]


PLAYERS_DDL = ", ".join(
    [f"{n} {t}" for n, t in BOOKKEEPING_COLUMNS]
    + [f"{c.name} {c.sql_type}" for c in PLAYER_COLUMNS]
    + [f"{n} {t}" for n, t in TRAILING_COLUMNS]
)
PLAYERS_SCHEMA = struct_of(ddl_columns(PLAYERS_DDL))
PLAYER_COLUMN_NAMES = tuple(f.name for f in PLAYERS_SCHEMA.fields)
BOOKKEEPING_NAMES = tuple(n for n, _ in BOOKKEEPING_COLUMNS)

# Child tables: (DDL, key columns).
CHILD_SCHEMAS = {
    "player_equipment": (
        "user_id bigint, instance_id string, item_id string, level int, rank int, "
        "dupes int, acquired_at timestamp, equipped_slot string",
        ("user_id", "instance_id"),
    ),
    "player_screen_opens": ("user_id bigint, screen string, opens int", ("user_id", "screen")),
    "player_purchases": (
        "user_id bigint, purchase_ix int, product_id string, grant_key string, "
        "purchased_at timestamp",
        ("user_id", "purchase_ix"),
    ),
    "player_sessions": (
        "user_id bigint, idx int, ts timestamp, since_first int, duration_s int, "
        "clicked_play boolean, games_bot int, games_pvp int, wins_bot int, wins_pvp int, "
        "losses_bot int, losses_pvp int, ties_bot int, ties_pvp int, aim_time_s double, "
        "aim_shots int, ended_after_loss boolean, last_result int, opp_power_sum bigint, "
        "opp_power_n int, my_power_sum bigint, my_power_n int, last_map string, "
        "loss_streak_at_leave int, left_mid_match boolean, players_on_leave int",
        ("user_id", "idx"),
    ),
    "player_matches": (
        "user_id bigint, idx int, session_idx int, ts timestamp, mode string, map string, "
        "duration_s int, opp_power int, my_power int, result int",
        ("user_id", "idx"),
    ),
}

TABLE_NAMES = ("players",) + tuple(CHILD_SCHEMAS)

# Short child names used when the five child tables are reported together.
CHILD_SHORT_NAMES = {
    "player_equipment": "equipment",
    "player_screen_opens": "screen_opens",
    "player_purchases": "purchases",
    "player_sessions": "sessions",
    "player_matches": "matches",
}
