"""Reference SQL (DuckDB dialect) for the flattened players columns.

Written independently of the Spark shredder: it re-derives each player's
latest ``ok`` save from the landed ``entries`` view and applies the tolerant
coercion rules with DuckDB's JSON functions. Tests compare the Spark tables
with it.
"""

from quiverlake.sources.landed_sql import LATEST_SAVE_SQL

_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trimmed(j: str) -> str:
    """The text of a JSON string with all outer (ASCII and Unicode) white space removed."""
    return f"regexp_replace(json_extract_string({j}, '$'), '^{_WS}+|{_WS}+$', '', 'g')"


def _int(j: str, target: str = "BIGINT") -> str:
    """Integer rule on a JSON value: integers as is, booleans 0/1, other numbers
    truncated, signed digit strings parsed; else NULL; NULL outside the range."""
    s = _trimmed(j)
    return (
        f"(CASE json_type({j})"
        f" WHEN 'BIGINT' THEN TRY_CAST(json_extract_string({j}, '$') AS {target})"
        f" WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string({j}, '$') AS {target})"
        f" WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST({j} AS DOUBLE)) AS {target})"
        f" WHEN 'BOOLEAN' THEN CASE WHEN CAST({j} AS VARCHAR) = 'true' THEN 1 ELSE 0 END"
        f" WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {target}) END"
        f" END)"
    )


def _double(j: str) -> str:
    s = _trimmed(j)
    return (
        f"(CASE json_type({j})"
        f" WHEN 'BIGINT' THEN CAST({j} AS DOUBLE) WHEN 'UBIGINT' THEN CAST({j} AS DOUBLE)"
        f" WHEN 'DOUBLE' THEN CAST({j} AS DOUBLE)"
        f" WHEN 'BOOLEAN' THEN CASE WHEN CAST({j} AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END"
        f" WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        f" THEN TRY_CAST({s} AS DOUBLE) END"
        f" END)"
    )


def _ts(j: str) -> str:
    d = _double(j)
    return f"(CASE WHEN {d} > 0 AND {d} < 253402300800 THEN to_timestamp({d}) END)"


def _truthy(j: str) -> str:
    return (
        f"coalesce(CASE json_type({j})"
        f" WHEN 'NULL' THEN false"
        f" WHEN 'BOOLEAN' THEN CAST({j} AS VARCHAR) = 'true'"
        f" WHEN 'BIGINT' THEN CAST({j} AS DOUBLE) <> 0 WHEN 'UBIGINT' THEN CAST({j} AS DOUBLE) <> 0"
        f" WHEN 'DOUBLE' THEN CAST({j} AS DOUBLE) <> 0"
        f" WHEN 'VARCHAR' THEN json_extract_string({j}, '$') <> ''"
        f" WHEN 'ARRAY' THEN json_array_length({j}) > 0"
        f" WHEN 'OBJECT' THEN len(json_keys({j})) > 0"
        f" END, false)"
    )


def _at(path: str) -> str:
    return f"json_extract(s.data, '{path}')"


LATEST_OK_SAVES_SQL = f"""
WITH latest AS ({LATEST_SAVE_SQL}),
classified AS (
    SELECT user_id, fetched_at, payload,
           version IS NOT NULL AND payload IS NOT NULL AND coalesce(json_valid(payload), false)
               AND json_type(payload) = 'OBJECT' AND len(json_keys(payload)) > 0 AS is_ok
    FROM latest
)
SELECT user_id, CAST(arg_max(payload, fetched_at) AS JSON) AS data
FROM classified
WHERE is_ok
GROUP BY user_id
"""

_CHESTS = "json_extract(s.data, '$.METRICS.monetization.chestOpens')"

FLATTEN_PLAYERS_SQL = f"""
WITH s AS ({LATEST_OK_SAVES_SQL})
SELECT s.user_id,
       {_int(_at('$.INVENTORY.currencies.coins'))} AS coins,
       {_int(_at('$.INVENTORY.currencies.crystals'))} AS crystals,
       {_int(_at('$.STATS.aggregate.wins'), 'INTEGER')} AS wins,
       {_int(_at('$.STATS.aggregate.losses'), 'INTEGER')} AS losses,
       {_int(_at('$.METRICS.sessions.totalPlaytime'))} AS playtime_seconds,
       {_ts(_at('$.METRICS.sessions.firstJoinDate'))} AS first_join_at,
       CAST({_ts(_at('$.METRICS.sessions.firstJoinDate'))} AT TIME ZONE 'UTC' AS DATE) AS join_date,
       {_ts(_at('$.METRICS.sessions.lastJoinDate'))} AS last_join_at,
       CASE WHEN json_type({_at('$.INVENTORY.equipment')}) = 'OBJECT'
            THEN len(json_keys({_at('$.INVENTORY.equipment')})) ELSE 0 END AS items_owned,
       CASE WHEN json_type({_CHESTS}) = 'OBJECT'
            THEN (SELECT TRY_CAST(coalesce(sum(coalesce({_int('e.value')}, 0)), 0) AS INTEGER)
                  FROM json_each({_CHESTS}) e)
            ELSE 0 END AS chest_opens_total,
       {_truthy(_at('$.METRICS.firstDay.recorded'))} AS first_day_recorded
FROM s
"""

SHRED_SQL = {"flatten_players": FLATTEN_PLAYERS_SQL}


def _text(j: str) -> str:
    """Text of a JSON value: strings as stored, other scalars as their JSON text."""
    return f"(CASE WHEN json_type({j}) IS NULL OR json_type({j}) = 'NULL' THEN NULL ELSE json_extract_string({j}, '$') END)"


def _blank_null(expr: str) -> str:
    return f"nullif({expr}, '')"


def _field(cell: str, name: str) -> str:
    return f"json_extract({cell}, '$.{name}')"


EXPLODE_EQUIPMENT_SQL = f"""
WITH s AS ({LATEST_OK_SAVES_SQL}),
items AS (
    SELECT s.user_id, e.key AS instance_id, e.value AS item, json_extract(s.data, '$.INVENTORY.equipped') AS equipped
    FROM s, json_each(json_extract(s.data, '$.INVENTORY.equipment')) e
    WHERE json_type(s.data, '$.INVENTORY.equipment') = 'OBJECT' AND e.type = 'OBJECT'
)
SELECT user_id, instance_id,
       {_text(_field('item', 'item_id'))} AS item_id,
       {_int(_field('item', 'level'), 'INTEGER')} AS level,
       {_int(_field('item', 'rank'), 'INTEGER')} AS rank,
       {_int(_field('item', 'dupes'), 'INTEGER')} AS dupes,
       {_ts(_field('item', 'acquiredAt'))} AS acquired_at,
       CASE WHEN json_type(equipped) = 'OBJECT' THEN (
           SELECT max(q.key) FROM json_each(equipped) q
           WHERE q.type = 'VARCHAR' AND json_extract_string(q.value, '$') = instance_id
       ) END AS equipped_slot
FROM items
"""

EXPLODE_SCREEN_OPENS_SQL = f"""
WITH s AS ({LATEST_OK_SAVES_SQL})
SELECT s.user_id, e.key AS screen, {_int('e.value', 'INTEGER')} AS opens
FROM s, json_each(json_extract(s.data, '$.METRICS.engagement.screenOpens')) e
WHERE json_type(s.data, '$.METRICS.engagement.screenOpens') = 'OBJECT'
"""

EXPLODE_PURCHASES_SQL = f"""
WITH s AS ({LATEST_OK_SAVES_SQL})
SELECT s.user_id, CAST(e.key AS INTEGER) AS purchase_ix,
       {_text(_field('e.value', 'pid'))} AS product_id,
       {_text(_field('e.value', 'key'))} AS grant_key,
       {_ts(_field('e.value', 'ts'))} AS purchased_at
FROM s, json_each(json_extract(s.data, '$.METRICS.monetization.purchaseLog')) e
WHERE json_type(s.data, '$.METRICS.monetization.purchaseLog') = 'ARRAY' AND e.type = 'OBJECT'
"""

EXPLODE_MATCHES_SQL = f"""
WITH s AS ({LATEST_OK_SAVES_SQL}),
cells AS (
    SELECT s.user_id, CAST(e.key AS INTEGER) AS pos, e.value AS m,
           {_int(_field('e.value', 'idx'), 'INTEGER')} AS idx
    FROM s, json_each(json_extract(s.data, '$.METRICS.matchLog')) e
    WHERE json_type(s.data, '$.METRICS.matchLog') = 'ARRAY' AND e.type = 'OBJECT'
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, idx ORDER BY pos) AS rn
    FROM cells WHERE idx IS NOT NULL
)
SELECT user_id, idx,
       {_int(_field('m', 'sessionIdx'), 'INTEGER')} AS session_idx,
       {_ts(_field('m', 'ts'))} AS ts,
       {_blank_null(_text(_field('m', 'mode')))} AS mode,
       {_blank_null(_text(_field('m', 'map')))} AS map,
       {_int(_field('m', 'durationS'), 'INTEGER')} AS duration_s,
       {_int(_field('m', 'oppPower'), 'INTEGER')} AS opp_power,
       {_int(_field('m', 'myPower'), 'INTEGER')} AS my_power,
       {_int(_field('m', 'result'), 'INTEGER')} AS result
FROM firsts WHERE rn = 1
"""

_SESSION_INTS = (
    ("since_first", "sinceFirst"), ("duration_s", "durationS"), ("games_bot", "gamesBot"),
    ("games_pvp", "gamesPvp"), ("wins_bot", "winsBot"), ("wins_pvp", "winsPvp"),
    ("losses_bot", "lossesBot"), ("losses_pvp", "lossesPvp"), ("ties_bot", "tiesBot"),
    ("ties_pvp", "tiesPvp"), ("aim_shots", "aimShots"), ("last_result", "lastResult"),
    ("opp_power_n", "oppPowerN"), ("my_power_n", "myPowerN"),
    ("loss_streak_at_leave", "lossStreakAtLeave"), ("players_on_leave", "playersOnLeave"),
)

MERGE_SESSIONS_SQL = f"""
WITH s AS ({LATEST_OK_SAVES_SQL}),
cells AS (
    SELECT s.user_id, 0 AS src, 0 AS pos, json_extract(s.data, '$.METRICS.firstSession') AS c
    FROM s WHERE json_type(s.data, '$.METRICS.firstSession') = 'OBJECT'
    UNION ALL
    SELECT s.user_id, 1, CAST(e.key AS INTEGER), e.value
    FROM s, json_each(json_extract(s.data, '$.METRICS.first7Days')) e
    WHERE json_type(s.data, '$.METRICS.first7Days') = 'ARRAY' AND e.type = 'OBJECT'
    UNION ALL
    SELECT s.user_id, 2, CAST(e.key AS INTEGER), e.value
    FROM s, json_each(json_extract(s.data, '$.METRICS.recentSessions')) e
    WHERE json_type(s.data, '$.METRICS.recentSessions') = 'ARRAY' AND e.type = 'OBJECT'
),
keyed AS (SELECT *, {_int(_field('c', 'idx'), 'INTEGER')} AS idx FROM cells),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, idx ORDER BY src, pos) AS rn
    FROM keyed WHERE idx IS NOT NULL
)
SELECT user_id, idx,
       {_ts(_field('c', 'ts'))} AS ts,
       {", ".join(f"{_int(_field('c', f), 'INTEGER')} AS {n}" for n, f in _SESSION_INTS)},
       {_truthy(_field('c', 'clickedPlay'))} AS clicked_play,
       {_double(_field('c', 'aimTimeS'))} AS aim_time_s,
       {_truthy(_field('c', 'endedAfterLoss'))} AS ended_after_loss,
       {_int(_field('c', 'oppPowerSum'))} AS opp_power_sum,
       {_int(_field('c', 'myPowerSum'))} AS my_power_sum,
       {_blank_null(_text(_field('c', 'lastMap')))} AS last_map,
       {_truthy(_field('c', 'leftMidMatch'))} AS left_mid_match
FROM firsts WHERE rn = 1
"""

SHRED_SQL.update(
    {
        "explode_equipment": EXPLODE_EQUIPMENT_SQL,
        "explode_screen_opens": EXPLODE_SCREEN_OPENS_SQL,
        "explode_purchases": EXPLODE_PURCHASES_SQL,
        "explode_matches": EXPLODE_MATCHES_SQL,
        "merge_sessions": MERGE_SESSIONS_SQL,
    }
)
