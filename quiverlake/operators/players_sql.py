"""Reference SQL (DuckDB dialect) for the players table and the clean cohort.

``PLAYERS_CTE`` defines ``players`` (one row per discovered player with
bookkeeping, directory names and all flattened columns) and ``clean`` (the
clean view) from the landed ``entries`` and ``users`` views. JSON paths come
from the shared column map; the coercion rules are DuckDB expressions written
independently of the Spark shredder.
"""

from quiverlake.operators.shred_sql import (
    LATEST_OK_SAVES_SQL,
    _double,
    _int,
    _text,
    _truthy,
    _ts,
)
from quiverlake.schemas import PLAYER_COLUMNS
from quiverlake.sources.landed_sql import CLASSIFY_FETCH_SQL, DISCOVER_PLAYERS_SQL


def _column(col) -> str:
    j = f"json_extract(s.data, '{col.path}')" if col.path.startswith("$") else None
    rule = col.rule
    if rule == "int":
        return _int(j, "INTEGER")
    if rule == "bigint":
        return _int(j)
    if rule == "double":
        return _double(j)
    if rule == "ts":
        return _ts(j)
    if rule == "date":
        return f"CAST({_ts(j)} AT TIME ZONE 'UTC' AS DATE)"
    if rule == "truthy":
        return _truthy(j)
    if rule == "histogram":
        cells = ", ".join(
            f"coalesce({_int(f'json_extract({j}, {chr(39)}$[{i}]{chr(39)})', 'INTEGER')}, 0)" for i in range(6)
        )
        return f"(CASE WHEN json_type({j}) = 'ARRAY' THEN [{cells}] ELSE [0, 0, 0, 0, 0, 0] END)"
    if rule == "map_size":
        return f"(CASE WHEN json_type({j}) = 'OBJECT' THEN CAST(len(json_keys({j})) AS INTEGER) ELSE 0 END)"
    if rule == "map_int_sum":
        return (
            f"(CASE WHEN json_type({j}) = 'OBJECT' THEN (SELECT TRY_CAST(coalesce(sum(coalesce({_int('e.value')}, 0)), 0)"
            f" AS INTEGER) FROM json_each({j}) e) ELSE 0 END)"
        )
    if rule == "loadout":
        inst = f"json_extract(s.data, '$.INVENTORY.equipped.{col.path}')"
        equipment = "json_extract(s.data, '$.INVENTORY.equipment')"
        return (
            f"(CASE WHEN json_type({inst}) = 'VARCHAR' AND json_type({equipment}) = 'OBJECT' THEN ("
            f"SELECT {_text('json_extract(e.value, ' + chr(39) + '$.item_id' + chr(39) + ')')} FROM json_each({equipment}) e"
            f" WHERE e.type = 'OBJECT' AND e.key = json_extract_string({inst}, '$')) END)"
        )
    raise ValueError(rule)


_FLAT = ",\n       ".join(
    f"CASE WHEN s.data IS NOT NULL THEN {_column(c)} END AS {c.name}" for c in PLAYER_COLUMNS
)

PLAYERS_CTE = f"""
last_attempt AS (
    SELECT user_id, max(fetched_at) AS last_fetched_at, arg_max(status, fetched_at) AS status
    FROM ({CLASSIFY_FETCH_SQL}) a
    GROUP BY user_id
),
saves AS ({LATEST_OK_SAVES_SQL}),
players AS (
    SELECT d.user_id,
           CASE WHEN l.user_id IS NOT NULL THEN u.username END AS username,
           CASE WHEN l.user_id IS NOT NULL THEN u.display_name END AS display_name,
           d.discovered_at, l.last_fetched_at, l.status,
       {_FLAT},
           s.data
    FROM ({DISCOVER_PLAYERS_SQL}) d
    LEFT JOIN last_attempt l ON l.user_id = d.user_id
    LEFT JOIN saves s ON s.user_id = d.user_id
    LEFT JOIN users u ON u.user_id = d.user_id
),
clean AS (
    SELECT * FROM players
    WHERE status = 'ok' AND coalesce(playtime_seconds, 0) < 864000000
),
export_close AS (
    SELECT (date_trunc('day', max(fetched_at) AT TIME ZONE 'UTC') + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS as_of
    FROM entries
)
"""

UPSERT_PLAYERS_SQL = f"""
WITH {PLAYERS_CTE}
SELECT * EXCLUDE (data) FROM players
"""

PLAYERS_SQL = {"upsert_players": UPSERT_PLAYERS_SQL}
