"""Shared CTE block for the analytics reference SQL (DuckDB dialect).

``ALL_TABLES`` defines, from the landed views: ``players``, ``clean`` (the
clean view, which is the cohort when no cohort term is active),
``export_close`` (the default as_of: start of the UTC day after the latest
fetch), the five child tables, and ``openers`` (players with an ``Inventory``
screen row). Each analytic's reference statement is ``WITH`` + this block +
its own query, written next to the analytic's module.
"""

from quiverlake.operators.players_sql import PLAYERS_CTE
from quiverlake.operators.shred_sql import (
    EXPLODE_EQUIPMENT_SQL,
    EXPLODE_MATCHES_SQL,
    EXPLODE_PURCHASES_SQL,
    EXPLODE_SCREEN_OPENS_SQL,
    MERGE_SESSIONS_SQL,
)

ALL_TABLES = f"""{PLAYERS_CTE},
equipment AS ({EXPLODE_EQUIPMENT_SQL}),
screen_opens AS ({EXPLODE_SCREEN_OPENS_SQL}),
purchases AS ({EXPLODE_PURCHASES_SQL}),
sessions AS ({MERGE_SESSIONS_SQL}),
matches AS ({EXPLODE_MATCHES_SQL}),
openers AS (SELECT DISTINCT user_id FROM screen_opens WHERE screen = 'Inventory'),
first_sessions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT x.*, row_number() OVER (PARTITION BY x.user_id ORDER BY x.idx) AS rn
        FROM sessions x WHERE x.user_id IN (SELECT user_id FROM clean)
    ) WHERE rn = 1
),
first_matches AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT x.*, row_number() OVER (PARTITION BY x.user_id ORDER BY x.idx) AS rn
        FROM matches x WHERE x.user_id IN (SELECT user_id FROM clean)
    ) WHERE rn = 1
)"""


def with_tables(query: str) -> str:
    return f"WITH {ALL_TABLES}\n{query}"
