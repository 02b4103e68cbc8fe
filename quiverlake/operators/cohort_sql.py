"""Reference SQL (DuckDB dialect) for the clean-player view.

A player is clean when their last fetch attempt was ``ok`` and their lifetime
playtime (NULL counted as 0) is below 864,000,000 seconds.
"""

from quiverlake.operators.shred_sql import LATEST_OK_SAVES_SQL, _at, _int
from quiverlake.sources.landed_sql import CLASSIFY_FETCH_SQL

CLEAN_PLAYERS_CTE = f"""
last_attempt AS (
    SELECT user_id, arg_max(status, fetched_at) AS status
    FROM ({CLASSIFY_FETCH_SQL}) a
    GROUP BY user_id
),
saves AS ({LATEST_OK_SAVES_SQL}),
clean AS (
    SELECT l.user_id, l.status, s.data,
           {_int(_at('$.METRICS.sessions.totalPlaytime'))} AS playtime_seconds
    FROM last_attempt l JOIN saves s ON s.user_id = l.user_id
    WHERE l.status = 'ok'
      AND coalesce({_int(_at('$.METRICS.sessions.totalPlaytime'))}, 0) < 864000000
)
"""

PLAYERS_CLEAN_SQL = f"""
WITH {CLEAN_PLAYERS_CTE}
SELECT user_id, status, playtime_seconds FROM clean
"""

COHORT_SQL = {"players_clean": PLAYERS_CLEAN_SQL}
