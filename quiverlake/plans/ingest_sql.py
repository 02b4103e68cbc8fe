"""Reference SQL (DuckDB dialect) for the ingest and maintenance jobs, with
the job defaults: as_of at the export close, a 12-hour refresh age and a
backlog limit of 100; one-day windows (registration, summaries) and a 12-hour
fetch pass ending at the close."""

from quiverlake.operators.players_sql import PLAYERS_CTE
from quiverlake.plans.reference_sql import with_tables
from quiverlake.sources.landed_sql import CLASSIFY_FETCH_SQL, DISCOVER_PLAYERS_SQL, LATEST_SAVE_SQL

_CLOSE = """(SELECT (date_trunc('day', max(fetched_at) AT TIME ZONE 'UTC') + INTERVAL 1 DAY) AT TIME ZONE 'UTC'
    FROM entries)"""

BOOKKEEPING = "user_id, username, display_name, discovered_at, last_fetched_at, status"

REFRESH_PLAYER_TABLES_SQL = with_tables(f"SELECT {BOOKKEEPING} FROM players")

RECORD_FAILED_FETCH_SQL = with_tables("""
SELECT user_id, status, last_fetched_at, username, display_name, data IS NOT NULL AS has_data
FROM players WHERE status IN ('failed', 'empty')
""")

RESOLVE_LOADOUT_SQL = with_tables("""
SELECT user_id, equipped_bow, equipped_axe, equipped_spear FROM players WHERE data IS NOT NULL
""")

NORMALIZE_HISTOGRAMS_SQL = with_tables("""
SELECT user_id, match_length_buckets, aim_buckets, shoot_delay_bot_buckets, shoot_delay_pvp_buckets, load_buckets
FROM players WHERE data IS NOT NULL
""")

_CHILD_KEYS = """
SELECT 'equipment' AS child, user_id, instance_id AS row_key FROM equipment
UNION ALL SELECT 'screen_opens', user_id, screen FROM screen_opens
UNION ALL SELECT 'purchases', user_id, CAST(purchase_ix AS VARCHAR) FROM purchases
UNION ALL SELECT 'sessions', user_id, CAST(idx AS VARCHAR) FROM sessions
UNION ALL SELECT 'matches', user_id, CAST(idx AS VARCHAR) FROM matches
"""

REPLACE_CHILDREN_SQL = with_tables(_CHILD_KEYS)

WRITE_TABLES_SQL = with_tables("""
SELECT 'players' AS table_name, count(*) AS row_count FROM players
UNION ALL SELECT 'player_equipment', count(*) FROM equipment
UNION ALL SELECT 'player_screen_opens', count(*) FROM screen_opens
UNION ALL SELECT 'player_purchases', count(*) FROM purchases
UNION ALL SELECT 'player_sessions', count(*) FROM sessions
UNION ALL SELECT 'player_matches', count(*) FROM matches
""")

COHORT_FILTER_SQL = with_tables("SELECT user_id FROM clean")

COHORT_OPENED_INVENTORY_SQL = with_tables("SELECT user_id FROM clean WHERE user_id IN (SELECT user_id FROM openers)")

REFRESH_BACKLOG_SQL = with_tables("""
SELECT user_id, tier, CAST(row_number() OVER (ORDER BY tier, ts NULLS FIRST, user_id) AS INTEGER) AS rank
FROM (
    SELECT user_id, tier, CASE WHEN tier = 1 THEN discovered_at ELSE last_fetched_at END AS ts
    FROM (
        SELECT p.*,
               CAST(CASE WHEN status IS NULL OR last_fetched_at IS NULL THEN 1
                         WHEN status = 'failed' THEN 2
                         WHEN status IN ('ok', 'empty')
                              AND last_fetched_at < (SELECT as_of FROM export_close) - INTERVAL 12 HOUR THEN 3
                    END AS INTEGER) AS tier
        FROM players p
    ) WHERE tier IS NOT NULL
)
ORDER BY tier, ts NULLS FIRST, user_id
LIMIT 100
""")

STREAM_INGEST_SUMMARY_SQL = f"""
WITH attempts AS ({CLASSIFY_FETCH_SQL}),
statuses(status) AS (VALUES ('ok'), ('empty'), ('failed'))
SELECT s.status, count(a.status) AS attempts
FROM statuses s LEFT JOIN attempts a ON a.status = s.status
GROUP BY s.status
"""

INGEST_SUMMARY_SQL = f"""
WITH bounds AS (SELECT {_CLOSE} AS t1),
batch AS (
    SELECT status, count(*) AS n FROM ({CLASSIFY_FETCH_SQL}) a
    WHERE fetched_at >= (SELECT t1 FROM bounds) - INTERVAL 1 DAY AND fetched_at < (SELECT t1 FROM bounds)
    GROUP BY status
),
before AS (SELECT * FROM entries WHERE fetched_at < (SELECT t1 FROM bounds)),
discovered AS ({DISCOVER_PLAYERS_SQL.replace('FROM entries', 'FROM before')}),
last_attempt AS (
    SELECT user_id, arg_max(status, fetched_at) AS status
    FROM ({CLASSIFY_FETCH_SQL.replace('FROM entries', 'FROM before')}) a
    GROUP BY user_id
),
all_time AS (
    SELECT coalesce(l.status, 'unfetched') AS status, count(*) AS n
    FROM discovered d LEFT JOIN last_attempt l ON l.user_id = d.user_id
    GROUP BY 1
),
rows AS (
    SELECT s.status, CAST(coalesce(b.n, 0) AS BIGINT) AS batch_n, CAST(coalesce(t.n, 0) AS BIGINT) AS all_time_n
    FROM (VALUES ('ok'), ('empty'), ('failed'), ('unfetched')) s(status)
    LEFT JOIN batch b ON b.status = s.status
    LEFT JOIN all_time t ON t.status = s.status
)
SELECT * FROM rows
UNION ALL
SELECT 'total', CAST(sum(batch_n) AS BIGINT), CAST(sum(all_time_n) AS BIGINT) FROM rows
"""

REGISTER_DISCOVERED_SQL = f"""
WITH bounds AS (SELECT {_CLOSE} - INTERVAL 1 DAY AS t),
known AS ({DISCOVER_PLAYERS_SQL.replace('FROM entries', 'FROM (SELECT * FROM entries WHERE fetched_at < (SELECT t FROM bounds))')}),
batch AS ({DISCOVER_PLAYERS_SQL.replace('FROM entries', 'FROM (SELECT * FROM entries WHERE fetched_at >= (SELECT t FROM bounds))')})
SELECT b.user_id, k.user_id IS NULL AS is_new, coalesce(k.discovered_at, b.discovered_at) AS discovered_at
FROM batch b LEFT JOIN known k ON k.user_id = b.user_id
"""

# Prior state from rows before as_of (close minus 12 hours); targets are its
# backlog; their bookkeeping after also applying their rows in the window,
# which is the state of their rows before the close.
_PRIOR = PLAYERS_CTE.replace("FROM entries", "FROM (SELECT * FROM entries WHERE fetched_at < (SELECT a FROM pass))")
_AFTER = PLAYERS_CTE.replace("FROM entries", "FROM (SELECT * FROM entries WHERE fetched_at < (SELECT b FROM pass))")

FETCH_PASS_SQL = f"""
WITH pass AS (SELECT {_CLOSE} - INTERVAL 12 HOUR AS a, {_CLOSE} AS b),
prior AS (
    WITH {_PRIOR}
    SELECT user_id, CASE WHEN status IS NULL OR last_fetched_at IS NULL THEN 1 WHEN status = 'failed' THEN 2
                         WHEN status IN ('ok', 'empty') AND last_fetched_at < (SELECT a FROM pass) - INTERVAL 12 HOUR
                         THEN 3 END AS tier,
           CASE WHEN status IS NULL OR last_fetched_at IS NULL THEN discovered_at ELSE last_fetched_at END AS ts
    FROM players
),
targets AS (
    SELECT user_id FROM prior WHERE tier IS NOT NULL
),
after AS (
    WITH {_AFTER}
    SELECT {BOOKKEEPING} FROM players
)
SELECT * FROM after WHERE user_id IN (SELECT user_id FROM targets)
"""

EXPORT_SAVES_SQL = """
SELECT replace(replace(store_name || '__' || entry_key, '/', '_'), ' ', '_') AS label, store_name, entry_key,
       arg_max(payload, fetched_at) AS payload
FROM entries
WHERE starts_with(store_name, 'DATA/') AND entry_key IS NOT NULL AND payload IS NOT NULL
GROUP BY store_name, entry_key
"""

INSPECT_PLAYER_SAVES_SQL = f"""
WITH ids AS (SELECT DISTINCT user_id FROM watchlist),
latest AS ({LATEST_SAVE_SQL}),
current AS (
    SELECT user_id, store_name, arg_max(entry_key, fetched_at) AS entry_key, max(fetched_at) AS fetched_at,
           arg_max(payload, fetched_at) AS payload
    FROM latest
    WHERE user_id IN (SELECT user_id FROM ids) AND store_name = 'DATA/' || CAST(user_id AS VARCHAR)
    GROUP BY user_id, store_name
),
templates(template) AS (
    VALUES ('{{id}}'), ('Player_{{id}}'), ('Player{{id}}'), ('player_{{id}}'), ('user_{{id}}'),
           ('DATA/{{id}}'), ('DATA_{{id}}'), ('{{id}}_data'), ('profile_{{id}}'), ('Data_{{id}}')
),
located AS (
    SELECT i.user_id, e.store_name, e.entry_key, e.fetched_at, e.payload
    FROM entries e
    JOIN (SELECT ids.user_id, replace(t.template, '{{id}}', CAST(ids.user_id AS VARCHAR)) AS k FROM ids, templates t) i
      ON e.entry_key = i.k
    WHERE e.payload IS NOT NULL
),
rows AS (
    SELECT * FROM current WHERE payload IS NOT NULL
    UNION ALL SELECT * FROM located
)
SELECT user_id, store_name, entry_key, max(fetched_at) AS fetched_at,
       replace(replace(store_name || '__' || entry_key, '/', '_'), ' ', '_') AS label,
       arg_max(payload, fetched_at) AS payload
FROM rows
GROUP BY user_id, store_name, entry_key
"""

SQL = {
    "refresh_player_tables": REFRESH_PLAYER_TABLES_SQL,
    "stream_ingest": REFRESH_PLAYER_TABLES_SQL,
    "record_failed_fetch": RECORD_FAILED_FETCH_SQL,
    "resolve_loadout": RESOLVE_LOADOUT_SQL,
    "normalize_histograms": NORMALIZE_HISTOGRAMS_SQL,
    "replace_children": REPLACE_CHILDREN_SQL,
    "cohort_child_rows": REPLACE_CHILDREN_SQL,
    "write_tables": WRITE_TABLES_SQL,
    "cohort_filter": COHORT_FILTER_SQL,
    "cohort_opened_inventory": COHORT_OPENED_INVENTORY_SQL,
    "refresh_backlog": REFRESH_BACKLOG_SQL,
    "stream_ingest_summary": STREAM_INGEST_SUMMARY_SQL,
    "stream_discovery": DISCOVER_PLAYERS_SQL,
    "ingest_summary": INGEST_SUMMARY_SQL,
    "register_discovered": REGISTER_DISCOVERED_SQL,
    "fetch_pass": FETCH_PASS_SQL,
    "export_saves": EXPORT_SAVES_SQL,
    "inspect_player_saves": INSPECT_PLAYER_SAVES_SQL,
}
