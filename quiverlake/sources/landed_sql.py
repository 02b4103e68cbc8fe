"""Reference SQL (DuckDB dialect) for the landed-table queries.

Each statement reads the landed tables registered as views under their own
names (``entries``, ``users``, ``watchlist``) and states the same result as the
Spark operator of the same name, written independently as plain relational
SQL. Tests run both and compare.
"""

# Rows of player stores with their id: DATA/ followed by five or more digits.
_PLAYER_ROWS = """
    SELECT store_name, entry_key, payload, fetched_at,
           TRY_CAST(regexp_extract(store_name, '^DATA/([0-9]{5,})$', 1) AS BIGINT) AS user_id
    FROM entries
    WHERE regexp_full_match(store_name, 'DATA/[0-9]{5,}')
"""

DISCOVER_PLAYERS_SQL = f"""
SELECT user_id, min(fetched_at) AS discovered_at
FROM ({_PLAYER_ROWS}) r
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

LATEST_SAVE_SQL = f"""
WITH keyed AS (
    SELECT DISTINCT user_id, store_name, entry_key, payload, fetched_at,
           CASE WHEN regexp_full_match(entry_key, '[0-9]+') THEN ltrim(entry_key, '0') END AS digits
    FROM ({_PLAYER_ROWS}) r
    WHERE user_id IS NOT NULL AND entry_key IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY store_name, fetched_at
        ORDER BY (digits IS NULL), length(digits) DESC, digits DESC
    ) AS rn
    FROM keyed
)
SELECT user_id, store_name, fetched_at,
       CASE WHEN digits IS NOT NULL THEN TRY_CAST(CASE WHEN digits = '' THEN '0' ELSE digits END AS BIGINT) END
           AS version,
       CASE WHEN digits IS NOT NULL THEN entry_key END AS entry_key,
       CASE WHEN digits IS NOT NULL THEN payload END AS payload
FROM ranked
WHERE rn = 1
"""

CLASSIFY_FETCH_SQL = f"""
WITH latest AS ({LATEST_SAVE_SQL})
SELECT user_id, fetched_at,
       CASE
           WHEN version IS NULL OR payload IS NULL OR NOT coalesce(json_valid(payload), false) THEN 'failed'
           WHEN json_type(payload) = 'NULL' THEN 'failed'
           WHEN json_type(payload) = 'OBJECT' AND len(json_keys(payload)) > 0 THEN 'ok'
           ELSE 'empty'
       END AS status
FROM latest
"""

ENRICH_USERNAMES_SQL = f"""
SELECT d.user_id, u.username, u.display_name
FROM ({DISCOVER_PLAYERS_SQL}) d
LEFT JOIN users u ON u.user_id = d.user_id
"""

STORE_CATALOG_SQL = """
WITH pairs AS (
    SELECT store_name, entry_key, count(*) AS n_rows,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM entries
    WHERE entry_key IS NOT NULL
    GROUP BY store_name, entry_key
)
SELECT store_name, entry_key, n_rows, first_fetched_at, last_fetched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY store_name ORDER BY entry_key COLLATE "C") AS rn
    FROM pairs
)
WHERE rn <= 100
"""

LOCATE_PLAYER_ENTRIES_SQL = """
WITH ids AS (SELECT DISTINCT user_id FROM watchlist),
templates(template) AS (
    VALUES ('{id}'), ('Player_{id}'), ('Player{id}'), ('player_{id}'), ('user_{id}'),
           ('DATA/{id}'), ('DATA_{id}'), ('{id}_data'), ('profile_{id}'), ('Data_{id}')
),
candidates AS (
    SELECT ids.user_id, t.template, replace(t.template, '{id}', CAST(ids.user_id AS VARCHAR)) AS key
    FROM ids, templates t
)
SELECT DISTINCT c.user_id, e.store_name, e.entry_key, e.fetched_at, c.template, e.payload
FROM entries e
JOIN candidates c ON e.entry_key = c.key
WHERE e.payload IS NOT NULL
"""

STATUS_COUNTS_SQL = f"""
WITH attempts AS ({CLASSIFY_FETCH_SQL}),
last_attempt AS (
    SELECT user_id, arg_max(status, fetched_at) AS status
    FROM attempts
    GROUP BY user_id
)
SELECT coalesce(l.status, 'unfetched') AS s, count(*) AS c
FROM ({DISCOVER_PLAYERS_SQL}) d
LEFT JOIN last_attempt l ON l.user_id = d.user_id
GROUP BY 1
"""

LANDED_SQL = {
    "discover_players": DISCOVER_PLAYERS_SQL,
    "latest_save": LATEST_SAVE_SQL,
    "classify_fetch": CLASSIFY_FETCH_SQL,
    "enrich_usernames": ENRICH_USERNAMES_SQL,
    "store_catalog": STORE_CATALOG_SQL,
    "locate_player_entries": LOCATE_PLAYER_ENTRIES_SQL,
    "status_counts": STATUS_COUNTS_SQL,
}
