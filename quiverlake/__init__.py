"""Player-telemetry analytics on Spark.

Landed, versioned JSON player saves become six latest-state tables (players
and five child tables), published as consistent Parquet snapshots; cohort
analytics over those tables are lazy DataFrames built from Spark's own
functions.

Modules
-------
sources.landed      read the landed export; discovery, version choice, fetch status
sources.snapshot    versioned six-table snapshots (manifest written last)
operators.shred     save -> 64 typed columns and five child tables
operators.state     per-attempt and per-player state; batch merges
operators.cohort    clean view, cohort terms, cohort-scoped child rows
functions.coerce    tolerant JSON coercion rules (integer, double, time, truthy)
functions.stats     rounding, first rows, exact/distributed percentiles and ranks
plans.*             analytics (overview, combat, economy, engagement, ftue),
                    ingest/maintenance jobs, ad-hoc SQL, dashboard materialisation
plans.ingest_sql, operators.*_sql, sources.landed_sql
                    reference SQL (DuckDB) stating the same results, for tests
streaming.ingest    Structured Streaming sinks for tables, attempt counts, discovery
jobs                every query as a function of (spark, folder)
"""
