"""Small hand-worked cases of single rules, with literal expected rows."""

import datetime as dt

import pytest
from conftest import build_tables, entries_df, entry, ts, users_df

from quiverlake import jobs
from quiverlake.operators.cohort import Cohort
from quiverlake.plans import engagement, overview
from quiverlake.plans.adhoc import run_sql
from quiverlake.sources import landed


def save(wins, joined=ts(1), **more):
    stats = {"aggregate": {"wins": wins}}
    return {"STATS": stats, "METRICS": {"sessions": {"firstJoinDate": int(joined.timestamp())}}, **more}


def write_export(spark, folder, rows, files=1):
    entries_df(spark, rows).repartition(files).write.mode("append").parquet(f"{folder}/entries.parquet")


@pytest.fixture
def export(spark, tmp_path):
    """An export whose tables are folders of part files."""
    write_export(spark, tmp_path, [entry(f"DATA/{k}", "1", save(k % 10), ts(14, 3)) for k in range(10001, 10006)], files=3)
    users_df(spark, [(10001, "ann", "Ann")]).write.parquet(f"{tmp_path}/users.parquet")
    return str(tmp_path)


def test_ids_of_any_length_are_located(spark):
    rows = [entry("Legacy", k, "{}", ts(2)) for k in ("Player_42", "42", "user_123456", "Player_43")]
    ids = spark.createDataFrame([(42,), (123456,)], "user_id bigint")
    got = {(r.user_id, r.entry_key, r.template) for r in landed.locate_player_entries(entries_df(spark, rows), ids).collect()}
    assert got == {(42, "Player_42", "Player_{id}"), (42, "42", "{id}"), (123456, "user_123456", "user_{id}")}


def test_line_ends_are_no_part_of_ids_or_versions(spark):
    rows = [entry("DATA/12345\n", "1", "{}", ts(2)), entry("DATA/12345", "9\n", "{}", ts(2)), entry("DATA/12345", "12", "{}", ts(2))]
    entries = entries_df(spark, rows)
    assert [r.user_id for r in landed.discover_players(entries).collect()] == [12345]
    assert [r.entry_key for r in landed.latest_save(entries).collect()] == ["12"]


def test_search_takes_backslashes_literally(spark):
    t = build_tables(spark, [entry("DATA/12345", "1", save(1), ts(2))], [(12345, "a\\b", "x")])
    assert [r.user_id for r in engagement.player_search(t, "a\\b").collect()] == [12345]
    assert engagement.player_search(t, "a\\c").collect() == []


def test_only_queries_run(spark, tmp_path):
    t = build_tables(spark, [entry("DATA/12345", "1", save(1), ts(2))])
    for text in ("-- players\nSELECT user_id FROM players", "(SELECT user_id FROM players)", "FROM players SELECT user_id"):
        assert [r.user_id for r in run_sql(spark, t, text).collect()] == [12345]
    for text in (f"FROM players INSERT OVERWRITE DIRECTORY '{tmp_path}/x' USING json SELECT user_id", "DROP VIEW players", ""):
        with pytest.raises(ValueError):
            run_sql(spark, t, text)


def test_cohort_terms_by_hand(spark):
    rows = [entry(f"DATA/{10000 + k}", "1", save(k, ts(k)), ts(10)) for k in (1, 2, 3)]
    t = build_tables(spark, rows, export_close=ts(11))
    kpi = lambda cohort: overview.kpi_summary(t, cohort).first()
    assert (kpi(Cohort()).cohort_n, kpi(Cohort()).total_wins) == (3, 6)
    late = kpi(Cohort(join_from=dt.date(2026, 6, 2)))
    assert (late.total_clean, late.cohort_n, late.total_wins) == (3, 2, 5)
    none = kpi(Cohort(min_matches=10**9))
    assert (none.cohort_n, none.total_wins, none.median_matches) == (0, 0, 0.0)


def test_new_files_reach_the_next_analytic(spark, export):
    count = lambda: sum(r.n for r in jobs.status_counts(spark, export).toDF("status", "n").collect())
    assert count() == 5
    write_export(spark, export, [entry("DATA/20001", "1", save(1), ts(14, 4))])
    assert count() == 6


def test_streams_read_folders_of_part_files(spark, export):
    assert jobs.stream_discovery(spark, export).count() == 5
    assert jobs.stream_ingest(spark, export).count() == 5


def test_second_registration_finds_nothing_new(spark, export):
    write_export(spark, export, [entry("DATA/30001", "1", save(1), ts(15, 4))])
    run = lambda: sorted((r.user_id, r.is_new) for r in jobs.register_discovered(spark, export).collect())
    assert run() == [(30001, True)]
    assert run() == [(30001, False)]
