"""Physical plans: no Python in the hot path, no pairing of rows, pruned scans."""

import datetime as dt
import os

import pytest

from quiverlake import jobs
from quiverlake.operators import state
from quiverlake.plans import combat, engagement, ftue, overview
from quiverlake.sources import landed
from quiverlake.tables import PlayerTables

BANNED = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    entries = landed.read_table(spark, folder, "entries")
    users = landed.read_table(spark, folder, "users")
    players = state.build_players(entries, users)
    return entries, users, PlayerTables.from_dict({"players": players, **state.build_children(players)})


def test_ingest_scan_is_pruned_and_pushed(tables):
    entries, users, _ = tables
    text = plan_text(state.player_partials(entries))
    assert "StringStartsWith(store_name,DATA/)" in text
    for banned in BANNED:
        assert banned not in text


def test_discovery_reads_two_columns(tables):
    entries, _, _ = tables
    text = plan_text(landed.discover_players(entries))
    assert "ReadSchema: struct<store_name:string,fetched_at:timestamp>" in text


@pytest.mark.parametrize(
    "build",
    [
        lambda t, ids: overview.kpi_summary(t, as_of=dt.datetime(2026, 6, 16, tzinfo=dt.timezone.utc)),
        lambda t, ids: combat.metric_percentiles(t, "wins"),
        lambda t, ids: engagement.profile_percentiles(t, ids),
        lambda t, ids: ftue.stayers_vs_quitters(t),
        lambda t, ids: ftue.ftue_summary(t),
    ],
)
def test_analytics_plans_stay_in_the_jvm(spark, tables, build):
    _, _, t = tables
    ids = spark.createDataFrame([(1,)], "user_id bigint")
    text = plan_text(build(t, ids))
    for banned in BANNED:
        assert banned not in text


@pytest.mark.parametrize(
    "build, column",
    [(jobs.kpi_summary, "playtime_seconds"), (jobs.ftue_summary, "duration_s"), (jobs.metric_percentiles, "playtime_seconds"), (jobs.load_summary, "load_last_ms")],
)
def test_summaries_read_their_table_three_times_at_most(spark, data_dir, build, column):
    text = plan_text(build(spark, os.path.join(data_dir, "sf0.001")))
    assert 0 < sum("FileScan parquet" in line and f"{column}#" in line for line in text.splitlines()) <= 3


def test_distributed_percentiles_use_keyed_joins_only(spark):
    from quiverlake.functions.stats import count_at_most, exact_percentiles

    values = spark.createDataFrame([(v,) for v in range(50)], "v bigint")
    probes = spark.createDataFrame([(3, 10)], "pid int, v bigint")
    for df in (exact_percentiles(values, [0.5]), count_at_most(values, probes)):
        text = plan_text(df)
        for banned in BANNED:
            assert banned not in text


def test_attempt_aggregation_is_partial_before_the_shuffle(tables):
    entries, _, _ = tables
    text = plan_text(state.player_partials(entries))
    first_exchange = text.rfind("Exchange")
    assert "partial_max_by" in text[first_exchange:]
