import datetime as dt
import json
import os

import pytest
from pyspark.sql import SparkSession

from quiverlake.operators import state
from quiverlake.schemas import ENTRIES_SCHEMA, USERS_SCHEMA
from quiverlake.tables import PlayerTables

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("quiverlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """An instant in June 2026 (UTC)."""
    return dt.datetime(2026, 6, day, hour, minute, tzinfo=UTC)


def entry(store, key, payload, fetched_at):
    if payload is not None and not isinstance(payload, str):
        payload = json.dumps(payload)
    return (store, key, payload, fetched_at)


def entries_df(spark, rows):
    return spark.createDataFrame(rows, ENTRIES_SCHEMA)


def users_df(spark, rows=()):
    return spark.createDataFrame(list(rows), USERS_SCHEMA)


def build_tables(spark, entry_rows, user_rows=(), export_close=None) -> PlayerTables:
    """The six tables built lazily from hand-made landed rows."""
    players = state.build_players(entries_df(spark, entry_rows), users_df(spark, user_rows))
    players = players.cache()
    children = state.build_children(players)
    tables = {"players": players, **children}
    return PlayerTables.from_dict(tables, export_close)
