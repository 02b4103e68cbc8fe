"""Parameterised read-only SQL over the six player tables.

The tables are registered as temporary views (``players``,
``player_equipment``, ``player_screen_opens``, ``player_purchases``,
``player_sessions``, ``player_matches``); named parameters are bound by Spark,
never spliced into the text. ``data`` is a VARIANT, so JSON paths that were
not flattened are reachable with ``try_variant_get`` or ``data:path``.
"""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from quiverlake.tables import PlayerTables

VIEW_NAMES = {
    "players": "players",
    "player_equipment": "equipment",
    "player_screen_opens": "screen_opens",
    "player_purchases": "purchases",
    "player_sessions": "sessions",
    "player_matches": "matches",
}


def register_views(t: PlayerTables) -> None:
    for view, attr in VIEW_NAMES.items():
        getattr(t, attr).createOrReplaceTempView(view)


def run_sql(spark: SparkSession, t: PlayerTables, sql: str, args: dict | None = None) -> DataFrame:
    """Run one read-only query; anything else is refused.

    Only a query can stand in a subquery, so Spark's own parser tells the two apart.
    """
    register_views(t)
    try:
        spark.sql(f"SELECT * FROM (\n{sql}\n)", args=args or {})
    except ParseException as error:
        raise ValueError("only read-only queries are allowed") from error
    return spark.sql(sql, args=args or {})
