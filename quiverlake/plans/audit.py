"""Current saves that contradict themselves, for exploit checks and bug reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiverlake.functions.coerce import as_object, is_json_string
from quiverlake.functions.stats import utc_date
from quiverlake.operators.shred import EQUIPMENT_PATH, EQUIPPED_PATH
from quiverlake.tables import PlayerTables


def broken_slots(data: Column) -> Column:
    """How many equipped slots name no owned instance."""
    owned = F.map_keys(as_object(data, EQUIPMENT_PATH))
    slots = F.map_values(as_object(data, EQUIPPED_PATH))
    names = lambda v: is_json_string(v) & F.array_contains(owned, F.try_variant_get(v, "$", "string"))
    return F.coalesce(F.size(F.filter(slots, lambda v: ~F.coalesce(names(v), F.lit(False)))), F.lit(0))


def audit_saves(t: PlayerTables) -> DataFrame:
    """One row per player and broken rule: what the save says (``observed``) exceeds what it allows.

    Rules with a missing number never break. All players with a save are checked, whatever their status.
    """
    receipts = t.purchases.groupBy("user_id").agg(F.count("*").alias("receipts"))
    players = t.players.where("data is not null").join(receipts, "user_id", "left")
    fetched = F.col("data_fetched_at")
    days = F.date_diff(utc_date(fetched), "join_date") + 1
    seconds = F.floor((F.unix_micros(fetched) - F.unix_micros("first_join_at")) / 1_000_000)
    wide = lambda name: F.col(name).cast("bigint")
    rules = {
        "hits": (wide("arrows_hit"), wide("arrows_fired")),
        "headshots": (wide("headshots"), wide("arrows_hit")),
        "results": (wide("wins") + wide("losses"), wide("matches_played")),
        "modes": (wide("bot_matches") + wide("pvp_matches"), wide("matches_played")),
        "days": (wide("days_played"), F.greatest(days, F.lit(0))),
        "playtime": (wide("playtime_seconds"), F.greatest(seconds, F.lit(0))),
        "receipts": (F.coalesce("receipts", F.lit(0)), wide("robux_purchases")),
        "slots": (broken_slots(F.col("data")), F.lit(0)),
    }
    # greatest() skips NULLs; a join date that is missing must leave the rule without a limit.
    rules["days"] = (rules["days"][0], F.when(days.isNotNull(), rules["days"][1]))
    rules["playtime"] = (rules["playtime"][0], F.when(seconds.isNotNull(), rules["playtime"][1]))
    rows = [F.struct(F.lit(n).alias("rule"), a.cast("bigint").alias("observed"), b.cast("bigint").alias("allowed")) for n, (a, b) in rules.items()]
    return players.select("user_id", F.inline(F.array(*rows))).where("observed > allowed")
