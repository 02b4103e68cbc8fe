"""Shred decoded saves into typed player columns and child rows.

Every function takes a DataFrame with ``user_id`` and ``data`` (a VARIANT
holding the save) and returns a DataFrame. All work is row-local: typed
columns come from ``try_variant_get``, child rows from ``explode`` /
``posexplode`` of the save's maps and lists. Repeated ``idx`` values are
resolved inside each save ("first copy wins") with ``array_position``, so no
shuffle is needed to deduplicate session or match rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiverlake.functions.coerce import (
    as_array,
    as_object,
    blank_to_null,
    double_rule,
    histogram,
    int_rule,
    is_json_string,
    member,
    read_integers,
    text_rule,
    truthy,
    ts_rule,
    vget,
)
from quiverlake.schemas import CHILD_SCHEMAS, PLAYER_COLUMNS, SaveColumn

EQUIPMENT_PATH = "$.INVENTORY.equipment"
EQUIPPED_PATH = "$.INVENTORY.equipped"
SCREEN_OPENS_PATH = "$.METRICS.engagement.screenOpens"
PURCHASE_LOG_PATH = "$.METRICS.monetization.purchaseLog"
MATCH_LOG_PATH = "$.METRICS.matchLog"
SESSION_SOURCES = ("$.METRICS.first7Days", "$.METRICS.recentSessions")
FIRST_SESSION_PATH = "$.METRICS.firstSession"
SESSION_INTEGERS = (
    "sinceFirst", "durationS", "gamesBot", "gamesPvp", "winsBot", "winsPvp", "lossesBot", "lossesPvp", "tiesBot",
    "tiesPvp", "aimShots", "lastResult", "oppPowerSum", "oppPowerN", "myPowerSum", "myPowerN",
    "lossStreakAtLeave", "playersOnLeave",
)

# The three weapon slots resolved into players columns.
LOADOUT_SLOTS = ("Bow", "Axe", "Spear")


def is_json_object(v: Column) -> Column:
    """True for an object; its members are not read."""
    return vget(v, "$", "struct<>").isNotNull()


def resolve_slot(data: Column, slot: str) -> Column:
    """Item id equipped in ``slot``: slot -> instance id (a JSON string) ->
    equipment object -> its non-null ``item_id`` as text; NULL on any broken hop."""
    inst = vget(data, f"{EQUIPPED_PATH}.{slot}", "variant")
    inst_id = F.when(is_json_string(inst), F.try_variant_get(inst, "$", "string"))
    items = vget(data, EQUIPMENT_PATH, "map<string,struct<item_id:string>>")
    return F.try_element_at(items, inst_id)["item_id"]


def map_int_sum(data: Column, path: str) -> Column:
    """Sum of an object's member values under the integer rule, NULL members as 0;
    NULL when it leaves the column's range, however large the members are."""
    values = F.map_values(F.coalesce(as_object(data, path), F.create_map().cast("map<string,variant>")))
    total = F.aggregate(
        values,
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, v: (acc + F.coalesce(int_rule(v, "$", wide=True), F.lit(0))).cast("decimal(38,0)"),
    )
    return total.try_cast("int")


def column_expr(data: Column, col: SaveColumn, numbers: Column | None = None) -> Column:
    """Typed expression of one flattened players column; ``numbers`` holds the save's :func:`column_numbers`."""
    rule = col.rule
    if rule in ("int", "bigint"):
        e = int_rule(data, col.path, rule == "bigint", None if numbers is None else member(numbers, col.path))
    elif rule == "double":
        e = double_rule(data, col.path)
    elif rule == "ts":
        e = ts_rule(data, col.path)
    elif rule == "date":
        secs = double_rule(data, col.path)
        e = F.when(
            (secs > 0) & (secs < 253402300800),
            F.date_from_unix_date(F.floor(secs / 86400).cast("int")),
        )
    elif rule == "truthy":
        e = truthy(data, col.path)
    elif rule == "histogram":
        e = histogram(data, col.path)
    elif rule == "map_size":
        e = F.coalesce(F.size(as_object(data, col.path)), F.lit(0))
    elif rule == "map_int_sum":
        e = map_int_sum(data, col.path)
    elif rule == "loadout":
        e = resolve_slot(data, col.path)
    else:
        raise ValueError(f"unknown column rule {rule!r}")
    return e.cast(col.sql_type).alias(col.name)


def column_numbers(data: Column | str = "data") -> Column:
    """All integers that the flattened players columns need from a save."""
    return read_integers(data, [c.path for c in PLAYER_COLUMNS if c.rule in ("int", "bigint")])


def flatten_columns(data: Column | str = "data", numbers: Column | str | None = None) -> list[Column]:
    """All 64 flattened players columns of a save column; all NULL without a save.

    ``numbers`` is a column with the save's :func:`column_numbers`, which spares one look-up per integer."""
    d = F.col(data) if isinstance(data, str) else data
    n = F.col(numbers) if isinstance(numbers, str) else numbers
    return [F.when(d.isNotNull(), column_expr(d, c, n)).alias(c.name) for c in PLAYER_COLUMNS]


def flatten_players(saves: DataFrame) -> DataFrame:
    """One row per save with ``user_id`` and the 64 typed players columns."""
    read = saves.select("user_id", "data", column_numbers().alias("_numbers"))
    return read.select("user_id", *flatten_columns("data", "_numbers"))


def resolve_loadout(saves: DataFrame) -> DataFrame:
    d = F.col("data")
    return saves.select(
        "user_id",
        *[resolve_slot(d, s).alias(f"equipped_{s.lower()}") for s in LOADOUT_SLOTS],
    )


HISTOGRAM_COLUMNS = (
    "match_length_buckets",
    "aim_buckets",
    "shoot_delay_bot_buckets",
    "shoot_delay_pvp_buckets",
    "load_buckets",
)


def normalize_histograms(saves: DataFrame) -> DataFrame:
    by_name = {c.name: c for c in PLAYER_COLUMNS}
    d = F.col("data")
    return saves.select(
        "user_id", *[column_expr(d, by_name[n]) for n in HISTOGRAM_COLUMNS]
    )


def _typed(ddl_name: str, cols: dict[str, Column]) -> list[Column]:
    """Columns in child-table order, cast to the table's types."""
    ddl, _ = CHILD_SCHEMAS[ddl_name]
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        out.append(cols[name].cast(typ).alias(name))
    return out


def explode_equipment(saves: DataFrame) -> DataFrame:
    """One row per object-valued member of the equipment map.

    ``equipped_slot`` inverts the equipped map: the greatest slot name (binary
    order) whose value is a JSON string equal to the instance id.
    """
    d = F.col("data")
    rows = saves.select(
        "user_id",
        as_object(d, EQUIPPED_PATH).alias("_equipped"),
        F.explode(as_object(d, EQUIPMENT_PATH)).alias("instance_id", "_item"),
    ).filter(is_json_object(F.col("_item")))
    item = F.col("_item")
    slots = F.filter(
        F.map_entries(F.col("_equipped")),
        lambda e: is_json_string(e["value"])
        & (F.try_variant_get(e["value"], "$", "string") == F.col("instance_id")),
    )
    cols = {
        "user_id": F.col("user_id"),
        "instance_id": F.col("instance_id"),
        "item_id": text_rule(item, "$.item_id"),
        "level": int_rule(item, "$.level"),
        "rank": int_rule(item, "$.rank"),
        "dupes": int_rule(item, "$.dupes"),
        "acquired_at": ts_rule(item, "$.acquiredAt"),
        "equipped_slot": F.array_max(F.transform(slots, lambda e: e["key"])),
    }
    return rows.select(*_typed("player_equipment", cols))


def explode_screen_opens(saves: DataFrame) -> DataFrame:
    """One row per member of the screen-open counter map; 0 and NULL kept."""
    rows = saves.select(
        "user_id",
        F.explode(as_object(F.col("data"), SCREEN_OPENS_PATH)).alias("screen", "_v"),
    )
    cols = {
        "user_id": F.col("user_id"),
        "screen": F.col("screen"),
        "opens": int_rule(F.col("_v")),
    }
    return rows.select(*_typed("player_screen_opens", cols))


def explode_purchases(saves: DataFrame) -> DataFrame:
    """One row per object cell of the purchase log, keeping its 0-based position."""
    rows = saves.select(
        "user_id",
        F.posexplode(as_array(F.col("data"), PURCHASE_LOG_PATH)).alias("purchase_ix", "_p"),
    ).filter(is_json_object(F.col("_p")))
    p = F.col("_p")
    cols = {
        "user_id": F.col("user_id"),
        "purchase_ix": F.col("purchase_ix"),
        "product_id": text_rule(p, "$.pid"),
        "grant_key": text_rule(p, "$.key"),
        "purchased_at": ts_rule(p, "$.ts"),
    }
    return rows.select(*_typed("player_purchases", cols))


def _first_copy_rows(saves: DataFrame, cells: Column, cell_name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode candidate cells; keep object cells with an ``idx`` whose first
    occurrence (in candidate order) they are. Columns named in ``keep`` stay."""
    def idx_of(c: Column) -> Column:
        return F.when(is_json_object(c), int_rule(c, "$.idx"))

    # All idx of a save are read before its cells are exploded, so that this is done once per save and not per cell.
    # Saves without cells give a row without idx, as a filter on the cells would read each save twice.
    return (
        saves.select("user_id", *keep, cells.alias("_cells"))
        .select("user_id", *keep, "_cells", F.transform("_cells", idx_of).alias("_idxs"))
        .select("user_id", *keep, "_idxs", F.posexplode_outer("_cells").alias("_pos", cell_name))
        .withColumn("idx", F.get("_idxs", F.col("_pos")))
        .filter(
            F.col("idx").isNotNull()
            & (F.array_position("_idxs", F.col("idx")) == F.col("_pos") + 1)
        )
    )


def session_candidates(data: Column) -> Column:
    """``firstSession`` (when an object), then ``first7Days``, then ``recentSessions``."""
    empty = F.array().cast("array<variant>")
    first = F.try_variant_get(data, FIRST_SESSION_PATH, "variant")
    first_arr = F.when(is_json_object(first), F.array(first)).otherwise(empty)
    return F.concat(first_arr, *[F.coalesce(as_array(data, p), empty) for p in SESSION_SOURCES])


def merge_sessions(saves: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per session ``idx``; the first candidate with each idx wins.

    Columns of ``saves`` named in ``keep`` follow the table's own."""
    rows = _first_copy_rows(saves, session_candidates(F.col("data")), "_s", keep)
    rows = rows.withColumn("_numbers", read_integers("_s", [f"$.{field}" for field in SESSION_INTEGERS]))
    s = F.col("_s")

    def i(field: str, wide: bool = False) -> Column:
        return int_rule(s, f"$.{field}", wide, F.col("_numbers")[field])

    cols = {
        "user_id": F.col("user_id"),
        "idx": F.col("idx"),
        "ts": ts_rule(s, "$.ts"),
        "since_first": i("sinceFirst"),
        "duration_s": i("durationS"),
        "clicked_play": truthy(s, "$.clickedPlay"),
        "games_bot": i("gamesBot"),
        "games_pvp": i("gamesPvp"),
        "wins_bot": i("winsBot"),
        "wins_pvp": i("winsPvp"),
        "losses_bot": i("lossesBot"),
        "losses_pvp": i("lossesPvp"),
        "ties_bot": i("tiesBot"),
        "ties_pvp": i("tiesPvp"),
        "aim_time_s": double_rule(s, "$.aimTimeS"),
        "aim_shots": i("aimShots"),
        "ended_after_loss": truthy(s, "$.endedAfterLoss"),
        "last_result": i("lastResult"),
        "opp_power_sum": i("oppPowerSum", wide=True),
        "opp_power_n": i("oppPowerN"),
        "my_power_sum": i("myPowerSum", wide=True),
        "my_power_n": i("myPowerN"),
        "last_map": blank_to_null(text_rule(s, "$.lastMap")),
        "loss_streak_at_leave": i("lossStreakAtLeave"),
        "left_mid_match": truthy(s, "$.leftMidMatch"),
        "players_on_leave": i("playersOnLeave"),
    }
    return rows.select(*_typed("player_sessions", cols), *keep)


def explode_matches(saves: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per logged match with an ``idx``; first copy in log order wins.

    Columns of ``saves`` named in ``keep`` follow the table's own."""
    empty = F.array().cast("array<variant>")
    cells = F.coalesce(as_array(F.col("data"), MATCH_LOG_PATH), empty)
    rows = _first_copy_rows(saves, cells, "_m", keep)
    m = F.col("_m")
    cols = {
        "user_id": F.col("user_id"),
        "idx": F.col("idx"),
        "session_idx": int_rule(m, "$.sessionIdx"),
        "ts": ts_rule(m, "$.ts"),
        "mode": blank_to_null(text_rule(m, "$.mode")),
        "map": blank_to_null(text_rule(m, "$.map")),
        "duration_s": int_rule(m, "$.durationS"),
        "opp_power": int_rule(m, "$.oppPower"),
        "my_power": int_rule(m, "$.myPower"),
        "result": int_rule(m, "$.result"),
    }
    return rows.select(*_typed("player_matches", cols), *keep)


CHILD_BUILDERS = {
    "player_equipment": explode_equipment,
    "player_screen_opens": explode_screen_opens,
    "player_purchases": explode_purchases,
    "player_sessions": merge_sessions,
    "player_matches": explode_matches,
}


def shred_children(saves: DataFrame) -> dict[str, DataFrame]:
    """The five child tables of a DataFrame of saves."""
    saves = saves.filter(F.col("data").isNotNull()).select("user_id", "data")
    return {name: build(saves) for name, build in CHILD_BUILDERS.items()}
