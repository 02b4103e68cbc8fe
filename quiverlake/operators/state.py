"""Latest-state player tables from landed fetch attempts.

A player's state is a commutative summary of their attempts:

* ``discovered_at``: earliest ``fetched_at`` of any row of their stores;
* ``last_fetched_at`` / ``status``: the attempt with the greatest
  ``fetched_at`` (listing-only attempts do not count);
* ``data`` / ``data_fetched_at``: the save of the latest ``ok`` attempt.

Because each part is a ``min`` or ``max_by``, applying attempts one by one in
time order, all at once, or batch by batch in any arrival order gives the same
table, and replaying a batch changes nothing. Aggregation is two-level (per
attempt, then per player), both with map-side partial aggregation, so a store
that holds a large share of all rows never lands whole in one task. Only keys, times and statuses are
aggregated; the saves that are wanted in the end are fetched afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiverlake.operators.shred import CHILD_BUILDERS, column_numbers, flatten_columns, shred_children
from quiverlake.schemas import BOOKKEEPING_NAMES, PLAYERS_SCHEMA
from quiverlake.sources.landed import version_order, attempt_status, player_store_rows
from quiverlake.sources.snapshot import saved

PARTIAL_COLUMNS = (
    "user_id",
    "discovered_at",
    "last_fetched_at",
    "status",
    "data",
    "data_fetched_at",
)


def attempts(entries: DataFrame, per: str = "store_name") -> DataFrame:
    """One row per fetch attempt of a player store, listing-only ones included.

    Columns: user_id, store_name, fetched_at, has_key, entry_key, payload,
    parsed (the decoded save) and status (NULL for listing-only attempts).
    With ``per="user_id"``, a player has one attempt per instant: of several
    stores that name the same player, the first by name counts. Such names differ only in
    the zeros that pad the id, so the longest is the first.
    """
    rows = player_store_rows(entries)
    has_key = F.col("entry_key").isNotNull()
    order = F.struct(has_key, F.length("store_name"), version_order(F.col("entry_key")), F.col("entry_key"))
    found = rows.groupBy(per, "fetched_at").agg(
        F.max_by(F.struct("user_id", "store_name", "entry_key", "payload"), order).alias("best")
    )
    best = found.select("best.user_id", "best.store_name", "fetched_at", F.col("best.entry_key").isNotNull().alias("has_key"), "best")
    digits = F.when(F.col("best.entry_key").rlike(r"\A[0-9]+\z"), F.col("best.entry_key"))
    version = F.regexp_replace(digits, r"^0+(?=[0-9])", "").try_cast("bigint")
    out = best.select(
        "user_id",
        "store_name",
        "fetched_at",
        "has_key",
        version.alias("version"),
        F.col("best.entry_key").alias("entry_key"),
        F.col("best.payload").alias("payload"),
    ).withColumn("parsed", F.try_parse_json("payload"))
    status = attempt_status(F.col("version"), F.col("payload"), F.col("parsed"))
    return out.withColumn("status", F.when(F.col("has_key"), status))


def attempt_register(entries: DataFrame) -> DataFrame:
    """The fetch attempts in a set of landed rows with their highest version (-1 without one); payloads are not read."""
    rows = player_store_rows(entries.select("store_name", "entry_key", "fetched_at")).where("entry_key is not null")
    digits = F.when(F.col("entry_key").rlike(r"\A[0-9]+\z"), F.col("entry_key")).try_cast("bigint")
    return rows.groupBy("user_id", "fetched_at").agg(F.coalesce(F.max(digits), F.lit(-1)).cast("bigint").alias("version"))


def player_states(entries: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Per player, the state that a set of landed rows gives (see module doc) and where its save lies.

    A save is named by ``data_fetched_at``, ``store_name`` and ``entry_key``, all NULL without one. Payloads are
    checked where they lie and never travel. Attempts that the register ``applied`` holds with the same or a
    higher version are left out: when a row of an old attempt lands again without the others, it must not
    speak for the attempt.
    """
    key, has_key = F.col("entry_key"), F.col("entry_key").isNotNull()
    version = F.regexp_replace(F.when(key.rlike(r"\A[0-9]+\z"), key), r"^0+(?=[0-9])", "").try_cast("bigint")
    status = attempt_status(F.col("version"), F.col("payload"), F.try_parse_json("payload"))
    rows = player_store_rows(entries).withColumn("version", version)
    rows = rows.select("user_id", "fetched_at", "store_name", "entry_key", "version", F.when(has_key, status).alias("status"))
    order = F.struct(has_key, F.length("store_name"), version_order(key), key)
    best = F.max_by(F.struct("store_name", "entry_key", "version", "status"), order).alias("best")
    att = rows.groupBy("user_id", "fetched_at").agg(best).select("user_id", "fetched_at", "best.*")
    if applied is not None:
        known = applied.groupBy("user_id", "fetched_at").agg(F.max("version").alias("known"))
        att = att.join(known, ["user_id", "fetched_at"], "left").where("known is null or version > known")
    at = F.col("fetched_at")
    return att.groupBy("user_id").agg(
        F.min("fetched_at").alias("discovered_at"),
        F.max_by(F.struct("fetched_at", "status"), F.when(has_key, at)).alias("_last"),
        F.max_by(F.struct("fetched_at", "store_name", "entry_key"), F.when(F.col("status") == "ok", at)).alias("_ok"),
    ).select(
        "user_id",
        "discovered_at",
        F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_last.status").alias("status"),
        F.col("_ok.fetched_at").alias("data_fetched_at"),
        "_ok.store_name",
        "_ok.entry_key",
    )


#: Columns that name a landed row. Rows that are equal in them are copies.
ROW_KEY = ("user_id", "data_fetched_at", "store_name", "entry_key")
#: Size of the bitmap that tells rows with a wanted save from others: 16 MB, whatever the number of players.
SAVE_BITS = 1 << 27


def with_saves(states: DataFrame, entries: DataFrame) -> DataFrame:
    """``states`` with the decoded save of each player as ``data``, in place of the columns that name it.

    A bitmap of the wanted rows lets them through where they lie, with a few others by chance, so that
    only about one payload per player is shuffled and sorted. ``states`` is read twice and should be stored.
    """
    slot = F.pmod(F.xxhash64(*ROW_KEY), F.lit(SAVE_BITS)) + 1
    part, place = F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot)
    bits = states.where("entry_key is not null").groupBy(part).agg(F.bitmap_construct_agg(place).alias("bits"))
    rows = player_store_rows(entries).withColumnRenamed("fetched_at", "data_fetched_at")
    rows = rows.select(*ROW_KEY, "payload", part, place.alias("place")).join(F.broadcast(bits), "part")
    byte = F.conv(F.hex(F.substring("bits", (F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    rows = rows.withColumn("byte", byte).where("shiftright(byte, cast(place % 8 as int)) & 1 = 1").select(*ROW_KEY, "payload")
    found = states.join(rows, list(ROW_KEY), "left").dropDuplicates(list(ROW_KEY))
    others = [c for c in states.columns if c not in ("store_name", "entry_key")]
    return found.select(*others, F.try_parse_json("payload").alias("data"))


def player_partials(entries: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Per-player state summary of a set of landed rows with the save (see :func:`player_states`); nothing is stored."""
    return with_saves(player_states(entries, applied), entries).select(*PARTIAL_COLUMNS)


def combine_partials(partials: DataFrame) -> DataFrame:
    """Reduce several state summaries per player (for example a stored state and
    a new batch) to one, exactly as if all their attempts were seen together."""
    return partials.groupBy("user_id").agg(
        F.min("discovered_at").alias("discovered_at"),
        F.max_by(F.struct("last_fetched_at", "status"), "last_fetched_at").alias("_last"),
        F.max_by(F.struct("data_fetched_at", "data"), "data_fetched_at").alias("_ok"),
    ).select(
        "user_id",
        "discovered_at",
        F.col("_last.last_fetched_at").alias("last_fetched_at"),
        F.col("_last.status").alias("status"),
        F.col("_ok.data").alias("data"),
        F.col("_ok.data_fetched_at").alias("data_fetched_at"),
    )


def name_columns(has_attempt: Column) -> list[Column]:
    """Directory names, only for players with at least one attempt."""
    return [
        F.when(has_attempt, F.col("_u.username")).alias("username"),
        F.when(has_attempt, F.col("_u.display_name")).alias("display_name"),
    ]


def with_names(partials: DataFrame, users: DataFrame) -> DataFrame:
    """``partials`` with directory names (only for players with an attempt)."""
    u = users.select("user_id", "username", "display_name").alias("_u")
    joined = partials.alias("_p").join(u, F.col("_p.user_id") == F.col("_u.user_id"), "left")
    return joined.select("_p.*", *name_columns(F.col("_p.last_fetched_at").isNotNull()))


def _player_rows(named: DataFrame) -> DataFrame:
    """Full players rows: bookkeeping, names, the 64 flattened columns of ``data``, and ``data`` itself."""
    read = named.withColumn("_numbers", column_numbers("data"))
    return read.select(*BOOKKEEPING_NAMES, *flatten_columns("data", "_numbers"), "data", "data_fetched_at")


def players_from_partials(partials: DataFrame, users: DataFrame) -> DataFrame:
    """Full players rows from state summaries and the user directory."""
    return _player_rows(with_names(partials, users))


def build_players(entries: DataFrame, users: DataFrame) -> DataFrame:
    """The players table from all landed rows and the user directory.

    Names are added before the saves, so that the saves are not moved for them."""
    return _player_rows(with_saves(saved(with_names(player_states(entries), users)), entries))


def to_partials(players: DataFrame) -> DataFrame:
    return players.select(*PARTIAL_COLUMNS)


def merge_players(
    prior: DataFrame, batch_entries: DataFrame, users: DataFrame, applied: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of landed rows to a stored players table.

    Returns ``(players, changed)``: the new players table and the ids whose
    ``data`` changed (their child rows must be rebuilt). Players the batch does
    not touch pass through unchanged without being re-shredded. ``applied`` holds the attempts that
    ``prior`` already reflects (see :func:`player_states`).
    """
    states = saved(player_states(batch_entries, applied))
    new = with_saves(states, batch_entries).select(*PARTIAL_COLUMNS)
    touched_ids = states.select("user_id")
    untouched = prior.join(touched_ids, "user_id", "left_anti")
    prior_touched = prior.join(touched_ids, "user_id", "left_semi")
    merged = combine_partials(to_partials(prior_touched).unionByName(new))
    touched = players_from_partials(merged, users)
    players = untouched.select(*PLAYERS_SCHEMA.fieldNames()).unionByName(
        touched.select(*PLAYERS_SCHEMA.fieldNames())
    )
    before = prior_touched.select("user_id", F.col("data_fetched_at").alias("_before"))
    changed = (
        merged.join(before, "user_id", "left")
        .filter(
            F.col("data_fetched_at").isNotNull()
            & (F.col("_before").isNull() | (F.col("data_fetched_at") != F.col("_before")))
        )
        .select("user_id")
    )
    return players, changed


def build_children(players: DataFrame) -> dict[str, DataFrame]:
    """All five child tables from the ``data`` of a players table."""
    return shred_children(players.select("user_id", "data"))


def build_child(players: DataFrame, name: str) -> DataFrame:
    """One child table from the ``data`` of a players table."""
    saves = players.filter(F.col("data").isNotNull()).select("user_id", "data")
    return CHILD_BUILDERS[name](saves)
