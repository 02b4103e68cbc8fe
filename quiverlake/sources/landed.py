"""Landed key-value export: reading, decoding and per-attempt version choice.

The export holds one row per stored entry per fetch attempt. Rows sharing
``(store_name, fetched_at)`` form one attempt; a NULL ``entry_key`` marks a
store that was listed but not read.

Player stores are named ``DATA/<user_id>`` with five or more ASCII digits.
Within an attempt the entry whose all-digit key has the greatest numeric value
is the current save; keys are compared by (length without leading zeros,
digits), which is exact for keys of any length.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiverlake.functions.coerce import is_empty_object_text, json_kind
from quiverlake.schemas import INPUT_SCHEMAS

PLAYER_STORE_PREFIX = "DATA/"
PLAYER_STORE_PATTERN = r"\ADATA/([0-9]{5,})\z"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table (``entries``, ``users``, ``products``, ``watchlist``)
    from ``<source_dir>/<name>.parquet`` with its explicit schema."""
    path = os.path.join(source_dir, f"{name}.parquet")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def player_store_id(store_name: Column | str = "store_name") -> Column:
    """The player id of a ``DATA/<digits>`` store name, else NULL.

    Ids beyond the 64-bit range are NULL, so such stores are skipped.
    """
    c = F.col(store_name) if isinstance(store_name, str) else store_name
    digits = F.regexp_extract(c, PLAYER_STORE_PATTERN, 1)
    return F.when(c.rlike(PLAYER_STORE_PATTERN), digits.try_cast("bigint"))


def player_store_rows(entries: DataFrame) -> DataFrame:
    """Entries of player stores with their ``user_id``.

    The prefix test is pushed down to the Parquet scan; the exact pattern is
    checked after it.
    """
    return (
        entries.filter(F.col("store_name").startswith(PLAYER_STORE_PREFIX))
        .withColumn("user_id", player_store_id())
        .filter(F.col("user_id").isNotNull())
    )


def read_saves(entries: DataFrame, unwrap_string: bool = False) -> DataFrame:
    """Decode every landed row's payload as JSON, keeping undecodable ones NULL.

    ``kind`` is the top-level JSON type. With ``unwrap_string`` a payload that
    is a JSON string holding valid JSON is replaced by the inner value.
    """
    parsed = F.try_parse_json("payload")
    df = entries.select(
        "store_name", "entry_key", "fetched_at", "payload", parsed.alias("parsed")
    ).withColumn("kind", F.when(F.col("parsed").isNotNull(), json_kind("payload")))
    if unwrap_string:
        inner_text = F.try_variant_get("parsed", "$", "string")
        inner = F.try_parse_json(inner_text)
        is_wrapped = (F.col("kind") == "string") & inner.isNotNull()
        df = df.select(
            "store_name",
            "entry_key",
            "fetched_at",
            "payload",
            F.when(is_wrapped, inner).otherwise(F.col("parsed")).alias("parsed"),
            F.when(is_wrapped, json_kind(inner_text)).otherwise(F.col("kind")).alias("kind"),
        )
    return df.select("store_name", "entry_key", "fetched_at", "parsed", "kind")


def discover_players(entries: DataFrame) -> DataFrame:
    """Distinct player ids of ``DATA/<digits>`` stores and when each was first seen.

    Listing rows count. Partial aggregation keeps the shuffle to one row per
    id per input partition, however many rows a single store holds.
    """
    return (
        player_store_rows(entries.select("store_name", "fetched_at"))
        .groupBy("user_id")
        .agg(F.min("fetched_at").alias("discovered_at"))
    )


def version_order(key: Column) -> Column:
    """Sort key for all-digit entry keys by numeric value; NULL for other keys."""
    stripped = F.regexp_replace(key, r"^0+(?=[0-9])", "")
    return F.when(key.rlike(r"\A[0-9]+\z"), F.struct(F.length(stripped), stripped))


def latest_save(entries: DataFrame) -> DataFrame:
    """Per fetch attempt of a player store, the entry with the highest version.

    One row per attempt with at least one non-NULL key. When no key is all
    digits, ``version``, ``entry_key`` and ``payload`` are NULL. No fallback to
    an older version is made when the newest payload is bad.
    """
    rows = player_store_rows(entries).filter(F.col("entry_key").isNotNull())
    order = version_order(F.col("entry_key"))
    best = (
        rows.groupBy("store_name", "fetched_at")
        .agg(
            F.first("user_id").alias("user_id"),
            F.max_by(F.struct("entry_key", "payload"), order).alias("best"),
        )
    )
    stripped = F.regexp_replace("best.entry_key", r"^0+(?=[0-9])", "")
    return best.select(
        "user_id",
        "store_name",
        "fetched_at",
        stripped.try_cast("bigint").alias("version"),
        F.col("best.entry_key").alias("entry_key"),
        F.col("best.payload").alias("payload"),
    )


def attempt_status(version: Column, payload: Column, parsed: Column) -> Column:
    """``ok`` for a non-empty JSON object, ``failed`` for a missing, undecodable
    or JSON-null save, ``empty`` for anything else."""
    kind = json_kind(payload)
    return (
        F.when(version.isNull() | payload.isNull() | parsed.isNull(), "failed")
        .when(kind == "null", "failed")
        .when((kind == "object") & ~is_empty_object_text(payload), "ok")
        .otherwise("empty")
    )


def classify_fetch(entries: DataFrame) -> DataFrame:
    """One row per fetch attempt: ``user_id``, ``fetched_at`` and its status."""
    latest = latest_save(entries)
    parsed = F.try_parse_json("payload")
    return latest.select(
        "user_id",
        "fetched_at",
        attempt_status(F.col("version"), F.col("payload"), parsed).alias("status"),
    )


def enrich_usernames(discovered: DataFrame, users: DataFrame) -> DataFrame:
    """Attach directory names to discovered players; misses stay NULL."""
    return discovered.select("user_id").join(
        users.select("user_id", "username", "display_name"), "user_id", "left"
    )


def store_catalog(entries: DataFrame, prefix: str = "", per_store_limit: int = 100) -> DataFrame:
    """Stores and their keys, with an optional key prefix and per-store limit.

    Keys are kept in ascending binary order. The per-store limit is a
    ``row_number`` filter, which Spark turns into a per-partition group limit
    ahead of the shuffle, so a store with very many keys stays cheap.
    """
    from pyspark.sql import Window

    keyed = entries.filter(F.col("entry_key").isNotNull())
    if prefix:
        keyed = keyed.filter(F.col("entry_key").startswith(prefix))
    pairs = keyed.groupBy("store_name", "entry_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    w = Window.partitionBy("store_name").orderBy("entry_key")
    return (
        pairs.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= per_store_limit)
        .drop("_rn")
    )


# Key templates under which per-player entries may be stored, with {id} the
# player id's decimal text.
KEY_TEMPLATES = (
    "{id}",
    "Player_{id}",
    "Player{id}",
    "player_{id}",
    "user_{id}",
    "DATA/{id}",
    "DATA_{id}",
    "{id}_data",
    "profile_{id}",
    "Data_{id}",
)


def key_candidates(ids: DataFrame) -> DataFrame:
    """For each ``user_id``, one row per key template: (user_id, template, candidate_key)."""
    tmpl = F.explode(F.array(*[F.lit(t) for t in KEY_TEMPLATES])).alias("template")
    return ids.select("user_id", tmpl).withColumn(
        "candidate_key",
        F.replace(F.col("template"), F.lit("{id}"), F.col("user_id").cast("string")),
    )


def locate_player_entries(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """Non-NULL entries, in any store, whose key fills a template with a given id.

    Version keys such as ``"1"`` are shared by all stores, so ids under five
    digits, of which there are at most 10,000, are broadcast and joined apart;
    longer keys are rarely shared and join by key.
    """
    cands = key_candidates(ids.select("user_id").distinct())
    stored = entries.filter(F.col("payload").isNotNull() & F.col("entry_key").isNotNull())
    same = F.col("entry_key") == F.col("candidate_key")
    short = F.col("user_id").between(0, 9999)
    long_keys = stored.filter(F.col("entry_key").rlike("[0-9]{5,}|-"))
    hits = long_keys.join(cands.filter(~short), same).unionByName(stored.join(F.broadcast(cands.filter(short)), same))
    return hits.select(
        "user_id", "store_name", "entry_key", "fetched_at", "template", "payload"
    ).dropDuplicates(["user_id", "store_name", "entry_key", "fetched_at"])


def export_label(store: Column, key: Column) -> Column:
    """``store__key`` with every '/' and space turned into '_'."""
    return F.translate(F.concat(store, F.lit("__"), key), "/ ", "__")


def latest_entries(entries: DataFrame, store_prefix: str = PLAYER_STORE_PREFIX) -> DataFrame:
    """For each (store_name, entry_key) under a store prefix, the payload of its
    latest non-NULL read, labelled for export."""
    rows = entries.filter(
        F.col("store_name").startswith(store_prefix)
        & F.col("entry_key").isNotNull()
        & F.col("payload").isNotNull()
    )
    latest = rows.groupBy("store_name", "entry_key").agg(
        F.max_by("payload", "fetched_at").alias("payload")
    )
    return latest.select(
        export_label(F.col("store_name"), F.col("entry_key")).alias("label"),
        "store_name",
        "entry_key",
        "payload",
    )


def export_document(label: Column, store: Column, key: Column, payload: Column) -> Column:
    """One JSON document per entry. The payload is embedded as decoded JSON, or
    as a JSON string holding its text when it does not decode."""
    value = F.coalesce(F.try_parse_json(payload), payload.cast("variant"))
    return F.to_json(
        F.struct(
            label.alias("label"),
            store.alias("store_name"),
            key.alias("entry_key"),
            value.alias("payload"),
        )
    )
