"""Versioned snapshots of the six player tables on plain Parquet.

A snapshot is a folder ``<root>/v<version>/`` holding one Parquet folder per
table and, written last, a one-row ``_manifest`` (JSON) with the version, a
caller-chosen tag, row counts and the export's latest ``fetched_at``.
Readers only ever open the highest version whose manifest exists, so they
never see a half-written set of tables: a parent and its children always come
from the same run. Publishing under a tag that already has a manifest returns
the existing snapshot, which makes re-running the same job harmless.

Beside the tables lies a register of the fetch attempts that the run applied. A manifest names the
versions whose registers make up the snapshot's past, so an attempt that lands again is known.

Where tables live is up to the caller; :func:`state_root` derives a default
from the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from quiverlake.schemas import CHILD_SCHEMAS, PLAYERS_SCHEMA, TABLE_NAMES

MANIFEST_SCHEMA = "version bigint, tag string, row_counts string, max_fetched_micros bigint, attempt_versions string"
ATTEMPTS_SCHEMA = "user_id bigint, fetched_at timestamp, version bigint"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for job state.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set;
    otherwise the session's warehouse folder, which a cluster also places on
    shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def state_root(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's state under the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), "quiverlake", *parts])


def new_folder(df: DataFrame, kind: str = "table") -> str:
    """A path for a new folder under the session's ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(df.sparkSession)}/{kind}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage: what was computed survives the loss of an executor,
    and several readers share one computation.
    """
    path = new_folder(df)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_key(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short fingerprint of the files under ``paths`` (names, sizes and
    modification times), reduced on the executors to one value: the file count
    and the XOR of per-file hashes. The files themselves are not opened."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    )
    n, folded = files.agg(F.count(F.lit(1)), F.bit_xor("h")).first()
    return f"{n}-{(folded or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


#: Whether Parquet splits a VARIANT into typed columns.
SPLIT_VARIANTS = "spark.sql.variant.writeShredding.enabled"


@contextmanager
def whole_saves(*sessions: SparkSession) -> Iterator[None]:
    """Write each save as one value.

    Saves have hundreds of paths. Splitting them into columns, and putting them together again for each
    table that is shredded from them, takes longer than the shredding.
    """
    before = [(s, s.conf.get(SPLIT_VARIANTS)) for s in sessions]
    for s in sessions:
        s.conf.set(SPLIT_VARIANTS, "false")
    try:
        yield
    finally:
        for s, value in reversed(before):
            s.conf.set(SPLIT_VARIANTS, value)


@dataclass
class Snapshot:
    spark: SparkSession
    path: str
    version: int
    tag: str
    row_counts: dict[str, int] = field(default_factory=dict)
    # Latest landed fetched_at, as microseconds since the epoch (UTC).
    max_fetched_micros: int | None = None
    # Versions of the same store whose registers hold the attempts applied so far.
    attempt_versions: list[int] = field(default_factory=list)

    def applied_attempts(self) -> DataFrame | None:
        """The attempts applied so far, ``user_id, fetched_at, version``; None if none is registered."""
        root = self.path.rsplit("/", 1)[0]
        paths = [f"{root}/v{v:010d}/attempts" for v in self.attempt_versions]
        return self.spark.read.schema(ATTEMPTS_SCHEMA).parquet(*paths) if paths else None

    def table(self, name: str) -> DataFrame:
        if name == "players":
            schema = PLAYERS_SCHEMA
        else:
            schema = CHILD_SCHEMAS[name][0]
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in TABLE_NAMES}


class SnapshotStore:
    """Publish and open versioned snapshots of the player tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifests(self) -> list:
        try:
            df = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/v*/_manifest")
            return df.collect()
        except AnalysisException:
            return []

    def _snapshot(self, row) -> Snapshot:
        return Snapshot(
            self.spark,
            f"{self.root}/v{row.version:010d}",
            row.version,
            row.tag,
            json.loads(row.row_counts or "{}"),
            row.max_fetched_micros,
            json.loads(row.attempt_versions or "[]"),
        )

    def latest(self) -> Snapshot | None:
        rows = self._manifests()
        if not rows:
            return None
        return self._snapshot(max(rows, key=lambda r: r.version))

    def find(self, tag: str) -> Snapshot | None:
        rows = [r for r in self._manifests() if r.tag == tag]
        return self._snapshot(max(rows, key=lambda r: r.version)) if rows else None

    def publish(
        self,
        tables: dict[str, DataFrame],
        tag: str,
        max_fetched_micros: int | None = None,
        attempts: DataFrame | None = None,
        base: Snapshot | None = None,
    ) -> Snapshot:
        """Write the tables as the next version, then its manifest.

        ``tables`` maps table name to a DataFrame or to a callable that takes
        the snapshot being written and returns one, so later tables can be
        derived from earlier ones as written (the save is parsed only once).
        ``attempts`` are those that this run applied to the snapshot ``base``.
        """
        rows = self._manifests()
        same = [r for r in rows if r.tag == tag]
        if same:
            return self._snapshot(max(same, key=lambda r: r.version))
        version = max((r.version for r in rows), default=0) + 1
        snap = Snapshot(self.spark, f"{self.root}/v{version:010d}", version, tag)

        def write(name: str) -> tuple[str, int]:
            df = tables[name]
            if callable(df):
                df = df(snap)
            df.write.mode("overwrite").parquet(f"{snap.path}/{name}")
            return name, snap.table(name).count()

        # Tables given as DataFrames first, then those derived from them; each
        # group is written as concurrent Spark jobs.
        direct = [n for n in TABLE_NAMES if not callable(tables[n])]
        derived = [n for n in TABLE_NAMES if callable(tables[n])]
        counts = {}
        for group in (direct, derived):
            if not group:
                continue
            sessions = [self.spark, *(tables[n].sparkSession for n in group if not callable(tables[n]))]
            with whole_saves(*sessions), ThreadPoolExecutor(max_workers=len(group)) as pool:
                counts.update(dict(pool.map(write, group)))
        snap.attempt_versions = list(base.attempt_versions) if base else []
        if attempts is not None:
            attempts.write.mode("overwrite").parquet(f"{snap.path}/attempts")
            snap.attempt_versions.append(version)
        manifest = self.spark.createDataFrame(
            [(version, tag, json.dumps(counts), max_fetched_micros, json.dumps(snap.attempt_versions))], MANIFEST_SCHEMA
        )
        manifest.coalesce(1).write.mode("overwrite").json(f"{snap.path}/_manifest")
        snap.row_counts = counts
        snap.max_fetched_micros = max_fetched_micros
        return snap


def max_fetched_micros(entries: DataFrame) -> int | None:
    """Latest ``fetched_at`` in the landed rows, as epoch microseconds."""
    return entries.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
