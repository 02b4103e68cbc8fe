"""Write pages as WARC files and audit replicas of them with Merkle trees.

Each record is stored as a gzip member of its own. Its stored bytes are hashed, and so is each ordered
range of FAN hashes with their lengths in bytes, up to one root per file; all nodes keep their offsets.
Two replicas are compared from the roots down: only the ranges that differ are followed, until the
damaged records are found. Each file is hashed where it is read, by itself: only hashes are sent between
tasks, never contents. A sound record ends where its gzip member does; a damaged one at the next member's head.
"""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiverlake.llm.storage import saved

FAN, HEIGHT = 64, 3
#: A file ends after so many bytes or records, which fill a tree; a longer record has a file to itself.
BYTES_PER_FILE, RECORDS_PER_FILE = 32 << 20, FAN**HEIGHT
#: Every record's gzip member begins with these bytes. One that only fills up a record has a date, so it differs.
HEADER = bytes.fromhex("1f8b08000000000000ff")
FILLER = bytes.fromhex("1f8b08000100000000ff03000000000000000000")
NODES = "file string, level int, place bigint, start bigint, stop bigint, digest binary, record string"


def _member(record: bytes) -> bytes:
    """A record as a gzip member, without the last byte, which is always zero."""
    packed = HEADER + zlib.compress(record, 6, -15) + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return (packed + FILLER if packed[-1] else packed)[:-1]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per file, its records one after another."""
    waiting, size = [], 0

    def file() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"\0".join(waiting)], pa.binary())], ["value"])

    for batch in batches:
        for record in batch.column("record"):
            member = _member(record.as_py())
            if waiting and (size + len(member) > BYTES_PER_FILE or len(waiting) == RECORDS_PER_FILE):
                yield file()
                waiting, size = [], 0
            waiting.append(member)
            size += len(member) + 1
    if waiting:
        yield file()


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) to a new folder as compressed WARC files.

    A null page is a record without content. The text writer ends each file with the zero byte that closes its last member.
    """
    body = F.coalesce("html", F.lit(""))
    line = lambda *parts: F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts), F.lit("\r\n"))
    record = F.concat(
        line("WARC/1.1"),
        line("WARC-Type: resource"),
        line("WARC-Record-ID: <urn:page:", F.col("page_id").cast("string"), ">"),
        line("WARC-Target-URI: ", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line(f"WARC-Date: {date}"),
        line("Content-Type: text/html"),
        line("Content-Length: ", F.octet_length(body).cast("string")),
        line(""),
        body,
        F.lit("\r\n\r\n"),
    )
    packed = pages.select(record.cast("binary").alias("record")).mapInArrow(_pack, "value binary")
    packed.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", 1).text(folder)


def split_records(data: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, stop and id of each record; where a head or length is damaged, up to the next record's head."""
    start = 0
    while start < len(data):
        head = data.find(b"\r\n\r\n", start)
        fields = data[start:head] if head >= 0 else b""
        length = re.search(rb"(?i)\r\nContent-Length: *(\d+)", fields)
        stop = head + 8 + int(length[1]) if length and fields.startswith(b"WARC/") else -1
        if stop < 0 or data[stop - 4 : stop] != b"\r\n\r\n":
            following = data.find(b"\r\n\r\nWARC/1.", start)
            stop = following + 4 if following >= 0 else len(data)
        name = re.search(rb"(?i)\r\nWARC-Record-ID: *<([^>]*)>", fields)
        yield start, stop, name[1].decode("utf-8", "replace") if name else ""
        start = stop


def stored_records(data: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, stop and id of each record's stored bytes in a file; the id of a damaged record is empty."""
    start = 0
    while start < len(data):
        following = data.find(HEADER, start + 1)
        stop, name = following if following >= 0 else len(data), ""
        member = zlib.decompressobj(31)
        try:
            record = member.decompress(data[start:stop])
            if member.eof:
                stop -= len(member.unused_data)
                stop += len(FILLER) if data.startswith(FILLER, stop) else 0
                name = next(split_records(record), (0, 0, ""))[2]
        except zlib.error:
            pass
        yield start, stop, name
        start = stop


def file_tree(data: bytes) -> list[tuple[int, int, int, int, bytes, str]]:
    """All nodes of a file's tree: level, place, start, stop, digest and, for records, their id."""
    level = [(0, k, a, b, hashlib.sha256(data[a:b]).digest(), name) for k, (a, b, name) in enumerate(stored_records(data))]
    nodes = list(level)
    for height in range(1, HEIGHT + 1):
        ranges = [level[k : k + FAN] for k in range(0, len(level), FAN)]
        level = [
            (height, k, own[0][2], own[-1][3], hashlib.sha256(b"".join(b"%d " % (n[3] - n[2]) + n[4] for n in own)).digest(), "")
            for k, own in enumerate(ranges)
        ]
        nodes += level
    return nodes


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file, content`` of a folder's WARC files. Files are named by their writer's part and number."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"^(part-\d+)-.*-(c\d+)\..*$", "$1-$2")
    return files.select(name.alias("file"), "content")


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    for batch in batches:
        for name, content in zip(batch.column("file"), batch.column("content")):
            nodes = file_tree(content.as_py())
            columns = [pa.array([n[k] for n in nodes], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(nodes), pa.string()), *columns], [x.split()[0] for x in NODES.split(", ")])


def hash_files(files: DataFrame) -> DataFrame:
    """The trees of stored files (file, content)."""
    return saved(files.select("file", "content").mapInArrow(_trees, NODES))


def hash_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The trees of a folder's WARC files."""
    return hash_files(stored_files(spark, folder))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records of the first hashed replica that the second does not have unchanged in the same file: ``file, place``."""
    suspects = None
    for level in range(HEIGHT, -1, -1):
        one, two = (t.where(F.col("level") == level).select("file", "place", F.col("digest").alias(c)) for t, c in ((first, "a"), (second, "b")))
        if suspects is not None:
            above = suspects.select("file", F.col("place").alias("above"))
            one, two = (t.withColumn("above", F.expr(f"place div {FAN}")).join(above, ["file", "above"], "left_semi").drop("above") for t in (one, two))
        suspects = saved(one.join(two, ["file", "place"], "full").where("not a <=> b"))
    # Where damage hides a record's head, those behind it are found at other places; their hashes tell them.
    found = suspects.where("b is not null").select("file", F.col("b").alias("a"))
    return suspects.where("a is not null").join(found, ["file", "a"], "left_anti").select("file", "place")


def audit_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every record of the first replica with its place and whether the second has it unchanged."""
    records = first.where("level = 0").select("record", "file", "place", "start", "stop", F.hex("digest").alias("sha256"))
    return records.join(audit(first, second).withColumn("differs", F.lit(True)), ["file", "place"], "left").withColumn("intact", F.isnull("differs")).drop("differs")
