"""WARC files written by the library, one replica damaged on purpose (made up for the test)."""

import gzip
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from quiverlake.llm.warc_fixity import HEADER, _member, _pack, audit_records, hash_replica, split_records, stored_records, write_warc


def test_only_damaged_records_are_reported(spark, tmp_path):
    rows = [(k, f"http://a.org/{k}", f"<p>{k}\r\n\r\nWARC/1.1\r\n\r\n</p>é") for k in range(400)] + [(400, None, None), (401, "x", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(2)
    damaged = pages.withColumn("html", F.when(F.col("page_id").isin(3, 250), F.lit("?")).otherwise(F.col("html")))
    trees = []
    for name, table in (("one", pages), ("two", damaged)):
        write_warc(table, str(tmp_path / name))
        trees.append(hash_replica(spark, str(tmp_path / name)))
    got = audit_records(*trees).collect()
    # A changed length moves the records behind it, not their content: their hashes still agree.
    assert len(got) == 402 and {"urn:page:3", "urn:page:250"} == {x.record for x in got if not x.intact}
    assert all(x.intact for x in audit_records(trees[0], trees[0]).collect())


def test_damaged_and_cut_files_are_audited(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://a.org/{k}", f"<p>{k}</p>é") for k in range(100)], "page_id bigint, url string, html string").coalesce(1)
    write_warc(pages, str(tmp_path / "one"))
    sound = hash_replica(spark, str(tmp_path / "one"))
    (file,) = Path(tmp_path, "one").glob("part-*")
    data = bytearray(file.read_bytes())
    assert gzip.decompress(data).count(b"WARC-Record-ID") == 100
    starts = {x.record: x.start for x in sound.where("level = 0").collect()}
    data[starts["urn:page:7"]] ^= 1  # made up: a damaged member head, a damaged body and a cut file
    data[starts["urn:page:20"] + 60] ^= 1
    Path(tmp_path, "two").mkdir()
    Path(tmp_path, "two", file.name).write_bytes(data[: starts["urn:page:97"] + 30])
    got = audit_records(sound, hash_replica(spark, str(tmp_path / "two"))).where("not intact").collect()
    assert {x.record for x in got} == {f"urn:page:{k}" for k in (7, 20, 97, 98, 99)}


def test_records_behind_damage_are_still_found():
    data = b"".join(_member(b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\nContent-Length: 0\r\n\r\n\r\n\r\n" % k) + b"\0" for k in range(6))
    sound = list(stored_records(data))
    assert [name for *_, name in sound] == list("012345") and sound[-1][1] == len(data)
    hurt = bytearray(data)  # made up: the body of record 2 and the head of record 3
    hurt[sound[2][0] + 30] ^= 1
    hurt[sound[3][0]] ^= 1
    assert [x for x in stored_records(bytes(hurt)) if x[2]] == [sound[k] for k in (0, 1, 4, 5)]


def test_long_files_are_split(spark, tmp_path, monkeypatch):
    assert [len(b.column(0)) for b in _pack(iter([pa.record_batch([pa.array([b"x"] * 5)], ["record"])]))] == [1]
    monkeypatch.setattr("quiverlake.llm.warc_fixity.BYTES_PER_FILE", 60)
    files = list(_pack(iter([pa.record_batch([pa.array([b"x"] * 5 + [bytes(range(99))])], ["record"])])))
    assert len(files) > 2 and b"\0".join(b.column(0)[0].as_py() for b in files).count(HEADER) == 6


def test_an_empty_replica(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"))
    trees = hash_replica(spark, str(tmp_path / "none"))
    assert audit_records(trees, trees).count() == 0


def test_damaged_heads_cost_one_record():
    record = b"WARC/1.1\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    found = list(split_records(record + record.replace(b"Length: 2", b"Length: 9") + record))
    assert [b - a for a, b, _ in found] == [len(record)] * 3
