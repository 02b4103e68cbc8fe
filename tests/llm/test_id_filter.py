"""Rows are found by id exactly, and their texts stay where they lie."""

import pytest

from quiverlake.llm import id_filter


@pytest.mark.parametrize("most_bits", [28, 15])
def test_exactly_the_rows_with_an_id(spark, monkeypatch, most_bits):
    monkeypatch.setattr(id_filter, "LEAST_BITS", 15)
    monkeypatch.setattr(id_filter, "MOST_BITS", most_bits)  # with 15, many other rows get through the bitmap
    rows = spark.sql("select if(id % 100 = 0, null, id % 40000 - 100) as doc_id, string(id) as text from range(50000)")
    ids = spark.sql("select if(id % 7 = 0, null, id * 3) as doc_id from range(10000) union all select -5L")
    got = id_filter.with_ids(rows, ids)
    want = rows.join(ids.distinct(), "doc_id", "left_semi")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()
    assert id_filter.with_ids(rows, ids.limit(0)).isEmpty()


def test_texts_are_not_shuffled(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        rows = spark.sql("select id as doc_id, string(id) as text from range(60000)")
        found = id_filter.with_ids(rows, spark.sql("select id * 2 as doc_id from range(30000)"))
        assert found.count() == 30000
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
