"""Prepare documents for training: drop poor text, near-copies and benchmark leaks, then encode.

Each stage is a function of ``(spark, docs, folder)`` and works on what the stage before it kept.
Rows without ``doc_id`` are dropped by the first stage, as no verdict can be tied to them. Columns
beside ``doc_id``, ``text`` and ``lang`` pass through all stages but the last, and may be null.
An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quiverlake.llm.decontamination import find_leaks
from quiverlake.llm.id_filter import with_ids
from quiverlake.llm.jaccard_join import similar_documents
from quiverlake.llm.jobs import piece_model
from quiverlake.llm.piece_encoding import encode_documents
from quiverlake.llm.quality import judge_quality
from quiverlake.llm.storage import saved


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like trusted text of their language.

    Null and empty texts are dropped. Without trusted text all others stay. Repeated rows are judged alike.
    """
    judged = judge_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_ids(docs, judged.where("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by similar five-word shingles.

    Of rows that repeat both id and text, one stays. Null and empty texts are linked with nothing and stay.
    """
    classes = similar_documents(docs, width=5, percent=80)
    first = docs.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = first.join(repeated, "doc_id", "left_anti")
    return once.unionByName(first.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none and stay, as do repeated rows."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(saved(leaks.select("doc_id").distinct()), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sentence-piece ids of each document, and the text that they decode to; a null text counts as empty."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", keep_one_copy),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
