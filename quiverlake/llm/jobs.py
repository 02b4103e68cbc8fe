"""The subpackage's operators applied to a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiverlake.llm import (
    decontamination,
    fill_in_middle,
    host_trust,
    jaccard_join,
    main_text,
    piece_encoding,
    quality,
    text_likelihood,
    toxicity,
    vector_copies,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 90 % of their three-word shingles."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), width=3, percent=90)


def piece_model(path: str | None = None) -> bytes:
    """A sentence-piece model file's content; by default the 32k model in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its sentence-piece ids and of the text decoded from them."""
    encoded = piece_encoding.encode_documents(_table(spark, folder, "documents"), piece_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like trusted text of their language."""
    return quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: What is known of hosts, each with a path that the page's path must start with.
HOST_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the trust of its host."""
    return host_trust.judge_urls(_table(spark, folder, "pages"), HOST_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def vector_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of embeddings of equal label with a cosine of 0.93 or more."""
    return vector_copies.similar_vectors(_table(spark, folder, "embeddings"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under models of the corpus."""
    return text_likelihood.score_documents(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    rows = whitening.whiten(_table(spark, folder, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the output and of the text restored from it."""
    done = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return done.withColumn("restored_sha256", F.sha2(text, 256)).withColumn("output_sha256", F.sha2("output", 256)).drop("output")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from labels outside a held-out fifth of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return scored.withColumn("held_out", held_out)
