"""The corpus pipeline on small made-up documents with null, empty and repeated rows."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ordinary texts 0 to 79; each odd case has an id of its own from 100 on."""
    r = random.Random(12)
    common = ["".join(r.choice("aeiou") if k % 2 else r.choice("bdklmnrst") for k in range(r.randint(2, 8))) for _ in range(400)]
    words = lambda n: [r.choice(common) for _ in range(n)]
    texts = {k: " ".join(words(120)).capitalize() + "." for k in range(80)}
    item = " ".join(words(30))
    texts |= {100: None, 101: "", 102: "@#%&*{}" * 90, 103: texts[3], 104: texts[4].replace(" ", "  ") + " more", 105: " ".join([*words(50), item, *words(50)])}
    texts[106] = " ".join(words(30_000))
    rows = [(k, t, "en" if k % 9 else None, None, None, "clash") for k, t in texts.items()]
    rows += [rows[5], rows[5], (None, texts[6], "en", "x", 1, None), (107, " ".join(words(100)), None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, 0) for k in range(60)] + [(102, 0, None), (None, 1, 0), (7, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda k: (k is None, k))


def test_each_document_is_kept_or_dropped_for_its_reason(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    assert ids(encoded) == [*range(80), 106, 107]
    whole = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(r.decoded == whole[r.doc_id] for r in encoded.select("doc_id", "decoded").collect())


def test_stages_alone(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id >= 100 or doc_id in (3, 4, 5)")
    quality, copies, leaks, _ = (stage for _, stage in corpus_pipeline.STAGES)
    assert ids(copies(spark, docs, folder)) == [3, 4, 5, 100, 101, 102, 105, 106, 107]
    assert ids(leaks(spark, docs, folder)) == [3, 4, 5, 5, 5, 100, 101, 102, 103, 104, 106, 107]
    for stage in (quality, copies, leaks):
        assert stage(spark, docs, folder).columns == docs.columns


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
