"""Whitening, fill-in-the-middle texts and toxicity against direct versions, on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quiverlake.llm import toxicity
from quiverlake.llm.fill_in_middle import CharacterIndex, fill_in_middle, restored
from quiverlake.llm.toxicity import Words, merge_models, passage_scores, score_toxicity
from quiverlake.llm.whitening import cross_products, whiten

VECTORS = "vec_id bigint, embedding array<float>, n int, x string"


def test_bit_planes_give_exact_products():
    r = np.random.default_rng(2)
    for block in (r.integers(-200, 90, (130, 5)), np.array([[2**63 - 1, -(2**63)], [-(2**63), 5], [3, 4]]), np.zeros((3, 2), np.int64)):
        sums, products = cross_products(block)
        exact = block.astype(object)
        assert (sums == exact.sum(axis=0)).all() and (products == exact.T.dot(exact)).all()


def test_whitened_vectors_match_a_direct_version(spark):
    r = np.random.default_rng(4)
    vectors = (r.normal(size=(300, 6)) @ r.normal(size=(6, 6))).tolist()
    odd = [None, [], [1.0, None, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(k, v, 1, "clash") for k, v in enumerate([*vectors, *vectors[:50], *odd])]
    got = whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    scaled = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    n, total = len(scaled), scaled.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(scaled.T, bias=True))
    assert len(got) == 4 * 350 and {x.n for x in got} == {n}
    for component in range(1, 5):
        own = {x.vec_id: x for x in got if x.component == component}
        want = (scaled - total / n) @ axes[:, -component] / np.sqrt(values[-component])
        have = np.array([own[k].whitened for k in range(n)])
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-9)
        assert own[0].explained == pytest.approx(values[-component] / values.sum())
        assert [own[k].deviation for k in range(n)] == ((n * scaled - total) ** 2).sum(axis=1).tolist()
        assert own[300].whitened == own[0].whitened
    assert got[0].identity_error < 1e-9


def test_vectors_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0], 0, ""), (2, [2.0, 3.0], 0, ""), (3, [1e30], 0, ""), (4, [-1e30], 0, "")], VECTORS)
    got = {(x.vec_id, x.component): (x.whitened, x.n) for x in whiten(same).collect()}
    assert got.pop((3, 1))[0] == pytest.approx(-got.pop((4, 1))[0])
    assert got == {(k, c): (None, 1) for k in (1, 2) for c in (1, 2)}
    assert whiten(same.where("false")).count() == 0


def test_middles_match_a_direct_version(spark):
    r = random.Random(6)
    texts = [None, "", "a", "é", "<P> x", "ab<M>", "漢字😀ab é", "word " * 30_000]
    texts += ["".join(r.choice("abcXYZ  \n<P>SMéü漢😀0") for _ in range(r.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, 5, "clash") for k, t in enumerate(texts)], "doc_id int, text string, n int, form string")
    got = {x.doc_id: x for x in fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()}
    for k, text in enumerate(texts):
        text, x = text or "", got[k]
        cuts = [0, *(m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text))]
        digest = hashlib.sha256(f"1:{k}".encode()).hexdigest()
        draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = (cuts[i] for i in sorted(d % len(cuts) for d in draws[:2]))
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif draws[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (x.form, x.prefix_chars, x.middle_chars, x.output) == want
        assert x.n == len(cuts) - 1 and x.restored == text
    assert {x.form for x in got.values()} == {"plain", "spm", "psm"}
    assert fill_in_middle(docs.where("false")).count() == 0


def test_characters_and_offsets():
    text = "aé漢b😀c"
    index = CharacterIndex.of(np.frombuffer(text.encode(), np.uint8))
    offsets = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert index.characters(offsets).tolist() == list(range(len(text) + 1))
    assert index.offsets(np.arange(len(text) + 1)).tolist() == offsets.tolist()


def test_letter_models_match_a_direct_version():
    """The merged table gives the log ratio of two models that are worked out letter by letter."""
    uses = {"bad": (1, 40), "bat": (30, 4), "ban": (5, 5), "b": (9, 0), "été": (7, 2)}
    words = Words.of([" ".join(uses)])
    keys = words.beginnings(np.arange(len(uses)))
    counts: dict[bytes, np.ndarray] = {}
    table: dict[int, tuple] = {}
    for row, (word, use) in zip(keys, uses.items()):
        spelled = word.encode() + b" "
        for k in range(len(spelled)):
            counts[spelled[: k + 1]] = counts.get(spelled[: k + 1], np.zeros(2)) + use
            table[int(row[k])] = (int(row[k - 1]) if k else 0, k, spelled[: k + 1])
    models = merge_models(
        np.array(list(table), np.uint64), np.array([p for p, _, _ in table.values()], np.uint64),
        np.array([d for _, d, _ in table.values()]), np.array([counts[s] for _, _, s in table.values()]),
    )

    def ratio(word: str) -> float:
        spelled, total = word.encode() + b" ", 0.0
        for k in range(len(spelled)):
            before, children = spelled[:k], [v for s, v in counts.items() if len(s) == k + 1 and s[:k] == spelled[:k]]
            whole, own = sum(children), counts.get(spelled[: k + 1])
            kept = np.where(whole > 0, np.sum([np.maximum(c - 0.75, 0) for c in children], axis=0) / np.maximum(whole, 1), 0)
            if own is None:
                return total + np.log((1 - kept[1]) / (1 - kept[0]))
            here = np.where(whole > 0, np.maximum(own - 0.75, 0) / np.maximum(whole, 1), 0) + (1 - kept) * own.sum() / whole.sum()
            total += np.log(here[1] / here[0])
        return total

    tried = ["bad", "bat", "ban", "b", "été", "bax", "badly", "zoo", "BAD"]
    assert models.log_ratios(Words.of([" ".join(tried)])) == pytest.approx([ratio(w.lower()) for w in tried])


def test_passages():
    got = passage_scores(np.array([1.0, 5, 3, -2, 4]), np.array([4, 0, 1]))
    assert got.tolist() == [[7 / 4, 5, 7 / 4, 7 / 16], [0] * 4, [4, 4, 1, 1 / 4]]


def test_toxic_texts_are_found(spark):
    r = random.Random(8)
    common = ["".join(r.choice("abcdefghi") for _ in range(r.randint(2, 7))) for _ in range(300)]
    toxic_words = ["zorkel", "zorkeln", "zorkelt", "quapp", "quapps"]  # made up for the test

    def text(toxic: bool) -> str:
        found = [r.choice(common) for _ in range(r.randint(20, 200))]
        for _ in range(4 * toxic):
            found[r.randrange(len(found))] = r.choice(toxic_words).upper() + "$$"
        return " ".join(found)

    docs = [(k, text(k % 4 == 0), "clash") for k in range(800)]
    copied = docs[1][1]  # many copies of an ordinary text, wrongly labelled toxic
    docs += [(k, copied, "") for k in range(800, 820)] + [(900, None, ""), (901, "", ""), (None, "zorkelchen zorkeln", "")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(k, 1) for k in range(800, 810)] + [(5, None), (None, 1)], "doc_id bigint, toxic int")
    got = {x.doc_id: x for x in score_toxicity(table, labels).collect()}
    assert len(got) == len(docs) and all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.5) for x in got.values())
    held_out = range(600, 800)
    assert sum(got[k].predicted == (k % 4 == 0) for k in held_out) >= 198
    assert got[None].predicted == 1 and not got[900].predicted and got[900].score == got[901].score
    assert {x.score for x in score_toxicity(table, labels.where("false")).collect()} == {0.0}
    assert score_toxicity(table.where("false"), labels).count() == 0


def test_labels_are_taken_whole(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "DOCUMENTS_PER_CLASS", 2)
    docs = spark.createDataFrame([(k, "a") for k in range(9)], "doc_id int, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(9)] + [(1, 0), (2, 7)], "doc_id int, toxic int")
    assert sorted(x.toxic for x in toxicity.labelled_sample(docs, labels).collect()) == [0, 0, 1, 1]
