"""Toxicity of texts by class-conditional Kneser-Ney models.

Two models spell words letter by letter: one learned from toxic and one from ordinary documents. Each predicts a
word's next letter from the letters before it, and leaves the discounted part of its probability to counts that both
share; so rare words and new forms of a known stem are judged by the part of them that is known, and a beginning that
one class has hardly seen speaks for neither. A word counts once per distinct word before it, so that many copies of
one text add nothing. A text is judged by the logarithm of the two models' ratio, averaged over the whole text
and over its most toxic passages of a few lengths; a logistic fit turns these averages into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiverlake.llm.words import mix, text_chunks

#: Labelled documents of each class that the models learn from at most, chosen by a hash of their id.
DOCUMENTS_PER_CLASS = 10_000
#: One in so many of them teaches the logistic fit and not the counts.
CALIBRATION_SHARE = 4
#: Letters (bytes of UTF-8, with the word's end as one) that the models look at; longer words count by their beginning.
ORDER = 14
#: Beginnings of words that the models hold at most, the most widely used ones, and how widely used they must be.
MODEL_ENTRIES, LEAST_USE = 250_000, 3
#: Part of each count that is left to letters not seen after the same beginning.
DISCOUNT = 0.75
#: Lengths in words of the passages that a text is judged by, besides the whole text.
PASSAGES = (1, 4, 16)
#: Pull of the logistic fit's weights towards zero.
RIDGE = 1.0

#: Letters and digits, A-Z in lower case; all else below 128 becomes a space. Bytes beyond ASCII are letters.
_LETTERS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Masks for the first 0 to 8 bytes of a little-endian word.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of several texts: where each starts and ends in ``data``, and how many each text has."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str | bytes | None]) -> "Words":
        raw = [t if isinstance(t, bytes) else (t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b" ".join([b"", *raw, b" " * 16]).translate(_LETTERS), np.uint8)
        edges = np.flatnonzero(np.diff(data != 32)) + 1
        starts, ends = edges[::2], edges[1::2]
        stops = 1 + np.cumsum([len(x) + 1 for x in raw])
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, stops), prepend=0))

    def hashes(self) -> np.ndarray:
        """A hash of every word's first ``ORDER`` letters."""
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts + 1
        low = eight[self.starts] & _FIRST_BYTES[np.minimum(sizes, 8)]
        return mix(mix(low) + (eight[self.starts + 8] & _FIRST_BYTES[np.clip(sizes - 8, 0, ORDER - 8)]))

    def beginnings(self, rows: np.ndarray) -> np.ndarray:
        """Hashes of the first 1 to ``ORDER`` letters of some words, one column per length; after the end they stay the same."""
        starts, ends = self.starts[rows], self.ends[rows]
        found = np.zeros((len(rows), ORDER), np.uint64)
        key = np.zeros(len(rows), np.uint64)
        for k in range(ORDER):
            letters = self.data[starts + k].astype(np.uint64)
            key = np.where(starts + k <= ends, mix(key * _STEP + letters + np.uint64(1)), key)
            found[:, k] = key
        return found


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with a hash of the word before each, distinct within each piece of text and class."""
    for batch, texts in text_chunks(batches):
        words = Words.of(texts)
        if not len(words.starts):
            continue
        own = words.hashes()
        before = np.concatenate([[np.uint64(0)], own[:-1]])
        before[(np.cumsum(words.counts) - words.counts)[words.counts > 0]] = 0
        toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int32), words.counts)
        _, first = np.unique(mix(before * _STEP + own) + toxic.astype(np.uint64), return_index=True)
        raw = words.data.tobytes()
        spelled = [raw[a:b] for a, b in zip(words.starts[first].tolist(), np.minimum(words.ends, words.starts + ORDER)[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(toxic[first]), pa.array(before[first].view(np.int64)), pa.array(spelled, pa.binary())], ["toxic", "before", "word"])


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every beginning of each word with the one that is a letter shorter, and the word's uses by class."""
    for batch in batches:
        words = Words.of(batch.column("word").to_pylist())
        keys = words.beginnings(np.arange(len(words.starts)))
        parents = np.hstack([np.zeros((len(keys), 1), np.uint64), keys[:, :-1]])
        row, depth = np.nonzero(keys != parents)
        uses = [batch.column(c).take(pa.array(row)) for c in ("ordinary", "toxic")]
        yield pa.RecordBatch.from_arrays([pa.array(keys[row, depth].view(np.int64)), pa.array(parents[row, depth].view(np.int64)), pa.array(depth.astype(np.int32)), *uses], ["key", "parent", "depth", "ordinary", "toxic"])


@dataclass(frozen=True)
class ClassModels:
    """Both models, merged into what they say about each beginning of a word.

    ``ratios`` is how much likelier toxic text is to spell it, as a natural logarithm, and ``unknown`` what
    is added when a word goes on with a letter that the models don't know there. The last row is the empty beginning.
    """

    keys: np.ndarray
    ratios: np.ndarray
    unknown: np.ndarray

    def log_ratios(self, words: Words) -> np.ndarray:
        """The logarithm of each word's probability in toxic text over that in ordinary text."""
        _, first, places = np.unique(words.hashes(), return_index=True, return_inverse=True)
        distinct = words.beginnings(first)
        at, whole = np.full(len(first), len(self.keys)), np.ones(len(first), bool)
        for k in range(ORDER):
            found = _find(self.keys, distinct[:, k])
            whole &= found < len(self.keys)
            at = np.where(whole, found, at)
        return (self.ratios[at] + np.where(whole, 0.0, self.unknown[at]))[places]


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The row of each value in a sorted table, or the table's length where it has none."""
    if not len(table):
        return np.zeros(len(values), np.int64)
    at = np.searchsorted(table, values)
    return np.where(table[np.minimum(at, len(table) - 1)] == values, at, len(table))


def merge_models(keys: np.ndarray, parents: np.ndarray, depths: np.ndarray, uses: np.ndarray) -> ClassModels:
    """The models from beginnings of words, with the number of uses in ordinary and toxic text as columns of ``uses``.

    ``parents`` holds each beginning's key without its last letter, 0 for a first letter.
    """
    order = np.argsort(keys)
    keys, parents, depths, uses = keys[order], parents[order], depths[order], uses[order]
    above = _find(keys, parents)
    whole = np.vstack([uses, uses[depths == 0].sum(axis=0, keepdims=True)])
    sizes = np.maximum(whole[above], 1e-9)
    own = np.where(whole[above] > 0, np.maximum(uses - DISCOUNT, 0) / sizes, 0)
    rest = np.ones_like(whole)
    np.subtract.at(rest, above, own)
    rest = np.maximum(rest, 1e-6)
    shared = uses.sum(axis=1) / whole[above].sum(axis=1)
    chance = own + rest[above] * shared[:, None]
    ratios = np.zeros(len(keys) + 1)
    for depth in range(ORDER):
        here = np.flatnonzero(depths == depth)
        ratios[here] = ratios[above[here]] + np.log(chance[here, 1] / chance[here, 0])
    return ClassModels(keys, ratios, np.log(rest[:, 1] / rest[:, 0]))


def fit_models(labelled: DataFrame) -> ClassModels:
    """Learn both models from ``labelled`` (text, toxic as 0 or 1). At most ``MODEL_ENTRIES`` rows reach the driver."""
    uses = labelled.select("text", "toxic").mapInArrow(_uses, "toxic int, before bigint, word binary").distinct()
    words = uses.groupBy("word").agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    spelled = words.mapInArrow(_beginnings, "key bigint, parent bigint, depth int, ordinary bigint, toxic bigint")
    counted = spelled.groupBy("key", "parent", "depth").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    use = F.col("ordinary") + F.col("toxic")
    # A beginning is used at least as widely as what it begins, so ties by depth keep all that a kept one needs.
    top = counted.where(use >= LEAST_USE).orderBy(use.desc(), "depth", "key").limit(MODEL_ENTRIES).toPandas()
    numbers = [top[c].to_numpy() for c in ("key", "parent", "depth")]
    return merge_models(numbers[0].view(np.uint64), numbers[1].view(np.uint64), numbers[2], top[["ordinary", "toxic"]].to_numpy(float))


def passage_scores(ratios: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the mean log ratio of the whole text and of its most toxic passage of each of ``PASSAGES`` words.

    A text without words has zeros; one shorter than a passage counts as filled up with neutral words.
    """
    found = np.zeros((len(counts), 1 + len(PASSAGES)))
    starts, some = np.cumsum(counts) - counts, counts > 0
    if not some.any():
        return found
    total = np.concatenate([[0.0], np.cumsum(ratios)])
    found[:, 0] = (total[starts + counts] - total[starts]) / np.maximum(counts, 1)
    at = np.arange(len(ratios))
    ends = np.repeat(starts + counts, counts)
    for k, width in enumerate(PASSAGES, 1):
        sums = total[np.minimum(at + width, ends)] - total[at]
        found[some, k] = np.maximum.reduceat(sums, starts[some]) / width
    return found


def _scores(texts: list[str | None], models: ClassModels) -> np.ndarray:
    words = Words.of(texts)
    return passage_scores(models.log_ratios(words), words.counts)


def fit_logistic(values: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    rows = np.hstack([values, np.ones((len(values), 1))])
    weights, pull = np.zeros(rows.shape[1]), np.diag([RIDGE] * values.shape[1] + [1e-3])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - pull @ weights
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + pull, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to ``DOCUMENTS_PER_CLASS`` documents of each class: text, toxic and whether they are kept for calibration.

    Labels other than 0 and 1 are ignored; a document labelled both ways counts as toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    draw = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = [known.where(F.col("toxic") == c).orderBy(draw, "doc_id").limit(DOCUMENTS_PER_CLASS) for c in (0, 1)]
    # At most two bounded lists of ids, so the texts need no shuffle.
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select(
        "text", "toxic", (F.pmod(draw, F.lit(CALIBRATION_SHARE * 1000)) < 1000).alias("calibrates")
    )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (doc_id, text): the chance that it is toxic, and 1 where it is at least 0.5.

    ``labels`` (doc_id, toxic) names the documents to learn from. Only words enter a score. A null text counts as
    empty. Without labelled documents, every score is 0; repeated rows are each scored.
    """
    sample = labelled_sample(docs, labels)
    models = fit_models(sample.where("not calibrates"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(_scores(texts, models).tolist(), pa.list_(pa.float64()))], ["toxic", "values"])

    known = sample.where("calibrates").select("text", "toxic").mapInArrow(judge, "toxic int, values array<double>").toPandas()
    weights = np.array([0.0] * (1 + len(PASSAGES)) + [-np.inf])
    if len(known):
        weights = fit_logistic(np.array(known["values"].tolist()), known["toxic"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            chance = np.exp(-np.logaddexp(0, -(_scores(texts, models) @ weights[:-1] + weights[-1])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
