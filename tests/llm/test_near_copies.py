"""Near-copy operators against comparison of all pairs, on small made-up rows."""

import random
import re

import numpy as np
import pytest

from quiverlake.llm.components import connected_components
from quiverlake.llm.jaccard_join import linked_texts, similar_documents
from quiverlake.llm.vector_copies import fit_codebook, nearest_cells, similar_vectors, stop_margin


def components(nodes, links):
    label = {n: n for n in nodes}
    for a, b in links * len(nodes) if len(links) < 50 else links * 12:
        label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def documents():
    r = random.Random(4)
    word = lambda: r.choice("abcdefghijklmnop") + r.choice("aeiou") + r.choice("rstlmn")
    base = [[word() for _ in range(n)] for n in (1, 2, 3, 12, 40, 90, 300)]
    texts = [None, "", " \t\n", "É é", "é É"]
    for words in base:
        for edits in (0, 0, 1, 1, 2, 4, 9):
            own = list(words)
            for _ in range(edits):
                own[r.randrange(len(own))] = word()
            texts.append(r.choice((" ", "\n", "  ")).join(own).upper() if edits == 1 else " ".join(own))
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_documents_match_comparison_of_all_pairs(spark, width, percent):
    rows = documents()
    docs = spark.createDataFrame([(k, t, "other", 1) for k, t in rows], "doc_id bigint, text string, component_id string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
    sets = {k: shingles(t, width) for k, t in rows}
    near = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    label = components(sets, [(a, b) for a in sets for b in sets if a < b and near(sets[a], sets[b])])
    assert got == {k: (len(sets[k]), label[k]) for k in sets}


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_cells_open_every_group_that_holds_links():
    r = np.random.RandomState(2)
    sets = [np.unique(r.randint(0, 400, 120)).astype(np.uint64) for _ in range(150)]
    sets += [np.unique(np.append(s[:-3], [900 + k])).astype(np.uint64) for k, s in enumerate(sets)]
    label = linked_texts(sets, 90)
    assert all(label[k] == label[k + 150] for k in range(150)) and len(set(label.tolist())) == 150


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 20)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {k: 1 for k in range(1, 21)} | {k: 100 for k in range(100, 130)}


def test_vectors_match_comparison_of_all_pairs(spark):
    r = np.random.RandomState(8)
    base = r.standard_normal((12, 16))
    rows = [(k, (base[k % 12] + 0.12 * r.standard_normal(16) * (k % 4)).tolist(), k % 2 if k % 12 < 8 else 5) for k in range(160)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(500 + k, v, 5) for k, v in enumerate(odd)] + [(600, rows[0][1], None), (601, rows[0][1], None)]
    got = {x.vec_id: x for x in similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows[:160]}
    links = [(a, b) for a, _, x in rows[:160] for b, _, y in rows[:160] if a < b and x == y and unit[a] @ unit[b] >= 0.93]
    label = components([k for k, *_ in rows], links)
    assert len(links) > 100 and len(got) == len(rows)
    for k, *_ in rows:
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (sum(k in x for x in links), label[k], label[k] == k)


def test_cells_are_visited_nearest_first():
    r = np.random.RandomState(3)
    for rows, columns in ((1, 1), (1, 7), (9, 4)):
        first, second = r.randint(0, 5, rows).astype(float), r.rand(columns)
        sums = (first[:, None] + second).reshape(-1)
        for margin in (0, 0.5, 2, 100):
            got = nearest_cells(first, second, margin)
            assert sums[got].tolist() == sorted(sums[sums <= sums.min() + margin]) and len(set(got)) == len(got)


def test_few_cells_hold_nearly_all_links():
    """Recall against all pairs, for links spread between the threshold and equality."""
    r = np.random.RandomState(6)
    units = r.standard_normal((3000, 24)) * np.linspace(0.3, 2, 24)
    units[1500:] = units[:1500] + r.rand(1500, 1) * 0.55 * r.standard_normal((1500, 24)) * np.linspace(0.3, 2, 24)
    units /= np.sqrt((units**2).sum(1, keepdims=True))
    books = fit_codebook(units[:, :12]), fit_codebook(units[:, 12:])
    margin = stop_margin(units, books, 0.93)
    apart = [((units[:, None, part] - book) ** 2).sum(2) for part, book in ((slice(12), books[0]), (slice(12, None), books[1]))]
    seen = [nearest_cells(a, b, margin) for a, b in zip(*apart)]
    links = np.argwhere(np.triu(units @ units.T >= 0.93, 1))
    found = sum(seen[b][0] in seen[a] for a, b in links)
    assert len(links) > 800 and found >= 0.99 * len(links)
    assert np.mean([len(x) for x in seen]) < 128
