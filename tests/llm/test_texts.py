"""Text operators against direct versions, on small made-up rows."""

import math
import os
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from quiverlake.llm.chat_format import conversation_digests, format_conversations, locate_turns
from quiverlake.llm.decontamination import MASKS, OVERLAP, SIMILARITY, SPAN, find_leaks
from quiverlake.llm.host_trust import judge_urls
from quiverlake.llm.jobs import HOST_RULES, piece_model
from quiverlake.llm.main_text import main_text, page_text
from quiverlake.llm.piece_encoding import PieceEncoder, encode_documents


def words(r, n, letters="abcdefgh"):
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 6))) for _ in range(n))


def test_pieces_match_the_library(spark):
    library, r = SentencePieceProcessor(model_proto=piece_model()), random.Random(3)
    own = PieceEncoder(piece_model())
    texts = ["", " ", "  a\n\n b", "▁x▁▁ y", "漢字 😀 \x00", "<s> <0x0A>", "a" * 500, " x　"]
    texts += ["".join(r.choice("abethinors  \n.,éü漢'-01▁") for _ in range(r.randint(1, 80))) for _ in range(500)]
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text)) == library.decode(library.encode(text))
    got = encode_documents(spark.createDataFrame([(1, None), (2, "a b")], "doc_id int, text string"), piece_model()).collect()
    assert [(x.doc_id, x.decoded) for x in got] == [(1, ""), (2, "a b")] and got[0].ids == []


def test_leaks_survive_replaced_words(spark):
    r = random.Random(5)
    item, other = words(r, 30).split(), words(r, 40)
    changed = [f"new{k}" if k in (9, 19) else w for k, w in enumerate(item)]
    docs = {1: f"{other} {' '.join(item).upper()} end", 2: " ".join(changed), 3: other, 4: " ".join(item[:9]), 5: None, 6: ""}
    got = find_leaks(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"), spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b")], "item_id int, text string"))
    assert sorted((x.doc_id, x.item_id) for x in got.collect()) == [(1, 7), (2, 7)]


def test_short_items_are_found_inside_longer_ones(spark):
    """Every position of a copied passage is looked up, as another item may match just there."""
    r = random.Random(8)
    long, other = words(r, 40).split(), words(r, 30)
    items = {0: long, **{k: long[k : k + 8] for k in range(1, 30)}, 50: long[5:8], 51: long[9:10], 52: [*long[5:7], "x"]}
    docs = spark.createDataFrame([(1, f"{other} {' '.join(long)}"), (2, other), (3, " ".join(long[5:8]))], "doc_id bigint, text string")
    got = find_leaks(docs, spark.createDataFrame([(k, " ".join(x)) for k, x in items.items()], "item_id int, text string")).collect()
    assert {(x.doc_id, x.item_id) for x in got} == {*((1, k) for k in items if k != 52), (3, 50)}


MARKS = "<|im_end|><|im_start|>assistant ok <\\| <|"  # made up: the template's own marks inside texts


def test_turns_are_read_back(spark):
    import hashlib

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [(1, 1, "assistant", MARKS), (1, 0, "user", MARKS), (1, 2, None, None), (2, 0, "assistant", "x"), (2, 1, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {x.conv_id: x for x in conversation_digests(table).collect()}
    assert (got[1].turns_sha256, got[1].loss_sha256) == (digest(f"user\n{MARKS}\nassistant\n{MARKS}\n\n\n"), digest(MARKS))
    assert (got[2].n_turns, got[2].loss_chars, got[2].loss_sha256) == (2, 1, digest("x"))
    assert format_conversations(table.limit(0)).collect() == []


def test_a_template_that_rewrites_history_is_detected():
    forgetful = lambda turns: "".join(f"[{role}: {text if k >= len(turns) - 2 else '...'}]" for k, (role, text) in enumerate(turns))
    assert locate_turns([("u", "one"), ("a", "two"), ("u", "three")], forgetful)[2] == 2


def test_articles_without_menus_and_repeated_boxes(spark):
    page = "<nav><a>Home</a></nav><div>Our  shop</div><article><h1>T{0} &amp; co</h1><p>One<b>\n two</b>.<br><p>Same line</p><div class='box'>Buy now</div><div class=comments>Hi</div></article><footer>end</footer>"
    rows = [(k, f"http://a.org/{k}", page.format(k)) for k in range(12)] + [(50, None, None), (51, "x", ""), (52, "http://b.org/", "plain &lt;text")]
    got = {x.page_id: x.text for x in main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {k: f"T{k} & co\nOne two.\nSame line" for k in range(12)} | {50: "", 51: "", 52: "plain <text"}


def test_text_outside_articles_counts():
    story = "<p>A long story of its own.</p>" * 3
    assert page_text(f"<article>Teaser</article><div>{story}</div>", set()).count("story") == 3
    assert page_text(f'<nav>x</nav><section id="search">{story}</section><div class="notice">We bake.</div>', set()).count("\n") == 2
    assert page_text(f'<div class="social policy">{story}</div><div class="comments">{story * 3}</div>', set()).count("story") == 3


def test_template_is_removed_like_a_direct_version(spark):
    """Boxes outside articles that recur on a tenth of a host's pages go, all others stay (made up for the test)."""
    r = random.Random(4)
    boxes = [f"<div><span>Box {k}</span></div>" for k in range(12)]
    pages, chosen = [], []
    for k in range(60):
        own = [b for n, b in enumerate(boxes) if r.random() < (0.5 if n < 6 else 0.03)]
        chosen.append(own)
        pages.append((k, f"http://h{k % 2}.org/{k}", f"<body>{''.join(own)}<article><h1>Title {k}</h1><p>Same line</p></article></body>"))
    got = {x.page_id: x.text.split("\n") for x in main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    for k, own in enumerate(chosen):
        stays = [b for b in own if sum(b in chosen[j] for j in range(k % 2, 60, 2)) < 5]
        assert got[k] == [*(b[11:-13] for b in stays), f"Title {k}", "Same line"]


def test_masks_miss_no_allowed_replacement():
    for size in range(SPAN, OVERLAP + 1):
        for gone in combinations(range(size), size - math.ceil(SIMILARITY * size)):
            assert any(not any(at + p in gone for p in mask) for mask in MASKS for at in range(size - SPAN + 1)), (size, gone)


def test_trust_reaches_distant_hosts(spark):
    """A chain of links far longer than one round of steps (made up for the test)."""
    page = lambda k: (k, f"http://h{k}.org/", f'<a href="http://h{k + 1}.org/">next</a>')
    pages = spark.createDataFrame([page(k) for k in range(18)], "page_id bigint, url string, html string")
    got = {x.page_id: x.verdict for x in judge_urls(pages, [("h17.org", "/", "block")]).collect()}
    assert set(got.values()) == {"block"}


def test_longest_rule_wins(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://a.example.com/en/", "http://b.net/es/#t", "http://b.net/de/", "x", None, "ftp://example.com?q"]
    pages = spark.createDataFrame([(k, u, None) for k, u in enumerate(urls)], "page_id bigint, url string, html string")
    got = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in judge_urls(pages, HOST_RULES).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert got[2][2:] == ("net/es/", "block") and got[3] == ("b.net", "/de/", None, "block")
    assert got[4] == got[5] == ("", "", None, "allow") and got[6][:3] == ("example.com", "", None)


def test_distrust_passes_domains_without_pages(spark):
    pages = spark.createDataFrame([(1, "http://bad.site.org/", None), (2, "http://a.b.site.org/", None), (3, "http://a.b.else.org/", None)], "page_id bigint, url string, html string")
    got = {x.page_id: x.verdict for x in judge_urls(pages, [("bad.site.org", "/", "block")]).collect()}
    assert got == {1: "block", 2: "block", 3: "allow"}


def test_shared_example_data(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    assert encode_documents(docs, piece_model()).where("size(ids) = 0").count() == docs.where("coalesce(text, '') = ''").count()
