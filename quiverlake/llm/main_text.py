"""Main text of web pages, without what a site repeats on its pages.

Every element's subtree is hashed and counted per host: subtrees that recur on many different
pages of a host are its template and are deleted. Elements that are never main text (menus,
forms, scripts, adverts, comments and the like) go by tag, role or class name; where a name may be
misleading, an element that holds most of the page's text stays. Headings and
paragraphs inside an article are the author's, even if repeated, and always stay. Text
outside articles counts like text inside them.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiverlake.llm.host_trust import url_host
from quiverlake.llm.storage import saved
from quiverlake.llm.words import text_chunks

#: A subtree is template if so many different pages of a host have it, and this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.1

TOKEN = re.compile(r"(?s)<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)")
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
NEVER = RAW | {"nav", "footer", "aside", "form", "button", "select", "template", "svg", "canvas", "object", "head", "dialog", "menu"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "td", "th", "tr", "ul",
}
AUTHORED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "ul", "ol", "table", "tr", "td", "th"}
#: Words in class, id or role that mark an element as something other than main text.
MARKED = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|sidebar|"
    r"footer|masthead|comments?|replies|disqus|share|social|related|newsletter|subscribe|widget|search|login|contentinfo|complementary)(?:$|[\s_-])"
)
#: Those of them that no main text ever bears, however long the element is.
CERTAIN = re.compile(r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|comments?|replies|disqus|contentinfo|complementary)(?:$|[\s_-])")
NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")


class Element:
    """An element with its children, which are elements and decoded texts."""

    __slots__ = ("children", "marks", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.marks = " ".join("".join(x) for x in NAMES.findall(attributes)) if "=" in attributes else ""
        self.children: list[Element | str] = []


def parse(page: str) -> Element:
    """A page's tree; unclosed and misplaced tags are mended as browsers mostly do."""
    root = Element("html")
    stack, at = [root], 0
    while match := TOKEN.match(page, at):
        at = match.end()
        closing, tag, attributes, text = match.groups()
        if text:
            stack[-1].children.append(html.unescape(text) if "&" in text else text)
        elif tag:
            tag = tag.lower()
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
                if depth:
                    del stack[depth:]
                continue
            if tag in BLOCKS:  # a new block ends an open paragraph
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag in BLOCKS), 0)
                if stack[depth].tag == "p" or tag == stack[depth].tag == "li":
                    del stack[depth:]
            element = Element(tag, attributes)
            stack[-1].children.append(element)
            if tag in RAW:
                end = re.compile(f"(?i)</{re.escape(tag)}\\s*>").search(page, at)
                at = end.end() if end else len(page)
            elif tag not in EMPTY and not attributes.endswith("/"):
                stack.append(element)
    return root


def _dropped(element: Element, in_article: bool) -> bool:
    if element.tag in NEVER or element.tag == "header" and not in_article:
        return True
    return bool(element.marks) and element.tag not in ("html", "body", "article", "main") and MARKED.search(element.marks) is not None


def _walk(element: Element, template: set[int], blocks: list[list[str]], hashes: list[int] | None, in_article: bool = False) -> int:
    """Gather an element's text blocks; with ``hashes``, also the hash of every subtree that may be template."""
    own = [element.tag]
    block = element.tag in BLOCKS
    if block:
        blocks.append([])
    in_article = in_article or element.tag in ("article", "main")
    for child in element.children:
        if isinstance(child, str):
            blocks[-1].append(child)
            own.append(child)
        elif child.tag == "br":
            blocks[-1].append(" ")
        elif not _dropped(child, in_article):
            mark, size = len(blocks), len(blocks[-1])
            code = _walk(child, template, blocks, hashes, in_article)
            own.append(str(code))
            if child.tag not in ("body", "article", "main") and not (in_article and (child.tag in AUTHORED or child.tag not in BLOCKS)):
                if hashes is not None:
                    hashes.append(code)
                if code in template:
                    del blocks[mark:], blocks[-1][size:]
    if block:
        blocks.append([])
    return int.from_bytes(hashlib.blake2b("\x00".join(own).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _clear_doubtful_marks(root: Element) -> None:
    """Forget misleading names of elements that hold more than half of the page's text."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack += [c for c in element.children if isinstance(c, Element) and c.tag not in NEVER and not (c.marks and CERTAIN.search(c.marks))]
    doubtful = [e for e in order if e.marks and MARKED.search(e.marks) and not CERTAIN.search(e.marks)]
    if doubtful:
        sizes: dict[int, int] = {}
        for e in reversed(order):  # children come before their parents
            sizes[id(e)] = sum(len(c.strip()) if isinstance(c, str) else sizes.get(id(c), 0) for c in e.children)
        for e in doubtful:
            if 2 * sizes[id(e)] > sizes[id(root)]:
                e.marks = ""


def page_text(page: str | None, template: set[int], hashes: list[int] | None = None) -> str:
    """A page's main text: blocks in page order, one a line, white space within a block as one space."""
    blocks: list[list[str]] = [[]]
    root = parse(page or "")
    _clear_doubtful_marks(root)
    _walk(root, template, blocks, hashes)
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(x for x in lines if x)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, pages in text_chunks(batches, "html"):
        found = []
        for page in pages:
            hashes: list[int] = []
            text = page_text(page, set(), hashes)
            code = int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)
            found.append([code, sorted(set(hashes))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("host"), pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.list_(pa.int64()))],
            ["page_id", "host", "content", "subtrees"],
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, pages in text_chunks(batches, "html"):
        template = batch.column("template").to_pylist()
        texts = [page_text(page, set(own or ())) for page, own in zip(pages, template)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    A null or empty page has an empty text. Copies of one page count once when a host's
    subtrees are counted, so copying a page does not turn it into template.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", url_host(F.col("url")).alias("host"), "html")
    seen = saved(pages.select("page_id", "host", "html").mapInArrow(_subtrees, "page_id bigint, host string, content bigint, subtrees array<bigint>"))
    different = seen.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    each = seen.select("page_id", "host", "content", F.explode("subtrees").alias("subtree"))
    counts = each.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    shared = saved(counts.join(different, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages")).select("host", "subtree"))
    template = each.join(shared, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("template"))
    return pages.join(template, "page_id", "left").select("page_id", "url", "html", "template").mapInArrow(_extract, "page_id bigint, url string, text string")
