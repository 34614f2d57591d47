"""Take the main text out of web pages.

A page is read as a flat list of text blocks. Each block is described by its words, the share
of them in links, the same of the blocks before and after it, and the kind of element it
stands in; a decision tree trained on a small labelled table keeps or drops it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from platewise.llm.rows import map_rows, pages
from platewise.llm.labelled_pages import LABELLED_PAGES

#: Comments, declarations and tags; a tag's attributes may hold ``>`` in quotes. A tag that is
#: not closed ends before the next one, so that no part of a broken page is searched twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|(?=<)|\Z)", re.S
)
#: Elements nested deeper are read as part of those around them, as browsers do.
_DEPTH = 200
#: Elements whose content is no text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "svg", "head", "title", "textarea", "select", "iframe", "object", "math"}
_RAW = {"script", "style", "textarea", "title"}
_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that stay within a line of text.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
           "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_SIDE = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "address"}
_MAIN = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ITEMS = {"li", "td", "dd", "dt"}
#: Their names tell of the page or the topic (``has-sidebar``, ``tag-travel``), not of their own place.
_WHOLE = {"html", "body", *_MAIN}
_SIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|masthead|footer|side\w*|aside|widget"
    r"|cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscri\w*|sign-?up|login|search|share|sharing|social"
    r"|comments?|replies|reply|respond|disqus|related|recommend\w*|more-stories|tags?|pagination|pager|legal|copyright|toolbar)(?=$|[\s_-])",
    re.I,
)
_MAIN_NAME = re.compile(r"(?:^|[\s_-])(?:article\w*|content|main|post|entry|story|body-?text|text)(?=$|[\s_-])", re.I)
_NAMES = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """A stretch of text between the edges of two block elements."""

    text: str = ""
    linked: int = 0  # words in links
    side: int = 0  # enclosing elements that usually surround the main text
    main: int = 0  # enclosing elements that usually hold it
    heading: bool = False
    item: bool = False
    label: str | None = None

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1


@dataclass
class _Element:
    """An element; main, heading, item and label also tell of those around it."""

    tag: str = ""
    outer: _Element | None = field(default=None, repr=False)
    side: bool = False
    main: int = 0
    heading: bool = False
    item: bool = False
    label: str | None = None
    words: int = 0
    sides: int = 0
    wraps: bool = False  # holds the main text


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with white space joined and references decoded.

    Markup may be broken: end tags that close nothing are passed over, elements left open end
    with the one around them. Elements around the main text are not at its side, whatever
    their names: those that hold ``main`` or the (first) article with the most words.
    """
    found: list[Block] = []
    page = _Element()
    elements = [page]
    inner: list[_Element] = []
    opened: list[_Element] = []
    parts: list[str] = []
    links: list[str] = []
    hidden = in_link = 0

    def close() -> None:
        if parts:
            text = _SPACE.sub(" ", unescape("".join(parts))).strip()
            if text:
                linked = len(unescape(" ".join(links)).split())
                o = opened[-1] if opened else page
                found.append(Block(text, linked, 0, o.main, o.heading, o.item, o.label))
                inner.append(o)
                o.words += found[-1].words
            parts.clear()
            links.clear()

    at, end = 0, len(html)
    while at < end:
        m = _MARKUP.search(html, at)
        text = html[at : m.start() if m else end]
        if text and not hidden:
            parts.append(text)
            if in_link:
                links.append(text)
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        if m[1]:
            for i in range(len(opened) - 1, -1, -1):
                if opened[i].tag == tag:
                    gone = opened[i:]
                    del opened[i:]
                    hidden -= sum(o.tag in _HIDDEN for o in gone)
                    in_link -= sum(o.tag == "a" for o in gone)
                    break
                if tag in _INLINE and opened[i].tag not in _INLINE:
                    break  # a stray end tag inside another block
            continue
        if tag in _VOID or m[3].endswith("/"):
            continue
        if tag in _RAW:  # its content is no markup: go on behind its end tag
            stop = re.compile(f"</{tag}[^>]*(?:>|\\Z)", re.I).search(html, at)
            at = stop.end() if stop else end
            continue
        if tag == "body" or tag not in _HEAD and opened and opened[-1].tag == "head":
            opened.clear()  # the head ends here even if its end tag is missing
            hidden = in_link = 0
        if tag in {"p", "li", "td", "tr", "dt", "dd", "option"} and opened:
            # These end where the next of their kind, or any block for a paragraph, begins.
            for i in range(len(opened) - 1, -1, -1):
                if opened[i].tag == tag:
                    in_link -= sum(o.tag == "a" for o in opened[i:])
                    hidden -= sum(o.tag in _HIDDEN for o in opened[i:])
                    del opened[i:]
                    break
                if opened[i].tag not in _INLINE:
                    break
        names = " ".join("".join(n) for n in _NAMES.findall(m[3])) if m[3] else ""
        label = re.search(r'data-label="(\w+)"', m[3]) if "data-label" in m[3] else None
        if len(opened) == _DEPTH:
            continue
        named = tag not in _WHOLE or tag == "article" and any(o.tag == tag for o in opened)
        outer = opened[-1] if opened else page
        opened.append(_Element(
            tag, outer, tag in _SIDE or bool(named and names and _SIDE_NAME.search(names)),
            outer.main + (tag in _MAIN or bool(names and _MAIN_NAME.search(names))),
            outer.heading or tag in _HEADINGS, outer.item or tag in _ITEMS, label[1] if label else outer.label,
        ))
        elements.append(opened[-1])
        hidden += tag in _HIDDEN
        in_link += tag == "a"
    close()
    for o in reversed(elements[1:]):
        o.outer.words += o.words
    largest = max((o for o in elements if o.tag == "article"), key=lambda o: o.words, default=None)
    for o in elements:
        if o.tag == "main" or o is largest:
            while (o := o.outer) and not o.wraps:
                o.wraps, o.side = True, o.tag in _SIDE
    for o in elements[1:]:
        o.sides = o.outer.sides + o.side
    for block, o in zip(found, inner):
        block.side = o.sides
    return found


FEATURES = ["words", "links", "words before", "links before", "words after", "links after", "side", "main", "heading", "item", "page has main"]


def features(page: list[Block]) -> np.ndarray:
    """A row for each block: its word count and link density, those of its neighbours, and
    the elements around it."""
    own = np.array([[b.words, b.linked / b.words] for b in page] or np.zeros((0, 2)), float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    before, after = np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)]
    has_main = any(b.main and not b.side for b in page)
    place = np.array([[b.side, b.main, b.heading, b.item, has_main] for b in page], float)
    return np.hstack([own, before, after, place.reshape(-1, 5)])


@dataclass
class Tree:
    """A node of a decision tree: ``keep`` is the share of kept blocks that it saw."""

    keep: float
    feature: int = -1
    most: float = 0.0
    low: Tree | None = field(default=None, repr=False)
    high: Tree | None = field(default=None, repr=False)

    def keeps(self, row: list[float]) -> bool:
        node = self
        while node.feature >= 0:
            node = node.low if row[node.feature] <= node.most else node.high
        return node.keep > 0.5


def grow(x: np.ndarray, y: np.ndarray, depth: int = 8, least: int = 1) -> Tree:
    """Split by the question that leaves the purest halves (Gini impurity), again and again."""
    node = Tree(float(y.mean()))
    if depth == 0 or node.keep in (0, 1):
        return node
    best = len(y) * node.keep * (1 - node.keep) - 1e-9
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            left = x[:, f] <= cut
            n, m = left.sum(), (~left).sum()
            if min(n, m) >= least:
                p, q = y[left].mean(), y[~left].mean()
                if (left_over := n * p * (1 - p) + m * q * (1 - q)) < best:
                    best, node.feature, node.most = left_over, f, float(cut)
    if node.feature >= 0:
        left = x[:, node.feature] <= node.most
        node.low, node.high = (grow(x[s], y[s], depth - 1, least) for s in (left, ~left))
    return node


def train(labelled: list[str]) -> Tree:
    """Fit a tree on pages whose elements say ``data-label="text"`` or ``data-label="rest"``."""
    read = [blocks(p) for p in labelled]
    x = np.vstack([features(p) for p in read])
    y = np.array([b.label == "text" for p in read for b in p], float)
    return grow(x, y)


@lru_cache(maxsize=1)
def default_tree() -> Tree:
    return train(LABELLED_PAGES)


def main_text(html: str | None, tree: Tree) -> str:
    """The kept blocks, joined by a space."""
    page = blocks(html or "")
    return " ".join(b.text for b, row in zip(page, features(page).tolist()) if tree.keeps(row))


def extract_text(df: DataFrame, tree: Tree | None = None, keys: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The main text of every page and its length in code points.

    A null or empty page, or one without main text, gives an empty text. Repeated rows are
    each extracted; only ``keys`` are kept besides.
    """
    tree = tree or default_tree()

    def of(page: str | None) -> tuple[str, int]:
        text = main_text(page, tree)
        return text, len(text)

    return map_rows(df, list(keys), html, lambda: of, "text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(pages(spark, folder))
