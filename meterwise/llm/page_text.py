"""The main text of web pages, chosen by a graphical model over the tree of page elements.

Every block element and every run of text between block borders is a node that is content or not. What a node looks
like gives its own odds; potentials between parent and child say how often the two agree. Sum-product messages, first
from the leaves up and then from the root down, give each text block's marginal probability of being content. Own odds
and potentials are learnt from pages that mark their article themselves, starting from what common element names mean.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.tables import read_corpus

#: The model is fitted on about this many pages that mark their article; the bound is on the fit alone.
FIT_PAGES = 300
#: Elements that never hold text of the page.
SILENT = {"script", "style", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "nobr", "output", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var"}
#: Elements that a following one of the same group ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
ARTICLE = {"article", "main"}
#: Feature of everything inside an element whose name or words say that it is not content.
SHUT = "inside:other"
#: What names of elements, and words in class, id and role attributes, say before any page is seen.
NOT_CONTENT_TAGS = {"nav", "header", "footer", "aside", "form", "head", "title", "menu", "dialog", "fieldset"}
NOT_CONTENT_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                     "complementary", "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav",
                     "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sharing",
                     "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Of these, what never wraps the page's text, and words that name a long part beside the text as well as a short one.
NEVER_WRAPS = {"nav", "header", "footer", "aside", "head", "title", "menu"}
REMARKS = {"word:comment", "word:comments", "word:disqus", "word:related", "word:replies"}
STRENGTH = 8.0
#: Shares of parent and child states on pages in general: articles often hold parts that are not content.
USUAL_PAIRS = np.array([[0.25, 0.02], [0.30, 0.43]])
#: All nodes of the labelled pages weigh as much as so many observations against the prior.
FIT_WEIGHT = 20.0


@dataclass
class Node:
    parent: int
    features: list[str]
    text: str | None = None
    tag: str = ""


class PageTree(HTMLParser):
    """Block elements and text blocks of a page, parents before children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, ["tag:page"])]
        self._open = [0]
        self._counts: dict[str, int] = {}  # open elements by name
        self._parts: list[str] = []
        self._linked = self._links = 0
        self._silent = ""
        self.feed(html)
        self.close()
        self._end_block()
        self._shut_parts()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            share = min(1.0, self._linked / len(text))
            parent = self._open[-1]
            self._add([f"in:{self.nodes[parent].tag}", f"length:{min(9, len(text).bit_length())}",
                       f"linked:{round(2 * share)}", f"sentence:{text[-1] in '.!?'}"], text=text)
        self._parts, self._linked = [], 0

    def _add(self, features: list[str], **values: str) -> None:
        self.nodes.append(Node(self._open[-1], features, **values))

    def _shut_parts(self) -> None:
        """Mark everything inside elements that are not content by their name.

        Names such as has-sidebar or a form also stand on elements around the whole text. An element that holds the marked
        article, or most of the text, therefore loses those names: its other features and its neighbours decide.
        """
        nodes = self.nodes
        named = [any(PRIOR.get(f, 0) < 0 for f in n.features) for n in nodes]
        if not any(named):
            return
        size, blocks, depth, remarks = ([0] * len(nodes) for _ in range(4))
        for i in range(len(nodes) - 1, 0, -1):
            if nodes[i].text and "linked:0" in nodes[i].features:
                size[i], blocks[i] = len(nodes[i].text), 1
            size[nodes[i].parent] += size[i]
            blocks[nodes[i].parent] += blocks[i]
        for i in range(1, len(nodes)):
            depth[i] = depth[nodes[i].parent] + named[i]
            remarks[i] = remarks[nodes[i].parent] + (named[i] and not REMARKS.isdisjoint(nodes[i].features))
        # Comments and teasers may be marked as articles too, but stand inside more of such elements.
        whole = min((i for i, n in enumerate(nodes) if n.tag in ARTICLE and size[i]), key=lambda i: (remarks[i], depth[i], -size[i]), default=0)
        around, i = {whole}, whole
        while i > 0:
            i = nodes[i].parent
            around.add(i)
        if depth[whole]:  # is there more text beside that article, as open as it or less among comments?
            free, other, beside = [True] * len(nodes), [False] * len(nodes), 0
            for i, node in enumerate(nodes[1:], 1):
                free[i] = free[node.parent] and (i in around or not named[i])
                other[i] = other[node.parent] or i == whole or node.tag in NEVER_WRAPS
                if node.text and not other[i] and (free[i] or remarks[i] < remarks[whole]):
                    beside += size[i]
            if beside >= size[whole]:
                whole, around = 0, {0}
        inside, shut = [False] * len(nodes), [False] * len(nodes)
        inside[whole] = True
        for i, node in enumerate(nodes[1:], 1):
            inside[i] |= inside[node.parent]
            if shut[node.parent]:
                node.features.append(SHUT)
                shut[i] = True
            elif named[i]:
                share = 0.9 if REMARKS.intersection(node.features) else 0.5
                if i in around or (inside[i] and node.tag not in NEVER_WRAPS and blocks[i] > 1 and size[i] > share * size[whole]):
                    node.features = [f for f in node.features if PRIOR.get(f, 0) >= 0]
                else:
                    shut[i] = True

    def _pop(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._counts[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent:
            return
        if tag in SILENT:
            self._silent = tag
        elif tag == "br":
            self._parts.append(" ")
        elif tag in INLINE:
            self._links += tag == "a"
        elif tag not in VOID or tag == "hr":
            self._end_block()
            while len(self._open) > 1 and self.nodes[self._open[-1]].tag in SIBLINGS.get(tag, set()) | {"p"}:
                self._pop()
            if tag == "hr":
                return
            words = {w for k, v in attrs if k in ("class", "id", "role") for w in re.split(r"[^a-z]+", (v or "").lower()) if w}
            self._add([f"tag:{tag}", *(f"word:{w}" for w in sorted(words))], tag=tag)
            self._open.append(len(self.nodes) - 1)
            self._counts[tag] = self._counts.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            self._silent = "" if tag == self._silent else self._silent
        elif tag in INLINE:
            self._links -= tag == "a" and self._links > 0
        elif tag not in VOID:
            self._end_block()
            if self._counts.get(tag):
                while self._pop() != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._parts.append(data)
            self._linked += len(data) * (self._links > 0)


@dataclass
class ContentModel:
    """Log odds of features, and agree[parent][child]: how much likelier than by chance two states meet."""
    weights: dict[str, float] = field(default_factory=lambda: PRIOR | LOOKS)
    agree: tuple[tuple[float, float], tuple[float, float]] = ((1.7, 0.2), (0.7, 1.3))


PRIOR = ({f"tag:{t}": -STRENGTH for t in NOT_CONTENT_TAGS} | {f"word:{w}": -STRENGTH for w in NOT_CONTENT_WORDS}
         | {f"tag:{t}": STRENGTH for t in ARTICLE} | {SHUT: -STRENGTH})


#: What a text block looks like, for pages of which none marks its article: sentences and headings make the text, links don't.
#: Short blocks say little themselves; their parent, and through it their neighbours, decide.
LOOKS = ({"sentence:True": 1.5, "linked:1": -2.0, "linked:2": -4.0, "in:p": 1.5, "in:h1": 1.5, "in:h2": 1.0, "in:h3": 1.0,
          "in:blockquote": 1.0, "in:pre": 1.0} | {f"length:{n}": 0.5 * (n - 5) for n in range(6, 10)})


def marginals(nodes: list[Node], model: ContentModel) -> list[float]:
    """Probability of being content for every node, by sum-product over the tree."""
    (r00, r01), (r10, r11) = model.agree
    own = [1 / (1 + math.exp(-max(-30.0, min(30.0, sum([model.weights.get(f, 0.0) for f in n.features]))))) for n in nodes]
    # Beliefs from below, as the odds' two sides, scaled to sum to 1.
    below = [(1 - p, p) for p in own]
    sent: list[tuple[float, float]] = [(1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        b0, b1 = below[i]
        m0, m1 = r00 * b0 + r01 * b1, r10 * b0 + r11 * b1
        sent[i] = (m0 / (m0 + m1), m1 / (m0 + m1))
        p0, p1 = below[nodes[i].parent]
        p0, p1 = p0 * sent[i][0], p1 * sent[i][1]
        below[nodes[i].parent] = (p0 / (p0 + p1), p1 / (p0 + p1))
    for i in range(1, len(nodes)):  # from above: what the parent believes without this child
        p0, p1 = below[nodes[i].parent]
        p0, p1 = p0 / max(sent[i][0], 1e-12), p1 / max(sent[i][1], 1e-12)
        b0, b1 = below[i]
        b0, b1 = b0 * (p0 * r00 + p1 * r10), b1 * (p0 * r01 + p1 * r11)
        below[i] = (b0 / (b0 + b1), b1 / (b0 + b1))
    return [p for _, p in below]


def labels(nodes: list[Node]) -> list[int]:
    """1 for nodes inside the page's marked article, except in parts that are not content by their name."""
    out = []
    for node in nodes:
        shut = any(PRIOR.get(f, 0) < 0 for f in node.features)
        out.append(int(not shut and (node.tag in ARTICLE or node.parent >= 0 and out[node.parent] == 1)))
    return out


def fit(pages: list[str]) -> ContentModel:
    """Logistic regression for the own odds, drawn towards their prior values, and counts for the potentials."""
    trees = [PageTree(p).nodes for p in pages]
    states = [labels(t) for t in trees]
    if not any(map(sum, states)):
        return ContentModel()
    names = sorted({f for t in trees for n in t for f in n.features if f.startswith(("tag:", "in:", "length:", "linked:", "sentence:"))}
                   | set(PRIOR))
    place = {f: i for i, f in enumerate(names)}
    kinds: dict[tuple, list[int]] = {}
    joint = np.ones((2, 2))
    for tree, state in zip(trees, states, strict=True):
        for node, s in zip(tree, state, strict=True):
            kinds.setdefault(tuple(sorted(place[f] for f in node.features if f in place)), [0, 0])[s] += 1
            if node.parent >= 0:
                joint[state[node.parent], s] += 1
    x = np.zeros((len(kinds), len(names)))
    for row, at in zip(x, kinds, strict=True):
        row[list(at)] = 1
    # Nodes of a page look alike, so all together count as few: what names mean outweighs how blocks happen to look.
    n = np.array(list(kinds.values()), dtype=float)
    n *= FIT_WEIGHT / n.sum()
    prior = np.array([PRIOR.get(f, 0.0) for f in names])
    w = prior.copy()
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        total = n.sum(axis=1)
        slope = x.T @ (n[:, 1] - total * p) - (w - prior)
        w += np.clip(np.linalg.solve((x.T * (total * p * (1 - p))) @ x + np.eye(len(w)), slope), -2, 2)
    joint = joint / joint.sum() * 0.3 + USUAL_PAIRS * 0.7
    agree = joint / joint.sum(axis=1, keepdims=True) / joint.sum(axis=0, keepdims=True)
    return ContentModel(dict(zip(names, w.tolist(), strict=True)), tuple(map(tuple, agree.tolist())))


def main_text(html: str | None, model: ContentModel) -> str:
    nodes = PageTree(html or "").nodes
    return "\n\n".join(n.text for n, p in zip(nodes, marginals(nodes, model), strict=True) if n.text and p > 0.5)


def _extractor(model: ContentModel) -> Callable[[Column], Column]:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), model) for p in pages], pa.string())
    return extract


def train_content_model(pages: DataFrame, fit_pages: int = FIT_PAGES) -> ContentModel:
    """Fit on about ``fit_pages`` pages with a marked article, chosen by a hash of their address; none: prior values."""
    marked = pages.where(F.col("html").rlike("(?i)<(?:article|main)[\\s>]"))
    count = marked.count()
    drawn = F.pmod(F.xxhash64(F.lit("page"), "url", "page_id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, fit_pages / max(1, count))
    return fit(sorted(r[0] for r in marked.where(drawn).select("html").limit(4 * fit_pages).collect()))


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add ``text``: the content blocks of ``html`` in page order, an empty line between them.

    White space within a block is one space and character references are decoded. A null, empty or contentless page gives
    the empty text. All other columns stay; a column named text is replaced. Repeated rows get equal texts.
    """
    return pages.withColumn("text", _extractor(model)(F.col("html")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, train_content_model(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
