"""Main text of web pages by a graphical model over the DOM tree.

Every block element and every run of text is a node with a hidden state: all
text below it is content, none is, or some.  A parent's state bears on its
children's, and a node's tag, class names and text bear on its own.  Both
tables are counted on labelled pages.  One sum-product pass from the leaves
to the root and one back give each node's exact marginal, and a run of text
is kept if it is more likely content than not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinarc.llm.words import pieces

BOILERPLATE, CONTENT, MIXED = range(3)
PIECE_BYTES = 1 << 20  # of pages read at a time
MARK = "data-content"  # attribute of the elements whose text is content, in labelled pages

#: A comment, a tag or a declaration, read in one pass without going back.  A quote
#: inside an unquoted value is part of it, and what the page's end cuts off is no text.
TOKEN = re.compile(r"""
    <!--(?:-?>|.*?(?:--!?>|\Z))
  | <(/?)([a-zA-Z][^\s/>]*+)
    ((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+)*+)
    (?:>|\Z)
  | <[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose text is never shown as text of the page.
HIDDEN = {"script", "style", "title", "template", "textarea", "iframe", "desc", "metadata", "annotation", "annotation-xml"}
#: Those of them that run to the end of the page if nothing ends them.
RAW = {"script", "style"}
#: Drawings and formulas stand inside a line, and so does all in them.
EMBEDDED = {"svg", "math"}
#: Elements that cannot stand in a drawing or formula, so one left open ends before them.
OUTSIDE = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3",
           "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "tbody", "td", "th", "tr", "ul"}
#: Elements inside a line; any other element begins a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "nobr", "noscript", "object", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
#: Elements that end when another of the same group begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Page:
    """Nodes of a page in document order, each after its parent."""

    def __init__(self, html: str):
        self.parents, self.features, self.texts, self.marked = [-1], [["root"]], [None], [False]
        self._open = [("", 0)]
        self._places: dict[str, list[int]] = {}  # where elements of a name stand in _open
        self._parts: list[str] = []
        self._linked = self._links = 0
        self._read(html)

    def _add(self, features: list[str], text: str | None, marked: bool = False) -> int:
        parent = self._open[-1][1]
        self.parents.append(parent)
        self.features.append(features)
        self.texts.append(text)
        self.marked.append(marked or self.marked[parent])
        return len(self.parents) - 1

    def _end_run(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            words = text.count(" ") + 1
            features = [f"words {min(words.bit_length(), 7)}", f"linked {4 * min(self._linked, len(text)) // len(text)}", f"sentence {text[-1] in '.!?:;'}"]
            self._add(features, text)
        self._parts, self._linked = [], 0

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self._parts.append(text)
            self._linked += len(text) if self._links else 0

    def _close(self, names: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost open element of these names, unless one of ``within`` lies closer."""
        last, barrier = (max((self._places[n][-1] for n in group if self._places.get(n)), default=0) for group in (names, within))
        if last > barrier:
            while len(self._open) > last:
                self._places[self._open.pop()[0]].pop()

    def _read(self, html: str) -> None:
        at, embedded, endless = 0, False, set()
        while match := TOKEN.search(html, at):
            self._text(html[at:match.start()])
            at = match.end()
            tag, empty = (match[2] or "").lower(), (match[3] or "").endswith("/")
            if embedded and (tag in OUTSIDE if not match[1] else self._places.get(tag)):
                embedded = False
            if tag == "a":
                self._links = 0 if match[1] else 1
            elif tag == "br":
                self._parts.append(" ")
            elif tag in EMBEDDED:
                embedded = not match[1] and not empty
            elif tag in HIDDEN and not match[1]:
                if tag not in endless and (not empty or tag in RAW and not embedded):
                    end = re.compile(rf"</{tag}(?=[\s/>]|\Z)[^>]*+(?:>|\Z)", re.I).search(html, at)
                    at = end.end() if end else len(html) if tag in RAW else at
                    if not end:
                        endless.add(tag)
            elif tag and not embedded and tag not in INLINE:
                self._end_run()
                if match[1]:
                    self._close({tag})
                elif tag not in VOID:
                    self._close({"p"}, {"td", "th", "li", "blockquote", "div", "section", "article"})
                    if tag in SIBLINGS:
                        self._close(SIBLINGS[tag], {"ul", "ol", "dl", "table", "select"})
                    found = [a or b or c for a, b, c in NAMES.findall(match[3])] if match[3] else []
                    names = sorted({part.lower() for name in found for part in NAME_PARTS.findall(name)})
                    self._places.setdefault(tag, []).append(len(self._open))
                    self._open.append((tag, self._add([f"tag {tag}", f"under {self._open[-1][0]}", *(f"name {n}" for n in names)], None, MARK in match[3])))
        self._text(html[at:])
        self._end_run()

    def states(self) -> np.ndarray:
        """The true states of a labelled page's nodes."""
        good, bad = np.zeros(len(self.parents), int), np.zeros(len(self.parents), int)
        for i in range(len(self.parents) - 1, -1, -1):
            if self.texts[i] is not None:
                good[i], bad[i] = self.marked[i], not self.marked[i]
            if i:
                good[self.parents[i]] += good[i]
                bad[self.parents[i]] += bad[i]
        return np.where(good == 0, BOILERPLATE, np.where(bad == 0, CONTENT, MIXED))


class PageModel(NamedTuple):
    features: dict[str, int]
    evidence: np.ndarray  # feature by state, log probability
    children: np.ndarray  # parent's state by child's, probability
    root: np.ndarray

    def marginals(self, pages: list[Page]) -> np.ndarray:
        """Probability of each state for every node of the pages, one page after the other."""
        parents = np.concatenate([np.array(p.parents) + shift * (np.array(p.parents) >= 0) for p, shift in zip(pages, np.cumsum([0, *(len(p.parents) for p in pages)]))])
        depth = np.zeros(len(parents), int)
        for i, parent in enumerate(parents.tolist()):
            if parent >= 0:
                depth[i] = depth[parent] + 1
        nodes, known, n = [], [], 0
        for page in pages:
            for features in page.features:
                for f in features:
                    if (number := self.features.get(f)) is not None:
                        nodes.append(n)
                        known.append(number)
                n += 1
        own = np.stack([np.bincount(nodes, self.evidence[known, s], n) if nodes else np.zeros(n) for s in range(3)], axis=1)
        below, sent = own, np.zeros((n, 3))
        levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])
        for level in reversed(levels[1:]):  # from the leaves to the root
            top = below[level].max(axis=1, keepdims=True)
            sent[level] = np.log(np.exp(below[level] - top) @ self.children.T) + top
            np.add.at(below, parents[level], sent[level])
        total = below.copy()
        total[levels[0]] += np.log(self.root)
        for level in levels[1:]:  # and back
            above = total[parents[level]] - sent[level]
            top = above.max(axis=1, keepdims=True)
            total[level] += np.log(np.exp(above - top) @ self.children) + top
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)

    def extract(self, htmls: Iterable[str | None]) -> list[str]:
        """Main text of each page, its blocks joined by line breaks."""
        pages = [Page(h or "") for h in htmls]
        if not pages:
            return []
        content, at, out = self.marginals(pages)[:, CONTENT] >= 0.5, 0, []
        for page in pages:
            out.append("\n".join(t for t, keep in zip(page.texts, content[at:at + len(page.texts)].tolist()) if keep and t))
            at += len(page.texts)
        return out


def train_page_model(labelled: Iterable[str], least: int = 3) -> PageModel:
    """Count both tables on pages whose content elements carry the ``data-content`` attribute."""
    pages = [Page(h) for h in labelled]
    pairs, roots, met, states = np.full((3, 3), 0.05), np.ones(3), Counter(), Counter()
    for page in pages:
        state = page.states()
        roots[state[0]] += 1
        for i, parent in enumerate(page.parents):
            if parent >= 0:
                pairs[state[parent], state[i]] += 1
            states[int(state[i])] += 1
            met.update((f, int(state[i])) for f in page.features[i])
    names = [f for f, n in Counter({f: sum(met[f, s] for s in range(3)) for f, _ in met}).items() if n >= least]
    counts = np.array([[met[f, s] for s in range(3)] for f in names]) + 0.1
    totals = np.array([states[s] for s in range(3)]) + 0.1
    return PageModel({f: i for i, f in enumerate(names)}, np.log(counts / totals), pairs / pairs.sum(axis=1, keepdims=True), roots / roots.sum())


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id``, ``url``, the page's main ``text`` and its length ``n_chars``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks follow each other on lines of their own.  A NULL or empty
    page has an empty text.  Each row is read on its own, repeated rows and
    rows without id too; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "html", PIECE_BYTES):
                texts = shared.value.extract(part.column("html").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {id_type}, url string, text string, n_chars long")
