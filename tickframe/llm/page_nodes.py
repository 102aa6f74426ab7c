"""Reads HTML pages into a tree of blocks and text runs, and describes every node by numbers."""

from __future__ import annotations

import html
import re

import numpy as np

# A quote opens a value only after an equals sign; what never closes runs to the page's end.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is never shown as running text, and ends at their end tag alone.
RAW = {tag: re.compile(rf"</{tag}\b[^>]*>?", re.I) for tag in
       ("script", "style", "title", "textarea", "noscript", "template", "iframe", "noframes", "noembed", "xmp", "select", "svg", "object")}

# Kinds of block elements. All other elements are part of a text run.
KINDS = {tag: kind for kind, tags in enumerate((
    "article main", "section", "div center", "p pre blockquote figure figcaption address", "h1 h2", "h3 h4 h5 h6 hgroup", "ul ol menu dl dir",
    "li dd dt", "nav", "aside", "footer", "header", "form fieldset legend button label", "table tbody thead tfoot tr caption", "td th",
    "details summary dialog hr")) for tag in tags.split()}
RUN = len(set(KINDS.values()))

# An opening tag ends an open element of the first group unless one of the second lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        **{tag: ({"tbody", "thead", "tfoot"}, {"table"}) for tag in ("tbody", "thead", "tfoot")}}
TABLE = {"table", "tbody", "thead", "tfoot", "tr", "td", "th"}

# Words in class names, ids and roles, by what they usually stand for.
TOKENS = {word: group for group, words in enumerate((
    "article articles content post entry story text body main blog news read prose",
    "nav navigation navbar menu menubar breadcrumb breadcrumbs pagination pager toc links tabs",
    "footer foot copyright contentinfo colophon bottom legal imprint",
    "header masthead top topbar logo branding site tagline",
    "sidebar side aside widget related recommended recommendations popular trending complementary more rail",
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner adsense commercial teaser",
    "cookie cookies consent notice notices alert popup modal overlay gdpr privacy message warning dialog",
    "comment comments reply replies discussion respond responses disqus thread feedback",
    "form search newsletter subscribe subscription signup login register contact",
    "share sharing social follow tags meta print tools toolbar")) for word in words.split()}
GROUPS = 10


class Nodes:
    """Nodes of some pages in page order; a parent stands before its children.

    Each page has a root. Other nodes are block elements and runs of text, whose
    words are in ``texts``.
    """

    def __init__(self) -> None:
        self.page: list[int] = []
        self.parent: list[int] = []
        self.depth: list[int] = []
        self.kind: list[int] = []
        self.tokens: list[int] = []
        self.linked: list[int] = []
        self.texts: list[str] = []
        self.pages = 0
        self.known: dict[str, int] = {}

    def add(self, parent: int, kind: int, tokens: int = 0, text: str = "", linked: int = 0) -> int:
        self.page.append(self.pages - 1)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.kind.append(kind)
        self.tokens.append(tokens)
        self.texts.append(text)
        self.linked.append(linked)
        return len(self.parent) - 1

    def groups(self, attributes: str) -> int:
        """Bit set of the token groups in an element's names."""
        if attributes not in self.known:
            names = " ".join("".join(m) for m in NAMES.findall(attributes))
            self.known[attributes] = sum({1 << TOKENS[w] for w in map(str.lower, WORD.findall(names)) if w in TOKENS})
        return self.known[attributes]

    def read(self, page: str) -> None:
        """Add one page."""
        self.pages += 1
        stack = [("", self.add(-1, KINDS["div"]))]
        run: list[str] = []
        linked, link, at, size = 0, 0, 0, len(page)

        def end_run() -> None:
            nonlocal linked
            if run:
                if text := " ".join(html.unescape("".join(run)).split()):
                    self.add(stack[-1][1], RUN, 0, text, min(linked, len(text)))
                run.clear()
            linked = 0

        def close(names: set[str], limits: set[str]) -> None:
            nonlocal link
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in names:
                    del stack[i:]
                    link = link if link <= len(stack) else 0
                    return
                if stack[i][0] in limits:
                    return

        while at < size:
            start = page.find("<", at)
            match = TAG.match(page, start) if start >= 0 else None
            stop = start if match else start + 1 if start >= 0 else size
            if stop > at:
                run.append(page[at:stop])
                linked += stop - at if link else 0
            if not match:
                at = stop
                continue
            at = match.end()
            if not match[2]:
                continue
            ending, tag = match[1], match[2].lower()
            if tag in RAW:
                if not ending and not match[3].endswith("/"):
                    found = RAW[tag].search(page, at)
                    at = found.end() if found else size
            elif tag in KINDS:
                end_run()
                if ending:
                    close({tag}, set() if tag in TABLE else {"td", "th", "caption"})
                    continue
                if stack[-1][0] == "p":
                    stack.pop()
                if tag in ENDS:
                    close(*ENDS[tag])
                node = self.add(stack[-1][1], KINDS[tag], self.groups(match[3]) if match[3] else 0)
                if tag != "hr":
                    stack.append((tag, node))
            elif tag == "a":
                link = 0 if ending else len(stack)
            elif tag in ("br", "img", "input", "wbr"):
                run.append(" " * (tag != "wbr"))
        end_run()

    def levels(self) -> list[np.ndarray]:
        """Nodes of each depth, roots first."""
        depth = np.array(self.depth)
        order = np.argsort(depth, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def features(self) -> np.ndarray:
        """A row of numbers for each node: its own, its subtree's, its ancestors' and its siblings'."""
        parent, kind = np.maximum(self.parent, 0), np.array(self.kind)
        page, levels = np.array(self.page), self.levels()
        chars = np.array([len(t) for t in self.texts], dtype=np.float64)
        stops = np.array([t.count(".") + t.count(",") if t else 0 for t in self.texts], dtype=np.float64)
        below = np.stack([chars, np.array(self.linked, dtype=np.float64), stops, chars > 0, np.ones(len(chars)),
                          np.array(["©" in t for t in self.texts], dtype=np.float64)])
        for level in reversed(levels[1:]):
            for row in below:
                np.add.at(row, parent[level], row[level])
        size, links, stops, runs, nodes, marks = below
        own = (np.array(self.tokens)[:, None] >> np.arange(GROUPS) & 1).astype(np.float64)
        own_kind = (kind[:, None] == np.arange(RUN + 1)).astype(np.float64)
        above, above_kind = own.copy(), own_kind.copy()
        for level in levels[1:]:
            above[level] = np.maximum(above[level], above[parent[level]])
            above_kind[level] = np.maximum(above_kind[level], above_kind[parent[level]])
        root = levels[0][page]
        number = np.arange(len(kind))
        siblings = np.bincount(parent, minlength=len(kind))[parent].astype(np.float64)
        alike = np.unique(parent * (RUN + 1) + kind, return_inverse=True)[1]
        alike = np.bincount(alike)[alike] / siblings
        before = np.cumsum(chars) - chars
        ratio = lambda a, b: a / np.maximum(b, 1)
        numbers = [np.array(self.depth), size, ratio(size, nodes), ratio(size, runs), ratio(links, size), ratio(stops, size), runs, marks,
                   ratio(size, size[root]), ratio(before - before[root], size[root]), ratio(number - root, nodes[root]), siblings, alike,
                   ratio(size[parent], siblings), ratio(size, size[parent]), ratio(links[parent], size[parent]), ratio(size[parent], runs[parent])]
        return np.column_stack([*numbers, own, above, own_kind, above_kind]).astype(np.float32)

    def consistent(self, odds: np.ndarray) -> np.ndarray:
        """Nodes to keep, so that none is kept inside a dropped one and the sum of their log-odds is greatest."""
        parent, worth, levels = np.array(self.parent), odds.astype(np.float64).copy(), self.levels()
        for level in reversed(levels[1:]):
            np.add.at(worth, parent[level], np.maximum(worth[level], 0))
        kept = worth > 0
        for level in levels[1:]:
            kept[level] &= kept[parent[level]]
        return kept
