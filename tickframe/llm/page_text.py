"""Main text of HTML pages: gradient-boosted trees over page nodes, decoded along the page's hierarchy.

Every block and text run of a page gets the log-odds that it holds main text. A run
counts only if all blocks around it are kept, so the choice is made for the whole
tree at once: the kept nodes have the greatest sum, and none lies in a dropped one.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from tickframe.llm.boosting import Trees, train_trees
from tickframe.llm.common import append_columns
from tickframe.llm.page_layouts import MARK, Layout
from tickframe.llm.page_nodes import Nodes

# Characters of pages that are read together.
SHARE = 2_000_000


@cache
def learn_page_text(pages: int = 600, seed: int = 1) -> Trees:
    """Trees fitted to ``pages`` generated layouts, whose main text is known."""
    layout, nodes = Layout(seed), Nodes()
    for _ in range(pages):
        nodes.read(layout.page())
    holds = np.array([text.startswith(MARK) for text in nodes.texts])
    nodes.texts = [text.removeprefix(MARK) for text in nodes.texts]
    parent = np.array(nodes.parent)
    for level in reversed(nodes.levels()[1:]):
        np.logical_or.at(holds, parent[level], holds[level])
    return train_trees(nodes.features(), holds.astype(np.float64))


def main_texts(pages: list[str], trees: Trees) -> list[str]:
    """Main text of each page."""
    nodes = Nodes()
    for page in pages:
        nodes.read(page)
    kept = nodes.consistent(trees.score(nodes.features()))
    parts: list[list[str]] = [[] for _ in pages]
    for i in np.flatnonzero(kept).tolist():
        if nodes.texts[i]:
            parts[nodes.page[i]].append(nodes.texts[i])
    return [" ".join(part) for part in parts]


def extract_page_text(pages: DataFrame, trees: Trees, html: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``, the main text of each page; a column with its name is replaced.

    Character references are decoded. White space inside a block becomes one space,
    and blocks are joined by one, in page order. NULL and empty pages, and those
    without main text, give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def make():
        def compute(column: pa.Array) -> list[pa.Array]:
            found: list[str] = []
            held: list[str] = []
            size = 0
            for page in column.to_pylist():
                held.append(page or "")
                size += len(held[-1])
                if size > SHARE:
                    found += main_texts(held, shared.value)
                    held, size = [], 0
            return [pa.array(found + (main_texts(held, shared.value) if held else []), pa.string())]
        return compute

    return append_columns(pages, [html], [StructField(text, StringType())], make)
