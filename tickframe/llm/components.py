"""Connected components of a link graph, and link counts gathered from tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickframe.llm.common import settle

LINKS = StructType([StructField("node", LongType()), StructField("root", LongType()), StructField("links", LongType())])


def tile_links(ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Summary of the links found in one tile, a row for each linked node.

    ``left`` and ``right`` index the linked pairs, each once. ``links`` counts a
    node's partners with their copies; ``root`` is the smallest node that the
    tile's links connect it to.
    """
    links = (np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))).astype(np.int64)
    order = np.argsort(ids, kind="stable")
    label = np.empty(len(ids), dtype=np.int64)
    label[order] = np.arange(len(ids))
    while True:
        low = label.copy()
        np.minimum.at(low, left, label[right])
        np.minimum.at(low, right, label[left])
        low = low[order[low]]
        if (low == label).all():
            break
        label = low
    node = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[node]), pa.array(ids[order[label[node]]]), pa.array(links[node])],
                                      schema=pa.schema([(f, pa.int64()) for f in LINKS.names]))


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of each node of ``edges(node, root)``, as ``node, component``.

    Rounds of star operations hang every node on its smallest neighbour, and
    that neighbour's larger neighbours on it as well, until nothing changes. The
    number of rounds grows with the logarithm of the longest path. Each round is
    stored in the shared checkpoint folder.
    """
    edges = edges.select(F.greatest("node", "root").alias("a"), F.least("node", "root").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = settle(edges)
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(lowest, both["a"] == lowest["u"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        lowest = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(lowest, large["a"] == lowest["u"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(lowest.select("u", "m")).where("a != b").distinct()
