"""Sharding by a k-d tree over document metadata.

The tree halves the bytes again and again, each time along the dimension in
which a node is widest, until every leaf holds its share. Cut points are weighted
medians, found by narrowing a histogram in a few distributed passes over slim
rows; only bucket sums reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField

from tickframe.llm.common import append_columns, positions, settle

# Documents are ordered along a dimension by 16 bits of its value, 32 of the text's checksum
# and 12 of the key's hash, so that equal texts are neighbours.
ORDER_BITS = 60
STEP_BITS = 12


def _order(value: str, low: float, high: float) -> Column:
    scaled = F.coalesce((F.col(value) - F.lit(low)) / F.lit(max(high - low, 1e-9)) * 65535, F.lit(0.0))
    return (F.shiftleft(scaled.cast("long"), 44).bitwiseOR(F.shiftleft(F.col("text_crc32"), 12))
            .bitwiseOR(F.pmod(F.xxhash64("_key"), F.lit(4096))))


def _place(slim: DataFrame, tree, wanted: dict[int, int] | None = None) -> DataFrame:
    """Add ``_leaf``, the row's leaf in the tree, and ``_order``, its order along the dimension wanted there.

    A tree is a number of shards, or (dimension, cut, left tree, right tree).
    """
    names = [c for c in slim.columns if c.startswith("_o")]

    def make():
        def descend(orders: np.ndarray, tree, leaf: int) -> np.ndarray:
            if isinstance(tree, int):
                return np.full(orders.shape[1], leaf, dtype=np.int32)
            dimension, cut, left, right = tree
            return np.where(orders[dimension] < cut, descend(orders, left, leaf), descend(orders, right, leaf + _shards(left)))

        def compute(*columns: pa.Array) -> list[pa.Array]:
            orders = np.stack([c.to_numpy(zero_copy_only=False) for c in columns])
            leaf = descend(orders, tree, 0)
            if wanted is None:
                return [pa.array(leaf)]
            chosen = np.zeros(_shards(tree), dtype=np.int64)
            chosen[list(wanted)] = list(wanted.values())
            return [pa.array(leaf), pa.array(orders[chosen[leaf], np.arange(len(leaf))])]

        return compute

    fields = [StructField("_leaf", IntegerType())] + [StructField("_order", LongType())] * (wanted is not None)
    return append_columns(slim, names, fields, make)


def _shards(tree) -> int:
    return tree if isinstance(tree, int) else _shards(tree[2]) + _shards(tree[3])


def _split(tree, cuts: dict[int, tuple[int, int]], leaf: int = 0):
    """The tree with its leaves split at their cuts."""
    if isinstance(tree, int):
        return (*cuts[leaf], tree // 2, tree - tree // 2) if tree > 1 else tree
    dimension, cut, left, right = tree
    return dimension, cut, _split(left, cuts, leaf), _split(right, cuts, leaf + _shards(left))


def _leaves(tree, leaf: int = 0) -> dict[int, int]:
    if isinstance(tree, int):
        return {leaf: tree}
    return _leaves(tree[2], leaf) | _leaves(tree[3], leaf + _shards(tree[2]))


def weighted_cuts(rows: DataFrame, shares: dict[int, float], slack: float) -> dict[int, int]:
    """For each ``_leaf``, the ``_order`` value below which about ``share`` of its ``size`` lies.

    Each pass sums the sizes in 4,096 buckets of the range still in question.
    It ends where a bucket weighs at most ``slack``.
    """
    cuts: dict[int, int] = {}
    open_ranges = {leaf: (0, share) for leaf, share in shares.items()}  # leading bits, and bytes wanted beyond them
    for shift in range(ORDER_BITS - STEP_BITS, -1, -STEP_BITS):
        if not open_ranges:
            break
        inside = F.lit(False)
        for leaf, (prefix, _) in open_ranges.items():
            inside = inside | ((F.col("_leaf") == leaf) & (F.shiftright("_order", shift + STEP_BITS) == prefix))
        sums = defaultdict(list)
        for r in rows.where(inside).groupBy("_leaf", F.shiftright("_order", shift).alias("b")).agg(F.sum("size").alias("s")).collect():
            sums[r["_leaf"]].append((r["b"], r["s"]))
        for leaf, (prefix, share) in list(open_ranges.items()):
            del open_ranges[leaf]
            cuts[leaf] = prefix << (shift + STEP_BITS)
            for bucket, weight in sorted(sums[leaf]):
                if weight >= share:
                    if weight > slack and shift:
                        open_ranges[leaf] = (bucket, share)
                    else:
                        cuts[leaf] = (bucket + (2 * share > weight)) << shift
                    break
                share -= weight
                cuts[leaf] = (bucket + 1) << shift
    return cuts


def kd_shards(docs: DataFrame, shards: int, dimensions: Sequence[Column], key: str = "doc_id", text: str = "text",
              overhead: int = 16, slack: float = 0.002) -> DataFrame:
    """Put documents into ``shards`` shards of nearly equal bytes.

    Returns ``key, size, text_crc32, shard, slot``. ``size`` is the text's UTF-8
    bytes (0 for NULL) plus ``overhead``, and ``slot`` numbers a shard's rows
    from 0. ``dimensions`` are numeric expressions; NULL counts as the lowest
    value. A cut is narrowed until it can misplace at most ``slack`` of a shard,
    and parts equal texts only where that needs it. An empty table stays empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    raw = settle(docs.select(
        F.col(key).alias("_key"), (F.octet_length(content) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"),
        *[d.cast("double").alias(f"_d{i}") for i, d in enumerate(dimensions)]))
    n = len(dimensions)
    limits = raw.agg(F.sum("size").alias("bytes"), *[F.min(f"_d{i}").alias(f"low{i}") for i in range(n)],
                     *[F.max(f"_d{i}").alias(f"high{i}") for i in range(n)]).first()
    orders = [_order(f"_d{i}", limits[f"low{i}"] or 0.0, limits[f"high{i}"] or 0.0).alias(f"_o{i}") for i in range(n)]
    slim = settle(raw.select("_key", "size", "text_crc32", *orders))
    tree = shards
    while limits["bytes"] and max(_leaves(tree).values()) > 1:
        spans = {r["_leaf"]: r for r in _place(slim, tree).groupBy("_leaf").agg(
            F.sum("size").alias("bytes"), *[(F.max(f"_o{i}") - F.min(f"_o{i}")).alias(f"_o{i}") for i in range(n)]).collect()}
        leaves = _leaves(tree)
        widest = {leaf: max(range(n), key=lambda i: spans[leaf][f"_o{i}"]) if leaf in spans else 0 for leaf in leaves}
        shares = {leaf: spans[leaf]["bytes"] * (count // 2) / count for leaf, count in leaves.items() if count > 1 and leaf in spans}
        rows = _place(slim, tree, widest).select("_leaf", "size", "_order")
        cuts = weighted_cuts(rows, shares, slack * limits["bytes"] / shards)
        tree = _split(tree, {leaf: (widest[leaf], cuts.get(leaf, 0)) for leaf in leaves})
    placed = _place(slim, tree).select(F.col("_key").alias(key), "size", "text_crc32", F.col("_leaf").alias("shard"))
    return positions(placed, "shard", [key], "slot")
