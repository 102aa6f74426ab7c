"""Near-duplicate vectors by cosine similarity, compared exactly and in tiles.

Vectors are rotated onto their principal axes, so that the leading dimensions
carry most of a product. A tile of products adds up dimensions block by block;
the norms of what is left bound the rest, and a pair is given up once it can no
longer reach the threshold. The remaining pairs are computed in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField

from tickframe.llm.common import append_columns, runs, settle, width
from tickframe.llm.components import LINKS, components, tile_links

BLOCK = 16
SIDE = 1024


def usable(vector: str) -> F.Column:
    """Whether a vector is non-zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column whose lists are equally long."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def principal_axes(vectors: DataFrame, vector: str, sample: int) -> np.ndarray:
    """Principal axes of at most ``sample`` unit vectors, strongest first; they steer speed, not results."""
    rows = np.array([r[0] for r in vectors.select(vector).limit(sample).collect()], dtype=np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors, on principal axes, whose product reaches the threshold."""
    size, margin = left.shape[1], 1e-9
    rest = lambda rows, d: np.sqrt(np.maximum((rows[:, d:] ** 2).sum(1), 0))
    d = min(BLOCK, size)
    product = left[:, :d] @ right[:, :d].T
    i, j = np.nonzero(product + rest(left, d)[:, None] * rest(right, d)[None, :] >= threshold - margin)
    known = product[i, j]
    while d < size and len(i):
        e = min(d + BLOCK, size)
        known = known + np.einsum("ij,ij->i", left[i, d:e], right[j, d:e])
        d = e
        keep = known + rest(left, d)[i] * rest(right, d)[j] >= threshold - margin
        i, j, known = i[keep], j[keep], known[keep]
    return i, j


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                 sample: int = 10_000, tile_rows: int = 4096) -> DataFrame:
    """One row per vector: ``key, n_links, component_id, kept``.

    Two vectors of the same length link when their cosine is at least
    ``threshold``. ``n_links`` counts a vector's links, ``component_id`` is the
    smallest key that links lead to, its own included, and ``kept`` marks that one.
    Vectors that are NULL, zero or hold NULL or non-finite components link with
    nothing. Keys should be unique: rows that share one are vectors of their own,
    which ``kept`` cannot tell apart. There is one search for each length.
    """
    typed = F.col(vector) if vectors.schema[vector].dataType == ArrayType(FloatType()) else F.col(vector).cast("array<double>")
    rows = settle(vectors.select(F.col(key).cast("long").alias("id"), typed.alias("v")))
    valid = rows.where(usable("v"))
    lengths = [r[0] for r in valid.select(F.size("v")).distinct().collect()]
    if not lengths:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = reduce(DataFrame.union, [linked_classes(valid.where(F.size("v") == n), threshold, sample, tile_rows) for n in lengths])
    linked = rows.join(found, "v", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return linked.withColumn("kept", F.col(key) == F.col("component_id"))


def linked_classes(valid: DataFrame, threshold: float, sample: int, tile_rows: int) -> DataFrame:
    """``v, component_id, n_links`` of each distinct vector of ``valid(id, v)``, whose vectors are equally long.

    The vectors are cut into parts along their first principal axis. The number of
    parts follows the number of tasks and grows with the table only once a part
    exceeds eight times ``tile_rows``.
    """
    classes = valid.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    axes = principal_axes(valid, "v", sample)

    def leading():
        def compute(column: pa.Array) -> list[pa.Array]:
            x = matrix(column)
            return [pa.array((x @ axes[:, 0]) / np.linalg.norm(x, axis=1))]
        return compute

    placed = settle(append_columns(classes, ["v"], [StructField("lead", DoubleType())], leading))
    total = placed.count()
    parts = 1 if total <= tile_rows else max(math.isqrt(2 * width(valid.sparkSession)) + 1, -(-total // (8 * tile_rows)))
    edges = np.array(placed.approxQuantile("lead", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else [])
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9  # unit vectors with this cosine differ by at most as much on any axis

    def near_parts():
        def compute(column: pa.Array) -> list[pa.Array]:
            lead = column.to_numpy()
            return [pa.array(np.searchsorted(edges, lead + shift, side="right").astype(np.int32)) for shift in (0, -reach, reach)]
        return compute

    fields = [StructField(name, IntegerType()) for name in ("part", "first", "last")]
    spread = append_columns(placed, ["lead"], fields, near_parts).withColumn("q", F.explode(F.sequence("first", "last")))
    # Row p goes to tile (p, q) for every part q that a partner may be in, seen from either side.
    spread = spread.select("id", "v", "copies", "part", F.least("part", "q").alias("tile_a"), F.greatest("part", "q").alias("tile_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, ["tile_a", "tile_b"]):
            x, part = matrix(tile["v"]), tile["part"].to_numpy()
            norm = np.linalg.norm(x, axis=1)
            turned = x @ axes / norm[:, None]
            a = np.flatnonzero(part == tile["tile_a"][0].as_py())
            b = np.flatnonzero(part == tile["tile_b"][0].as_py())
            left, right = [], []
            for p in range(0, len(a), SIDE):
                for q in range(0, len(b), SIDE):
                    i, j = linked_pairs(turned[a[p:p + SIDE]], turned[b[q:q + SIDE]], threshold)
                    i, j = a[p + i], b[q + j]
                    once = i < j if a[0] == b[0] else slice(None)
                    i, j = i[once], j[once]
                    exact = np.einsum("ij,ij->i", x[i], x[j]) / (norm[i] * norm[j]) >= threshold
                    left.append(i[exact]), right.append(j[exact])
            if left and sum(map(len, left)):
                yield tile_links(tile["id"].to_numpy(), tile["copies"].to_numpy(), np.concatenate(left), np.concatenate(right))

    keys = ["tile_a", "tile_b"]
    links = settle(spread.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, LINKS))
    counts = links.groupBy(F.col("node").alias("id")).agg(F.sum("links").alias("others"))
    return (placed.select("v", "id", "copies").join(counts, "id", "left").join(components(links).withColumnRenamed("node", "id"), "id", "left")
             .select("v", F.coalesce("component", "id").alias("component_id"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
