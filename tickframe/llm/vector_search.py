"""Approximate nearest neighbours by an adaptive dimension scan inside probed lists.

Vectors are grouped into lists around centroids and rotated at random. A query
scans its nearest lists. It adds up squared distances in blocks of columns, and
after each block a hypothesis test on the partial distance abandons candidates
that are too far. Survivors get their exact distance on the original vectors.
A query that is left with too few neighbours is searched again without the test,
in as many lists as it takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from tickframe.llm.common import append_columns, hashed_sample, runs, settle
from tickframe.llm.near_vectors import matrix, usable

BLOCK = 16


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def centroids(rows: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``lists`` groups of the rows, by k-means."""
    centres = np.random.default_rng(5).permutation(np.unique(rows, axis=0))[:lists]
    for _ in range(rounds):
        nearest = squared(rows, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        size = np.bincount(nearest, minlength=len(centres))
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def probes_needed(rows: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """Nearest lists to scan so that sampled rows find the ``recall`` share of their true neighbours."""
    nearest = squared(rows, centres).argmin(1)
    queries = rows[:400]
    distance = squared(queries, rows)
    distance[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    true = np.argsort(distance, axis=1)[:, :k]
    rank = squared(queries, centres).argsort(1).argsort(1)
    needed = np.sort(rank[np.arange(len(queries))[:, None], nearest[true]], axis=None)
    return int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1


def scan(query: np.ndarray, turned: np.ndarray, columns: np.ndarray, limit: float, confidence: float = 2.1) -> np.ndarray:
    """Candidates that may lie within ``limit`` of the query.

    ``columns`` holds the rotated candidates and ``turned`` the rotated query.
    After d of D columns the partial distance, scaled up, is tested against the
    limit with an allowance that shrinks with the root of d.
    """
    alive, width = np.arange(len(columns)), columns.shape[1]
    total = np.zeros(len(columns))
    for d in range(0, width, BLOCK):
        part = columns[alive, d:d + BLOCK] - turned[d:d + BLOCK]
        total = total + np.einsum("ij,ij->i", part, part)
        seen = min(d + BLOCK, width)
        allowed = limit * (1 + confidence / np.sqrt(seen)) if seen < width else limit * (1 + 1e-9) + 1e-12
        keep = np.sqrt(total * width / seen) <= allowed
        alive, total = alive[keep], total[keep]
    return alive


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                    sample: int = 8_000, recall: float = 0.97, part_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, key, score``.

    A query has fewer than ``k`` rows only if there are fewer other vectors.
    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller key, and a query never finds its own key. Centroids, and the number
    of lists to probe, come from at most ``sample`` vectors; every vector is
    indexed. NULL or zero vectors and those with NULL or non-finite components take no
    part. Vectors of different lengths never meet; each length has its own search.
    """
    pick = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(usable("v"))
    schema = StructType([StructField("query_id", LongType()), StructField("id", LongType()), StructField("score", DoubleType())])
    candidates = pick(vectors)
    lengths = {r["n"]: r["count"] for r in candidates.groupBy(F.size("v").alias("n")).count().collect()}
    if len(lengths) > 1:
        alike = lambda df, n: df.where(F.size(vector) == n)
        return reduce(DataFrame.union, [nearest_vectors(alike(vectors, n), alike(queries, n), k, key, vector, sample, recall, part_rows) for n in lengths])
    size, total = next(iter(lengths.items()), (0, 0))
    rows = np.array([r[0] for r in hashed_sample(candidates, "v", sample).collect()]).reshape(-1, max(size, 1))
    if not len(rows):
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    centres = centroids(rows, max(1, min(int(np.sqrt(total)), len(rows) // 8)))
    probes = min(len(centres), probes_needed(rows, centres, k, recall))
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]

    def assign():
        return lambda column: [pa.array(squared(matrix(column), centres).argmin(1).astype(np.int32))]

    def probe():
        def compute(column: pa.Array) -> list[pa.Array]:
            x = matrix(column)
            lists = np.argsort(squared(x, centres), axis=1)[:, :probes].astype(np.int32)
            # The sampled rows are candidates too, so the (k+1)-th nearest of them bounds the k-th neighbour.
            limit = np.full(len(x), np.inf)
            for start in range(0, len(x), 1000) if len(rows) > k else ():
                limit[start:start + 1000] = np.sqrt(np.partition(squared(x[start:start + 1000], rows), k, axis=1)[:, k]) * (1 + 1e-7) + 1e-7
            return [pa.array(list(lists), pa.list_(pa.int32())), pa.array(limit)]
        return compute

    indexed = settle(append_columns(candidates, ["v"], [StructField("list", IntegerType())], assign))
    sizes = indexed.groupBy("list").count()
    parts = sizes.select("list", F.ceil(F.col("count") / part_rows).cast("int").alias("parts"))
    stored = indexed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    columns = ["list", "part", "id", "v"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["list", "part"]):
            ids, x, limit = group["id"].to_numpy(), matrix(group["v"]), group["limit"].to_numpy()
            query = np.flatnonzero(~np.isnan(limit))
            stored = np.flatnonzero(np.isnan(limit))
            turned = x @ rotation
            held = turned[stored]
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for q in query:
                near = stored[scan(x[q], turned[q], held, limit[q])]
                near = near[ids[near] != ids[q]]
                score = np.sqrt(((x[near] - x[q]) ** 2).sum(1))
                best = np.lexsort((ids[near], score))[:k]
                found.append((np.full(len(best), ids[q]), ids[near][best], score[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=schema.names)

    def ranked(asked: DataFrame) -> DataFrame:
        """The best ``k`` rows of each query within its ``lists`` and ``limit``."""
        spread = (asked.select("id", "v", "limit", F.explode("lists").alias("list")).join(parts, "list")
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
        together = stored.select(*columns, F.lit(None).cast("double").alias("limit")).union(spread.select(*columns, "limit"))
        near = together.repartition("list", "part").sortWithinPartitions("list", "part").mapInArrow(search, schema)
        order = Window.partitionBy("query_id").orderBy("score", "id")
        return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asked = settle(append_columns(pick(queries).where(F.size("v") == size), ["v"],
                                  [StructField("lists", ArrayType(IntegerType())), StructField("limit", DoubleType())], probe))
    found = settle(ranked(asked))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti").select("id", "v")
    own = indexed.join(short.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.count("*").alias("own"))
    held = np.zeros(len(centres), dtype=np.int64)
    for row in sizes.collect():  # one row per list
        held[row["list"]] = row["count"]

    def widen():
        def compute(column: pa.Array, own: pa.Array) -> list[pa.Array]:
            lists = np.argsort(squared(matrix(column), centres), axis=1).astype(np.int32)
            # Lists up to the one that completes k vectors besides the query's own, or all of them.
            needed = (held[lists].cumsum(1) < k + own.to_numpy()[:, None]).sum(1) + 1
            return [pa.array([row[:max(probes, n)] for row, n in zip(lists, needed)], pa.list_(pa.int32()))]
        return compute

    short = short.join(own, "id", "left").select("id", "v", F.coalesce("own", F.lit(0)).alias("own"), F.lit(float("inf")).alias("limit"))
    again = ranked(append_columns(short, ["v", "own"], [StructField("lists", ArrayType(IntegerType()))], widen))
    return (found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(again)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
