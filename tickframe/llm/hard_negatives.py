"""Hard negatives for contrastive training, found through rotated one-bit codes.

Every vector is rotated and kept as one bit per dimension, with the alignment of
the vector and its code, which is their inner product. Popcounts of the codes against a
query's bit planes estimate inner products. What the code leaves out is orthogonal
to it, so the Cauchy-Schwarz inequality bounds the estimate's error for certain.
Only candidates whose interval reaches the scores in demand are scored, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tickframe.llm.common import runs, settle, width
from tickframe.session import ship_package

# Bits of a query's components, and rows and scored pairs handled at a time.
PLANES = 6
ROWS = 1024
PAIRS = 50_000

# Anchors searched together, and rows in one part of the table at least.
ANCHORS = 4096
PART_ROWS = 4096

FOUND = StructType([StructField("anchor", LongType()), StructField("slot", IntegerType()), StructField("id", LongType()),
                    StructField("score", LongType())])


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same one on every run."""
    return np.linalg.qr(np.random.default_rng(17).normal(size=(size, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    out = np.zeros((len(bits), 8 * -(-bits.shape[1] // 64)), dtype=np.uint8)
    part = np.packbits(bits, axis=1)
    out[:, :part.shape[1]] = part
    return out.view(np.uint64)


class Codes:
    """One-bit codes of vectors, their alignment, and the length of what the codes leave out."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray) -> None:
        turned = vectors @ turn
        self.words = packed(turned > 0)
        self.ones = np.bitwise_count(self.words).sum(1, dtype=np.int64)
        self.align = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
        self.length = np.sqrt((turned ** 2).sum(1))
        self.rest = np.sqrt(np.maximum(self.length ** 2 - self.align ** 2, 0))


class Queries:
    """Rotated queries as bit planes, to be compared with codes."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray) -> None:
        turned = vectors @ turn
        self.low = turned.min(1)
        self.step = np.maximum(turned.max(1) - self.low, 1e-300) / (2 ** PLANES - 1)
        level = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        near = self.low[:, None] + self.step[:, None] * level
        self.planes = [packed(level >> p & 1) for p in range(PLANES)]
        self.total, self.size = near.sum(1), turned.shape[1]
        self.error = np.sqrt(((turned - near) ** 2).sum(1))
        self.length = np.sqrt((turned ** 2).sum(1))

    def interval(self, codes: Codes, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner product of each query with each coded vector of ``rows``."""
        words = codes.words[rows]
        weight = np.zeros((len(self.low), len(words)))
        for p, plane in enumerate(self.planes):
            for w in range(words.shape[1]):
                weight += np.bitwise_count(plane[:, w, None] & words[None, :, w]) * float(1 << p)
        along = 2 * (self.low[:, None] * codes.ones[rows] + self.step[:, None] * weight) - self.total[:, None]
        along /= np.sqrt(self.size)  # the query's part along the code, up to its rounding error
        least = np.maximum(np.abs(along) - self.error[:, None], 0)
        across = np.sqrt(np.maximum(self.length[:, None] ** 2 - least ** 2, 0))
        slack = across * codes.rest[rows] + self.error[:, None] * codes.align[rows] + 1e-9 * self.length[:, None] * codes.length[rows] + 1e-6
        middle = along * codes.align[rows]
        return middle - slack, middle + slack


class Search:
    """The best ``k`` rows for each slot of each anchor, from rows that arrive in pieces.

    A slot asks for scores from ``low`` to ``high``, among the rows with the
    anchor's label (``same``) or among all others.
    """

    def __init__(self, goals: pa.Table, same: bool, k: int) -> None:
        self.ids, self.labels, self.vectors = goals["id"].to_numpy(), goals["label"].to_numpy(), integers(goals["v"])
        self.turn = rotation(self.vectors.shape[1])
        self.queries = Queries(self.vectors.astype(np.float64), self.turn)
        low, high = goals["low"].to_pylist(), goals["high"].to_pylist()
        slots = max(map(len, low))
        filled = lambda rows, none: np.array([row + [none] * (slots - len(row)) for row in rows], dtype=np.int64)
        self.bar, self.high = filled(low, 1), filled(high, 0)  # an anchor with fewer slots asks for nothing there
        self.same, self.k = same, k
        self.slot = self.found = self.score = np.empty(0, dtype=np.int64)

    def scan(self, rows: pa.Table) -> None:
        ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), integers(rows["v"])
        codes = Codes(vectors.astype(np.float64), self.turn)
        for start in range(0, len(ids), ROWS):
            part = slice(start, start + ROWS)
            least, most = self.queries.interval(codes, part)
            fits = np.zeros(least.shape, dtype=bool)
            for s in range(self.bar.shape[1]):
                fits |= (most >= self.bar[:, s, None]) & (least <= self.high[:, s, None])
            fits &= ((self.labels[:, None] == labels[part]) == self.same) & (self.ids[:, None] != ids[part])
            i, j = np.nonzero(fits)
            j += start
            score = np.concatenate([np.einsum("ij,ij->i", self.vectors[i[p:p + PAIRS]], vectors[j[p:p + PAIRS]])
                                    for p in range(0, len(i), PAIRS)] or [np.empty(0, dtype=np.int64)])
            self.keep(i, ids[j], score)

    def keep(self, anchor: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Add scored rows, keep the best of each slot and raise its bar to the last one."""
        slots = self.bar.shape[1]
        parts = [(self.slot, self.found, self.score)]
        for s in range(slots):
            good = (score >= self.bar[anchor, s]) & (score <= self.high[anchor, s])
            parts.append((anchor[good] * slots + s, ids[good], score[good]))
        slot, found, score = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((found, -score, slot))
        slot, found, score = slot[order], found[order], score[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        best = place < self.k
        self.slot, self.found, self.score = slot[best], found[best], score[best]
        last = place == self.k - 1
        self.bar.reshape(-1)[slot[last]] = score[last]

    def result(self) -> pa.RecordBatch:
        slots = max(self.bar.shape[1], 1)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.slot // slots]), pa.array((self.slot % slots).astype(np.int32)),
                                           pa.array(self.found), pa.array(self.score)], names=FOUND.names)


def integers(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a column of equally long integer lists."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_scored(rows: DataFrame, goals: DataFrame, same: bool, k: int) -> DataFrame:
    """``anchor, slot, id, score``: at least the best ``k`` rows of ``rows(id, label, v)`` for each slot of ``goals``.

    Goals are cut into blocks and rows into parts. Each block meets each part in
    one task, which reads the part piece by piece. The result holds up to ``k``
    rows for each part, so the caller ranks them once more.
    """
    ship_package(rows.sparkSession)
    total, asked = rows.count(), goals.count()
    parts = max(1, min(width(rows.sparkSession), -(-total // PART_ROWS)))
    blocks, pieces = max(1, -(-asked // ANCHORS)), max(1, -(-total // (parts * 8 * ROWS)))
    hashed = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    none = F.lit(None).cast("array<bigint>")
    dealt = rows.select("id", "label", "v", none.alias("low"), none.alias("high"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                        hashed(parts, "part").alias("part"), (hashed(pieces, "piece") + 1).alias("piece"))
    dealt = dealt.union(goals.select("id", "label", "v", "low", "high", hashed(blocks, "block"),
                                     F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), F.lit(0))).withColumn("size", F.size("v"))
    keys = ["size", "block", "part"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active, group = None, None
        for table in runs(batches, [*keys, "piece"]):
            here = [table[k][0].as_py() for k in keys]
            if table["piece"][0].as_py() == 0:
                if active:
                    yield active.result()
                active, group = Search(table, same, k), here
            elif here == group:
                active.scan(table)
        if active:
            yield active.result()

    return dealt.repartition(*keys).sortWithinPartitions(*keys, "piece").mapInArrow(search, FOUND)


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, exactly.

    Components are scaled by ``scale`` and rounded down; a score is the inner
    product of these integers and must fit in 64 bits. An anchor's positives are
    the best ``positives`` other rows with its label. Each of them gets the best
    ``negatives`` rows with another label whose score is from ``least`` to ``most``
    percent of the positive's. Ties go to the smaller key.

    Rows with a NULL key, label or vector, or with a NULL or non-finite component,
    take no part, and vectors of different lengths never meet. A key that repeats is
    one anchor, and never its own partner; as partners its rows count each.
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(x * scale).cast("long"))
    rows = settle(vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
                  .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("v"), anchors.alias("asked")))
    asked = rows.where("asked").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*")
    rows = rows.drop("asked")
    bound = lambda n: F.array(F.lit(n).cast("long"))
    goals = asked.withColumn("low", bound(-2 ** 63)).withColumn("high", bound(2 ** 63 - 1))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = best_scored(rows, goals, True, positives).withColumn("slot", F.row_number().over(order) - 1).where(F.col("slot") < positives)
    near = settle(near)

    # Whole numbers s with least * p <= 100 * s <= most * p.
    low = F.expr(f"transform(scores, p -> ({least} * p + pmod(-{least} * p, 100)) div 100)")
    high = F.expr(f"transform(scores, p -> ({most} * p - pmod({most} * p, 100)) div 100)")
    scores = near.groupBy(F.col("anchor").alias("id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("slot", "score"))), lambda r: r["score"]).alias("scores"))
    goals = asked.join(scores, "id").select("id", "label", "v", low.alias("low"), high.alias("high"))
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    far = best_scored(rows, goals, False, negatives).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    chosen = near.select("anchor", "slot", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(chosen, ["anchor", "slot"]).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                                                       "positive_score", F.col("score").alias("negative_score"))
