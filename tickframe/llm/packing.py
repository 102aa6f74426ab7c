"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Only the counts of piece lengths reach the driver, at most one per length up to
the capacity. Pieces above a third of the capacity share a sequence with at most
one other such piece, and are matched greedily, longest first. Shorter pieces go
to the tightest gap that holds them. The resulting plan speaks of "the k-th
piece of length n", so placing the pieces is a lookup, done by all tasks.
"""

from __future__ import annotations

import zlib
from bisect import insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tickframe.llm.common import SLICE, append_columns, positions, settle
from tickframe.llm.library_ids import library_encoder
from tickframe.session import ship_package


def cut_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int = 1024, key: str = "doc_id", text: str = "text",
               keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document's ids: ``piece, start, length, ids_crc32``.

    A document is its ids followed by ``end_id``. Only a longer one than
    ``capacity`` is cut; then all pieces but the first are full. A NULL or
    empty text is the end id alone. With ``keep_ids``, ``piece_ids`` holds the
    ids as little-endian unsigned 32-bit integers.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    schema = StructType([docs.schema[key], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids_crc32", LongType())]
                        + [StructField("piece_ids", BinaryType())] * keep_ids)
    end = end_id.to_bytes(4, "little")

    def run(batches):
        bpe = library_encoder(shared.value)
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            owner, piece, start, length, check, kept = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = bpe.encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * b]
                    owner.append(row), piece.append(i), start.append(a), length.append(b - a)
                    check.append(zlib.crc32(part))
                    if keep_ids:
                        kept.append(part)
            made = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(check, pa.int64())]
            yield pa.RecordBatch.from_arrays(made + [pa.array(kept, pa.binary())] * keep_ids, names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go.

    A record ``(length, rank, sequence, each, offset)`` places the pieces of
    that length from number ``rank`` on, up to the next record of the length:
    ``each`` of them side by side per sequence, from that sequence and offset on.
    """
    left = Counter({n: c for n, c in counts.items() if c})
    placed: Counter = Counter()
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs (first sequence, count)
    opened = 0

    def put(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, placed[length], sequence, each, offset))
        placed[length] += pieces

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        fit = [b for b in large if a + b <= capacity and (b != a or left[a] > 1)]
        b = fit[-1] if fit else 0
        count = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        put(a, count, opened, 1, 0)
        left[a] -= count
        if b:
            put(b, count, opened, 1, a)
            left[b] -= count
        gaps[capacity - a - b].append((opened, count))
        opened += count
        large = [n for n in large if left[n]]

    free = sorted(g for g in gaps if g)
    for n in sorted((n for n in left if 3 * n <= capacity and left[n]), reverse=True):
        while left[n]:
            gap = next((g for g in free if g >= n), None)
            if gap is None:
                gap, count = capacity, -(-left[n] // (capacity // n))
                first, opened = opened, opened + count
            else:
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    free.remove(gap)
            each = gap // n
            whole = min(count, left[n] // each)
            rest = 0 if whole == count else left[n] - whole * each
            runs = [(first, whole, each), (first + whole, 1 if rest else 0, rest),
                    (first + whole + (1 if rest else 0), count - whole - (1 if rest else 0), 0)]
            for start, sequences, pieces in runs:
                if not sequences:
                    continue
                if pieces:
                    put(n, sequences * pieces, start, pieces, capacity - gap)
                    left[n] -= sequences * pieces
                if now := gap - pieces * n:
                    if not gaps[now]:
                        insort(free, now)
                    gaps[now].append((start, sequences))
    return sorted(plan)


def pack_pieces(pieces: DataFrame, capacity: int = 1024, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of each piece in a sequence of ``capacity`` tokens.

    Offsets in a sequence start at 0 and leave no gap. An empty input stays
    empty. Numbering the pieces of a length reads the rows more than once, so
    they are first stored in the shared checkpoint folder.
    """
    pieces = settle(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    plan = np.array(plan_packing(counts, capacity), dtype=np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def make():
        length, rank, sequence, each, offset = shared.value.T
        order = (length << 44) + rank

        def compute(lengths: pa.Array, ranks: pa.Array) -> list[pa.Array]:
            n, r = lengths.to_numpy(), ranks.to_numpy()
            i = np.searchsorted(order, (n << 44) + r, side="right") - 1
            past = r - rank[i]
            return [pa.array(sequence[i] + past // each[i]), pa.array(offset[i] + past % each[i] * n)]

        return compute

    ranked = positions(pieces, "length", keys, "_rank")
    fields = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return append_columns(ranked, ["length", "_rank"], fields, make).drop("_rank")


def sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences from packed pieces with their ids: ``sequence_id, n_tokens, piece_ids`` in place order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "piece_ids")))  # a sequence holds at most its capacity
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("_parts"))
            .select("sequence_id", "n_tokens", F.col("_parts.piece_ids").alias("piece_ids")))
