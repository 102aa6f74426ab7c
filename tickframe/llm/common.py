"""Helpers shared by the corpus operators: Arrow column functions, positions inside groups, tiles."""

from __future__ import annotations

import contextlib
import ctypes
import gc
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickframe.session import shared_folder, ship_package

# Rows that are turned into Python objects at a time.
SLICE = 256


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def append_columns(df: DataFrame, inputs: Sequence[str], fields: Sequence[StructField],
                   make: Callable[[], Callable[..., list[pa.Array]]]) -> DataFrame:
    """Add columns computed from Arrow batches; every other column passes through.

    ``make`` runs once per task and returns a function from the input columns
    of some rows to one array per field. It gets few rows at a time, so that their
    Python objects stay small. An existing column with the name of a new field is
    replaced.
    """
    ship_package(df.sparkSession)
    rest = df.drop(*[f.name for f in fields if f.name not in inputs])
    names = [c for c in rest.columns if c not in {f.name for f in fields}]
    schema = StructType([rest.schema[c] for c in names] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                made = compute(*(part.column(c) for c in inputs))
                yield pa.RecordBatch.from_arrays([part.column(c) for c in names] + made,
                                                 names=names + [f.name for f in fields])

    return rest.mapInArrow(run, schema)


class Remembered(dict):
    """Results of ``make`` by argument, for arguments that recur.

    It holds two generations of at most ``limit`` results each. When the young
    one is full it becomes the old one, whose results move back when used. With
    ``recurring``, a result is stored only when its argument comes a second time;
    one byte per hash tells which came before.
    """

    def __init__(self, make: Callable, limit: int, recurring: bool = False) -> None:
        super().__init__()
        self.make, self.limit, self.old = make, limit, {}
        self.seen = bytearray(1 << 22) if recurring else None

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
            if not self.worth(key):
                return value
        self.store(key, value)
        return value

    def worth(self, key) -> bool:
        """Whether a new result should be stored."""
        if len(key) > 64 or self.seen is None:
            return len(key) <= 64
        mark = hash(key) & 0x3FFFFF
        before, self.seen[mark] = self.seen[mark], 1
        return before == 1

    def store(self, key, value) -> None:
        if len(self) >= self.limit:
            self.old = self.copy()
            self.clear()
        self[key] = value

    def of(self, keys: Collection, make_all: Callable[[list], Iterable]) -> dict:
        """Results of many distinct arguments; those not stored are made together."""
        found, new, young, old = {}, [], self.get, self.old.get
        for key in keys:
            value = young(key)
            if value is None:
                value = old(key)
                if value is None:
                    new.append(key)
                    continue
                self.store(key, value)
                old = self.old.get
            found[key] = value
        for key, value in zip(new, make_all(new)):
            found[key] = value
            if self.worth(key):
                self.store(key, value)
        return found


_HELD: dict[Hashable, object] = {}


def held(name: Hashable, make: Callable):
    """The Python worker's object of this name, kept between tasks.

    A worker holds one at a time, so that the tables of one operator don't stay
    in memory while the next one runs.
    """
    if name not in _HELD:
        if _HELD:
            _HELD.clear()
            release_memory()
        _HELD[name] = make()
    return _HELD[name]


def release_memory() -> None:
    """Give freed memory back to the system, which allocators otherwise keep for this worker."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError):  # only the GNU C library has it
        ctypes.CDLL(None).malloc_trim(0)


def hashed_sample(df: DataFrame, column: str, rows: int) -> DataFrame:
    """Distinct values of ``column``: the ``rows`` with the smallest hashes, the same ones on every run.

    Hashes are compared first, so that no task sends more than a few values on.
    """
    mark = F.xxhash64(column)
    last = df.select(mark.alias("h")).distinct().orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(mark <= F.lit(last)).select(column).distinct().orderBy(F.xxhash64(column), column)


def settle(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the folder that all executors share."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def width(spark: SparkSession) -> int:
    """Number of hash buckets that large groups are cut into."""
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))


def positions(df: DataFrame, group: str, keys: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as column ``name``.

    A group is cut into hash buckets of ``keys``. Rows are numbered inside
    their bucket, and a prefix sum over the buckets' counts adds the offset, so
    a group that holds most rows is still numbered by many tasks. ``df`` must
    give the same rows each time it is read.
    """
    inside = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(width(df.sparkSession))))
    counts = inside.groupBy(F.col(group).alias("_g"), F.col("_bucket").alias("_b")).count()
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_g", "_b", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    numbered = inside.withColumn("_row", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*keys)))
    return (numbered.join(offsets, (F.col(group) == F.col("_g")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(name, F.col("_before") + F.col("_row") - 1)
            .drop("_bucket", "_g", "_b", "_before", "_row"))


def tiles(df: DataFrame, parts: str, key: str) -> DataFrame:
    """Copy each row into the tiles that let all pairs of its group meet.

    ``parts`` names a column with the number of parts of the row's group. The
    row belongs to one part p, by a hash of ``key``, and goes to tile (p, q) for
    each part q. Added columns: ``tile_a`` <= ``tile_b``, and ``part``. Pairs of
    different parts meet in one tile; pairs of one part meet in tile (p, p).
    """
    part = F.pmod(F.xxhash64(key), F.col(parts)).cast("int")
    return (df.withColumn("part", part)
            .withColumn("_q", F.explode(F.sequence(F.lit(0), (F.col(parts) - 1).cast("int"))))
            .withColumn("tile_a", F.least("part", "_q")).withColumn("tile_b", F.greatest("part", "_q"))
            .drop("_q"))


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Cut sorted batches into one table per distinct value of ``keys``."""
    import numpy as np

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k).to_numpy(zero_copy_only=False)) for k in keys]
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for column in columns:
            change |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        first = tuple(c[0] for c in columns)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            held.append(batch.slice(a, b - a))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cuts[-2]))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)
