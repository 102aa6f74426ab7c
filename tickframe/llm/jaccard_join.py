"""Similarity join of texts by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets form one class, and only one text per class goes
on. Classes that agree in a band of MinHash values are compared value by value:
a pair is dropped as soon as the posterior probability that it reaches the
threshold falls below a tolerance. What remains links classes into candidate
groups, inside which every pair is verified exactly on the n-gram sets. Both
steps work in tiles of bounded size and return one row per text, not per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tickframe.llm.common import Remembered, held, runs, settle, tiles
from tickframe.llm.components import LINKS, components, tile_links
from tickframe.session import ship_package

HASHES = 128
BAND = 4
STEP = 16

# Most texts, and most characters, in one part of a tile.
PART_ROWS = 512
PART_CHARS = 4_000_000

MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Shingler:
    """N-gram sets of texts, as sorted arrays of 64-bit hashes."""

    def __init__(self, words: int) -> None:
        self.words = words
        digest = lambda word: int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        self.hashes = Remembered(digest, 200_000)

    def shingles(self, text: str) -> np.ndarray:
        """Distinct n-grams of the lower-case words between white space; a shorter text is one n-gram."""
        words = text.lower().split()
        if not words:
            return np.empty(0, dtype=np.uint64)
        hashed = np.array(list(map(self.hashes.__getitem__, words)), dtype=np.uint64)
        n = min(self.words, len(hashed))
        total = np.zeros(len(hashed) - n + 1, dtype=np.uint64)
        for i in range(n):
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashed[i:len(hashed) - n + 1 + i]
        return np.unique(mix(total))


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, one row each."""
    out = np.empty((len(sets), HASHES), dtype=np.uint64)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= 30_000):
            size += len(sets[last])
            last += 1
        joined = np.concatenate(sets[first:last])
        starts = np.cumsum([0] + [len(s) for s in sets[first:last - 1]])
        for h in range(HASHES):
            out[first:last, h] = np.minimum.reduceat(joined * MULTIPLIERS[h], starts)
        first = last
    return out


def sketch_texts(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``key, print, sketch, bands`` per text: a digest of its n-gram set, a byte per MinHash value, and band keys.

    A text without words has a NULL ``print``.
    """
    ship_package(docs.sparkSession)
    schema = StructType([docs.schema[key], StructField("print", BinaryType()), StructField("sketch", BinaryType()),
                         StructField("bands", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = held(("shingles", words), lambda: Shingler(words))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingler.shingles(t or "") for t in part.column(1).to_pylist()]
                full = [s for s in sets if len(s)]
                values = minhashes(full) if full else np.empty((0, HASHES), dtype=np.uint64)
                sketches = ((values >> np.uint64(16)) & np.uint64(255)).astype(np.uint8)
                bands = np.zeros((len(full), HASHES // BAND), dtype=np.uint64) + np.arange(HASHES // BAND, dtype=np.uint64)
                for i in range(BAND):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, i::BAND])
                rows = iter(zip(sketches, bands.view(np.int64)))
                made = [(hashlib.blake2b(s.tobytes(), digest_size=16).digest(), *next(rows)) if len(s) else (None, None, None)
                        for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([m[0] for m in made], pa.binary()),
                    pa.array([None if m[1] is None else m[1].tobytes() for m in made], pa.binary()),
                    pa.array([m[2] for m in made], pa.list_(pa.int64()))], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """Matches that a pair needs after each step of MinHash values to stay in question.

    With a uniform prior, the similarity's posterior after m matches in n values
    is a beta distribution; sketch bytes also agree by chance, once in 256.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    log_agree, log_differ = np.log(grid + (1 - grid) / 256), np.log((1 - grid) * 255 / 256)
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            density = m * log_agree + (n - m) * log_differ
            density = np.exp(density - density.max())
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                break
        needed.append(m)
    return needed


def surviving_pairs(left: np.ndarray, right: np.ndarray, needed: list[int], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose sketches keep enough matches after every step."""
    matches = np.zeros((len(left), len(right)), dtype=np.int16)
    for c in range(STEP):
        matches += left[:, c, None] == right[None, :, c]
    keep = matches >= needed[0]
    i, j = np.nonzero(np.triu(keep, 1) if same else keep)
    found = matches[i, j]
    for step, least in enumerate(needed[1:], 1):
        if not len(i):
            break
        columns = slice(step * STEP, (step + 1) * STEP)
        found = found + np.concatenate([(left[i[k:k + 50_000], columns] == right[j[k:k + 50_000], columns]).sum(1)
                                        for k in range(0, len(i), 50_000)])
        keep = found >= least
        i, j, found = i[keep], j[keep], found[keep]
    return i, j


def verified_pairs(sets: list[np.ndarray], threshold: float, side: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose sets reach the Jaccard threshold, counted exactly; with ``side``, pairs across sides only."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[item] > 1
    owner, item = owner[shared], item[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)  # counts below 2**24 are exact
    if len(item):
        order = np.argsort(item, kind="stable")
        owner, item = owner[order], item[order]
        column = np.cumsum(np.concatenate([[0], item[1:] != item[:-1]]))
        for low in range(0, column[-1] + 1, 8192):
            a, b = np.searchsorted(column, [low, low + 8192])
            present = np.zeros((len(sets), min(8192, column[-1] + 1 - low)), dtype=np.float32)
            present[owner[a:b], column[a:b] - low] = 1
            common += present @ present.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    if side is not None:
        linked &= side[:, None] != side[None, :]
    return np.nonzero(np.triu(linked, 1))


def jaccard_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8,
                   tolerance: float = 1e-4) -> DataFrame:
    """One row per text: ``key, class_id, n_links``.

    Two texts link when their n-gram sets have a Jaccard similarity of at least
    ``threshold``. ``n_links`` counts a text's links, copies included, and
    ``class_id`` is the smallest ``key`` that links lead to, the text's own
    included. NULL texts and texts without words link with nothing. ``key`` is an
    integer that no two rows share. Rows without a key link like the others, and
    a group in which no row has one gets a NULL ``class_id``.
    """
    if not docs.where(F.col(key).isNull()).isEmpty():
        rows = settle(docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("_text"), F.monotonically_increasing_id().alias("_row")))
        groups = rows.select(key, "_row").join(jaccard_groups(rows, "_row", "_text", words, threshold, tolerance), "_row")
        smallest = groups.groupBy("class_id").agg(F.min(key).alias("_first"))
        return groups.join(smallest, "class_id").select(key, F.col("_first").alias("class_id"), "n_links")
    signed = settle(sketch_texts(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), "id", "text", words))
    classes = settle(signed.where(F.col("print").isNotNull()).groupBy("print")
                     .agg(F.min(F.struct("id", "sketch", "bands")).alias("first"), F.count("*").alias("copies"))
                     .select("print", "first.*", "copies"))

    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy(F.col("band").alias("_band")).count().where("count > 1")
    members = (bands.join(shared, F.col("band") == F.col("_band"))
               .select("id", "band", F.ceil(F.col("count") / PART_ROWS).alias("parts")))
    buckets = tiles(members, "parts", "id").join(classes.select("id", "sketch"), "id")
    needed = fewest_matches(threshold, tolerance)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, ["band", "tile_a", "tile_b"]):
            ids, part = tile["id"].to_numpy(), tile["part"].to_numpy()
            sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, HASHES)
            a = part == tile["tile_a"][0].as_py()
            if a.all():
                i, j = surviving_pairs(sketches, sketches, needed, same=True)
            else:
                i, j = surviving_pairs(sketches[a], sketches[~a], needed, same=False)
                i, j = np.flatnonzero(a)[i], np.flatnonzero(~a)[j]
            if len(i):
                yield tile_links(ids, np.ones(len(ids)), i, j)

    keys = ["band", "tile_a", "tile_b"]
    candidates = buckets.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(prune, LINKS)
    groups = components(candidates)
    groups = settle(groups.union(groups.select("component", "component").distinct()).toDF("id", "group"))

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(groups, "id").join(classes.select("id", "copies"), "id")
    sizes = (groups.join(docs.select(F.col(key).cast("long").alias("id"), F.length(text).alias("chars")), "id")
             .groupBy("group").agg(F.greatest(F.ceil(F.count("*") / PART_ROWS), F.ceil(F.sum("chars") / PART_CHARS)).alias("parts")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = held(("shingles", words), lambda: Shingler(words))
        for tile in runs(batches, ["group", "tile_a", "tile_b"]):
            part = tile["part"].to_numpy()
            sets = [shingler.shingles(t) for t in tile["text"].to_pylist()]
            i, j = verified_pairs(sets, threshold, None if (part == part[0]).all() else part)
            if len(i):
                yield tile_links(tile["id"].to_numpy(), tile["copies"].to_numpy(), i, j)

    keys = ["group", "tile_a", "tile_b"]
    links = settle(tiles(rows.join(sizes, "group"), "parts", "id").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, LINKS))
    counts = links.groupBy(F.col("node").alias("id")).agg(F.sum("links").alias("others"))
    found = classes.select("print", "id", "copies").join(counts, "id", "left").join(
        components(links).withColumnRenamed("node", "id"), "id", "left")
    found = found.select("print", F.coalesce("component", "id").alias("class_id"),
                         (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("id", "print").join(found, "print", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
