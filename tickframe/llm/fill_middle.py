"""Fill-in-the-middle training examples: a text's parts in another order, with marks between them.

A text is cut at the ends of its units: lines, sentences or words. A wavelet matrix
holds the character class of every byte of a batch. The number of units comes from
the ranks of the classes that end one, and both cuts from bisection on those ranks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from tickframe.llm.common import append_columns, unused_name
from tickframe.llm.wavelet import WaveletMatrix

MARKS = ("<P>", "<S>", "<M>")

# Character classes of UTF-8 bytes; all other bytes have class 0.
WITHIN, LINE, SPACE, STOP = 1, 2, 3, 4
LEVELS = 3

# Classes that end a unit. What follows the last end is a unit of its own.
UNITS = {"line": (LINE,), "sentence": (LINE, STOP), "word": (LINE, SPACE)}


def class_table() -> np.ndarray:
    """Character class of each byte; bytes within a character are those after its first."""
    table = np.zeros(256, dtype=np.uint8)
    table[128:192] = WITHIN
    table[list(b" \t\r\f\v")] = SPACE
    table[list(b".!?")] = STOP
    table[ord("\n")] = LINE
    return table


CLASSES = class_table()


def draws(key: str, seed: int) -> Column:
    """Four numbers below 2**32 for each key, from a digest of the seed and the key; a NULL key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def cut_texts(texts: list[bytes], drawn: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of units of each text, and both cuts in bytes and in characters, a row for each text."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    end = np.cumsum(sizes)
    start = end - sizes
    classes = CLASSES[np.frombuffer(b"".join(texts), dtype=np.uint8)]
    matrix = WaveletMatrix(classes, LEVELS)
    ends = UNITS[unit]
    count = sum(matrix.rank(c, end) - matrix.rank(c, start) for c in ends)
    last = classes[np.maximum(end - 1, 0)] if len(classes) else np.zeros(len(texts))
    count += (sizes > 0) & ~np.isin(last, ends)
    chosen = np.sort(drawn[:, :2] % (count + 1)[:, None], axis=1)
    cuts = np.stack([np.where(k > 0, matrix.find(ends, k, start, end), start) for k in chosen.T], 1)
    within = matrix.rank(WITHIN, start)
    chars = np.stack([cut - start - matrix.rank(WITHIN, cut) + within for cut in cuts.T], 1)
    return count, cuts - start[:, None], chars


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "line", rate: int = 100,
                   suffix_first: int = 50, seed: int = 7, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``n_units, form, prefix_chars, middle_chars, infilled``; columns with these names are replaced.

    Two cuts fall on unit ends, drawn from the key and the seed, so a row gives the
    same example on every run. ``marks`` stand before the prefix, suffix and middle.
    Of 100 texts, ``rate`` are rearranged, and ``suffix_first`` of 100 of these start
    with the suffix (form ``spm``, else ``psm``). The others keep their text (form
    ``plain``, no character counts), as do empty texts and those that hold a mark.
    A NULL text counts as empty. Rows that repeat give the same example again.
    """
    drawn = unused_name(docs, "drawn")
    before, after, middle = (m.encode() for m in marks)
    fields = [StructField("n_units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
              StructField("middle_chars", LongType()), StructField("infilled", StringType())]

    def make():
        def compute(column: pa.Array, numbers: pa.Array) -> list[pa.Array]:
            texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
            number = numbers.flatten().to_numpy().reshape(-1, 4)
            count, cuts, chars = cut_texts(texts, number, unit)
            plain = np.array([not t or before in t or after in t or middle in t for t in texts]) | (number[:, 2] % 100 >= rate)
            swapped = number[:, 3] % 100 < suffix_first
            made = []
            for t, (a, b), whole, swap in zip(texts, cuts.tolist(), plain.tolist(), swapped.tolist()):
                made.append(t if whole else b"".join([after, t[b:], before, t[:a], middle, t[a:b]]) if swap
                            else b"".join([before, t[:a], after, t[b:], middle, t[a:b]]))
            form = np.where(plain, "plain", np.where(swapped, "spm", "psm"))
            return [pa.array(count), pa.array(form.tolist(), pa.string()), pa.array(chars[:, 0], mask=plain),
                    pa.array(chars[:, 1] - chars[:, 0], mask=plain), pa.array(made, pa.binary()).view(pa.string())]
        return compute

    return append_columns(docs.withColumn(drawn, draws(key, seed)), [text, drawn], fields, make).drop(drawn)


def restored(infilled: str, form: str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from."""
    quoted = "|".join(rf"\Q{m}\E" for m in marks)
    part = F.split(infilled, quoted, -1)
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(infilled)))
