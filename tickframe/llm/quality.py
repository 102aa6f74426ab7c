"""Text quality by naive Bayes support vectors.

Texts become indicators of word and word-shape n-grams. Each indicator is scaled
by the log ratio of its counts in good and bad texts. A linear model with hinge
loss is then fitted by dual coordinate descent, and its margin is mapped to a
probability.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from tickframe.llm.common import Remembered, append_columns, held, release_memory
from tickframe.llm.training import fit_logistic

BITS = 18

UPPER, LOWER, DIGITS = re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), re.compile(r"[a-zß-öø-ÿ]+"), re.compile(r"\d+")


def shape(word: str) -> str:
    """The word with runs of capitals, small letters and digits as one sign each: ``Ab,`` gives ``Aa,``."""
    return DIGITS.sub("9", LOWER.sub("a", UPPER.sub("A", word)))[:12]


def _codes(word: str) -> int:
    return zlib.crc32(word.lower().encode()) << 32 | zlib.crc32(shape(word).encode())


class Features:
    """Indicators of a text as sorted hash numbers below 2**BITS."""

    def __init__(self) -> None:
        self.codes = Remembered(_codes, 200_000)

    def __call__(self, text: str) -> np.ndarray:
        codes = np.array(list(map(self.codes.__getitem__, text.split())), dtype=np.uint64)
        word, form = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
        form[1:][word[1:] == word[:-1]] = 1  # a repeated word has a shape of its own
        odd = np.uint64(0x9E3779B97F4A7C15)
        join = lambda a, b: (a * odd) ^ b
        grams = [word, form + np.uint64(1 << 33), join(word[:-1], word[1:]) + np.uint64(1 << 34)]
        pairs = join(form[:-1], form[1:])
        grams += [pairs + np.uint64(1 << 35), join(pairs[:-1], form[2:]) + np.uint64(1 << 36)]
        hashed = np.concatenate(grams)
        hashed = (hashed ^ (hashed >> np.uint64(31))) * odd
        return np.unique(hashed >> np.uint64(64 - BITS)).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Weight of each indicator, bias, and the line from margin to log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(max(len(found), 1)) + self.bias)


def hinge_descent(rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, cost: float = 1.0, rounds: int = 10,
                  seed: int = 3) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model, one dual variable at a time.

    A row's values are the scales of its indicators over the root of their
    number, and a constant 1 for the bias.
    """
    weights, bias = np.zeros(len(scale)), 0.0
    dual = np.zeros(len(rows))
    scale32 = scale.astype(np.float32)
    values = lambda row: scale32[row] / np.float32(np.sqrt(max(len(row), 1)))  # made anew each time, to save memory
    norms = [float(v @ v) + 1 for v in map(values, rows)]
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            y, value = labels[i], values(rows[i])
            gradient = y * (weights[rows[i]] @ value + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * y
                weights[rows[i]] += step * value
                bias += step
                dual[i] = new
    return weights * scale, bias


def integer_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Values of a binary column as 32-bit integers, without copying them."""
    rows = []
    for chunk in column.chunks:
        _, ends, data = chunk.buffers()
        ends = np.frombuffer(ends, np.int32)[chunk.offset:chunk.offset + len(chunk) + 1] // 4
        values = np.frombuffer(data, np.int32, ends[-1]) if ends[-1] else np.empty(0, np.int32)
        rows += [values[a:b] for a, b in zip(ends, ends[1:])]
    return rows


def learn_quality(sample: DataFrame) -> QualityModel:
    """Model of ``sample(text, label)``, whose rows must fit on the driver.

    A fifth of the rows is kept from the fit and sets the probabilities.
    """
    sample = sample.groupBy("text").agg(F.max("label").alias("label"))
    rows = append_columns(sample, ["text"], [StructField("found", BinaryType())], _indicators)
    rows = rows.select("found", "label", F.crc32(F.encode("text", "UTF-8")).alias("h")).toArrow()
    order = np.argsort(rows["h"].to_numpy(), kind="stable")
    found = integer_rows(rows["found"])
    found = [found[i] for i in order]
    labels = rows["label"].to_numpy()[order].astype(np.int64)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << BITS), 0.0, 0.0, 3.0 if labels.sum() or not len(labels) else -3.0)
    fit = np.arange(len(rows)) % 5 != 0
    counts = np.ones((2, 1 << BITS))
    for i in np.flatnonzero(fit):
        counts[labels[i], found[i]] += 1
    counts /= counts.sum(1, keepdims=True)
    ratio = np.log(counts[1] / counts[0])
    weights, bias = hinge_descent([found[i] for i in np.flatnonzero(fit)], ratio, 2 * labels[fit] - 1)
    model = QualityModel(weights, bias, 1.0, 0.0)
    margins = np.array([model.margin(found[i]) for i in np.flatnonzero(~fit)])
    model = QualityModel(weights, bias, *fit_logistic(margins, labels[~fit]))
    del rows, found
    release_memory()
    return model


def _indicators():
    features = held("indicators", Features)
    return lambda texts: [pa.array([features(t or "").tobytes() for t in texts.to_pylist()], pa.binary())]


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that each text is good; a NULL text counts as empty, which has no indicators."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        features, fitted = held("indicators", Features), shared.value
        return lambda texts: [pa.array([fitted.margin(features(t or "")) for t in texts.to_pylist()], pa.float64())]

    scored = append_columns(docs, [text], [StructField(score, DoubleType())], make)
    return scored.withColumn(score, 1 / (1 + F.exp(-(F.col(score) * model.slope + model.intercept))))
