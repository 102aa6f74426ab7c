"""A linear forecaster of the next close per symbol, solved from sums over its training samples.

The weights minimize the mean squared error plus a penalty on their squares, which
has one solution. It needs only the sums of the samples' products. Each bucket of a
series adds up its own samples in a task of its own, so a long series is spread over
many tasks, and one small row per bucket reaches the solver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.forecast.training import samples_of
from tickframe.operators.ordering import halo_windows
from tickframe.operators.samples import train_count
from tickframe.schema import CV_FOLDS, FEATURES, KEY, SEQUENCE_LENGTH
from tickframe.session import ship_package

# Inputs of a sample, its label and a constant 1, whose products are summed.
WIDTH = SEQUENCE_LENGTH * len(FEATURES) + 2

# Feature rows of a series that one task sums up, and samples laid out at a time.
BUCKET_ROWS = 1 << 17
STEP = 4096


def sample_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed products of the training samples of one bucket, whose first rows may only serve as inputs."""
    rows = rows.sort_values("r", kind="stable")
    x, y = samples_of(rows)
    training = int(np.count_nonzero(rows["r"].to_numpy()[SEQUENCE_LENGTH:] < rows["_end"].iloc[0]))
    total = np.zeros((WIDTH, WIDTH))
    for start in range(0, training, STEP):
        part = slice(start, min(start + STEP, training))
        table = np.column_stack([x[part].reshape(part.stop - start, -1), y[part], np.ones(part.stop - start)])
        total += table.T @ table
    return pd.DataFrame({KEY: [rows[KEY].iloc[0]], "sums": [total.ravel()]})


def solve(sums: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Weights and constant of one symbol."""
    total = np.sum([np.asarray(s) for s in sums["sums"]], axis=0).reshape(WIDTH, WIDTH)
    mean = total[:-1, -1] / total[-1, -1]
    spread = total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)
    weights = np.linalg.solve(spread[:-1, :-1] + penalty * np.eye(WIDTH - 2), spread[:-1, -1])
    return pd.DataFrame({KEY: [sums[KEY].iloc[0]], "weights": [weights], "constant": [mean[-1] - weights @ mean[:-1]]})


def fit_linear(rows: DataFrame, penalty: float = 1e-4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``symbol, weights, constant`` per symbol with enough training samples for cross-validation.

    ``rows`` are scaled feature rows with ``r`` and ``m``. The 120 weights belong to the
    20 input vectors, oldest first.
    """
    ship_package(rows.sparkSession)
    train = train_count(F.col("m") - SEQUENCE_LENGTH)
    read = rows.where((train > CV_FOLDS) & (F.col("r") < train + SEQUENCE_LENGTH)).select(KEY, "r", *FEATURES, (train + SEQUENCE_LENGTH).alias("_end"))
    spread, _ = halo_windows(read, KEY, "r", SEQUENCE_LENGTH, bucket_rows)
    sums = spread.groupBy(KEY, "_bucket").applyInPandas(sample_sums, f"{KEY} string, sums array<double>")
    return sums.groupBy(KEY).applyInPandas(lambda part: solve(part, penalty), f"{KEY} string, weights array<double>, constant double")


def linear_forecast(x: str) -> F.Column:
    """Forecast from the input vectors in column ``x``, in a frame with ``weights`` and ``constant``."""
    products = F.zip_with(F.flatten(x), "weights", lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, p: total + p) + F.col("constant")
