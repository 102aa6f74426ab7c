"""Symbols whose daily returns move alike.

Every symbol is compared with every other, as blocks: a pair of symbol blocks is one
task, which gets all correlations from a few matrix products and hands on only the
best companions of each symbol.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.prices import daily_bars
from tickframe.schema import KEY
from tickframe.session import ship_package, work_folder

# Symbols in one block, on average.
BLOCK = 500

# Pairs that are compared one by one at a time.
PAIRS = 4096

COMPANIONS = f"{KEY} string, companion string, correlation double, dates long"


def daily_returns(quotes: DataFrame) -> DataFrame:
    """``symbol, trade_date, return``: each day's close against the close of the trading day before.

    The day before is the latest earlier day on which any symbol has a bar. A symbol
    without a close on either day has no return; a close of 0 counts as absent.
    """
    bars = daily_bars(quotes).select(KEY, "trade_date", F.when(F.col("close") != 0, F.col("close")).alias("close"))
    # One row per calendar day, so a window over all of them is small.
    days = bars.select("trade_date").distinct().withColumn("_before", F.lag("trade_date").over(Window.orderBy("trade_date")))
    series = Window.partitionBy(KEY).orderBy("trade_date")
    last = F.when(F.lag("trade_date").over(series) == F.col("_before"), F.lag("close").over(series))
    returns = bars.join(days, "trade_date").select(KEY, "trade_date", (F.col("close") / last - 1).alias("return"))
    return returns.where(F.abs("return") < float("inf"))


def _matrix(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Standardised returns, one row per symbol and one column per day, and which of them exist."""
    values, there = np.zeros((len(series), len(days))), np.zeros((len(series), len(days)))
    for i, (dates, returns) in enumerate(zip(series["dates"], series["returns"])):
        at = np.searchsorted(days, dates)
        # A correlation doesn't depend on place and scale, and sums of such values stay exact enough.
        values[i, at] = (returns - np.mean(returns)) / (np.std(returns) or 1.0)
        there[i, at] = 1.0
    return values, there


def correlations(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of every row of ``a`` with every row of ``b`` over their common days, and the number of those.

    It is NaN for pairs with fewer than ``least`` common days, or where a side is constant on them.
    """
    (x, in_x), (y, in_y) = a, b
    n = in_x @ in_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y, square_x, square_y = x @ in_y.T, in_x @ y.T, x ** 2 @ in_y.T, in_x @ (y ** 2).T
        spread_x, spread_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    found[n < least] = np.nan
    # Where little of a side's square sum is spread, differences of sums are inexact: compare those pairs directly.
    doubtful = np.argwhere((n >= least) & ~((spread_x > 1e-4 * square_x) & (spread_y > 1e-4 * square_y)))
    for start in range(0, len(doubtful), PAIRS):
        i, j = doubtful[start:start + PAIRS].T
        common = (in_x[i] * in_y[j]).astype(bool)
        sides = []
        for side in (x[i], y[j]):
            constant = np.where(common, side, np.inf).min(1) == np.where(common, side, -np.inf).max(1)
            centred = np.where(common, side - (side * common).sum(1, keepdims=True) / common.sum(1, keepdims=True), 0.0)
            size = np.where(constant, np.nan, np.sqrt((centred ** 2).sum(1)))
            sides.append(centred / size[:, None])
        found[i, j] = (sides[0] * sides[1]).sum(1)
    return found, n


def _best(names: np.ndarray, others: np.ndarray, found: np.ndarray, n: np.ndarray, top: int) -> pd.DataFrame:
    """The ``top`` companions of each row; ``others`` are sorted, so a stable sort settles ties by name."""
    score = np.where(np.isnan(found) | (names[:, None] == others), -np.inf, np.round(found, 6) + 0.0)
    order = np.argsort(-score, axis=1, kind="stable")[:, :top]
    row = np.repeat(np.arange(len(names)), order.shape[1])
    column = order.ravel()
    kept = score[row, column] > -np.inf
    row, column = row[kept], column[kept]
    return pd.DataFrame({KEY: names[row], "companion": others[column], "correlation": score[row, column], "dates": n[row, column].astype("int64")})


def compare_blocks(top: int, least: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """A function from the series of two blocks to the best companions that each symbol has in the other block."""
    def compare(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(KEY)
        days = np.unique(np.concatenate(series["dates"].to_list()))
        left, right = (series[series["block"] == block] for block in key)
        a, b = _matrix(left, days), _matrix(right, days)
        found, n = correlations(a, b, least)
        names, others = left[KEY].to_numpy(dtype=object), right[KEY].to_numpy(dtype=object)
        made = [_best(names, others, found, n, top)]
        if key[0] != key[1]:
            made.append(_best(others, names, found.T, n.T, top))
        return pd.concat(made)
    return compare


def similar_symbols(quotes: DataFrame, top: int = 5, least_dates: int = 10, block: int = BLOCK, work: str | None = None) -> DataFrame:
    """The ``top`` symbols whose daily returns correlate most with each symbol's.

    Two symbols are compared over all days on which both have a return. They need
    ``least_dates`` of those, and neither may be constant on them. Correlations are
    rounded to six decimals; equal ones rank by name. A symbol that can be compared with
    no other is absent. The series, one number per symbol and day, are stored in a new
    folder or in ``work``. Each of them is sent to as many tasks as there are blocks.
    """
    spark = quotes.sparkSession
    ship_package(spark)
    folder = f"{work or work_folder(spark, 'daily-returns')}/series"
    point = F.sort_array(F.collect_list(F.struct(F.unix_date("trade_date").alias("date"), "return")))
    series = daily_returns(quotes).groupBy(KEY).agg(point.alias("_p")).where(F.size("_p") >= least_dates)
    series.select(KEY, F.col("_p.date").alias("dates"), F.col("_p.return").alias("returns")).write.mode("overwrite").parquet(folder)
    stored = spark.read.parquet(folder)
    blocks = -(-stored.count() // block) or 1
    own = stored.withColumn("block", F.pmod(F.xxhash64(KEY), F.lit(blocks)).cast("int"))
    copies = own.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = copies.groupBy(F.least("block", "_other").alias("_a"), F.greatest("block", "_other").alias("_b"))
    best = pairs.applyInPandas(compare_blocks(top, least_dates), COMPANIONS)
    place = F.row_number().over(Window.partitionBy(KEY).orderBy(F.desc("correlation"), "companion"))
    return best.withColumn("rank", place).where(F.col("rank") <= top).select(KEY, "rank", "companion", "correlation", "dates")
