"""Per-symbol technical indicators over row-counted trailing frames.

A symbol's *series* is its rows with a symbol and an event time, in
``(event_time, seq)`` order; repeated rows stay, and NaN counts as NULL.
Frames count rows, not time, so gaps in time do not matter. Rolling
statistics are defined only once their frame is full, as in pandas.

The windows run over bounded buckets of the ordered series (see
:mod:`tickframe.operators.ordering`), so one very long series is spread over
many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numeric import full_frame, nan_to_null
from tickframe.operators.ordering import DEFAULT_BUCKET_ROWS, drop_halo, halo_windows, with_position
from tickframe.schema import FEATURES, KEY, PRICE_FIELDS, TIME

# Rows before the current one that the widest frame reads: the 10-row average.
INDICATOR_HALO = 9

QUOTE_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "previous_close", "event_time", "seq"]

FEATURE_TABLE_COLUMNS = ["symbol", "event_time", "seq", "timestamp", "open", "high", "low", "close", "volume",
                         "previous_close", "returns", "volatility", "moving_avg_5", "moving_avg_10", "price_diff"]


def quote_series(quotes: DataFrame) -> DataFrame:
    """Rows that belong to a series, with NaN prices turned into NULL."""
    cols = [nan_to_null(F.col(c)).alias(c) if c in PRICE_FIELDS else F.col(c) for c in QUOTE_COLUMNS]
    return quotes.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull()).select(*cols)


def add_indicators(series: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, rank_features: bool = False) -> DataFrame:
    """Add ``pos``, ``returns``, ``volatility``, ``moving_avg_5``, ``moving_avg_10`` and ``price_diff``.

    * returns: close over the previous row's close, minus 1; NULL for the
      first row, a NULL close or a previous close of 0.
    * volatility: sample standard deviation of the last 5 returns, all present.
    * moving_avg_5, moving_avg_10: mean close of the last 5 or 10 rows, all present.
    * price_diff: close minus the previous row's close.

    With ``rank_features``, rows also keep their window ``_bucket`` and get
    ``_feature`` (a complete feature row) and ``_bucket_rank`` (its 1-based
    rank among the feature rows of its symbol and bucket), for
    :func:`tickframe.operators.samples.indexed_feature_rows`.
    """
    positioned = with_position(series)
    spread, w = halo_windows(positioned, KEY, "pos", INDICATOR_HALO, bucket_rows)
    close = F.col("close")
    prev = F.lag(close).over(w)
    with_returns = (spread.withColumn("returns", F.try_divide(close, prev) - F.lit(1.0))
                    .withColumn("price_diff", close - prev))
    out = (with_returns
           .withColumn("volatility", full_frame(F.stddev_samp, F.col("returns"), w, 5))
           .withColumn("moving_avg_5", full_frame(F.avg, close, w, 5))
           .withColumn("moving_avg_10", full_frame(F.avg, close, w, 10)))
    if not rank_features:
        return drop_halo(out)
    flagged = out.withColumn("_feature", is_feature_row() & ~F.col("_halo"))
    ranked = flagged.withColumn("_bucket_rank", F.sum(F.when(F.col("_feature"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return ranked.where(~F.col("_halo")).drop("_halo")


def indicator_rows(quotes: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every series row of ``quotes`` with its indicators."""
    return add_indicators(quote_series(quotes), bucket_rows)


def quote_returns(quotes: DataFrame) -> DataFrame:
    """Simple return of each quote against the previous quote of its symbol."""
    return indicator_rows(quotes).select("seq", "symbol", "event_time", "close", "returns")


def rolling_volatility(quotes: DataFrame) -> DataFrame:
    """Sample standard deviation of each symbol's last five returns; not annualized."""
    return indicator_rows(quotes).select("seq", "symbol", "event_time", "volatility")


def moving_averages(quotes: DataFrame) -> DataFrame:
    """Five- and ten-row trailing mean close per symbol."""
    return indicator_rows(quotes).select("seq", "symbol", "event_time", "moving_avg_5", "moving_avg_10")


def price_diff(quotes: DataFrame) -> DataFrame:
    """First difference of close per symbol."""
    return indicator_rows(quotes).select("seq", "symbol", "event_time", "price_diff")


def is_feature_row() -> F.Column:
    """Every quote and indicator column holds a value."""
    cond = F.lit(True)
    for c in FEATURE_TABLE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_feature_rows(with_indicators: DataFrame) -> DataFrame:
    """Keep rows where every quote and indicator column holds a value.

    A clean series loses its first 9 rows. A NULL in any column, volume and
    previous close included, removes the row.
    """
    return with_indicators.where(is_feature_row())


def feature_table(quotes: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS, keep_position: bool = False) -> DataFrame:
    """Quotes with their indicators, only rows where every column is present."""
    rows = complete_feature_rows(indicator_rows(quotes, bucket_rows))
    cols = FEATURE_TABLE_COLUMNS + (["pos"] if keep_position else [])
    return rows.select(*cols)


def feature_vectors(quotes: DataFrame) -> DataFrame:
    """The ordered feature vector ``[close, returns, volatility, moving_avg_5, moving_avg_10, price_diff]``."""
    return feature_table(quotes).select("symbol", "event_time", "seq", F.array(*FEATURES).alias("features"))


def latest_indicators(quotes: DataFrame) -> DataFrame:
    """Each symbol's most recent feature row in series order.

    A map-side ``max_by`` on the series position picks it, so no symbol's
    rows are gathered in one place; of identical twins the later one wins.
    """
    rows = feature_table(quotes, keep_position=True)
    cols = ["event_time", "seq"] + FEATURES
    latest = rows.groupBy("symbol").agg(F.max_by(F.struct(*cols), F.col("pos")).alias("last"))
    return latest.select("symbol", *[F.col("last")[c].alias(c) for c in cols])
