"""Selections, counts, rankings and ordered views of the quote table.

Symbols compare as exact text: case and white space matter. A *complete*
quote has a symbol, an event time and a close, high and low that are
neither NULL nor NaN; zero prices count as present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numeric import present
from tickframe.operators.ordering import DEFAULT_BUCKET_ROWS, drop_halo, halo_windows, with_position
from tickframe.schema import KEY, TIEBREAK, TIME

QUOTE_COLUMNS = ["symbol", "timestamp", "open", "high", "low", "close", "volume", "previous_close", "event_time", "seq"]


def table_order() -> list[F.Column]:
    """Sort order of the whole table: symbol, event time, seq, each ascending with NULLs last."""
    return [F.col(KEY).asc_nulls_last(), F.col(TIME).asc_nulls_last(), F.col(TIEBREAK).asc_nulls_last()]


def is_complete() -> F.Column:
    """Condition for a complete quote."""
    return (F.col(KEY).isNotNull() & F.col(TIME).isNotNull()
            & present(F.col("close")) & present(F.col("high")) & present(F.col("low")))


def filter_symbols(quotes: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Rows whose symbol is one of ``symbols`` exactly; an empty or missing list keeps every row.

    The ``IN`` list reaches the Parquet scan as a pushed filter.
    """
    if not symbols:
        return quotes
    return quotes.where(F.col(KEY).isin(list(symbols)))


def symbol_series(quotes: DataFrame, symbol: str) -> DataFrame:
    """One symbol's timed quotes with ``position`` 0, 1, ... in (event_time, seq) order."""
    rows = quotes.where((F.col(KEY) == F.lit(symbol)) & F.col(TIME).isNotNull())
    numbered = with_position(rows, pos_col="position")
    return numbered.select("position", *QUOTE_COLUMNS)


def complete_quotes(quotes: DataFrame) -> DataFrame:
    """Drop incomplete quotes, keeping repeated rows."""
    return quotes.where(is_complete()).select(*QUOTE_COLUMNS)


def symbol_counts(quotes: DataFrame) -> DataFrame:
    """Number of complete quotes per symbol (partial counts are combined map-side)."""
    return complete_quotes(quotes).groupBy(KEY).agg(F.count(F.lit(1)).alias("quotes"))


def distinct_symbols(quotes: DataFrame) -> DataFrame:
    """Every distinct non-NULL symbol."""
    return quotes.select(KEY).where(F.col(KEY).isNotNull()).distinct()


def top_symbols(quotes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` symbols with most complete quotes, ties by symbol; ``rank`` runs 1..n.

    The counts are a map-side aggregate; the top ``n`` come from a
    take-ordered step, so only ``n`` rows meet in one place.
    """
    top = symbol_counts(quotes).orderBy(F.desc("quotes"), F.asc(KEY)).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("quotes"), F.asc(KEY))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), KEY, "quotes")


def top_symbol_rows(quotes: DataFrame, n: int = 5) -> DataFrame:
    """Complete quote rows of the ``n`` most-quoted symbols.

    The top list has at most ``n`` rows, so broadcasting it for a semi join
    is safe whatever the table size.
    """
    top = F.broadcast(top_symbols(quotes, n).select(KEY))
    return complete_quotes(quotes).join(top, KEY, "left_semi")


def sorted_quotes(quotes: DataFrame) -> DataFrame:
    """The whole table in (symbol, event_time, seq) order with ``ordinal`` 1, 2, ...

    Ordinals come from counts per symbol and chunk of time, not from a
    single-partition window over the rows.
    """
    numbered = with_position(quotes.select(*QUOTE_COLUMNS), across=True)
    return numbered.select((F.col("pos") + 1).alias("ordinal"), *QUOTE_COLUMNS)


def preview_quotes(quotes: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in table order: a repeatable preview (one take-ordered step)."""
    return quotes.select(*QUOTE_COLUMNS).orderBy(*table_order()).limit(n)


def quote_quality_report(quotes: DataFrame) -> DataFrame:
    """Per-symbol data-quality counts; NULL symbols form one group of their own.

    ``distinct_seq`` is an exact distinct count: Spark expands it into a
    two-level aggregation keyed by (symbol, seq), so a hot symbol is still
    spread over many tasks.
    """
    close, volume = F.col("close"), F.col("volume")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return quotes.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(TIEBREAK).alias("distinct_seq"),
        count_if(F.col(TIME).isNull()).alias("null_time"),
        count_if(~present(close)).alias("missing_close"),
        count_if(close == 0).alias("zero_close"),
        count_if(~present(volume)).alias("missing_volume"),
        count_if(is_complete()).alias("complete"),
    )


def quote_gaps(quotes: DataFrame, min_seconds: int = 300, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Polling gaps: consecutive quotes of a symbol more than ``min_seconds`` apart.

    Consecutive means adjacent in the symbol's series (timed rows in
    (event_time, seq) order). A gap longer than a window can leave that
    window without an average and shortens the feature series. The previous
    quote comes from a one-row halo window, so a long series is still cut
    across tasks.
    """
    timed = quotes.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull()).select(KEY, TIME, TIEBREAK)
    numbered = with_position(timed)
    spread, w = halo_windows(numbered, KEY, "pos", 1, bucket_rows)
    paired = drop_halo(spread.withColumn("previous_time", F.lag(TIME).over(w)))
    gap_ms = F.unix_millis(F.col(TIME)) - F.unix_millis(F.col("previous_time"))
    return (paired.withColumn("gap_ms", gap_ms).where(F.col("gap_ms") > min_seconds * 1000)
            .select(KEY, TIEBREAK, "previous_time", TIME, "gap_ms"))


def stale_quotes(quotes: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Quotes whose open, high, low and close all repeat the symbol's previous quote.

    Flat polling outside trading hours produces them. Copies of a quote, equal in
    everything but ``seq``, count once with the lowest ``seq``. A NULL or NaN
    price equals nothing.
    """
    timed = quotes.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())
    once = timed.groupBy(*[c for c in QUOTE_COLUMNS if c != TIEBREAK]).agg(F.min(TIEBREAK).alias(TIEBREAK))
    spread, w = halo_windows(with_position(once), KEY, "pos", 1, bucket_rows)
    same = F.lit(True)
    for price in ("open", "high", "low", "close"):
        same = same & F.coalesce((F.col(price) == F.lag(price).over(w)) & ~F.isnan(price), F.lit(False))
    return drop_halo(spread.withColumn("_same", same)).where("_same").select(TIEBREAK, KEY, TIME, "open", "high", "low", "close")
