"""Time windows in which a watched symbol has no quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.windows import WINDOW_SECONDS
from tickframe.schema import KEY, TIME


def window_coverage(quotes: DataFrame, watchlist: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Unbroken runs of windows without a quote, per active watchlist symbol.

    ``missing_from`` is the start of a run's first window, ``missing_to`` the end of
    its last, and ``windows`` their number. Windows are epoch-aligned and half-open.
    A symbol is expected from its ``added_at`` on, within the span of all quotes;
    prices don't matter, and repeated rows change nothing.

    No row is made for an expected window. The windows that hold a quote are sorted
    together with one mark before and one after the expected range, and every step of
    more than one window is a run. A symbol's sorted rows number at most its windows
    in the span, however often it is quoted.
    """
    span = seconds * 1_000_000
    timed = quotes.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull()).select(KEY, F.floor(F.unix_micros(TIME) / F.lit(span)).alias("w"))
    first, last = timed.agg(F.min("w")).scalar(), timed.agg(F.max("w")).scalar()
    added = F.ceil(F.unix_micros(F.min("added_at")) / F.lit(span))
    expected = (watchlist.where(F.col("active") & F.col(KEY).isNotNull()).groupBy(KEY).agg(added.alias("_added"))
                .select(KEY, F.greatest("_added", first).alias("_first"), last.alias("_last")).where("_first <= _last"))
    seen = timed.distinct().join(expected, KEY).where("w >= _first").select(KEY, "w")
    edges = expected.select(KEY, F.explode(F.array(F.col("_first") - 1, F.col("_last") + 1)).alias("w"))
    marks = seen.unionByName(edges).withColumn("_next", F.lead("w").over(Window.partitionBy(KEY).orderBy("w")))
    instant = lambda number: F.timestamp_micros(number * F.lit(span))
    return marks.where("_next - w > 1").select(KEY, instant(F.col("w") + 1).alias("missing_from"), instant(F.col("_next")).alias("missing_to"),
                                               (F.col("_next") - F.col("w") - 1).alias("windows"))
