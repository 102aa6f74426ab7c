"""The data behind the price chart: local wall-clock times and top-symbol series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.timefn import NEW_YORK, hour_minute_label, local_wall_clock
from tickframe.operators.quotes import top_symbol_rows
from tickframe.schema import TIME


def local_time_labels(quotes: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Each timed quote's wall-clock time in ``zone`` and its 'HH:mm' label.

    ``event_time`` stays the order key, since local time repeats or jumps
    at clock changes.
    """
    timed = quotes.where(F.col(TIME).isNotNull())
    local = local_wall_clock(F.col(TIME), zone)
    return (timed.select("seq", "symbol", "event_time", local.alias("local_time"))
            .withColumn("label", hour_minute_label(F.col("local_time"))))


def price_report(quotes: DataFrame, n: int = 5, zone: str = NEW_YORK) -> DataFrame:
    """Close, high and low of the ``n`` most-quoted symbols' complete rows, in local time."""
    rows = top_symbol_rows(quotes, n)
    local = local_wall_clock(F.col(TIME), zone)
    return (rows.select("symbol", "event_time", local.alias("local_time"), "close", "high", "low")
            .select("symbol", "event_time", "local_time", hour_minute_label(F.col("local_time")).alias("label"),
                    "close", "high", "low"))
