"""Event-time tumbling-window averages and the late-arrival audit.

:func:`windowed_average` is the aggregate the live stream keeps up to date;
the same expression serves a batch table, an archive replay and a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.schema import KEY, TIEBREAK, TIME

WINDOW_SECONDS = 300
WATERMARK_DELAY = "1 minute"


def windowed_average(df: DataFrame, seconds: int = WINDOW_SECONDS, value: str = "close",
                     out: str = "moving_avg") -> DataFrame:
    """Mean of ``value`` per (tumbling window, symbol), windows epoch-aligned and half-open.

    Rows without an event time are ignored; a NULL symbol is its own group;
    NULL values are skipped and a NaN makes the mean NaN. The mean is a
    partial aggregate, combined after the shuffle, so a hot symbol costs no
    more than its share of map-side work.

    A stream groups by ``window()``, whose event-time column carries the
    watermark that evicts state and drops late rows. A batch groups by the
    window number instead and drops untimed rows after aggregating (their
    group counts no event time). A filter before the aggregate would be
    pushed down into the decoding projection and decode every row twice.
    """
    if df.isStreaming:
        agg = (df.groupBy(F.window(TIME, f"{seconds} seconds").alias("window"), F.col(KEY))
               .agg(F.avg(value).alias(out)))
        return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          KEY, out)
    span = seconds * 1_000_000
    number = F.floor(F.unix_micros(F.col(TIME)) / F.lit(span))
    agg = (df.withColumn("_window", number).groupBy("_window", KEY)
           .agg(F.avg(value).alias(out), F.count(TIME).alias("_timed"))
           .where(F.col("_timed") > 0))
    start = F.timestamp_micros(F.col("_window") * F.lit(span))
    end = F.timestamp_micros((F.col("_window") + F.lit(1)) * F.lit(span))
    return agg.select(start.alias("window_start"), end.alias("window_end"), KEY, out)


def window_average(quotes: DataFrame) -> DataFrame:
    """Five-minute average close per symbol over the stored quote table."""
    return windowed_average(quotes)


# Arrival-order chunk width of the late-quote audit, in seq values.
AUDIT_CHUNK = 1 << 20


def late_quote_audit(quotes: DataFrame, delay_seconds: int = 60, duration_seconds: int = 300,
                     chunk: int = AUDIT_CHUNK) -> DataFrame:
    """Quotes that arrived after the watermark had passed the end of their window.

    Arrival order is ``seq``. A row's watermark is the latest event time of
    all rows that arrived before it, over every symbol, minus the delay.
    That is a running maximum over the whole arrival order. It is computed
    on fixed-width seq chunks, so no task holds more than one chunk:

    1. the maximum event time of each chunk (a map-side aggregate, one row
       per chunk), prefix-maximized into the maximum before each chunk;
    2. inside each chunk, a running maximum over strictly smaller seqs (a
       RANGE frame, so copies sharing a seq see the same earlier rows);
    3. the larger of the two is the latest earlier event time.
    """
    timed = (quotes.where(F.col(TIME).isNotNull()).select(TIEBREAK, KEY, TIME)
             .withColumn("_chunk", F.floor(F.col(TIEBREAK) / F.lit(chunk)).cast("long")))
    chunk_max = timed.groupBy("_chunk").agg(F.max(TIME).alias("_chunk_max"))
    before = chunk_max.select(
        "_chunk",
        F.max("_chunk_max").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"))
    earlier = Window.partitionBy("_chunk").orderBy(TIEBREAK).rangeBetween(Window.unboundedPreceding, -1)
    inside = timed.withColumn("_inside", F.max(TIME).over(earlier))
    latest = F.greatest(F.col("_inside"), F.col("_before"))
    window_end = F.timestamp_seconds(
        (F.floor(F.unix_seconds(F.col(TIME)) / duration_seconds) + 1) * duration_seconds)
    audited = (inside.join(before, "_chunk", "left")
               .withColumn("window_end", window_end)
               .withColumn("watermark", latest - F.expr(f"INTERVAL {delay_seconds} SECONDS")))
    late = audited.where(F.col("window_end") <= F.col("watermark"))
    behind = F.unix_millis(F.col("watermark")) - F.unix_millis(F.col(TIME))
    return late.select(TIEBREAK, KEY, TIME, "window_end", "watermark", behind.alias("behind_ms"))
