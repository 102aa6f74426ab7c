"""Dense positions and bounded row windows over long, skewed series.

A per-symbol ``Window.partitionBy(symbol)`` sends all rows of a symbol to a
single task. When one symbol holds a large share of all quotes, that task
holds all of them. The helpers here avoid that:

* :func:`with_position` numbers each symbol's rows 0, 1, 2, ... in series order.
  A series is cut into chunks of event time. A table with one row per symbol and
  chunk counts their rows, and a prefix sum over it gives each chunk's first
  position; inside a chunk, rows are numbered by a window. Chunks come from the
  data, so nothing needs to be cached between the two readings.
* :func:`halo_windows` cuts the positions into buckets of at most
  ``bucket_rows`` rows. Each bucket also gets a copy of the ``halo`` rows
  just before it, so a trailing frame of up to ``halo`` preceding rows
  sees the same rows as on the whole series. Window groups are
  ``(key, bucket)``, so no group outgrows a bucket whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.schema import KEY, TIEBREAK, TIME

# Rows per window bucket; one bucket is sorted inside one task.
DEFAULT_BUCKET_ROWS = 1 << 20

# Event time covered by one chunk of a series, in seconds.
CHUNK_SECONDS = 86_400

# Chunk numbers of rows without event time start here, after all others; each covers 2**20 sequence numbers.
_UNTIMED = 1 << 40


def _chunk(seconds: int) -> Column:
    untimed = F.lit(_UNTIMED) + F.coalesce(F.shiftright(F.col(TIEBREAK), 20), F.lit(_UNTIMED))
    return F.coalesce(F.floor(F.unix_seconds(TIME) / seconds), untimed)


def with_position(df: DataFrame, pos_col: str = "pos", across: bool = False, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each quote in its symbol's (event_time, seq) order, NULLs last.

    With ``across``, positions run on from symbol to symbol in ascending order,
    NULL last, over the whole table. Rows that tie on every order key get
    consecutive positions in an unspecified order.
    """
    chunked = df.withColumn("_chunk", _chunk(chunk_seconds))
    counts = chunked.groupBy(F.col(KEY).alias("_key"), F.col("_chunk").alias("_of")).count()
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_key", "_of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    if across:  # one row per symbol meets in one task
        earlier = Window.orderBy(F.col("_symbol").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
        totals = counts.groupBy(F.col("_key").alias("_symbol")).agg(F.sum("count").alias("n"))
        totals = totals.select("_symbol", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first"))
        offsets = (offsets.join(totals, F.col("_key").eqNullSafe(F.col("_symbol")))
                   .select("_key", "_of", (F.col("_before") + F.col("_first")).alias("_before")))
    inside = Window.partitionBy(KEY, "_chunk").orderBy(F.col(TIME).asc_nulls_last(), F.col(TIEBREAK).asc_nulls_last())
    numbered = chunked.withColumn("_row", F.row_number().over(inside))
    return (numbered.join(offsets, F.col(KEY).eqNullSafe(F.col("_key")) & (F.col("_chunk") == F.col("_of")))
            .withColumn(pos_col, F.col("_before") + F.col("_row") - 1)
            .drop("_chunk", "_key", "_of", "_before", "_row"))


def halo_windows(df: DataFrame, key: str, pos_col: str, halo: int,
                 bucket_rows: int = DEFAULT_BUCKET_ROWS) -> tuple[DataFrame, Window]:
    """Spread rows over bounded buckets with ``halo`` preceding rows copied in.

    Returns the spread frame and the window to compute over. Rows marked
    ``_halo`` only feed their successors' frames and must be dropped after. The
    buckets are dealt out anew, since a frame that is already partitioned by
    ``key`` would keep all buckets of a key in one task.
    """
    if bucket_rows <= halo:
        raise ValueError("bucket_rows must exceed halo")
    pos = F.col(pos_col)
    in_tail = F.pmod(pos, F.lit(bucket_rows)) >= bucket_rows - halo
    copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = (df.withColumn("_copy", F.explode(copies))
              .withColumn("_bucket", F.floor(pos / bucket_rows) + F.col("_copy"))
              .withColumn("_halo", F.col("_copy") == 1)
              .drop("_copy")
              .repartition(key, "_bucket"))
    return spread, Window.partitionBy(key, "_bucket").orderBy(pos_col)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col("_halo")).drop("_halo", "_bucket")
