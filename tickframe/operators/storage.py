"""Quote tables laid out by symbol, and the merge of all known quotes into one table.

A stored table has two parts: ``rows``, with one file per value of the partition
column ``file``, and ``symbols``, which names the first and last file of each symbol.
Loading a few symbols opens only the files in their ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.codec import event_time_from_millis
from tickframe.functions.timefn import NEW_YORK
from tickframe.operators.archive import decode_archive
from tickframe.operators.ordering import with_position
from tickframe.schema import KEY, QUOTE_FIELDS, TIEBREAK, TIME


def write_by_symbol(rows: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    """Write ``rows`` in symbol and time order to a new table, ``rows_per_file`` in each file but the last.

    Every row is written once and unchanged, those without a symbol at the end.
    ``rows`` needs ``symbol``, ``event_time`` and ``seq``. The result is one row per
    symbol: ``symbol, quotes, first_time, last_time, first_file, last_file``.
    """
    placed = with_position(rows, "_place", across=True).withColumn("file", F.floor(F.col("_place") / rows_per_file))
    placed.repartition("file").sortWithinPartitions("file", "_place").drop("_place").write.partitionBy("file").parquet(f"{path}/rows")
    spark = rows.sparkSession
    stored = spark.read.parquet(f"{path}/rows")
    (stored.groupBy(KEY).agg(F.count(F.lit(1)).alias("quotes"), F.min(TIME).alias("first_time"), F.max(TIME).alias("last_time"),
                             F.min("file").cast("long").alias("first_file"), F.max("file").cast("long").alias("last_file"))
     .write.parquet(f"{path}/symbols"))
    return spark.read.parquet(f"{path}/symbols")


def read_by_symbol(spark: SparkSession, path: str, symbols: Sequence[str] = ()) -> DataFrame:
    """Rows of the listed symbols, or of all, from a table of :func:`write_by_symbol`.

    The list decides which files are opened; symbols match exactly.
    """
    rows = spark.read.parquet(f"{path}/rows")
    if symbols:
        ranges = spark.read.parquet(f"{path}/symbols").where(F.col(KEY).isin(list(symbols))).select("first_file", "last_file").collect()
        inside = reduce(lambda a, b: a | b, [F.col("file").between(*r) for r in ranges], F.lit(False))
        rows = rows.where(inside & F.col(KEY).isin(list(symbols)))
    return rows.drop("file")


def known_quotes(quotes: DataFrame, archive: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Every quote of the table and the archive once, with ``in_table`` and ``in_archive``.

    Rows equal in all eight quote fields are one quote; NULL equals NULL and NaN
    equals NaN. Rows without a symbol or a timestamp are left out. ``event_time``
    comes from ``timestamp``. Copies are merged before the shuffle, so a quote that
    is repeated often costs no more than others.
    """
    marked = lambda df, table: df.select(*QUOTE_FIELDS, F.lit(table).alias("in_table"), F.lit(not table).alias("in_archive"))
    both = marked(quotes, True).unionByName(marked(decode_archive(archive, zone), False))
    once = (both.where(F.col(KEY).isNotNull() & F.col("timestamp").isNotNull()).groupBy(*QUOTE_FIELDS)
            .agg(F.max("in_table").alias("in_table"), F.max("in_archive").alias("in_archive")))
    return once.select(*QUOTE_FIELDS, event_time_from_millis(F.col("timestamp")).alias(TIME), "in_table", "in_archive")


def rebuild_quote_table(quotes: DataFrame, archive: DataFrame, path: str, rows_per_file: int, zone: str = NEW_YORK) -> DataFrame:
    """Write :func:`known_quotes` as a new table laid out by symbol, and return it; the old table stays as it is."""
    known = known_quotes(quotes, archive, zone)
    ordered = known.withColumn(TIEBREAK, F.pmod(F.xxhash64(*QUOTE_FIELDS), F.lit(1 << 40)))
    write_by_symbol(ordered, path, rows_per_file)
    return read_by_symbol(quotes.sparkSession, path).select(*known.columns)
