"""Daily price bars, and forecasts against the last price known before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numeric import present
from tickframe.functions.timefn import NEW_YORK, local_wall_clock
from tickframe.operators.ordering import CHUNK_SECONDS
from tickframe.operators.quotes import is_complete
from tickframe.schema import KEY, PRICE_FIELDS, TIEBREAK, TIME


def daily_bars(quotes: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """One price bar per symbol and local day: the figures of the day's last complete quote.

    A quote carries the day's figures so far, so nothing is added up. ``day_return``
    compares the close with the previous close and is NULL without one. ``quotes``
    counts the day's complete quotes. Only complete quotes count. The last quote is
    found by a map-side aggregate.
    """
    rows = quotes.where(is_complete()).withColumn("trade_date", local_wall_clock(F.col(TIME), zone).cast("date"))
    last = F.max_by(F.struct(*PRICE_FIELDS), F.struct(TIME, TIEBREAK))
    bars = rows.groupBy(KEY, "trade_date").agg(last.alias("_last"), F.count(F.lit(1)).alias("quotes")).select(KEY, "trade_date", "_last.*", "quotes")
    before = F.col("previous_close")
    change = F.when(present(before) & (before != 0), F.col("close") / before - 1)
    return bars.select(KEY, "trade_date", *PRICE_FIELDS, change.alias("day_return"), "quotes")


def latest_before(rows: DataFrame, values: DataFrame, name: str, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Add to each row the latest ``value`` of its symbol from strictly before the row's time, as column ``name``.

    ``values`` has ``symbol, event_time, seq, value``, none of the values NULL; ``seq``
    orders equal times. Series are cut into chunks of time. Inside a chunk, rows and
    values are sorted together. The last value before each chunk comes from a table
    with one row per symbol and chunk. So one symbol with most of the rows is spread
    over as many tasks as it has chunks.
    """
    chunk = F.floor(F.unix_seconds(TIME) / chunk_seconds).alias("_chunk")
    asked = rows.select(KEY, TIME, chunk, F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_seq"),
                        F.lit(None).cast(values.schema["value"].dataType).alias("_value"), F.struct(*rows.columns).alias("_row"))
    given = values.select(KEY, TIME, chunk, F.lit(1).alias("_kind"), F.col(TIEBREAK).cast("long").alias("_seq"), F.col("value").alias("_value"),
                          F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"))
    both = asked.unionByName(given)
    ends = both.groupBy(KEY, "_chunk").agg(F.max_by("_value", F.when(F.col("_kind") == 1, F.struct(TIME, "_seq"))).alias("_end"))
    earlier = Window.partitionBy(KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col(KEY).alias("_key"), F.col("_chunk").alias("_of"), F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    # At equal times rows stand before values, so that they don't see them.
    so_far = Window.partitionBy(KEY, "_chunk").orderBy(TIME, "_kind", "_seq").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_inside", F.last("_value", ignorenulls=True).over(so_far)).where("_kind = 0")
    return (found.join(carried, F.col(KEY).eqNullSafe(F.col("_key")) & (F.col("_chunk") == F.col("_of")), "left")
            .select("_row.*", F.coalesce("_inside", "_carried").alias(name)))


def forecast_skill(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Errors of stored forecasts and of the last price known before them, per run, symbol and fold.

    ``n`` counts forecasts with both values and a last price, ``unmatched`` those
    without a last price. ``moved`` counts forecasts whose actual differs from the last
    price, and ``right_way`` those of them that were forecast on the right side of it.
    The last price may be of any age; absent prices (NULL, NaN or 0) are passed over.
    """
    close = F.col("close")
    prices = quotes.where(F.col(TIME).isNotNull() & F.col(KEY).isNotNull() & present(close) & (close != 0))
    actual, predicted, last = F.col("actual"), F.col("predicted"), F.col("_last_price")
    usable = present(actual) & present(predicted)
    rows = latest_before(forecasts.select("run_id", KEY, "fold", TIME, "actual", "predicted"), prices.select(KEY, TIME, TIEBREAK, close.alias("value")), "_last_price")
    matched = usable & last.isNotNull()
    count = lambda condition: F.count(F.when(condition, 1))
    same_side = ((actual > last) & (predicted > last)) | ((actual < last) & (predicted < last))
    return rows.groupBy("run_id", KEY, "fold").agg(
        count(matched).alias("n"), count(usable & last.isNull()).alias("unmatched"),
        F.avg(F.when(matched, F.abs(actual - predicted))).alias("mae"), F.avg(F.when(matched, F.abs(actual - last))).alias("last_price_mae"),
        count(matched & (actual != last)).alias("moved"), count(matched & same_side).alias("right_way"))
