"""Alerts on quotes that stand far from the previous day's close, sent once per symbol, day and direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.functions.numeric import present
from tickframe.functions.timefn import NEW_YORK, local_wall_clock
from tickframe.operators.messages import decode_messages
from tickframe.schema import KEY, TIME

ALERT_KEYS = [KEY, "trade_date", "direction"]

# A price move of this share of the previous close raises an alert.
THRESHOLD = 0.05

# Minutes after midnight, exchange time, at which trading starts. Earlier quotes still show the day before.
OPENING = 9 * 60 + 30


def price_moves(decoded: DataFrame, threshold: float = THRESHOLD, zone: str = NEW_YORK) -> DataFrame:
    """Decoded records whose price is at least ``threshold`` above ('up') or below ('down') the previous close.

    Both prices must be finite and above 0, since an absent price is stored as 0. Only
    records from Monday to Friday count, from the start of trading on.
    """
    local = local_wall_clock(F.col(TIME), zone)
    is_price = lambda c: present(c) & (c > 0) & (c < float("inf"))
    in_trading = (F.weekday(local) < 5) & (F.hour(local) * 60 + F.minute(local) >= OPENING)
    change = F.when(is_price(F.col("close")) & is_price(F.col("previous_close")), F.col("close") / F.col("previous_close") - 1)
    direction = F.when(F.col("change") >= threshold, "up").when(F.col("change") <= -threshold, "down")
    moves = decoded.where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull() & in_trading)
    return (moves.withColumn("change", change).withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select(KEY, local.cast("date").alias("trade_date"), "direction", "partition", "offset", TIME, "close", "change"))


def start_price_alerts(messages: DataFrame, path: str, checkpoint: str, threshold: float = THRESHOLD,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per symbol, trading day and direction to the table at ``path``.

    An alert is written with the micro-batch that brings its first record. The query
    remembers the keys of all alerts sent, never their records, and has no watermark: a
    record that arrives days late neither repeats an alert nor misses one. After a stop
    the query resumes from ``checkpoint``.
    """
    alerts = price_moves(decode_messages(messages), threshold).dropDuplicates(ALERT_KEYS)
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
