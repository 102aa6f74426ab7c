"""The JSON-lines archive: writing lines from topic records and reading them back.

The archive mixes two record generations. Current records carry ``timestamp``
as epoch milliseconds. Old records carry a zone-less 'YYYY-MM-DD HH:MM:SS'
wall-clock string in the exchange's zone and no ``previous_close``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.codec import event_time_from_millis, with_json
from tickframe.functions.timefn import NEW_YORK, WALL_CLOCK_PATTERN, wall_clock_text_to_instant
from tickframe.operators.windows import windowed_average
from tickframe.schema import PRICE_FIELDS, QUOTE_SCHEMA

# Quote fields, and the timestamp read as text too, to recognize old records.
LINE_SCHEMA = T.StructType([*QUOTE_SCHEMA.fields, T.StructField("timestamp_text", T.StringType(), metadata={"key": "timestamp"})])


def archive_line(value: F.Column) -> F.Column:
    """Archive line of a valid record: its original text without carriage returns or line feeds."""
    return F.translate(value.cast("string"), "\r\n", "")


def decode_archive(archive: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Quote rows of the archive lines that hold a JSON object; other lines give nothing.

    Old records get ``event_time`` from their wall-clock text in ``zone``,
    or NULL when a clock change skips or repeats that time. ``timestamp`` is
    then its epoch milliseconds and ``old_format`` is true.
    """
    objects = with_json(archive, F.col("line"), LINE_SCHEMA).where("is_object")
    fields = F.col("record")
    current_ms, ts_text = fields.getField("timestamp"), fields.getField("timestamp_text")
    old = current_ms.isNull() & F.coalesce(ts_text.rlike(WALL_CLOCK_PATTERN), F.lit(False))
    old_instant = wall_clock_text_to_instant(ts_text, zone)
    event_time = F.when(old, old_instant).otherwise(event_time_from_millis(current_ms))
    decoded = objects.select(
        "line_no",
        fields.getField("symbol").alias("symbol"),
        *[fields.getField(f).alias(f) for f in PRICE_FIELDS],
        event_time.alias("event_time"),
        old.alias("old_format"),
        current_ms.alias("_ms"))
    timestamp = F.when(F.col("old_format"), F.unix_millis("event_time")).otherwise(F.col("_ms"))
    return decoded.select("line_no", "symbol", timestamp.alias("timestamp"), *PRICE_FIELDS, "event_time",
                          "old_format")


def archive_window_average(archive: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Five-minute average close per symbol rebuilt from the archive, old records at their recovered time."""
    return windowed_average(decode_archive(archive, zone))
