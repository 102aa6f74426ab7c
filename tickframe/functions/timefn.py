"""Time-zone arithmetic as column expressions.

Instants stay ``TIMESTAMP`` (UTC) everywhere; wall-clock times appear only as
``TIMESTAMP_NTZ`` outputs. The helpers work on epoch microseconds through
``from_utc_timestamp``, which is independent of the session time zone, so
results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The exchange time zone of the quotes; old archive records carry wall-clock times in it.
NEW_YORK = "America/New_York"

_DAY_MICROS = 86_400 * 1_000_000

# Shape of the zone-less wall-clock timestamps of old quote records.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def _wall_micros(instant_micros: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of an instant, as microseconds counted as if UTC."""
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(instant_micros), F.lit(zone)))


def _ntz_from_wall_micros(wall: Column) -> Column:
    """``TIMESTAMP_NTZ`` whose fields are the UTC fields of ``wall`` microseconds."""
    as_ltz = F.timestamp_micros(wall)
    session_offset = _wall_micros(wall, _session_zone()) - wall
    return F.timestamp_add("MICROSECOND", -session_offset, as_ltz.cast("timestamp_ntz"))


def local_wall_clock(instant: Column, zone: str = NEW_YORK) -> Column:
    """Wall-clock time in ``zone`` of an instant, as ``TIMESTAMP_NTZ``; sub-second digits kept.

    Daylight saving applies, so the result can repeat or jump at clock
    changes: keep ordering by the instant.
    """
    return _ntz_from_wall_micros(_wall_micros(F.unix_micros(instant), zone))


def hour_minute_label(wall_clock: Column) -> Column:
    """'HH:mm', 24-hour and zero-padded, of a wall-clock time."""
    return F.date_format(wall_clock, "HH:mm")


def wall_clock_text_to_instant(text: Column, zone: str = NEW_YORK) -> Column:
    """Instant of a zone-less 'yyyy-MM-dd HH:mm:ss' wall-clock text in ``zone``.

    NULL when the text has another shape, is no calendar time, or names a
    wall-clock time that the zone's clock change skips or repeats.
    """
    shaped = text.rlike(WALL_CLOCK_PATTERN)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    wall = F.unix_micros(parsed)
    # The two offsets in force around this time: a day earlier and a day later.
    early = wall - (_wall_micros(wall - _DAY_MICROS, zone) - (wall - _DAY_MICROS))
    late = wall - (_wall_micros(wall + _DAY_MICROS, zone) - (wall + _DAY_MICROS))
    early_ok = _wall_micros(early, zone) == wall
    late_ok = _wall_micros(late, zone) == wall
    return (F.when(~shaped | parsed.isNull(), F.lit(None))
            .when(early_ok & late_ok & (early != late), F.lit(None))
            .when(early_ok, F.timestamp_micros(early))
            .when(late_ok, F.timestamp_micros(late)))
