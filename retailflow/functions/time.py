"""Time expressions: payload wall-clock times, event time and hour buckets.

Payload times are wall-clock values without a zone (TIMESTAMP_NTZ).  They
are turned into instants (TIMESTAMP) for windows and watermarks, and record
times go the other way for hourly reports keyed by wall-clock hour.  The
expressions do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_wall_clock(wall: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock time, whatever the session zone."""
    return F.substring(_col(wall).cast("string"), 1, 19)


def _fraction_of_second(wall: Column) -> Column:
    digits = F.regexp_extract(wall.cast("string"), "\\.([0-9]+)$", 1)
    return F.when(digits == "", F.lit(0)).otherwise(
        F.concat(F.lit("0."), digits)).cast("decimal(16,6)")


def wall_clock_to_instant(wall: Column | str, zone: str = "UTC") -> Column:
    """Read a wall-clock time of ``zone`` as an instant.

    A time inside a daylight-saving gap moves forward by the gap's length;
    in an overlap the earlier instant is taken.  Only the fields of the
    wall-clock value are used, so the session time zone plays no part.
    """
    w = _col(wall)
    seconds = F.second(w).cast("decimal(16,6)") + _fraction_of_second(w)
    return F.make_timestamp(F.year(w), F.month(w), F.dayofmonth(w), F.hour(w),
                            F.minute(w), seconds, F.lit(zone))


def instant_to_wall_clock(instant: Column | str, zone: str = "UTC") -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant in ``zone``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _col(instant))


def event_time(payload_time: Column | str, record_ts: Column | str = "record_ts",
               zone: str = "UTC") -> Column:
    """Payload time read in ``zone`` when present, else the record time."""
    return F.coalesce(wall_clock_to_instant(payload_time, zone), _col(record_ts))


def wall_clock_hour(payload_time: Column | str, record_ts: Column | str = "record_ts") -> Column:
    """Start of the wall-clock hour of the payload time, else of the record time in UTC."""
    wall = F.coalesce(_col(payload_time), instant_to_wall_clock(record_ts, "UTC"))
    return F.make_timestamp_ntz(F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall),
                                F.lit(0), F.lit(0))


def bucket_index(ts: Column | str, width_seconds: int) -> Column:
    """Index of the ``width_seconds`` bucket since the epoch that holds ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = width_seconds * MICROS_PER_SECOND
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("bigint")
