"""Time-zone aware Column expressions that do not depend on the session time zone.

Instants are ``timestamp`` columns. Wall-clock times are ``timestamp_ntz``
columns built from the instant's microseconds, so results are the same
whatever ``spark.sql.session.timeZone`` is.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report zone of the source databases: fixed UTC+05:00, no daylight saving.
REPORT_OFFSET_HOURS = 5



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts) -> Column:
    """Wall-clock time of an instant at UTC, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def instant_from_utc_wall(wall) -> Column:
    """Instant whose UTC wall-clock time is ``wall`` (inverse of :func:`utc_wall`)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(wall)))


def wall_at_offset(ts, hours: int = REPORT_OFFSET_HOURS) -> Column:
    """Wall-clock time of an instant in a fixed UTC offset."""
    return F.timestamp_add("HOUR", F.lit(hours), utc_wall(ts))


def local_time(ts, zone) -> Column:
    """Wall-clock time of an instant in the zone named by the ``zone`` column.

    NULL when the instant or the zone is NULL. Pass ``F.lit(name)`` for a fixed zone.
    """
    zone_col = _col(zone)
    return F.when(zone_col.isNotNull(), F.convert_timezone(F.lit("UTC"), zone_col, utc_wall(ts)))


def month_key(ts, hours: int = REPORT_OFFSET_HOURS, fmt: str = "yyyy_MM") -> Column:
    """Month of an instant in a fixed offset, e.g. ``2024_06``; months are half-open at local midnight."""
    return F.date_format(wall_at_offset(ts, hours), fmt)


def iso_weekday(ts, hours: int = REPORT_OFFSET_HOURS) -> Column:
    """ISO day of week in a fixed offset: Monday 1 to Sunday 7."""
    return F.weekday(wall_at_offset(ts, hours)) + 1


def day_of_week(ts, hours: int = REPORT_OFFSET_HOURS) -> Column:
    """Day of week in a fixed offset: Sunday 0 to Saturday 6."""
    return F.dayofweek(wall_at_offset(ts, hours)) - 1


def instant_from_local_text(text, offset_hours) -> Column:
    """Instant from a local ``yyyy-MM-dd HH:mm:ss.SSS`` text and a ``+HH``/``-HH`` offset text."""
    return F.to_timestamp(F.concat(_col(text), _col(offset_hours)), "yyyy-MM-dd HH:mm:ss.SSSX")


def seconds_between(later, earlier) -> Column:
    """Exact seconds between two instants, as double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
