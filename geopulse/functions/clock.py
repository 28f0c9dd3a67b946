"""Zone-free local-time arithmetic.

All times here are wall-clock values without a zone (``timestamp_ntz``) or
epoch seconds. Nothing depends on the Spark session time zone: local time is
plain minute arithmetic on the calendar, and weekdays come from the day number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names indexed by Spark's dayofweek() (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

SECONDS_PER_DAY = 86400


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def local_time(utc_time, offset_min) -> Column:
    """UTC wall-clock time plus an offset in minutes, on the zone-free calendar.

    NULL when either input is NULL. Odd offsets are used as given.
    """
    utc_time, offset_min = _c(utc_time), _c(offset_min)
    return F.timestamp_add("MINUTE", offset_min, utc_time.cast("timestamp_ntz"))


def wall_clock_seconds(ts) -> Column:
    """Seconds of a zone-free timestamp since 1970-01-01 00:00:00, on the plain calendar.

    Built from the date and the clock fields, which are read from a
    ``timestamp_ntz`` without any zone, so differences never see a
    daylight-saving change (unlike zone-aware differences). Fractions of a
    second are dropped.
    """
    ts = _c(ts).cast("timestamp_ntz")
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(SECONDS_PER_DAY)
        + F.hour(ts) * F.lit(3600)
        + F.minute(ts) * F.lit(60)
        + F.floor(F.second(ts)).cast("long")
    )


def wall_clock_micros(ts) -> Column:
    """Microseconds of a zone-free timestamp since 1970-01-01 00:00:00, on the plain calendar."""
    ts = _c(ts).cast("timestamp_ntz")
    fraction = F.date_part(F.lit("SECOND"), ts) - F.floor(F.second(ts))
    return wall_clock_seconds(ts) * F.lit(1_000_000) + (fraction * F.lit(1_000_000)).cast("long")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-free timestamps)."""
    return wall_clock_seconds(end) - wall_clock_seconds(start)


def format_wall_clock(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a zone-free timestamp (zone-independent)."""
    return _c(ts).cast("timestamp_ntz").cast("string")


def weekday_name(date_col) -> Column:
    """Full English weekday name of a DATE."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(_c(date_col)))


def following_weekday_name(date_col) -> Column:
    """Name of the day after the date's weekday (a Sunday becomes Monday).

    Older sentiment reports labelled every day one day late; this reproduces
    those labels for side-by-side comparison.
    """
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES[1:] + WEEKDAY_NAMES[:1]])
    return F.element_at(names, F.dayofweek(_c(date_col)))


def local_epoch_seconds(epoch_s, offset_min) -> Column:
    """Epoch seconds shifted by an offset in minutes."""
    return _c(epoch_s).cast("long") + F.lit(60) * _c(offset_min).cast("long")


def epoch_date(epoch_s) -> Column:
    """Calendar date (proleptic, UTC) containing the given epoch second."""
    days = F.floor(_c(epoch_s) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
