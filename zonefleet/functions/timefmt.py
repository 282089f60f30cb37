"""UTC time arithmetic on timestamp columns, independent of the session time zone.

Days, hours and clock-aligned slots are computed from epoch microseconds, so
results do not change with ``spark.sql.session.timeZone``.  Everything here is
a built-in expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# yyyy-MM-ddTHH:mm:ss.SSSZ with a literal Z, the text form of CSV event times.
TIME_TEXT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{3})Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(_col(ts))


def floor_div(value: Column, step: int) -> Column:
    """Integer floor division of a bigint column by a positive constant."""
    step_lit = F.lit(step).cast("bigint")
    return ((value - F.pmod(value, step_lit)) / step_lit).cast("bigint")


def utc_floor(ts: Column | str, step_micros: int) -> Column:
    """Start of the clock-aligned slot of ``step_micros`` holding ``ts`` (UTC)."""
    return F.timestamp_micros(floor_div(epoch_micros(ts), step_micros) * F.lit(step_micros))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(floor_div(epoch_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(floor_div(epoch_micros(ts), MICROS_PER_HOUR), F.lit(24)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference in seconds, microsecond precision, as a double."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def format_utc_millis(ts: Column | str) -> Column:
    """``ts`` as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC; sub-millisecond digits are dropped."""
    us = epoch_micros(ts)
    day = floor_div(us, MICROS_PER_DAY)
    of_day = us - day * F.lit(MICROS_PER_DAY)
    date_text = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        date_text,
        floor_div(of_day, MICROS_PER_HOUR),
        F.pmod(floor_div(of_day, MICROS_PER_MINUTE), F.lit(60)),
        F.pmod(floor_div(of_day, MICROS_PER_SECOND), F.lit(60)),
        F.pmod(floor_div(of_day, MICROS_PER_MILLI), F.lit(1000)),
    )


def parse_utc_millis(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as a UTC instant; null unless the text is
    exactly that format with a real calendar date and time of day.

    The literal ``Z`` is replaced by an explicit ``+00:00`` offset, so the
    result does not depend on the session time zone.
    """
    t = _col(text)
    with_offset = F.concat(F.substring(t, 1, 23), F.lit("+00:00"))
    return F.when(
        t.rlike(TIME_TEXT_PATTERN),
        F.try_to_timestamp(with_offset, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )
