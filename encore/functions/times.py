"""Instants: strict ISO-8601 parsing, local wall-clock text and time buckets.

All expressions here are independent of the session time zone: zone-less
text is read as UTC and local text is computed from the instant and the
zone's offset at that instant.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DUBLIN = "Europe/Dublin"

# yyyy-MM-dd, then optionally 'T' or ' ' and HH:mm, optionally :ss and a
# fraction of up to six digits, optionally 'Z' or +hh:mm / -hh:mm.
ISO_INSTANT = (r"^(\d{4}-\d{2}-\d{2})"
               r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\z")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_iso(text: Column) -> Column:
    """ISO text to an instant; null for anything outside ``ISO_INSTANT``.

    Compact forms such as ``20261020T134512`` and impossible dates fail.
    Text without a zone is UTC. Valid text is completed to one canonical
    form with an explicit offset (time, seconds and zone filled in by a
    short chain of replacements) before the cast, so the session zone
    never applies and the expression stays small after Catalyst copies it
    into filters.
    """
    with_time = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})\z", "$1T00:00")
    with_secs = F.regexp_replace(with_time, r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?=Z|[+-]|\z)", "$1T$2:00")
    with_zone = F.regexp_replace(F.regexp_replace(with_secs, r"Z\z", "+00:00"),
                                 r"(?<![+-]\d{2}:\d{2})\z", "+00:00")
    return F.when(text.rlike(ISO_INSTANT), with_zone.try_cast("timestamp"))


def instant(value: datetime | str | Column) -> Column:
    """A moment given by a caller as a column. Text that ``parse_iso`` can't
    read fails the query instead of matching no rows."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        return F.lit(value).cast("timestamp")
    return F.coalesce(parse_iso(F.lit(value)), F.raise_error(F.lit(f"not an ISO instant: {value!r}")).cast("timestamp"))


def epoch_seconds(t: Column) -> Column:
    """Instant as epoch seconds (double)."""
    return F.unix_micros(t) / F.lit(float(MICROS_PER_SECOND))


def _offset_seconds(t: Column, zone: str) -> Column:
    local = F.from_utc_timestamp(t, zone)
    return ((F.unix_micros(local) - F.unix_micros(t)) / MICROS_PER_SECOND).cast("long")


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _wall_clock(t: Column, zone: str):
    """Date text and time-of-day parts of ``t`` on the wall clock of ``zone``."""
    offset = _offset_seconds(t, zone)
    local_us = F.unix_micros(t) + offset * MICROS_PER_SECOND
    day = F.floor(local_us / MICROS_PER_DAY)
    in_day = local_us - day * MICROS_PER_DAY
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    secs = F.floor(in_day / MICROS_PER_SECOND)
    hours = F.floor(secs / 3600)
    minutes = F.floor((secs % 3600) / 60)
    seconds = secs % 60
    micros = in_day % MICROS_PER_SECOND
    return date_text, hours, minutes, seconds, micros, offset


def local_iso(t: Column, zone: str = DUBLIN) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSSSS+hh:mm`` on the wall clock of ``zone``."""
    date_text, h, m, s, us, offset = _wall_clock(t, zone)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    off = F.abs(offset)
    text = F.concat(date_text, F.lit("T"), _two(h), F.lit(":"), _two(m), F.lit(":"), _two(s),
                    F.lit("."), F.lpad(us.cast("string"), 6, "0"),
                    sign, _two(F.floor(off / 3600)), F.lit(":"), _two(F.floor((off % 3600) / 60)))
    return F.when(t.isNotNull(), text)


def local_time(t: Column, zone: str = DUBLIN) -> Column:
    """``HH:mm:ss`` (24-hour) on the wall clock of ``zone``."""
    _, h, m, s, _, _ = _wall_clock(t, zone)
    return F.when(t.isNotNull(), F.concat(_two(h), F.lit(":"), _two(m), F.lit(":"), _two(s)))


def utc_date(t: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / MICROS_PER_DAY).cast("int"))


def bucket_start(t: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``t``, aligned to the epoch."""
    width = seconds * MICROS_PER_SECOND
    us = F.unix_micros(t)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def minute_ceiling(t: Column) -> Column:
    """Smallest whole UTC minute at or after ``t``."""
    width = 60 * MICROS_PER_SECOND
    us = F.unix_micros(t)
    rem = F.pmod(us, F.lit(width))
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + width))
