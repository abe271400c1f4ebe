"""Kick-off texts and day-first dates as timestamps.

Providers send kick-offs as zoneless ``yyyy-MM-dd HH:mm:ss`` text, ISO text
ending in ``Z`` or epoch seconds.  All parsing uses ``try_`` functions, so a
malformed value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZONELESS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_MINUTES_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z$"
ISO_SECONDS_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
EPOCH = r"^[0-9]+$"
# Timestamps end with the year 9999; later seconds are no instant.
LAST_SECOND = 253_402_300_799


def kickoff_utc(text: Column) -> Column:
    """The instant of a kick-off text; a zoneless text is read as UTC wall-clock time.

    Requires the session time zone to be UTC (see :mod:`pitchframe.session`).
    """
    return (
        F.when(text.rlike(ZONELESS), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(text.rlike(ISO_MINUTES_Z), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm'Z'")))
        .when(text.rlike(ISO_SECONDS_Z), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
        .when(text.rlike(EPOCH) & (text.try_cast("decimal(38,0)") <= LAST_SECOND), F.timestamp_seconds(text.try_cast("bigint")))
    )


def kickoff_zoned(text: Column) -> Column:
    """False for the zoneless form, true for zoned and epoch forms, null when unparsable."""
    parsed = kickoff_utc(text)
    return F.when(parsed.isNull(), F.lit(None).cast("boolean")).otherwise(~text.rlike(ZONELESS))


def kickoff_wallclock(text: Column) -> Column:
    """A zoneless kick-off as a timestamp without time zone."""
    return F.when(
        text.rlike(ZONELESS), F.to_timestamp_ntz(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (the session time zone is UTC)."""
    return F.to_date(ts)


def day_first_date(date_text: Column, time_text: Column, season_first_year: Column) -> Column:
    """``dd/MM/yy`` or ``dd/MM/yyyy`` plus ``HH:mm`` as a timestamp without zone.

    A two-digit year takes the century that puts it nearest the season's first
    year, so ``00`` in season 9900 is 2000 and ``99`` is 1999.  A blank or
    missing time means 12:00.
    """
    parts = F.split(F.trim(date_text), "/")
    day = F.try_element_at(parts, F.lit(1)).cast("string")
    month = F.try_element_at(parts, F.lit(2)).cast("string")
    year_text = F.try_element_at(parts, F.lit(3)).cast("string")
    yy = year_text.try_cast("int")
    low = yy + 1900
    high = yy + 2000
    two_digit = F.when(F.abs(low - season_first_year) <= F.abs(high - season_first_year), low).otherwise(high)
    year = F.when(F.length(year_text) == 4, yy).when(F.length(year_text) == 2, two_digit)
    clock = F.when(
        F.trim(F.coalesce(time_text, F.lit(""))) == "", F.lit("12:00")
    ).otherwise(F.trim(time_text))
    hour = F.split(clock, ":").getItem(0).try_cast("int")
    minute = F.try_element_at(F.split(clock, ":"), F.lit(2)).try_cast("int")
    return F.try_make_timestamp_ntz(
        year, month.try_cast("int"), day.try_cast("int"), hour, minute, F.lit(0).cast("decimal(16,6)")
    )


def match_minute(clock: Column) -> Column:
    """Minute of a match-clock text: the sum of its numbers, so ``90'+4'`` is 94.

    Null when the text holds no number.
    """
    numbers = F.regexp_extract_all(clock, F.lit(r"([0-9]+)"), 1)
    return F.when(
        F.size(numbers) > 0, F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x.cast("int"))
    )
