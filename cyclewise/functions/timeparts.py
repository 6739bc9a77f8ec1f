"""Calendar parts of a departure text, kept as written.

Departure times arrive as ``yyyy-MM-ddTHH:mm:ss.SSS+hhmm`` text. Parsing them
into timestamps would shift them by the session time zone, so every part is
cut from fixed character positions instead; characters 1-19 are always in the
same place, whatever separator or suffix follows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY, HOUR = 86_400, 3_600


def year_of(text: Column) -> Column:
    return F.substring(text, 1, 4)


def month_of(text: Column) -> Column:
    return F.substring(text, 6, 2)


def day_of(text: Column) -> Column:
    return F.substring(text, 9, 2)


def clock_of(text: Column) -> Column:
    """``HH:mm:ss`` of a departure text."""
    return F.substring(text, 12, 8)


def time19(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` as written; used to order snapshot times."""
    return F.substring(text, 1, 19)


def hour_number(clock: Column) -> Column:
    """Hour of day 0-23 from an ``HH:mm:ss`` text, NULL when unreadable."""
    h = F.substring(clock, 1, 2).try_cast("int")
    return F.when(h.between(0, 23), h)


def day_part(clock: Column) -> Column:
    """``day`` for hours 6-18 (all of hour 18 included), ``night`` for 0-5 and
    19-23, NULL for a missing or unreadable time."""
    h = hour_number(clock)
    return F.when(h.between(6, 18), F.lit("day")).when(h.isNotNull(), F.lit("night"))


def season_of(month: Column) -> Column:
    """Calendar quarter named as a season, from a two-digit month text."""
    m = month.try_cast("int")
    return (
        F.when(m.between(1, 3), F.lit("winter"))
        .when(m.between(4, 6), F.lit("spring"))
        .when(m.between(7, 9), F.lit("summer"))
        .when(m.between(10, 12), F.lit("autumn"))
    )


def departure_date(year: Column, month: Column, day: Column) -> Column:
    """The departure date as written, NULL when the parts are not a date."""
    return F.try_make_timestamp_ntz(
        year.try_cast("int"),
        month.try_cast("int"),
        day.try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    ).cast("date")


def hour_window_start(text: Column) -> Column:
    """Start of the departure's clock hour as a timestamp without zone, from the
    first 13 characters of the text; a ``T`` or a space separator both work."""
    head = F.substring(text, 1, 13)
    # A cast by way of a zoned timestamp would shift hours that the session's zone skips.
    return F.concat(F.regexp_replace(head, "T", " "), F.lit(":00:00")).try_cast("timestamp_ntz")


def clock_seconds(text: Column) -> Column:
    """Seconds from 1970 to a time as written, without any zone; NULL unless the first
    19 characters, with a ``T`` or a space between date and clock, are a time."""
    head = F.translate(time19(text), "T", " ")
    t = F.when(F.length(head) == 19, head.try_cast("timestamp_ntz"))
    return F.unix_date(t.cast("date")).cast("long") * DAY + F.hour(t) * HOUR + F.minute(t) * 60 + F.second(t)


def clock_time(seconds: Column) -> Column:
    """The timestamp without zone that ``clock_seconds`` counts to."""
    date = F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))
    return date.cast("timestamp_ntz") + F.make_dt_interval(secs=F.pmod(seconds, F.lit(DAY)))
