"""Date and time parsing and calendar parts.

Source dates arrive as free text in several formats, visit times as ``month/day/year hour:minute``
text, and property start dates as packed ``yyyyMMdd`` integers. Parsing is lenient in the sense that
anything not matching gives NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.conversions import code_text

# Visit time text: month, day and hour with one or two digits, a four-digit year, two-digit minutes.
VISIT_TIME_FORMAT = "M/d/yyyy H:mm"
VISIT_TIME_SHAPE = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"

# Date text formats accepted when none is given: ISO, US slashes, and day-abbreviated month-year.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "d-MMM-yyyy")
# The texts that each of them may read; the parser alone also takes signs and more digits.
DATE_SHAPES = ("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$")

# Characters removed from both ends of a value before parsing.
_OUTER_SPACE = " \t\r\n"


def trim_space(c: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(_OUTER_SPACE))


def parse_visit_time(c: Column) -> Column:
    """Visit time text to a zoneless minute; NULL when the text does not parse.

    ``try_to_timestamp`` validates without raising but yields a zoned value, which would shift
    wall-clock times that fall into a daylight-saving gap. It is used only as the guard; the value
    itself comes from ``to_timestamp_ntz``, which keeps the wall-clock reading whatever the session
    zone is. Impossible dates fail the guard. Trailing seconds, ISO text, signs and parts with more
    digits than the format has, which the parser would accept, are ruled out by the text's shape.
    """
    s = trim_space(c)
    fmt = F.lit(VISIT_TIME_FORMAT)
    return F.when(s.rlike(VISIT_TIME_SHAPE) & F.try_to_timestamp(s, fmt).isNotNull(), F.to_timestamp_ntz(s, fmt))


def lenient_date(c: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Free-text date to DATE in the first of ``formats`` that reads it; NULL when none does.

    Month abbreviations match in any case. Impossible dates (``2019-02-30``), placeholders
    (``n/a``, ``0000-00-00``), blanks and bare years give NULL.

    For the default formats the text's shape picks the one format that could read it, so each
    value is parsed once at most: a failed parse raises and catches an exception inside the JVM,
    which made trying every format several times slower.
    """
    s = trim_space(c)
    if tuple(formats) == DATE_FORMATS:
        return F.coalesce(*[F.when(s.rlike(shape), F.try_to_date(s, f)) for shape, f in zip(DATE_SHAPES, formats, strict=True)])
    return F.coalesce(*[F.try_to_date(s, f) for f in formats])


def packed_date(c: Column) -> Column:
    """Packed ``yyyyMMdd`` number (or text) to DATE; NULL for 0 or an impossible day."""
    return F.try_to_date(code_text(c), "yyyyMMdd")


def date_key(ts: Column) -> Column:
    """Integer day key ``yyyyMMdd`` of a timestamp or date (2024-12-30 gives 20241230)."""
    d = ts.cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(ts: Column) -> Column:
    """Weekday number with Sunday 0 through Saturday 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def month_start(ts: Column) -> Column:
    """Midnight on the first of the month, as a zoneless timestamp."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def wall_clock_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to a zoneless timestamp's wall-clock reading.

    Built from the calendar date and clock fields, so no session zone takes part (Spark's
    ``timestamp_diff`` on zoneless values goes through the session zone and is off by an hour
    across a daylight-saving change).
    """
    days = F.date_diff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (zoneless), truncated toward zero."""
    return ((wall_clock_seconds(end) - wall_clock_seconds(start)) / 60).cast("long")


def wall_clock_instant(ts: Column) -> Column:
    """A zoneless timestamp as the instant with the same wall-clock reading in UTC.

    Event-time features (watermarks, time windows) need instants; reading the wall clock as UTC
    keeps every hour exactly one hour long, whatever the session zone.
    """
    return F.timestamp_seconds(wall_clock_seconds(ts))


def instant_wall_clock(ts: Column) -> Column:
    """The inverse of :func:`wall_clock_instant`: the UTC wall-clock reading of an instant."""
    secs = F.unix_seconds(ts)
    days = F.floor(secs / 86400).cast("int")
    rest = secs - days.cast("long") * 86400
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (rest / 3600).cast("int"), ((rest % 3600) / 60).cast("int"), (rest % 60).cast("decimal(16,6)"),
    )
