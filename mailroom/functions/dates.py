"""The two date dialects a Date header is read in.

Archive dialect: strip characters U+0000 to U+0020 at both ends; when the
7th character is a space, pad the one-digit day with a ``0``; keep at most 25
characters. The value reads when it is exactly ``EEE, dd MMM yyyy HH:mm:ss``
(English title-case names, weekday true for the date) or
``yyyy-MM-ddTHH:mm:ss``. Zones are cut off, never applied, so the result is
the calendar date as written.

Stream dialect: strip the same characters, keep the first 19 and read them as
``yyyy-MM-ddTHH:mm:ss``; fractions and zones beyond that are ignored.

Invalid dates and times (30 February, ``24:00:00``) never read. Spark parses
names case-insensitively, so the weekday, day and month text is compared
with the formatted date to keep ``MAY`` or ``mon`` from reading.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DateReader = Callable[[Column], Column]

_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def strip_blanks(value: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (Java ``trim``)."""
    return F.regexp_replace(value, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def _iso_date(text: Column) -> Column:
    parsed = F.try_to_date(text, _ISO_PATTERN)
    return F.when(F.substring(text, 11, 1) == F.lit("T"), parsed)


def _once(value: Column, use: DateReader) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _padded(s: Column) -> Column:
    one_digit_day = F.concat(F.left(s, F.lit(5)), F.lit("0"), F.substring(s, 6, 1 << 30))
    return F.left(F.when(F.substring(s, 7, 1) == F.lit(" "), one_digit_day).otherwise(s), F.lit(25))


def _archive_date(s: Column) -> Column:
    padded = _padded(s)
    rfc = F.try_to_date(F.substring(padded, 6, 1 << 30), "dd MMM yyyy HH:mm:ss")
    rfc_checked = F.when(F.date_format(rfc, "EEE, dd MMM yyyy") == F.left(padded, F.lit(16)), rfc)
    return F.coalesce(rfc_checked, _iso_date(padded))


def archive_date(value: Column) -> Column:
    """Calendar date of one Date value in the archive dialect; null if it does not read."""
    return _once(strip_blanks(value), _archive_date)


def _archive_seconds(s: Column) -> Column:
    padded = _padded(s)
    iso = F.substring(padded, 11, 1) == F.lit("T")
    clock = F.when(iso, F.substring(padded, 12, 8)).otherwise(F.substring(padded, 18, 8))
    hours, minutes, seconds = (F.substring(clock, at, 2).try_cast("long") for at in (1, 4, 7))
    return F.unix_date(_archive_date(s)).cast("long") * 86400 + hours * 3600 + minutes * 60 + seconds


def archive_seconds(value: Column) -> Column:
    """Date and time of one archive Date value, as seconds since 1970 of the writer's own clock; null if it does not read."""
    return _once(strip_blanks(value), _archive_seconds)


def stream_date(value: Column) -> Column:
    """Calendar date of one Date value in the stream dialect; null if it does not read."""
    return _once(F.left(strip_blanks(value), F.lit(19)), _iso_date)


def last_date(values: Column, reader: DateReader) -> Column:
    """The date of the last value of an array that ``reader`` can read; null if none reads."""
    return F.try_element_at(F.array_compact(F.transform(values, reader)), F.lit(-1))


def last_readable(values: Column, reader: DateReader) -> Column:
    """The last value of an array that ``reader`` can read, else its last value, else null."""
    return _once(
        values,
        lambda v: F.coalesce(
            F.try_element_at(F.filter(v, lambda x: reader(x).isNotNull()), F.lit(-1)), F.try_element_at(v, F.lit(-1))
        ),
    )
