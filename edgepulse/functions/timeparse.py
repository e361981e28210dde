"""Event-time parsing and day keys, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or space, hh:mm:ss, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

SECONDS_PER_DAY = 86400


def has_zone(text: Column) -> Column:
    """For text already matching ``ISO_DATETIME_PATTERN``: does it carry a zone?

    A zone is a final ``Z`` or a ``+hh:mm``/``-hh:mm`` suffix, which puts a sign
    six characters and a colon three characters from the end; time text
    without a zone never does. Reading fixed positions is much cheaper than an
    unanchored suffix pattern.
    """
    offset = F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == F.lit(":"))
    return F.endswith(text, F.lit("Z")) | offset


def event_time(text: Column) -> Column:
    """Parse ISO-8601 event-time text to a timestamp; NULL for anything else.

    Text without a zone is read as UTC (a ``Z`` is appended before the cast), so
    the result does not depend on ``spark.sql.session.timeZone``. The pattern
    check runs first, so the cast only sees well-formed text; ``try_cast``
    still turns impossible dates (month 13, hour 25) into NULL under ANSI.
    """
    zoned = F.when(has_zone(text), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant as ``yyyy-MM-dd`` text."""
    return utc_date(ts).cast("string")


def day_key(directory_day: Column, ts: Column) -> Column:
    """The directory's day wins; the event's UTC day is the fallback."""
    return F.coalesce(directory_day.cast("string"), utc_day(ts))


def instant(text: Column) -> Column:
    """Read ISO-8601 text carrying an offset (or ``Z``) as an instant."""
    return text.try_cast("timestamp")
