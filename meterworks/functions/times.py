"""Time helpers. Every job runs with the session time zone set to UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
#: Sunday-first weekday order used in reports.
WEEKDAYS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def weekday_name(date: Column) -> Column:
    """Lowercase English weekday name of a date, e.g. 'thursday'."""
    return F.lower(F.date_format(date, "EEEE"))


def iso_text(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and a 'Z' suffix."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def collect_span(df, lo: Column, hi: Column) -> tuple:
    """(min of ``lo``, max of ``hi``) as UTC-aware datetimes, or Nones for no rows.

    Collected as epoch milliseconds: plain collected timestamps are naive values in
    the Python process's own zone."""
    row = df.agg(F.min(F.unix_millis(lo)), F.max(F.unix_millis(hi))).collect()[0]
    return tuple(None if v is None else _dt.datetime.fromtimestamp(v / 1000, _dt.timezone.utc) for v in row)


def to_datetime(value) -> _dt.datetime:
    """Parse ISO text or a date into an aware UTC datetime (for driver-side parameters)."""
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=_dt.timezone.utc)


def to_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])
