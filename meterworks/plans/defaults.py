"""Default parameters of the jobs (UTC)."""

import datetime as _dt

UTC = _dt.timezone.utc

#: Default usage period: November 2026, closed at both ends.
PERIOD_START = _dt.datetime(2026, 11, 1, tzinfo=UTC)
PERIOD_END = _dt.datetime(2026, 11, 30, 23, 59, 59, 999000, tzinfo=UTC)
#: The day reports and checks look at.
TODAY = _dt.date(2026, 12, 31)
#: Default date range for sweeps and ranged vectors.
RANGE_START = _dt.date(2026, 12, 1)
RANGE_END = _dt.date(2026, 12, 31)
SWEEP_START = _dt.date(2026, 11, 1)
#: Monthly billing run time.
BILLING_RUN_AT = _dt.datetime(2027, 1, 1, 6, 0, tzinfo=UTC)
#: Time at which rejected events are sent again.
REPLAY_AT = _dt.datetime(2027, 1, 1, tzinfo=UTC)
#: Baseline rebuild time.
BASELINE_BUILD_AT = _dt.datetime(2026, 12, 31, 6, 0, tzinfo=UTC)
#: Start of the archive comparison window.
ARCHIVE_WINDOW_START = _dt.datetime(2026, 12, 22, tzinfo=UTC)


def end_of_day(day: _dt.date) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, 23, 59, 59, 999000, tzinfo=UTC)


def start_of_day(day: _dt.date) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
