"""Clock arithmetic for report cutoffs.

Every report takes an explicit ``as_of`` instead of reading the wall clock, so a
rerun over the same data gives the same answer. Cutoffs are computed once on the
driver (they are scalars, not data) and turned into ``timestamp_ntz`` literals,
so Catalyst folds them and pushes them into the Parquet scan.

Several reports compare the *date* of an event with a cutoff. Such conditions
are rewritten here as ranges on the raw timestamp column, which keeps them
pushable and lets partition pruning work on date-partitioned history tables.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default clock of the sales, audit and workload reports.
DEFAULT_AS_OF = datetime(2025, 12, 31, 12, 0, 0)


def parse_as_of(as_of: datetime | date | str | None, default: datetime = DEFAULT_AS_OF) -> datetime:
    """Accept a datetime, a date (read as midnight), an ISO string or None."""
    if as_of is None:
        return default
    if isinstance(as_of, datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, date):
        return datetime.combine(as_of, time())
    return datetime.fromisoformat(str(as_of).strip())


def add_months(ts: datetime, months: int) -> datetime:
    """Calendar-month shift keeping the time of day; a missing day clamps to the month end."""
    month_index = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(month_index, 12)
    month += 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def month_before(as_of: datetime) -> datetime:
    return add_months(as_of, -1)


def year_before(as_of: datetime) -> datetime:
    return add_months(as_of, -12)


def midnight(ts: datetime) -> datetime:
    return datetime.combine(ts.date(), time())


def next_midnight_at_or_after(ts: datetime) -> datetime:
    """The first midnight that is not earlier than ``ts``."""
    m = midnight(ts)
    return m if m == ts else m + timedelta(days=1)


def ts_lit(ts: datetime) -> Column:
    """A ``timestamp_ntz`` literal (``lit(datetime)`` would be a zoned timestamp)."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(d: date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def at_or_after(col: str | Column, cutoff: datetime) -> Column:
    """``col >= cutoff``."""
    return F.col(col) >= ts_lit(cutoff) if isinstance(col, str) else col >= ts_lit(cutoff)


def after(col: str | Column, cutoff: datetime) -> Column:
    """``col > cutoff``."""
    return F.col(col) > ts_lit(cutoff) if isinstance(col, str) else col > ts_lit(cutoff)


def before(col: str | Column, cutoff: datetime) -> Column:
    """``col < cutoff``."""
    return F.col(col) < ts_lit(cutoff) if isinstance(col, str) else col < ts_lit(cutoff)


def date_at_or_after(col: str | Column, cutoff: datetime) -> Column:
    """``to_date(col) >= cutoff``: the event's date, read as midnight, is not before the cutoff.

    Written as a range on the raw column; the boundary day drops out unless the
    cutoff is exactly midnight.
    """
    return at_or_after(col, next_midnight_at_or_after(cutoff))


def date_after(col: str | Column, day: date) -> Column:
    """``to_date(col) > day``, written as a range on the raw column."""
    return at_or_after(col, datetime.combine(day + timedelta(days=1), time()))


def week_start(day: str | Column) -> Column:
    """Monday of the calendar week of a date column."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "week")
