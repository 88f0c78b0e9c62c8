"""Time expressions. All times are timestamps without zone; the cut-off is an explicit argument."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from freguesia.session import as_of_text


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_lit(as_of: str | _dt.datetime | None) -> Column:
    """The cut-off as a timestamp-without-zone literal, folded to a constant by the optimizer."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def elapsed_days(start: str | Column, as_of: str | _dt.datetime | None) -> Column:
    """Whole 24-hour periods from ``start`` to the cut-off, truncated toward zero.

    23:00 on 1 January to 01:00 on 1 February is 30 days, not the 31 calendar days ``datediff``
    would give; a start after the cut-off gives a negative count. NULL stays NULL.
    """
    return F.timestamp_diff("DAY", _col(start), as_of_lit(as_of))


def lookback_cutoff(as_of: str | _dt.datetime | None, days: int) -> Column:
    """The instant ``days`` whole days before the cut-off."""
    return as_of_lit(as_of) - F.make_dt_interval(F.lit(days))


def month_start(ts: str | Column) -> Column:
    """First instant of the timestamp's calendar month, still without zone.

    Built from the calendar fields rather than ``date_trunc``, which goes through the session
    time zone and lands on 01:00 where a daylight-saving change skips midnight.
    """
    t, zero = _col(ts), F.lit(0)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.lit(1), zero, zero, zero)


def day_start(ts: str | Column) -> Column:
    """Midnight that starts the timestamp's calendar day, in any session time zone."""
    t, zero = _col(ts), F.lit(0)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), zero, zero, zero)


def days_between(start: Column, end: Column) -> Column:
    """Days of 24 hours from one timestamp without zone to another, with fractions."""
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double") / 86400
