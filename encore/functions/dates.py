"""Calendar helpers on ``timestamp_ntz`` values, so the session time zone never matters."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal from text ('2022-01-01' or '2022-01-01 10:00:00')."""
    if isinstance(value, (_dt.datetime, _dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def months_before(ts: Column, months: int) -> Column:
    """Calendar months before ``ts``: day clamped to the month's end, time of day kept."""
    return ts - F.make_ym_interval(F.lit(0), F.lit(int(months)))


def midnight(ts: Column) -> Column:
    """Midnight of the day of ``ts``."""
    return F.date_trunc("day", ts).cast("timestamp_ntz")


def month_label(ts: Column) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def month_index(ts: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def now_or(as_of: str | None) -> Column:
    """The given moment, or the current local time when ``as_of`` is None."""
    return F.localtimestamp() if as_of is None else ts_literal(as_of)
