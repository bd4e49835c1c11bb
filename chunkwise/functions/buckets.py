"""Month and month-chunk buckets of UTC instants, and window keys.

A month chunk restarts on day 1 of every month: chunk ``k`` of month ``m``
covers ``[m + k*n days, min(m + (k+1)*n days, next month))``.  Buckets aligned
to the epoch (``F.window(ts, "7 days")``) cross months and are a different
thing.  All expressions assume the session time zone is UTC
(``chunkwise.session.pin_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(ts: Column | str) -> Column:
    """First instant of the UTC month of ``ts``."""
    return F.date_trunc("MONTH", _col(ts))


def next_month(ts: Column | str) -> Column:
    """First instant of the month after the one holding ``ts``."""
    return F.timestamp_add("MONTH", F.lit(1), month_start(ts))


def plus_days(ts: Column, days: Column | int) -> Column:
    """``ts`` plus a whole number of 24-hour days, exact to the microsecond."""
    days = F.lit(days) if isinstance(days, int) else days
    return F.timestamp_micros(F.unix_micros(ts) + days.cast("long") * F.lit(DAY_MICROS))


def chunk_start(ts: Column | str, n: Column | int) -> Column:
    """Start of the ``n``-day chunk of its month that holds ``ts``."""
    n = F.lit(n) if isinstance(n, int) else n
    day_index = F.dayofmonth(_col(ts)) - 1
    return plus_days(month_start(ts), F.floor(day_index / n) * n)


def chunk_end(ts: Column | str, n: Column | int, plan_end: Column | None = None) -> Column:
    """End of the chunk holding ``ts``; cut at the month's end and ``plan_end``."""
    n = F.lit(n) if isinstance(n, int) else n
    end = F.least(plus_days(chunk_start(ts, n), n), next_month(ts))
    return end if plan_end is None else F.least(end, plan_end)


def iso_utc(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``; the fraction only when not zero."""
    c = _col(ts)
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), F.coalesce(fraction, F.lit("")),
                    F.lit("+00:00"))


def iso_z(ts: Column | str) -> Column:
    """Bound text as placed in source SQL: like ``iso_utc`` but ending in ``Z``."""
    c = _col(ts)
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), F.coalesce(fraction, F.lit("")),
                    F.lit("Z"))


def window_key(start: Column | str = "range_start", end: Column | str = "range_end") -> Column:
    """The key of a window: both bounds in ISO form joined by two underscores."""
    return F.concat(iso_utc(start), F.lit("__"), iso_utc(end))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of ``ts``; the target's partition value."""
    return F.to_date(_col(ts))
