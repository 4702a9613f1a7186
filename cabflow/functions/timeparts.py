"""Wall-clock time arithmetic on TIMESTAMP_NTZ columns.

Every function here keeps to operations that Spark evaluates on the
zone-less value itself - field extraction, day-time interval arithmetic and
``unix_timestamp`` - so results never depend on the session time zone.
``date_trunc`` and ``timestamp_diff`` are avoided on purpose: they resolve a
zone-less timestamp through the session zone and move wall-clock times that
fall in a DST gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_second(ts: Column | str) -> Column:
    """Drop any fraction of a second, keeping the wall-clock fields.

    Subtracts the fractional seconds as a day-time interval, which is plain
    microsecond arithmetic on a TIMESTAMP_NTZ.
    """
    t = _col(ts)
    fraction = F.date_part(F.lit("SECOND"), t) - F.second(t)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def hour_start(ts: Column | str) -> Column:
    """The timestamp cut to the start of its hour, wall-clock."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def month_start(year: Column | str, month: Column | str) -> Column:
    """First instant of a calendar month as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        _col(year), _col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def _minute_number(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a whole-second wall-clock time."""
    return F.floor(F.unix_timestamp(ts) / F.lit(60))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (wall clock).

    10:00:59 -> 10:01:01 counts 1, 10:00:01 -> 10:00:59 counts 0. Computed
    from the seconds since the epoch of the zone-less values, so it is exact
    and zone-independent for whole-second timestamps (the conform step cuts
    every raw timestamp to whole seconds). Returns BIGINT.
    """
    return (_minute_number(_col(end)) - _minute_number(_col(start))).cast("bigint")


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """A DATE from integer year, month and day columns."""
    return F.make_date(_col(year), _col(month), _col(day))


def iso_weekday(d: Column | str) -> Column:
    """Day of week of a date or timestamp, 1 = Monday ... 7 = Sunday."""
    return (F.weekday(_col(d)) + F.lit(1)).cast("int")
