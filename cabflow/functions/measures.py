"""Derived trip measures, categories and order-independent sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Partial sums elsewhere are kept in this exact decimal type.
EXACT_SUM_TYPE = DecimalType(38, 12)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_parts_sql(col: str) -> dict[str, str]:
    """SQL for the parts that make up the exact sum of a numeric column, by name.

    Values are split into whole part, millionths and the six digits after them. Each part is summed as
    BIGINT, which is exact and far cheaper than a decimal sum. Values from 1e12 on, infinite ones among
    them, are summed as they are. Parts of several groups are added to get those of all.
    """
    x = f"CAST({col} AS DOUBLE)"
    small = f"IF(abs({x}) < 1e12D, {x}, NULL)"
    millionths = f"(({small} - floor({small})) * 1e6D)"
    return {
        "whole": f"sum(floor({small}))",
        "millionths": f"sum(floor({millionths}))",
        "rest": f"sum(CAST(rint(({millionths} - floor({millionths})) * 1e6D) AS BIGINT))",
        "large": f"sum(IF(abs({x}) < 1e12D, NULL, {x}))",
    }


def joined_sum_sql(whole: str, millionths: str, rest: str, large: str) -> str:
    """SQL for a sum as DOUBLE from its parts. NULL when there are no values."""
    whole, millionths, rest = (f"CAST({x} AS DECIMAL(20,0))" for x in (whole, millionths, rest))
    total = f"CAST({whole} + {millionths} * 0.000001BD + {rest} * 0.000000000001BD AS DOUBLE)"
    return f"coalesce({total} + {large}, {total}, {large})"


def exact_sum_sql(col: str) -> str:
    """SQL for the sum of a numeric column that no partitioning changes, as DOUBLE. NULL when there are no values."""
    return joined_sum_sql(**sum_parts_sql(col))


def exact_avg_sql(col: str) -> str:
    """SQL for the mean of the non-NULL values, summed as in ``exact_sum_sql``. NULL when there are none."""
    return f"try_divide({exact_sum_sql(col)}, CAST(count({col}) AS DOUBLE))"


def exact_sum(col: str) -> Column:
    """Sum of a numeric column as DOUBLE, the same for every partitioning."""
    return F.expr(exact_sum_sql(col))


def exact_avg(col: str) -> Column:
    """Mean of the non-NULL values of a numeric column, the same for every partitioning."""
    return F.expr(exact_avg_sql(col))


def speed_mph(distance: Column | str, minutes: Column | str) -> Column:
    """Distance over duration in hours; NULL unless the duration is positive."""
    m = _col(minutes)
    return F.when(m > 0, _col(distance) / (m.cast("double") / F.lit(60.0)))


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole when whole > 0, else NULL (may be negative or > 100)."""
    w = _col(whole)
    return F.when(w > 0, (_col(part) / w) * F.lit(100.0))


def safe_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator as DOUBLE; NULL when the denominator is 0."""
    return F.try_divide(
        _col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double")
    )


# Distance bands in miles, upper bounds inclusive: (label, upper bound).
DISTANCE_BANDS = (("short", 1.0), ("medium", 5.0), ("long", 10.0))
DISTANCE_BAND_ABOVE = "very_long"

# Periods of the day by pickup hour, both ends inclusive: (label, first, last).
DAY_PERIODS = (
    ("night", 0, 5),
    ("morning_rush", 6, 9),
    ("daytime", 10, 15),
    ("evening_rush", 16, 19),
    ("evening", 20, 23),
)


def distance_band(distance: Column | str) -> Column:
    """'short' (<= 1 mile), 'medium' (<= 5), 'long' (<= 10) or 'very_long'."""
    d = _col(distance)
    expr = None
    for label, upper in DISTANCE_BANDS:
        expr = F.when(d <= upper, label) if expr is None else expr.when(d <= upper, label)
    return expr.when(d.isNotNull(), DISTANCE_BAND_ABOVE)


def day_period(hour: Column | str) -> Column:
    """Period of the day for an hour 0-23."""
    h = _col(hour)
    expr = None
    for label, first, last in DAY_PERIODS:
        cond = h.between(first, last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def day_type(d: Column | str) -> Column:
    """'weekend' for Saturday and Sunday, else 'weekday'."""
    wd = F.weekday(_col(d))
    return F.when(wd >= 5, "weekend").when(wd.isNotNull(), "weekday")
