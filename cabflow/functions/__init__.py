"""Column-level functions built only from ``pyspark.sql.functions``."""

from cabflow.functions.measures import (
    distance_band,
    day_period,
    day_type,
    exact_avg,
    exact_sum,
    percent_of,
    safe_percent,
    speed_mph,
)
from cabflow.functions.timeparts import (
    date_from_parts,
    hour_start,
    iso_weekday,
    minutes_between,
    month_start,
    truncate_to_second,
)

__all__ = [
    "date_from_parts",
    "day_period",
    "day_type",
    "distance_band",
    "exact_avg",
    "exact_sum",
    "hour_start",
    "iso_weekday",
    "minutes_between",
    "month_start",
    "percent_of",
    "safe_percent",
    "speed_mph",
    "truncate_to_second",
]
