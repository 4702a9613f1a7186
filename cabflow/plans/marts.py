"""The three published marts over the staging trips.

Each is one grouped aggregation: a partial aggregate per partition, one
exchange of the (small) per-group partials, a final aggregate. Only
aggregated rows cross the network. Money and distance sums are exact (see
:func:`cabflow.functions.measures.exact_sum`), so results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.measures import exact_avg, exact_sum
from cabflow.functions.timeparts import date_from_parts
from cabflow.operators.aggregates import with_share


def daily_summary(clean: DataFrame) -> DataFrame:
    """Per pickup date: trips, mean distance and summed revenue."""
    return (
        clean.groupBy(
            date_from_parts("pickup_year", "pickup_month", "pickup_day").alias("pickup_date")
        )
        .agg(
            F.count(F.lit(1)).alias("nb_trajet"),
            exact_avg("trip_distance").alias("avg_trip_distance"),
            exact_sum("total_amount").alias("total_revenue"),
        )
    )


def hourly_patterns(clean: DataFrame) -> DataFrame:
    """Per hour of day, all dates pooled: trips, mean revenue, mean per-trip speed.

    The speed is the unweighted mean of the non-NULL per-trip speeds, so
    zero-minute trips count as trips but not in the speed.
    """
    return clean.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("nb_trajet"),
        exact_avg("total_amount").alias("avg_revenue"),
        exact_avg("avg_speed_mph").alias("avg_speed_mph"),
    )


def zone_analysis(clean: DataFrame) -> DataFrame:
    """Per pickup zone: trip volume, mean revenue and share of all clean trips."""
    zones = clean.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("trip_volume"),
        exact_avg("total_amount").alias("avg_revenue"),
    )
    return with_share(zones, "trip_volume", "popularity_pct")


MARTS = {
    "daily_summary": daily_summary,
    "hourly_patterns": hourly_patterns,
    "zone_analysis": zone_analysis,
}
