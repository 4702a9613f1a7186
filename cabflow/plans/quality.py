"""The 26 declared data checks on the staging trips and the three marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.checks import Check, failing_rows, holds, not_null, run_checks, unique
from cabflow.plans.marts import daily_summary, hourly_patterns, zone_analysis

STAGING = "clean_trips"


def trip_checks() -> list[Check]:
    """The 26 checks, staging first, in declaration order."""
    c = F.col
    return [
        not_null(STAGING, "vendorid"),
        not_null(STAGING, "tpep_pickup_datetime"),
        not_null(STAGING, "tpep_dropoff_datetime"),
        holds(STAGING, "tpep_dropoff_datetime", c("tpep_dropoff_datetime") > c("tpep_pickup_datetime")),
        not_null(STAGING, "passenger_count"),
        holds(STAGING, "passenger_count", c("passenger_count") > 0),
        not_null(STAGING, "trip_distance"),
        holds(STAGING, "trip_distance", c("trip_distance").between(0.1, 100)),
        not_null(STAGING, "pulocationid"),
        not_null(STAGING, "dolocationid"),
        not_null(STAGING, "fare_amount"),
        holds(STAGING, "fare_amount", c("fare_amount") >= 0),
        not_null(STAGING, "total_amount"),
        holds(STAGING, "total_amount", c("total_amount") >= 0),
        holds(STAGING, "trip_duration_min", c("trip_duration_min") >= 0),
        holds(STAGING, "pickup_hour", c("pickup_hour").between(0, 23)),
        holds(STAGING, "pickup_day", c("pickup_day").between(1, 31)),
        holds(STAGING, "pickup_month", c("pickup_month").between(1, 12)),
        holds(STAGING, "avg_speed_mph", c("avg_speed_mph") >= 0),
        holds(STAGING, "tip_percentage", c("tip_percentage") >= 0),
        not_null("daily_summary", "pickup_date"),
        unique("daily_summary", "pickup_date"),
        not_null("daily_summary", "nb_trajet"),
        not_null("hourly_patterns", "pickup_hour"),
        not_null("zone_analysis", "pulocationid"),
        unique("zone_analysis", "pulocationid"),
    ]


def models_from_staging(clean: DataFrame) -> dict[str, DataFrame]:
    """The staging trips and the three marts computed over them."""
    return {
        STAGING: clean,
        "daily_summary": daily_summary(clean),
        "hourly_patterns": hourly_patterns(clean),
        "zone_analysis": zone_analysis(clean),
    }


def check_suite(models: Mapping[str, DataFrame]) -> DataFrame:
    """The check report for the staging table and marts."""
    return run_checks(models, trip_checks())


def check_failing_rows(clean: DataFrame) -> DataFrame:
    """Clean trips failing a row-level check, one row per (trip, failed check)."""
    return failing_rows(clean, [c for c in trip_checks() if c.model == STAGING])
