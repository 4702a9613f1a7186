"""Operational analyses: traffic anomalies, earnings per engaged hour, fleet
needs and a demand forecast.

All start from the clean trips and group them by calendar and zone keys, so
every intermediate result is bounded by dates x hours x zones, not by the
number of trips. Baselines are small domain-bounded tables (168 weekday-hour
slots, 7 weekdays) joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.measures import day_period, exact_sum
from cabflow.functions.timeparts import date_from_parts, iso_weekday
from cabflow.session import materialize

HOUR = 3600


def _pickup_date():
    return date_from_parts("pickup_year", "pickup_month", "pickup_day")


def hourly_counts(clean: DataFrame) -> DataFrame:
    """City-wide clean trips per (pickup_date, pickup_hour) that has trips."""
    return clean.groupBy(_pickup_date().alias("pickup_date"), "pickup_hour").agg(
        F.count(F.lit(1)).alias("nb_trajet")
    ).withColumn("weekday", iso_weekday("pickup_date"))


def _window_start(date_col: str, hour_col: str):
    return F.make_timestamp_ntz(
        F.year(date_col), F.month(date_col), F.dayofmonth(date_col), F.col(hour_col),
        F.lit(0), F.lit(0),
    )


def traffic_anomaly_alerts(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours whose trip count is far from the usual count of that weekday-hour.

    The baseline of a weekday-hour slot is the mean and standard deviation of
    the hourly counts of every date with trips in that slot. An hour is an
    alert when its z-score is at least ``threshold`` in absolute value. Hours
    without any trip have no row and so are not judged.
    """
    counts = hourly_counts(clean)
    baseline = counts.groupBy("weekday", "pickup_hour").agg(
        F.avg("nb_trajet").alias("expected_trips"),
        F.stddev_samp("nb_trajet").alias("stddev_trips"),
    )
    # At most 7 x 24 rows: a broadcast bounded by the weekday-hour domain.
    scored = counts.join(F.broadcast(baseline), ["weekday", "pickup_hour"]).withColumn(
        "z_score",
        F.try_divide(F.col("nb_trajet") - F.col("expected_trips"), F.col("stddev_trips")),
    )
    return scored.where(
        F.abs(F.col("z_score")) >= threshold
    ).select(
        _window_start("pickup_date", "pickup_hour").alias("window_start"),
        "weekday",
        "pickup_hour",
        "nb_trajet",
        "expected_trips",
        "stddev_trips",
        "z_score",
        F.when(F.col("z_score") > 0, "spike").otherwise("drop").alias("alert"),
    )


def roi_by_zone_period(clean: DataFrame) -> DataFrame:
    """Earnings per engaged hour and per mile, by pickup zone and day period.

    The trips carry revenue but no operating cost, so the return is measured
    against the vehicle time and distance the trips used.
    """
    grouped = clean.groupBy("pulocationid", day_period("pickup_hour").alias("day_period")).agg(
        F.count(F.lit(1)).alias("nb_trajet"),
        exact_sum("total_amount").alias("total_revenue"),
        (F.sum("trip_duration_min") / F.lit(60.0)).alias("engaged_hours"),
        exact_sum("trip_distance").alias("total_distance"),
    )
    return grouped.select(
        "pulocationid",
        "day_period",
        "nb_trajet",
        "total_revenue",
        "engaged_hours",
        "total_distance",
        F.try_divide("total_revenue", "engaged_hours").alias("revenue_per_engaged_hour"),
        F.try_divide("total_revenue", "total_distance").alias("revenue_per_mile"),
    )


def fleet_optimisation(clean: DataFrame) -> DataFrame:
    """Vehicles needed per pickup zone, weekday and hour to serve the demand.

    For each slot: the mean trips per hour and the mean number of vehicles
    busy with trips that started in it (occupied minutes / 60), averaged over
    every date of that weekday in the data, including dates without trips
    from the zone. ``vehicles_needed`` rounds the busy vehicles up.
    """
    # Per zone, date and hour (bounded by zones x calendar hours), read twice
    # below: materialised so the trips are read once.
    per_date = materialize(
        clean.groupBy("pulocationid", _pickup_date().alias("pickup_date"), "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_duration_min").alias("busy_minutes"),
        )
        .withColumn("weekday", iso_weekday("pickup_date"))
    )
    slots = per_date.groupBy("pulocationid", "weekday", "pickup_hour").agg(
        F.sum("trips").alias("trips"),
        F.sum("busy_minutes").alias("busy_minutes"),
    )
    # At most 7 rows: the number of distinct dates of each weekday.
    days = per_date.groupBy("weekday").agg(F.count_distinct("pickup_date").alias("n_days"))
    joined = slots.join(F.broadcast(days), "weekday")
    busy = F.col("busy_minutes") / F.lit(60.0) / F.col("n_days")
    return joined.select(
        "pulocationid",
        "weekday",
        "pickup_hour",
        (F.col("trips") / F.col("n_days")).alias("avg_trips"),
        busy.alias("avg_busy_vehicles"),
        F.ceil(busy).cast("bigint").alias("vehicles_needed"),
        F.col("n_days").cast("bigint").alias("n_days"),
    )


def _last_active_date(daily: DataFrame, min_share: float):
    """Latest date whose trips reach ``min_share`` of the median daily count.

    Sporadic dates from clock errors carry a handful of trips and are passed
    over, so the forecast starts after the real end of the data.
    """
    median = daily.select(F.percentile_approx("n", 0.5)).scalar()
    return daily.where(F.col("n") >= median * F.lit(min_share)).select(F.max("pickup_date")).scalar()


def demand_forecast(clean: DataFrame, weeks: int = 4, min_share: float = 0.5) -> DataFrame:
    """Hourly city-wide trips forecast for the 7 days after the data ends.

    Seasonal forecast: each future hour gets the mean count of the same
    weekday and hour over the last ``weeks`` weeks (hours without trips count
    as zero).
    """
    counts = materialize(hourly_counts(clean))
    daily = counts.groupBy("pickup_date").agg(F.sum("nb_trajet").alias("n"))
    anchor = _last_active_date(daily, min_share)
    history = counts.where(
        (F.col("pickup_date") > F.date_sub(anchor, 7 * weeks)) & (F.col("pickup_date") <= anchor)
    )
    profile = history.groupBy("weekday", "pickup_hour").agg(
        (F.sum("nb_trajet") / F.lit(float(weeks))).alias("forecast_trips")
    )
    future = (
        clean.sparkSession.range(1)
        .select(anchor.alias("anchor"))
        .select(F.explode(F.sequence(F.date_add("anchor", 1), F.date_add("anchor", 7))).alias("pickup_date"))
        .select("pickup_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pickup_hour"))
        .withColumn("weekday", iso_weekday("pickup_date"))
    )
    return future.join(F.broadcast(profile), ["weekday", "pickup_hour"], "left").select(
        _window_start("pickup_date", "pickup_hour").alias("window_start"),
        "weekday",
        "pickup_hour",
        F.coalesce("forecast_trips", F.lit(0.0)).alias("forecast_trips"),
        F.lit(weeks).alias("history_weeks"),
    )
