"""Business analyses over the clean trips.

All are grouped aggregations whose outputs are bounded by small domains
(distance bands, day periods, hours, weekdays, zones, months). Where a figure
needs a second grouping of the same trips (days per day type, the previous
month), the second grouping is taken from the first aggregate, not from the
trips again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.measures import EXACT_SUM_TYPE, exact_avg, exact_sum, safe_percent
from cabflow.functions.timeparts import iso_weekday
from cabflow.operators.aggregates import with_rank_desc, with_share
from cabflow.operators.profiling import quartiles
from cabflow.plans.trips import with_categories
from cabflow.session import materialize

QUARTILES = [0.25, 0.5, 0.75]
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUARTILE_ACCURACY = 10000


def _dec(c: str):
    return F.col(c).cast(EXACT_SUM_TYPE)


def _mean(sum_col: str, count_col: str):
    return F.try_divide(F.col(sum_col).cast("double"), F.col(count_col).cast("double"))


def distance_band_summary(clean: DataFrame) -> DataFrame:
    """Per distance band: trips, share of trips, mean revenue and mean distance."""
    bands = (
        with_categories(clean)
        .groupBy("distance_band")
        .agg(
            F.count(F.lit(1)).alias("nb_trajet"),
            exact_avg("total_amount").alias("avg_revenue"),
            exact_avg("trip_distance").alias("avg_trip_distance"),
        )
    )
    return with_share(bands, "nb_trajet", "share_pct").select(
        "distance_band", "nb_trajet", "share_pct", "avg_revenue", "avg_trip_distance"
    )


def day_period_summary(clean: DataFrame) -> DataFrame:
    """Per period of the day: trips, share of trips and mean revenue."""
    periods = (
        with_categories(clean)
        .groupBy("day_period")
        .agg(
            F.count(F.lit(1)).alias("nb_trajet"),
            exact_avg("total_amount").alias("avg_revenue"),
        )
    )
    return with_share(periods, "nb_trajet", "share_pct").select(
        "day_period", "nb_trajet", "share_pct", "avg_revenue"
    )


def speed_by_period(clean: DataFrame) -> DataFrame:
    """Per period of the day: trips, mean per-trip speed and mean duration."""
    return (
        with_categories(clean)
        .groupBy("day_period")
        .agg(
            F.count(F.lit(1)).alias("nb_trajet"),
            exact_avg("avg_speed_mph").alias("avg_speed_mph"),
            exact_avg("trip_duration_min").alias("avg_trip_duration_min"),
        )
    )


def _per_date(clean: DataFrame, *keys: str) -> DataFrame:
    """Partial sums per pickup date and extra keys, reused by two groupings."""
    return (
        with_categories(clean)
        .groupBy("day_type", "pickup_date", *keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(_dec("total_amount")).alias("s_total"),
            F.count("total_amount").alias("c_total"),
            F.sum(_dec("avg_speed_mph")).alias("s_speed"),
            F.count("avg_speed_mph").alias("c_speed"),
        )
    )


def weekday_weekend_summary(clean: DataFrame) -> DataFrame:
    """Weekday against weekend: trips, revenue, mean revenue, days and trips per day."""
    per_date = _per_date(clean)
    return (
        per_date.groupBy("day_type")
        .agg(
            F.sum("n").alias("nb_trajet"),
            F.sum("s_total").alias("s_total"),
            F.sum("c_total").alias("c_total"),
            F.count("pickup_date").alias("n_days"),
        )
        .select(
            "day_type",
            F.col("nb_trajet").cast("bigint").alias("nb_trajet"),
            F.col("s_total").cast("double").alias("total_revenue"),
            _mean("s_total", "c_total").alias("avg_revenue"),
            F.col("n_days").cast("bigint").alias("n_days"),
            _mean("nb_trajet", "n_days").alias("trips_per_day"),
        )
    )


def hourly_patterns_by_day_type(clean: DataFrame) -> DataFrame:
    """Hour-of-day demand split by weekday and weekend, with trips per day."""
    # Read twice with different columns: materialise it so the trips are read once.
    per_date = materialize(_per_date(clean, "pickup_hour"))
    hours = per_date.groupBy("day_type", "pickup_hour").agg(
        F.sum("n").alias("nb_trajet"),
        F.sum("s_total").alias("s_total"),
        F.sum("c_total").alias("c_total"),
        F.sum("s_speed").alias("s_speed"),
        F.sum("c_speed").alias("c_speed"),
    )
    # At most two rows (weekday, weekend): a broadcast of a domain-bounded side.
    days = per_date.groupBy("day_type").agg(F.count_distinct("pickup_date").alias("n_days"))
    return hours.join(F.broadcast(days), "day_type").select(
        "day_type",
        "pickup_hour",
        F.col("nb_trajet").cast("bigint").alias("nb_trajet"),
        _mean("s_total", "c_total").alias("avg_revenue"),
        _mean("s_speed", "c_speed").alias("avg_speed_mph"),
        _mean("nb_trajet", "n_days").alias("trips_per_day"),
    )


def revenue_by_weekday(clean: DataFrame) -> DataFrame:
    """Per day of week (1 = Monday ... 7 = Sunday): trips, revenue, mean revenue."""
    return (
        clean.groupBy(
            iso_weekday(F.make_date("pickup_year", "pickup_month", "pickup_day")).alias("weekday")
        )
        .agg(
            F.count(F.lit(1)).alias("nb_trajet"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_avg("total_amount").alias("avg_revenue"),
        )
    )


def tips_by_payment_type(clean: DataFrame) -> DataFrame:
    """Per payment type: trips, mean tip, mean tip percentage, share of tipped trips."""
    return (
        clean.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("nb_trajet"),
            exact_avg("tip_amount").alias("avg_tip_amount"),
            exact_avg("tip_percentage").alias("avg_tip_percentage"),
            F.count_if(F.col("tip_amount") > 0).alias("_tipped"),
        )
        .select(
            "payment_type",
            "nb_trajet",
            "avg_tip_amount",
            "avg_tip_percentage",
            safe_percent("_tipped", "nb_trajet").alias("tipped_pct"),
        )
    )


def most_profitable_zones(clean: DataFrame) -> DataFrame:
    """Per pickup zone: trips, revenue, mean revenue and revenue rank (ties share)."""
    zones = clean.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("nb_trajet"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_avg("total_amount").alias("avg_revenue"),
    )
    return with_rank_desc(zones, "total_revenue", "revenue_rank")


def duration_by_zone(clean: DataFrame) -> DataFrame:
    """Per pickup zone: trips, mean duration and mean distance."""
    return clean.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("nb_trajet"),
        exact_avg("trip_duration_min").alias("avg_trip_duration_min"),
        exact_avg("trip_distance").alias("avg_trip_distance"),
    )


def zone_period_revenue(clean: DataFrame) -> DataFrame:
    """Per pickup zone and period of the day: trips, revenue, mean revenue, duration."""
    return (
        with_categories(clean)
        .groupBy("pulocationid", "day_period")
        .agg(
            F.count(F.lit(1)).alias("nb_trajet"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_avg("total_amount").alias("avg_revenue"),
            exact_avg("trip_duration_min").alias("avg_trip_duration_min"),
        )
    )


def zone_hour_heatmap(clean: DataFrame) -> DataFrame:
    """Per pickup zone and hour of day: trips and revenue."""
    return clean.groupBy("pulocationid", "pickup_hour").agg(
        F.count(F.lit(1)).alias("nb_trajet"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Per pickup month: trips, mean revenue and distance, change on the month before.

    The month before is the previous monthly row when it is exactly one
    calendar month earlier; after a gap month it is NULL. The window runs
    over the monthly rows, one per month with trips.
    """
    months = clean.groupBy("pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("nb_trajet"),
        exact_avg("total_amount").alias("avg_revenue"),
        exact_avg("trip_distance").alias("avg_trip_distance"),
    )
    index = F.col("pickup_year") * 12 + F.col("pickup_month")
    order = Window.orderBy("_m")
    prior = months.withColumn("_m", index).select(
        "*",
        F.lag("_m").over(order).alias("_prev_m"),
        F.lag("nb_trajet").over(order).alias("_prev_n"),
    )
    return prior.withColumn(
        "prev_nb_trajet", F.when(F.col("_prev_m") == F.col("_m") - 1, F.col("_prev_n"))
    ).select(
        "pickup_year",
        "pickup_month",
        "nb_trajet",
        "avg_revenue",
        "avg_trip_distance",
        "prev_nb_trajet",
        F.try_divide(
            (F.col("nb_trajet") - F.col("prev_nb_trajet")).cast("double") * F.lit(100.0),
            F.col("prev_nb_trajet").cast("double"),
        ).alias("change_pct"),
    )


def top_pickup_zones(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the most trips (ties by smaller zone id)."""
    zones = clean.groupBy("pulocationid").agg(F.count(F.lit(1)).alias("trip_volume"))
    ranked = with_share(zones, "trip_volume", "popularity_pct")
    top = ranked.orderBy(F.col("trip_volume").desc(), F.col("pulocationid").asc()).limit(k)
    order = Window.orderBy(F.col("trip_volume").desc(), F.col("pulocationid").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("zone_rank"),
        "pulocationid",
        "trip_volume",
        "popularity_pct",
    )


def peak_hours(clean: DataFrame) -> DataFrame:
    """Per hour of day: trips, share of trips and demand rank (ties share)."""
    hours = clean.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("nb_trajet"))
    return with_rank_desc(with_share(hours, "nb_trajet", "share_pct"), "nb_trajet", "demand_rank")


def trip_averages(clean: DataFrame) -> DataFrame:
    """Overall clean-trip KPIs: trips, mean revenue, mean distance, total revenue."""
    return clean.agg(
        F.count(F.lit(1)).alias("nb_trajet"),
        exact_avg("total_amount").alias("avg_revenue"),
        exact_avg("trip_distance").alias("avg_trip_distance"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def clean_metric_profile(clean: DataFrame) -> DataFrame:
    """Clean trips, and min, max and mean of duration, speed and tip percentage."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.min("trip_duration_min").alias("min_duration"),
        F.max("trip_duration_min").alias("max_duration"),
        exact_avg("trip_duration_min").alias("avg_duration"),
        F.min("avg_speed_mph").alias("min_speed"),
        F.max("avg_speed_mph").alias("max_speed"),
        exact_avg("avg_speed_mph").alias("avg_speed"),
        F.min("tip_percentage").alias("min_tip_pct"),
        F.max("tip_percentage").alias("max_tip_pct"),
        exact_avg("tip_percentage").alias("avg_tip_pct"),
    )


def clean_metric_quartiles(clean: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of duration, speed and tip percentage."""
    return quartiles(
        clean,
        {
            "duration": "trip_duration_min",
            "speed": "avg_speed_mph",
            "tip_pct": "tip_percentage",
        },
        accuracy=accuracy,
    )


__all__ = [
    "clean_metric_profile",
    "clean_metric_quartiles",
    "day_period_summary",
    "distance_band_summary",
    "duration_by_zone",
    "hourly_patterns_by_day_type",
    "monthly_trend",
    "most_profitable_zones",
    "peak_hours",
    "revenue_by_weekday",
    "speed_by_period",
    "tips_by_payment_type",
    "top_pickup_zones",
    "trip_averages",
    "weekday_weekend_summary",
    "zone_hour_heatmap",
    "zone_period_revenue",
]
