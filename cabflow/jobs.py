"""Ready-to-run jobs over a trip archive folder.

Each job takes a SparkSession and the archive folder (see
:mod:`cabflow.sources.archive`) and returns a DataFrame. Jobs only wire
sources to the operators and presets in :mod:`cabflow.plans`; all the work is
lazy Spark plans, nothing is collected. Staging trips, quarantine and marts are
kept in a warehouse that lasts, and rebuilt when the archive's files change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans import (
    analytics,
    charges,
    deliveries,
    fleet,
    planning,
    profile,
    quality,
    reconcile,
    rollups,
    trips,
    views,
    zones,
)
from cabflow.plans.pipeline import build_quarantine, build_staging, build_trip_fact, publish_marts
from cabflow.plans.warehouse import Warehouse, create_layers, folder_state, is_current, note_source, stored_docs
from cabflow.session import shared_root
from cabflow.sources.archive import archive_raw_trips, delivery_log, operating_costs, taxi_zones, trip_table_paths


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return trips.clean_trips(archive_raw_trips(spark, folder))


# --- staging and quarantine -------------------------------------------------


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The lasting warehouse of an archive, below the shared folder, under names of its own.

    All jobs over the archive share it, so none leaves tables of its own behind.
    """
    root = shared_root(spark)
    tag = hashlib.sha256(f"{root} {folder}".encode()).hexdigest()[:12]
    wh = Warehouse.at(f"{root}/cabflow-archive-{tag}", f"raw_{tag}", f"staging_{tag}", f"final_{tag}")
    create_layers(spark, wh)
    return wh


def _build(spark: SparkSession, folder: str, table: str, build: Callable[[DataFrame], object]) -> None:
    """Build a table from the archived trips unless it was built from the very same files."""
    state = folder_state(spark, trip_table_paths(folder))
    if not is_current(spark, table, state):
        build(archive_raw_trips(spark, folder))
        note_source(spark, table, state)


def _published(spark: SparkSession, folder: str) -> Warehouse:
    """The archive's warehouse with current staging trips and the marts as views over them."""
    wh = _warehouse(spark, folder)
    _build(spark, folder, wh.staging_table, lambda raw: build_staging(spark, wh, raw))
    publish_marts(spark, wh)
    return wh


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips with duration, pickup time parts, speed and tip percentage: the staging table."""
    return spark.table(_published(spark, folder).staging_table)


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips cleaning drops, each with every rule it fails: the quarantine table beside staging."""
    wh = _warehouse(spark, folder)
    _build(spark, folder, wh.quarantine_table, lambda raw: build_quarantine(spark, wh, raw))
    return spark.table(wh.quarantine_table)


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips failing each cleaning rule, as counts and shares."""
    return trips.rejection_summary(archive_raw_trips(spark, folder))


def retention_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: raw rows, rows kept by cleaning and the kept share."""
    return trips.retention_by_file(archive_raw_trips(spark, folder))


def trip_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips with distance band, day period and weekday/weekend labels,
    written as the trip fact table and read back from it."""
    wh = _published(spark, folder)
    return spark.table(build_trip_fact(spark, wh))


# --- marts -------------------------------------------------------------------


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean distance and revenue per pickup date: a view over the staging table."""
    return spark.table(_published(spark, folder).view("daily_summary"))


def hourly_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean revenue and mean speed per hour of day: a view over the staging table."""
    return spark.table(_published(spark, folder).view("hourly_patterns"))


def zone_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean revenue and share of trips per pickup zone: a view over the staging table."""
    return spark.table(_published(spark, folder).view("zone_analysis"))


# --- analytics ---------------------------------------------------------------


def distance_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.distance_band_summary(_clean(spark, folder))


def day_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.day_period_summary(_clean(spark, folder))


def speed_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.speed_by_period(_clean(spark, folder))


def weekday_weekend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekday_weekend_summary(_clean(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_by_weekday(_clean(spark, folder))


def tips_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tips_by_payment_type(_clean(spark, folder))


def most_profitable_zones(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.most_profitable_zones(_clean(spark, folder))


def duration_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.duration_by_zone(_clean(spark, folder))


def hourly_patterns_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_patterns_by_day_type(_clean(spark, folder))


def zone_period_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zone_period_revenue(_clean(spark, folder))


def zone_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zone_hour_heatmap(_clean(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_trend(_clean(spark, folder))


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_pickup_zones(_clean(spark, folder))


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_hours(_clean(spark, folder))


def trip_averages(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trip_averages(_clean(spark, folder))


def clean_metric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.clean_metric_profile(_clean(spark, folder))


def clean_metric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.clean_metric_quartiles(_clean(spark, folder))


# --- profiling of the raw trips ---------------------------------------------


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the raw trips table, whatever the files' types."""
    return profile.describe(spark, archive_raw_trips(spark, folder).schema)


def profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_completeness(archive_raw_trips(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_numeric(archive_raw_trips(spark, folder))


def profile_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_quartiles(archive_raw_trips(spark, folder))


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_cardinality(archive_raw_trips(spark, folder))


def approx_profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_profile_cardinality(archive_raw_trips(spark, folder))


def invalid_time_order_rate(spark: SparkSession, folder: str) -> DataFrame:
    return profile.invalid_time_order_rate(archive_raw_trips(spark, folder))


def negative_fare_rate(spark: SparkSession, folder: str) -> DataFrame:
    return profile.negative_fare_rate(archive_raw_trips(spark, folder))


def negative_total_rate(spark: SparkSession, folder: str) -> DataFrame:
    return profile.negative_total_rate(archive_raw_trips(spark, folder))


def extreme_distance_rate(spark: SparkSession, folder: str) -> DataFrame:
    return profile.extreme_distance_rate(archive_raw_trips(spark, folder))


def monthly_quality_rates(spark: SparkSession, folder: str) -> DataFrame:
    return profile.monthly_quality_rates(archive_raw_trips(spark, folder))


def raw_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.raw_profile_report(archive_raw_trips(spark, folder))


# --- data checks -------------------------------------------------------------


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 26 data checks on the staging trips and the three marts.

    All four models' figures come from one aggregation over one scan.
    """
    return rollups.check_suite_one_pass(_clean(spark, folder))


def check_failing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_failing_rows(_clean(spark, folder))


# --- landing folder reports ---------------------------------------------------


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per expected 2022-2025 monthly file: deliveries, latest content, trip rows."""
    return deliveries.landing_audit(
        spark, delivery_log(spark, folder), archive_raw_trips(spark, folder)
    )


def unexpected_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered names that no load expects."""
    return deliveries.unexpected_landing_files(spark, delivery_log(spark, folder))


def file_period(spark: SparkSession, folder: str) -> DataFrame:
    """Year and month read from each delivered file name."""
    return deliveries.file_period(delivery_log(spark, folder))


# --- warehouse documentation -------------------------------------------------


def persist_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The comments of the staging table and the mart views, as the catalog holds them."""
    wh = _published(spark, folder)
    return stored_docs(spark, [wh.staging_table] + [wh.view(m) for m in views.MART_SQL])


# --- reconciliation of raw rows with their files -------------------------------


def raw_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: rows and pickup time range."""
    return reconcile.raw_rows_by_file(archive_raw_trips(spark, folder))


def out_of_period_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: pickups dated before or after the month it covers."""
    return reconcile.out_of_period_pickups(archive_raw_trips(spark, folder))


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: exact repeats among its raw rows."""
    return reconcile.duplicate_raw_rows(archive_raw_trips(spark, folder))


def charge_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per monthly file: the billed money by part, and what the totals don't account for."""
    return charges.charge_reconciliation(archive_raw_trips(spark, folder))


# --- operations planning -------------------------------------------------------


def traffic_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose city-wide trip count is far from the usual weekday-hour count."""
    return planning.traffic_anomaly_alerts(_clean(spark, folder))


def roi_by_zone_period(spark: SparkSession, folder: str) -> DataFrame:
    """Earnings per engaged hour and per mile by pickup zone and day period."""
    return planning.roi_by_zone_period(_clean(spark, folder))


def fleet_optimisation(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles needed per pickup zone, weekday and hour."""
    return planning.fleet_optimisation(_clean(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trips forecast for the week after the data ends."""
    return planning.demand_forecast(_clean(spark, folder))


def fleet_positioning(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis that must wait in each zone when a day begins, and those to bring in overnight."""
    return fleet.fleet_positioning(_clean(spark, folder))


# --- zones ---------------------------------------------------------------------


def congestion_fee_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: whether the central-district fee kept trips away from the core zones."""
    return charges.congestion_fee_effect(archive_raw_trips(spark, folder), taxi_zones(spark, folder))


def zone_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue by pickup zone, borough and city, with names."""
    return zones.zone_report(_clean(spark, folder), taxi_zones(spark, folder))


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips between every two zones, with the way back and typical duration."""
    return zones.zone_flows(_clean(spark, folder), taxi_zones(spark, folder))


def operating_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue against operating costs by pickup zone and day period."""
    return zones.operating_profit(_clean(spark, folder), operating_costs(spark, folder))


def zone_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trips per pickup zone for a held-out week and the week to come."""
    return zones.zone_forecast(_clean(spark, folder), archive_raw_trips(spark, folder))
