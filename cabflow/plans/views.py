"""The three marts as catalog views over the staging table, with their docs.

The view text states the same aggregations as :mod:`cabflow.plans.marts`
(exact sums, mean = sum / non-NULL count) in Spark SQL, because a
catalog view is stored as SQL text; tests check that both give the same rows.
"""

from __future__ import annotations

from cabflow.functions.measures import exact_avg_sql, exact_sum_sql


def daily_summary_sql(staging: str) -> str:
    return (
        "SELECT make_date(pickup_year, pickup_month, pickup_day) AS pickup_date, "
        f"count(1) AS nb_trajet, {exact_avg_sql('trip_distance')} AS avg_trip_distance, "
        f"{exact_sum_sql('total_amount')} AS total_revenue "
        f"FROM {staging} GROUP BY make_date(pickup_year, pickup_month, pickup_day)"
    )


def hourly_patterns_sql(staging: str) -> str:
    return (
        f"SELECT pickup_hour, count(1) AS nb_trajet, {exact_avg_sql('total_amount')} AS avg_revenue, "
        f"{exact_avg_sql('avg_speed_mph')} AS avg_speed_mph FROM {staging} GROUP BY pickup_hour"
    )


def zone_analysis_sql(staging: str) -> str:
    return (
        "SELECT pulocationid, count(1) AS trip_volume, "
        f"{exact_avg_sql('total_amount')} AS avg_revenue, "
        "try_divide(count(1) * 100.0D, CAST(sum(count(1)) OVER () AS DOUBLE)) "
        f"AS popularity_pct FROM {staging} GROUP BY pulocationid"
    )


# Descriptions stored as comments: (table description, column descriptions).
STAGING_DOCS = (
    "Cleaned yellow-cab trips with derived duration, time parts, speed and tip share",
    {
        "vendorid": "Code of the meter vendor that sent the record",
        "tpep_pickup_datetime": "When the meter was engaged (wall clock)",
        "tpep_dropoff_datetime": "When the meter was disengaged (wall clock)",
        "passenger_count": "Passengers in the vehicle",
        "trip_distance": "Trip distance in miles",
        "ratecodeid": "Rate code in force at the end of the trip",
        "store_and_fwd_flag": "Y if the record was held in the vehicle before sending",
        "pulocationid": "Pickup zone id",
        "dolocationid": "Dropoff zone id",
        "payment_type": "How the passenger paid",
        "fare_amount": "Metered fare",
        "extra": "Extras and surcharges",
        "mta_tax": "Transit tax",
        "tip_amount": "Tip amount",
        "tolls_amount": "Tolls paid",
        "improvement_surcharge": "Improvement surcharge",
        "total_amount": "Total charged to the passenger",
        "congestion_surcharge": "Congestion surcharge",
        "airport_fee": "Airport pickup fee",
        "cbd_congestion_fee": "Central business district congestion fee",
        "trip_duration_min": "Trip duration in minutes (minute boundaries crossed)",
        "pickup_hour": "Hour of the pickup, 0-23",
        "pickup_day": "Day of month of the pickup, 1-31",
        "pickup_month": "Month of the pickup, 1-12",
        "pickup_year": "Year of the pickup",
        "avg_speed_mph": "Mean speed of the trip in miles per hour",
        "tip_percentage": "Tip as a percentage of the fare",
    },
)

QUARANTINE_DOCS = (
    "Raw yellow-cab trips that cleaning left out, with the reasons",
    {"file_name": "Monthly delivery the trip came in", "reasons": "Cleaning rules the trip fails, in their order"},
)

TRIP_FACT_DOCS = (
    "Clean trips with pickup date, distance band, day period and day type",
    {
        **STAGING_DOCS[1],
        "pickup_date": "Calendar date of the pickup",
        "distance_band": "short (<= 1 mile), medium (<= 5), long (<= 10) or very_long",
        "day_period": "night, morning_rush, daytime, evening_rush or evening",
        "day_type": "weekend for Saturday and Sunday, else weekday",
    },
)

MART_DOCS = {
    "daily_summary": (
        "Trips, mean distance and revenue per pickup date",
        {
            "pickup_date": "Date of the pickup",
            "nb_trajet": "Number of trips on the date",
            "avg_trip_distance": "Mean trip distance in miles",
            "total_revenue": "Sum of total amounts on the date",
        },
    ),
    "hourly_patterns": (
        "Trips, mean revenue and mean speed per hour of day",
        {
            "pickup_hour": "Hour of the pickup, 0-23",
            "nb_trajet": "Number of trips in the hour",
            "avg_revenue": "Mean total amount per trip",
            "avg_speed_mph": "Mean of per-trip speeds in miles per hour",
        },
    ),
    "zone_analysis": (
        "Trip volume, mean revenue and share of trips per pickup zone",
        {
            "pulocationid": "Pickup zone id",
            "trip_volume": "Number of trips starting in the zone",
            "avg_revenue": "Mean total amount per trip",
            "popularity_pct": "Share of all trips starting in the zone, in percent",
        },
    ),
}

MART_COLUMNS = {
    "daily_summary": ["pickup_date", "nb_trajet", "avg_trip_distance", "total_revenue"],
    "hourly_patterns": ["pickup_hour", "nb_trajet", "avg_revenue", "avg_speed_mph"],
    "zone_analysis": ["pulocationid", "trip_volume", "avg_revenue", "popularity_pct"],
}

MART_SQL = {
    "daily_summary": daily_summary_sql,
    "hourly_patterns": hourly_patterns_sql,
    "zone_analysis": zone_analysis_sql,
}

__all__ = ["MART_COLUMNS", "MART_DOCS", "MART_SQL", "QUARANTINE_DOCS", "STAGING_DOCS", "TRIP_FACT_DOCS"]
