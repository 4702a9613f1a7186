"""The staging model: cleaning rules and derived trip measures.

``clean_trips`` keeps a raw row only when fare and total are non-negative, the
distance lies in [0.1, 100] miles, pickup precedes dropoff, there is at least
one passenger and both zones are known. A NULL in any tested column drops the
row. Repeated rows stay repeated. It then derives the duration in minute
boundaries crossed, the pickup's hour, day, month and year, the mean speed and
the tip as a percentage of the fare. Filtering and deriving are one narrow
stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.measures import day_period, day_type, distance_band, percent_of, speed_mph
from cabflow.functions.timeparts import date_from_parts, minutes_between
from cabflow.operators.cleaning import (
    Rule,
    all_pass,
    failure_counts,
    in_range,
    keep,
    non_negative,
    ordered,
    positive,
    present,
    reject,
)
from cabflow.sources.raw import RAW_COLUMNS, TRIP_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def trip_rules() -> list[Rule]:
    """The cleaning rules, in the order rejection reasons are reported."""
    return [
        Rule("fare", non_negative("fare_amount")),
        Rule("total", non_negative("total_amount")),
        Rule("distance", in_range("trip_distance", 0.1, 100)),
        Rule("time_order", ordered(PICKUP, DROPOFF)),
        Rule("passengers", positive("passenger_count")),
        Rule("pickup_zone", present("pulocationid")),
        Rule("dropoff_zone", present("dolocationid")),
    ]


# Rule names in trip_rules() order.
RULE_NAMES = [
    "fare",
    "total",
    "distance",
    "time_order",
    "passengers",
    "pickup_zone",
    "dropoff_zone",
]

CLEAN_COLUMNS = TRIP_COLUMNS + [
    "trip_duration_min",
    "pickup_hour",
    "pickup_day",
    "pickup_month",
    "pickup_year",
    "avg_speed_mph",
    "tip_percentage",
]


def enrich(df: DataFrame) -> DataFrame:
    """Add duration, pickup time parts, speed and tip percentage."""
    minutes = minutes_between(PICKUP, DROPOFF)
    return df.select(
        *TRIP_COLUMNS,
        minutes.alias("trip_duration_min"),
        F.hour(PICKUP).alias("pickup_hour"),
        F.dayofmonth(PICKUP).alias("pickup_day"),
        F.month(PICKUP).alias("pickup_month"),
        F.year(PICKUP).alias("pickup_year"),
        speed_mph("trip_distance", minutes).alias("avg_speed_mph"),
        percent_of("tip_amount", "fare_amount").alias("tip_percentage"),
    )


def clean_trips(raw: DataFrame) -> DataFrame:
    """The 27-column staging trips from conformed raw trips."""
    return enrich(keep(raw, trip_rules()))


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Every raw row cleaning drops, with the ordered list of failed rules."""
    return reject(raw.select(*RAW_COLUMNS), trip_rules(), "reasons")


def rejection_summary(raw: DataFrame) -> DataFrame:
    """Per rule and for 'any': failing raw rows and their share of all raw rows."""
    counts = failure_counts(raw, trip_rules(), "any")
    names = RULE_NAMES + ["any"]
    stacked = counts.select(
        F.col("_total"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("reason"), F.col(f"`{n}`").alias("n_rows"))
                    for n in names
                ]
            )
        ).alias("r"),
    )
    return stacked.select(
        F.col("r.reason").alias("reason"),
        F.col("r.n_rows").cast("bigint").alias("n_rows"),
        F.try_divide(F.col("r.n_rows") * F.lit(100.0), F.col("_total").cast("double")).alias(
            "pct_of_raw"
        ),
    )


def retention_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: raw rows, rows kept by cleaning, and the kept share."""
    return (
        raw.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(all_pass(trip_rules())).alias("clean_rows"),
        )
        .withColumn(
            "pct_kept",
            F.try_divide(F.col("clean_rows") * F.lit(100.0), F.col("raw_rows").cast("double")),
        )
    )


def with_categories(clean: DataFrame) -> DataFrame:
    """Add pickup_date, distance_band, day_period and day_type to clean trips."""
    pickup_date = date_from_parts("pickup_year", "pickup_month", "pickup_day")
    return clean.select(
        *CLEAN_COLUMNS,
        pickup_date.alias("pickup_date"),
        distance_band("trip_distance").alias("distance_band"),
        day_period("pickup_hour").alias("day_period"),
        day_type(pickup_date).alias("day_type"),
    )


__all__ = [
    "CLEAN_COLUMNS",
    "RULE_NAMES",
    "clean_trips",
    "enrich",
    "rejected_trips",
    "rejection_summary",
    "retention_by_file",
    "trip_rules",
    "with_categories",
]
