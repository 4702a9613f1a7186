"""Profiling of the raw trips before cleaning: completeness, numeric ranges,
quartiles, code cardinalities and four data-quality violation rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.measures import safe_percent
from cabflow.operators.profiling import (
    QUARTILE_PREFIXES,
    cardinality,
    completeness,
    completeness_aggs,
    describe,
    numeric_aggs,
    numeric_summary,
    quartile_aggs,
    quartile_columns,
    quartiles,
    to_long,
    violation_rate,
    violation_rates,
)
from cabflow.sources.raw import RAW_SCHEMA

# Short names of the raw columns in completeness output, in raw column order.
COMPLETENESS_ALIASES = {
    "vendorid": "vendorid",
    "pickup": "tpep_pickup_datetime",
    "dropoff": "tpep_dropoff_datetime",
    "passenger": "passenger_count",
    "distance": "trip_distance",
    "ratecode": "ratecodeid",
    "store": "store_and_fwd_flag",
    "pulocation": "pulocationid",
    "dolocation": "dolocationid",
    "payment": "payment_type",
    "fare": "fare_amount",
    "extra": "extra",
    "mta_tax": "mta_tax",
    "tip": "tip_amount",
    "tolls": "tolls_amount",
    "surcharge": "improvement_surcharge",
    "total": "total_amount",
    "congestion": "congestion_surcharge",
    "airport_fee": "airport_fee",
    "cbd_fee": "cbd_congestion_fee",
    "file_name": "file_name",
}

# The five numeric columns profiled for ranges and quartiles.
NUMERIC_ALIASES = {
    "passenger": "passenger_count",
    "distance": "trip_distance",
    "fare": "fare_amount",
    "tolls": "tolls_amount",
    "total": "total_amount",
}

# The five code columns whose distinct values are counted.
CODE_ALIASES = {
    "vendor_count": "vendorid",
    "ratecode_count": "ratecodeid",
    "pickup_count": "pulocationid",
    "dropoff_count": "dolocationid",
    "payment_count": "payment_type",
}

QUARTILE_ACCURACY = 10000


def quality_predicates() -> dict[str, Column]:
    """The four raw violations; a NULL operand does not count."""
    return {
        "bad_time_order": F.col("tpep_pickup_datetime") >= F.col("tpep_dropoff_datetime"),
        "negative_fare": F.col("fare_amount") < 0,
        "negative_total": F.col("total_amount") < 0,
        "extreme_distance": F.col("trip_distance") > 1000,
    }


# Profiling statement name -> violation predicate name.
RATE_STATEMENTS = {
    "time_order": "bad_time_order",
    "negative_fare": "negative_fare",
    "negative_total": "negative_total",
    "extreme_distance": "extreme_distance",
}


def profile_completeness(raw: DataFrame) -> DataFrame:
    return completeness(raw, COMPLETENESS_ALIASES)


def profile_numeric(raw: DataFrame) -> DataFrame:
    return numeric_summary(raw, NUMERIC_ALIASES)


def profile_quartiles(raw: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    return quartiles(raw, NUMERIC_ALIASES, accuracy)


def profile_cardinality(raw: DataFrame) -> DataFrame:
    return cardinality(raw, CODE_ALIASES)


def approx_profile_cardinality(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of the code cardinalities.

    The default relative standard deviation of 2 % keeps a 5 % error bound at
    2.5 standard deviations, while the sketch (4096 registers) stays small
    enough to merge cheaply across thousands of tasks.
    """
    return cardinality(raw, CODE_ALIASES, approximate=True, rsd=rsd).select(
        *[F.col(a).cast("bigint").alias(a) for a in CODE_ALIASES]
    )


def invalid_time_order_rate(raw: DataFrame) -> DataFrame:
    return violation_rate(raw, quality_predicates()["bad_time_order"])


def negative_fare_rate(raw: DataFrame) -> DataFrame:
    return violation_rate(raw, quality_predicates()["negative_fare"])


def negative_total_rate(raw: DataFrame) -> DataFrame:
    return violation_rate(raw, quality_predicates()["negative_total"])


def extreme_distance_rate(raw: DataFrame) -> DataFrame:
    return violation_rate(raw, quality_predicates()["extreme_distance"])


def monthly_quality_rates(raw: DataFrame) -> DataFrame:
    """Per source file: rows, the four violation counts and their rates."""
    return violation_rates(raw, quality_predicates(), keys=["file_name"])


def quality_rates(raw: DataFrame) -> DataFrame:
    """Over all rows: total_rows, the four violation counts and their rates."""
    return violation_rates(raw, quality_predicates()).withColumnRenamed("n_rows", "total_rows")


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row aggregates next to each other (a one-to-one join)."""
    key = F.lit(1).alias("_one")
    return left.select(key, "*").join(right.select(key, "*"), "_one").drop("_one")


def raw_profile_report(raw: DataFrame, accuracy: int = QUARTILE_ACCURACY) -> DataFrame:
    """All eight profiling statements in one pass, as (statement, metric, value) rows."""
    preds = quality_predicates()
    aggs = completeness_aggs(COMPLETENESS_ALIASES)
    aggs += numeric_aggs(NUMERIC_ALIASES)
    aggs += quartile_aggs(NUMERIC_ALIASES, accuracy)
    aggs += [F.count_if(p).alias(f"_v_{name}") for name, p in preds.items()]
    # Exact distinct counts are a second aggregation over the five code
    # columns only: mixed into the first, the distinct rewrite would copy
    # every row once per counted column and push the sketches onto their
    # sort-based fallback.
    distinct = profile_cardinality(raw)
    wide = _side_by_side(raw.agg(*aggs), distinct)
    wide = wide.select(
        "*",
        *quartile_columns(NUMERIC_ALIASES),
        *[
            safe_percent(f"_v_{name}", "total_rows").alias(f"_pct_{name}")
            for name in preds
        ],
    )
    entries = [("completeness", "total_rows", "total_rows")]
    entries += [("completeness", f"{a}_not_null", f"{a}_not_null") for a in COMPLETENESS_ALIASES]
    entries += [
        ("numeric", f"{stat}_{a}", f"{stat}_{a}")
        for a in NUMERIC_ALIASES
        for stat in ("min", "max", "avg")
    ]
    entries += [
        ("quartiles", f"{p}_{a}", f"{p}_{a}") for a in NUMERIC_ALIASES for p in QUARTILE_PREFIXES
    ]
    entries += [("cardinality", a, a) for a in CODE_ALIASES]
    for statement, name in RATE_STATEMENTS.items():
        entries.append((statement, "invalid_trips", f"_v_{name}"))
        entries.append((statement, "percent_invalid", f"_pct_{name}"))
    return to_long(wide, entries)
