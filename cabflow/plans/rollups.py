"""Running totals behind the streamed marts and the data-check report.

A mart's figures are counts, the parts of exact sums and non-NULL counts per group; means are derived from
them at the end. Such totals can be kept as Spark streaming state and combined across groups.

The data checks need less: how many trips fail each row-level check, and which dates, hours and zones have
trips. Both come from one aggregation, or the first from the job that writes the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.measures import joined_sum_sql, sum_parts_sql
from cabflow.functions.timeparts import date_from_parts
from cabflow.operators.aggregates import with_share
from cabflow.operators.checks import Check, run_checks
from cabflow.plans import quality
from cabflow.session import materialize


TOTALS = ("total_amount", "trip_distance", "avg_speed_mph")


def totals() -> list[Column]:
    """Trips, and the exact sum's parts and the number of values of each measure."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in TOTALS:
        aggs += [F.expr(sql).alias(f"{c}_{part}") for part, sql in sum_parts_sql(c).items()]
        aggs.append(F.count(c).alias(f"{c}_count"))
    return aggs


def _sum(col: str) -> Column:
    return F.expr(joined_sum_sql(**{part: f"{col}_{part}" for part in sum_parts_sql(col)}))


def _mean(col: str) -> Column:
    return F.try_divide(_sum(col), F.col(f"{col}_count").cast("double"))


def daily_from_totals(t: DataFrame) -> DataFrame:
    return t.select(
        "pickup_date",
        F.col("n").alias("nb_trajet"),
        _mean("trip_distance").alias("avg_trip_distance"),
        _sum("total_amount").alias("total_revenue"),
    )


def hourly_from_totals(t: DataFrame) -> DataFrame:
    return t.select(
        "pickup_hour",
        F.col("n").alias("nb_trajet"),
        _mean("total_amount").alias("avg_revenue"),
        _mean("avg_speed_mph").alias("avg_speed_mph"),
    )


def zone_from_totals(t: DataFrame) -> DataFrame:
    zones = t.select(
        "pulocationid",
        F.col("n").alias("trip_volume"),
        _mean("total_amount").alias("avg_revenue"),
    )
    return with_share(zones, "trip_volume", "popularity_pct")


def kpis_from_totals(t: DataFrame) -> DataFrame:
    return t.select(
        "window_start",
        F.col("n").alias("nb_trajet"),
        _sum("total_amount").alias("total_revenue"),
        _mean("total_amount").alias("avg_revenue"),
    )


def pickup_date() -> Column:
    return date_from_parts("pickup_year", "pickup_month", "pickup_day")


_GRAINS = {"daily_summary": "pickup_date", "hourly_patterns": "pickup_hour", "zone_analysis": "pulocationid"}


def _row_checks() -> list[Check]:
    return [c for c in quality.trip_checks() if c.model == quality.STAGING]


def stream_check_totals(clean: DataFrame) -> DataFrame:
    """Failures of the row-level checks and trips per date, hour and zone, in one small aggregation.

    Each trip counts once for its date, hour and zone each, and once for the checks. The result has a row
    for every date, hour and zone and one more (``grain`` NULL), so a stream can keep it as its state.
    """
    place = {"pickup_date": pickup_date(), "pickup_hour": F.col("pickup_hour"), "pulocationid": F.col("pulocationid")}
    no_key = F.lit(None).cast("string")
    keys = [F.struct(F.lit(model).alias("grain"), place[key].cast("string").alias("key")) for model, key in _GRAINS.items()]
    checks = _row_checks()
    failed = [c.failing().alias(c.name) for c in checks]
    copies = clean.select(F.explode(F.array(F.struct(no_key.alias("grain"), no_key.alias("key")), *keys)).alias("k"), *failed)
    counts = [F.count_if(F.col("k.grain").isNull() & F.col(c.name)).alias(c.name) for c in checks]
    return copies.groupBy("k.grain", "k.key").agg(F.count("*").alias("n"), *counts)


def _report(row_failures: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    return run_checks({quality.STAGING: None, **marts}, quality.trip_checks(), row_counts={quality.STAGING: row_failures})


def _summed(failures: DataFrame) -> DataFrame:
    return failures.agg(*[F.coalesce(F.sum(c.name), F.lit(0)).cast("bigint").alias(c.name) for c in _row_checks()])


def report_from_stream(t: DataFrame) -> DataFrame:
    """The 26-check report from what ``stream_check_totals`` keeps."""
    volume = {"daily_summary": "nb_trajet", "hourly_patterns": "nb_trajet", "zone_analysis": "trip_volume"}
    marts = {model: t.where(F.col("grain") == model).select(F.col("key").alias(key), F.col("n").alias(volume[model])) for model, key in _GRAINS.items()}
    return _report(_summed(t), marts)


def key_counts(clean: DataFrame, *others: Column) -> DataFrame:
    """Trips, and other aggregates, per pickup date, hour and zone: bounded by the calendar and the zone list."""
    return clean.groupBy(pickup_date().alias("pickup_date"), "pickup_hour", "pulocationid").agg(F.count("*").alias("n"), *others)


def mart_keys(counts: DataFrame) -> dict[str, DataFrame]:
    """The keys and volumes of the three marts, from ``key_counts``."""
    n = F.sum("n")
    return {
        "daily_summary": counts.groupBy("pickup_date").agg(n.alias("nb_trajet")),
        "hourly_patterns": counts.groupBy("pickup_hour").agg(n.alias("nb_trajet")),
        "zone_analysis": counts.groupBy("pulocationid").agg(n.alias("trip_volume")),
    }


def row_failures() -> list[Column]:
    """An aggregate for each row-level check: the trips that fail it."""
    return [F.count_if(c.failing()).alias(c.name) for c in _row_checks()]


def check_suite_one_pass(clean: DataFrame) -> DataFrame:
    """The 26-check report of the clean trips and their marts from one scan.

    One aggregation per date, hour and zone carries the failures of the row-level checks and the trips, from
    which the keys of the three marts follow. It is materialised once, so the trips are read a single time.
    """
    counts = materialize(key_counts(clean, *row_failures()))
    return _report(_summed(counts), mart_keys(counts))


def check_suite_after_write(counts: DataFrame, failures: dict[str, int]) -> DataFrame:
    """The 26-check report from ``key_counts`` of the staging trips and the ``row_failures`` seen while they were written."""
    names = [c.name for c in _row_checks()]
    row = counts.sparkSession.createDataFrame([tuple(failures[x] for x in names)], ", ".join(f"`{x}` bigint" for x in names))
    return _report(row, mart_keys(counts))
