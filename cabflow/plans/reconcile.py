"""Reconciling the raw trips with the monthly files they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.measures import exact_sum
from cabflow.functions.timeparts import month_start
from cabflow.operators.cleaning import keep
from cabflow.plans.trips import trip_rules
from cabflow.sources.landing import with_file_period
from cabflow.sources.raw import RAW_COLUMNS
from cabflow.sources.tables import even_tasks


def raw_rows_by_file(raw: DataFrame) -> DataFrame:
    """Per file: rows and the earliest and latest pickup."""
    return raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
    )


def out_of_period_pickups(raw: DataFrame) -> DataFrame:
    """Per file: pickups before the month its name covers, and after it.

    Counts are taken per file in one aggregation; the month bounds come from
    the file name, so the comparison is a narrow per-row expression. A name
    whose month isn't one of 1 to 12 has no bounds, so both counts are 0.
    """
    pickup = F.col("tpep_pickup_datetime")
    start = month_start("file_year", "month")
    nxt = F.add_months(F.make_date("file_year", "month", F.lit(1)), 1)
    next_start = F.make_timestamp_ntz(
        F.year(nxt), F.month(nxt), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    dated = with_file_period(raw.select("file_name", "tpep_pickup_datetime")).withColumn(
        "month", F.when(F.col("file_month").between(1, 12), F.col("file_month"))
    )
    return dated.groupBy("file_name", "file_year", "file_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(pickup < start).alias("n_before"),
        F.count_if(pickup >= next_start).alias("n_after"),
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows, values occurring more than once, surplus.

    Rows are compared on all 21 columns, NULL equal to NULL. Grouping whole rows
    keeps them in memory, so they are first dealt over even tasks that each count
    their own copies. Then equal rows meet, so a value repeated very often never
    builds one large group.
    """
    tasks = even_tasks(raw)
    dealt = raw.withColumn("part", (F.monotonically_increasing_id() % tasks).cast("int")).repartitionById(tasks, "part")
    parts = dealt.groupBy("part", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    copies = parts.repartition(tasks, *RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.sum("copies").alias("copies"))
    return (
        copies.groupBy("file_name")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("copies") > 1).alias("repeated_values"),
        )
        .select(
            "file_name",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            "distinct_rows",
            "repeated_values",
            (F.col("n_rows") - F.col("distinct_rows")).cast("bigint").alias("surplus_rows"),
        )
    )


def restated_days(raw: DataFrame, loads: DataFrame) -> DataFrame:
    """How each day's published trips and revenue changed as later files brought more of its trips.

    ``loads`` names the day each file was loaded on (file_name, loaded_on). The trips are grouped by pickup
    day and load first, so what follows is bounded by the calendar.
    """
    clean = keep(raw, trip_rules()).select("file_name", "total_amount", F.to_date("tpep_pickup_datetime").alias("pickup_date"))
    # One row per monthly file.
    dated = clean.join(F.broadcast(loads.select("file_name", "loaded_on")), "file_name")
    parts = dated.groupBy("pickup_date", "loaded_on").agg(F.count("*").alias("n"), exact_sum("total_amount").alias("revenue"))
    days = parts.groupBy("pickup_date").agg(
        F.min("loaded_on").alias("first_published_on"),
        F.min_by("n", "loaded_on").alias("first_nb_trajet"),
        F.min_by("revenue", "loaded_on").alias("first_revenue"),
        F.sum("n").alias("nb_trajet"),
        exact_sum("revenue").alias("total_revenue"),
        (F.count("*") - 1).alias("restatements"),
        F.max("loaded_on").alias("last"),
    )
    return days.withColumn("last_restated_on", F.when(F.col("restatements") > 0, F.col("last"))).drop("last")
