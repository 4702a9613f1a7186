"""The daily refresh: load missing files, rebuild staging, publish marts, check.

The steps run in this order as plain calls in one Spark application:

1. create the layers if absent (existing raw files are kept);
2. load the expected monthly files not yet in the raw table;
3. rebuild ``staging.clean_trips`` in full from the whole raw table (a file
   can hold trips of any date, so staging is never patched), the quarantine of
   the trips it leaves out, and the trip fact table;
4. publish the three marts as views over it;
5. run the 26 data checks and store their report. Failures of single trips are
   counted while staging is written, and one scan of staging gives the rest.

Checks run after publishing: failing checks neither stop the run nor withhold
the marts. A rerun on the same folder adds no raw rows and gives the same
report.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.plans import quality, rollups, views
from cabflow.plans.trips import clean_trips, rejected_trips, with_categories
from cabflow.plans.warehouse import (
    Warehouse,
    create_layers,
    publish_view,
    write_table,
)
from cabflow.session import materialize
from cabflow.sources.landing import load_missing

LOAD_YEARS = (2022, 2023, 2024, 2025)


@dataclass
class DailyRun:
    """What a refresh loaded, the rows of each model it built (``model``, ``n_rows``), and its data checks."""

    load_report: DataFrame
    build_report: DataFrame
    check_report: DataFrame


def build_staging(spark: SparkSession, wh: Warehouse, raw: DataFrame) -> dict[str, int]:
    """Rebuild the staging trips in full; returns how many of them fail each row-level check."""
    failures = Observation()
    clean = clean_trips(raw).observe(failures, *rollups.row_failures())
    write_table(spark, clean, wh.staging_table, wh.table_path(wh.staging_table), *views.STAGING_DOCS)
    return failures.get


def build_quarantine(spark: SparkSession, wh: Warehouse, raw: DataFrame) -> None:
    """Rebuild the table of raw trips that staging leaves out, with the reasons."""
    write_table(spark, rejected_trips(raw), wh.quarantine_table, wh.table_path(wh.quarantine_table), *views.QUARANTINE_DOCS)


def build_trip_fact(spark: SparkSession, wh: Warehouse) -> str:
    """Rebuild the trip fact table (staging trips plus their categories) in full."""
    name = f"{wh.final_db}.trip_fact"
    write_table(spark, with_categories(spark.table(wh.staging_table)), name, wh.table_path(name), *views.TRIP_FACT_DOCS)
    return name


def publish_marts(spark: SparkSession, wh: Warehouse) -> None:
    """(Re)create the three mart views over the staging table."""
    for name, sql in views.MART_SQL.items():
        description, column_docs = views.MART_DOCS[name]
        publish_view(
            spark,
            wh.view(name),
            sql(wh.staging_table),
            views.MART_COLUMNS[name],
            description,
            column_docs,
        )


def run_checks(spark: SparkSession, wh: Warehouse, counts: DataFrame, failures: dict[str, int]) -> DataFrame:
    """Run the data checks and store their report.

    ``counts`` are the staging table's ``key_counts``; ``failures`` is what ``build_staging`` returned.
    """
    report = rollups.check_suite_after_write(counts, failures)
    name = f"{wh.final_db}.check_results"
    write_table(spark, report, name, wh.table_path(name), "Failures of each data check in the latest refresh")
    return spark.table(name)


def run_daily(
    spark: SparkSession, landing: str, wh: Warehouse, years: Iterable[int] = LOAD_YEARS
) -> DailyRun:
    """One daily refresh; returns what it loaded, built and checked."""
    create_layers(spark, wh)
    load_report = load_missing(spark, landing, wh.raw_table, years)
    raw = spark.table(wh.raw_table)
    failures = build_staging(spark, wh, raw)
    build_quarantine(spark, wh, raw)
    build_trip_fact(spark, wh)
    publish_marts(spark, wh)
    counts = materialize(rollups.key_counts(spark.table(wh.staging_table)))
    staged = counts.agg(F.lit(quality.STAGING).alias("model"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"))
    marts = [keys.agg(F.lit(model).alias("model"), F.count("*").alias("n_rows")) for model, keys in rollups.mart_keys(counts).items()]
    return DailyRun(load_report, reduce(DataFrame.union, marts, staged), run_checks(spark, wh, counts, failures))


class ChecksFailed(Exception):
    """A daily run whose data checks found failures. The run is published and logged."""


def log_run(spark: SparkSession, wh: Warehouse, result: DailyRun, *, raise_on_failure: bool = False) -> DataFrame:
    """Append a run's loads, builds and checks to the lasting log table and return the whole log.

    A run fails when one of its checks does; files that can't be loaded don't fail it. With
    ``raise_on_failure`` a failed run raises ``ChecksFailed`` after it is logged.
    """
    name = f"{wh.final_db}.run_log"
    path = wh.table_path(name)
    logged = spark.catalog.tableExists(name)
    run = 1 + ((spark.table(name).select(F.max("run")).first()[0] or 0) if logged else 0)
    none = F.lit(None).cast("string")
    passed = F.when(F.col("failures") == 0, "passed").otherwise("failed")
    checks = result.check_report
    failed = F.count_if(F.col("failures") > 0)
    parts = [
        result.load_report.select(F.lit("load"), "file_name", "status", "n_rows", "error"),
        checks.select(F.lit("test"), F.concat_ws(".", "model", "check_name"), passed, "failures", none),
        checks.agg(failed.alias("failures")).select(F.lit("run"), F.lit("run"), passed, "failures", none),
    ]
    parts.append(result.build_report.select(F.lit("build"), "model", F.lit("built"), "n_rows", none))
    log = reduce(DataFrame.union, parts).toDF("task", "item", "status", "n_rows", "error")
    log.select(F.lit(run).alias("run"), "*").coalesce(1).write.mode("append").parquet(path)
    if not logged:
        spark.catalog.createTable(name, path=path, source="parquet", description="Every load, build and check of the daily runs")
    spark.catalog.refreshTable(name)
    if raise_on_failure and (n := checks.agg(failed).first()[0]):
        raise ChecksFailed(f"{n} data checks failed in run {run}; see {name}")
    return spark.table(name)


def catch_up_summary(runs: DataFrame) -> DataFrame:
    """Per file over a series of incremental loads: when and from what it loaded.

    ``runs`` holds one load-report row per (run_date, file_name) with the
    delivery_id of the file in the folder at that run. ``tries`` counts the
    runs that found the file present and not yet loaded, the loading run
    included.
    """
    loaded = F.col("status") == "loaded"
    return runs.groupBy("file_name").agg(
        F.min(F.when(loaded, F.col("run_date"))).alias("loaded_on"),
        F.max(F.when(loaded, F.col("delivery_id"))).alias("delivery_id"),
        F.coalesce(F.sum(F.when(loaded, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("status").isin("loaded", "empty", "failed")).alias("tries"),
    )
