"""Laws the jobs obey on the test archives, plus plan shape checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow import jobs
from cabflow.functions.measures import exact_avg, exact_sum
from cabflow.plans import analytics, marts, profile, quality, reconcile, trips
from cabflow.sources.archive import archive_raw_trips
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return archive_raw_trips(spark, data_dir("odd")).cache()


@pytest.fixture(scope="module")
def clean(raw):
    return trips.clean_trips(raw).cache()


def test_clean_and_rejected_partition_the_raw_rows(raw, clean):
    rejected = trips.rejected_trips(raw)
    assert clean.count() + rejected.count() == raw.count()
    cols = trips.CLEAN_COLUMNS[:20]
    back = clean.select(*cols).unionByName(rejected.select(*cols))
    assert back.exceptAll(raw.select(*cols)).count() == 0
    assert raw.select(*cols).exceptAll(back).count() == 0


def test_mart_counts_sum_to_clean_rows(clean):
    n = clean.count()
    for df, col in (
        (marts.daily_summary(clean), "nb_trajet"),
        (marts.hourly_patterns(clean), "nb_trajet"),
        (marts.zone_analysis(clean), "trip_volume"),
        (analytics.distance_band_summary(clean), "nb_trajet"),
        (analytics.zone_hour_heatmap(clean), "nb_trajet"),
        (analytics.zone_period_revenue(clean), "nb_trajet"),
    ):
        assert df.agg(F.sum(col)).first()[0] == n


def test_shares_sum_to_100(clean):
    for df, col in (
        (marts.zone_analysis(clean), "popularity_pct"),
        (analytics.day_period_summary(clean), "share_pct"),
        (analytics.peak_hours(clean), "share_pct"),
    ):
        assert df.agg(F.sum(col)).first()[0] == pytest.approx(100.0, abs=1e-9)


def test_results_do_not_depend_on_partitioning(spark, raw):
    one = trips.clean_trips(raw.coalesce(1))
    many = trips.clean_trips(raw.repartition(17))
    for fn in (marts.daily_summary, marts.hourly_patterns, marts.zone_analysis,
               analytics.trip_averages, analytics.weekday_weekend_summary):
        a = sorted(tuple(r) for r in fn(one).collect())
        b = sorted(tuple(r) for r in fn(many).collect())
        assert a == b, fn.__name__


def test_failing_rows_match_the_check_report(clean):
    report = {
        r["check_name"]: r["failures"]
        for r in quality.check_suite(quality.models_from_staging(clean)).collect()
        if r["model"] == quality.STAGING
    }
    rows = {r["check_name"]: r["count"]
            for r in quality.check_failing_rows(clean).groupBy("check_name").count().collect()}
    assert {k: v for k, v in report.items() if v} == rows
    assert len(report) == 20


def test_every_check_fails_on_a_model_built_to_break_it(spark, clean):
    # Made-up broken rows: every row-level condition violated or NULL.
    sample = clean.limit(1)
    broken = sample.select(
        F.lit(None).cast("bigint").alias("vendorid"),
        F.col("tpep_dropoff_datetime").alias("tpep_pickup_datetime"),
        F.col("tpep_pickup_datetime").alias("tpep_dropoff_datetime"),
        F.lit(0.0).alias("passenger_count"),
        F.lit(500.0).alias("trip_distance"),
        *[F.col(c) for c in trips.CLEAN_COLUMNS[5:7]],
        *[F.lit(None).cast("bigint").alias(c) for c in ("pulocationid", "dolocationid")],
        F.col("payment_type"),
        F.lit(-1.0).alias("fare_amount"),
        *[F.col(c) for c in trips.CLEAN_COLUMNS[11:16]],
        F.lit(-1.0).alias("total_amount"),
        *[F.col(c) for c in trips.CLEAN_COLUMNS[17:20]],
        F.lit(-3).cast("bigint").alias("trip_duration_min"),
        F.lit(24).alias("pickup_hour"),
        F.lit(0).alias("pickup_day"),
        F.lit(13).alias("pickup_month"),
        F.col("pickup_year"),
        F.lit(-1.0).alias("avg_speed_mph"),
        F.lit(-5.0).alias("tip_percentage"),
    )
    nulls = sample.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in clean.schema])
    staging = broken.unionByName(nulls)
    dup_daily = spark.createDataFrame(
        [(None, None, 1.0, 1.0), ("2024-01-01", 1, 1.0, 1.0), ("2024-01-01", 2, 1.0, 1.0)],
        "pickup_date string, nb_trajet bigint, avg_trip_distance double, total_revenue double",
    ).withColumn("pickup_date", F.to_date("pickup_date"))
    hourly = spark.createDataFrame([(None, 1, 1.0, 1.0)],
                                   "pickup_hour int, nb_trajet bigint, avg_revenue double, avg_speed_mph double")
    zones = spark.createDataFrame([(None, 1, 1.0, 1.0), (5, 1, 1.0, 1.0), (5, 1, 1.0, 1.0)],
                                  "pulocationid bigint, trip_volume bigint, avg_revenue double, popularity_pct double")
    report = quality.check_suite({"clean_trips": staging, "daily_summary": dup_daily,
                                  "hourly_patterns": hourly, "zone_analysis": zones}).collect()
    assert len(report) == 26
    assert [r["check_name"] for r in report if r["passed"]] == []


def test_fixture_checks_fail_only_where_the_data_is_dirty(clean):
    report = {(r["model"], r["check_name"]): r
              for r in quality.check_suite(quality.models_from_staging(clean)).collect()}
    failing = {k for k, r in report.items() if not r["passed"]}
    assert failing <= {("clean_trips", "not_null_vendorid"),
                       ("clean_trips", "expression_tip_percentage")}


def _rank_ok(values: np.ndarray, fraction: float, got: float) -> bool:
    values = np.sort(values[~np.isnan(values)])
    n = len(values)
    target = math.ceil(fraction * n)
    positions = np.nonzero(values == got)[0] + 1
    return positions.size > 0 and np.min(np.abs(positions - target)) <= n / 1000


def test_quartiles_within_rank_error(raw, clean):
    q = profile.profile_quartiles(raw).first().asDict()
    cols = raw.select(*profile.NUMERIC_ALIASES.values()).toPandas()
    for alias, col in profile.NUMERIC_ALIASES.items():
        v = cols[col].to_numpy(dtype=float)
        for prefix, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(v, p, q[f"{prefix}_{alias}"]), (alias, prefix)
    cq = analytics.clean_metric_quartiles(clean).first().asDict()
    cc = clean.select("trip_duration_min", "avg_speed_mph", "tip_percentage").toPandas()
    for alias, col in (("duration", "trip_duration_min"), ("speed", "avg_speed_mph"),
                       ("tip_pct", "tip_percentage")):
        v = cc[col].to_numpy(dtype=float)
        for prefix, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(v, p, cq[f"{prefix}_{alias}"]), (alias, prefix)


def test_approximate_cardinality_within_5_percent(raw):
    exact = profile.profile_cardinality(raw).first().asDict()
    approx = profile.approx_profile_cardinality(raw).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, k


def test_profile_report_repeats_the_single_profiles(spark, raw):
    long = {(r["statement"], r["metric"]): r["value"]
            for r in profile.raw_profile_report(raw).collect()}
    for statement, df in (("completeness", profile.profile_completeness(raw)),
                          ("numeric", profile.profile_numeric(raw)),
                          ("cardinality", profile.profile_cardinality(raw))):
        for k, v in df.first().asDict().items():
            assert long[(statement, k)] == pytest.approx(v, rel=1e-12), (statement, k)
    rate = profile.negative_fare_rate(raw).first()
    assert long[("negative_fare", "invalid_trips")] == rate["invalid_trips"]
    assert long[("negative_fare", "percent_invalid")] == pytest.approx(rate["percent_invalid"])
    assert len(long) == 22 + 15 + 15 + 5 + 8


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans(spark):
    folder = data_dir("sf0.001")
    clean_plan = _plan(trips.clean_trips(archive_raw_trips(spark, folder)))
    assert "Exchange" not in clean_plan
    assert "PythonUDF" not in clean_plan and "BatchEvalPython" not in clean_plan
    assert "PushedFilters: [IsNotNull" in clean_plan
    report_plan = _plan(jobs.raw_profile_report(spark, folder))
    # One full scan per archive table for the one-pass profile, and one scan
    # per table that reads only the five code columns for the exact distinct
    # counts.
    assert report_plan.count("FileScan parquet") == 4
    narrow = [line for line in report_plan.splitlines()
              if "FileScan parquet" in line and "ReadSchema: struct<VendorID" in line
              and "tpep_pickup_datetime" not in line.split("ReadSchema")[1]]
    assert len(narrow) == 2
    # The share of all trips comes from the aggregated rows: one scan per table. The job reads the staging table alone.
    from_archive = marts.zone_analysis(trips.clean_trips(archive_raw_trips(spark, folder)))
    for zone, tables in ((from_archive, 2), (jobs.zone_analysis(spark, folder), 1)):
        zone.collect()
        final = _plan(zone).split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == tables


def test_repeats_are_counted_in_even_tasks(spark, raw):
    """Whole rows are grouped only after they are dealt, and copies that were dealt apart are one value."""
    rows = raw.limit(50).withColumn("file_name", F.lit("a")).distinct()
    n = rows.count()
    many = rows.crossJoin(spark.range(40).repartition(5)).drop("id")
    found = reconcile.duplicate_raw_rows(many)
    assert [tuple(r) for r in found.collect()] == [("a", 40 * n, n, n, 39 * n)]
    plan = _plan(reconcile.duplicate_raw_rows(archive_raw_trips(spark, data_dir("sf0.001")))).splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line)
    steps = [line for line in plan[:scan] if "Exchange" in line or "HashAggregate" in line]
    assert "Exchange" in steps[-1]


def test_exact_sums_keep_infinite_and_large_values(spark):
    table = spark.createDataFrame(
        [("inf", 10.0), ("inf", 20.0), ("inf", float("inf")), ("large", 1e27), ("large", 0.5), ("cents", 0.1), ("cents", -0.3), ("cents", 1234.57), ("cents", None), ("none", None)],
        "kind string, x double",
    )
    found = {r.kind: (r.total, r.mean) for r in table.groupBy("kind").agg(exact_sum("x").alias("total"), exact_avg("x").alias("mean")).collect()}
    assert found == {"inf": (float("inf"),) * 2, "large": (1e27, 5e26), "cents": (1234.37, 1234.37 / 3), "none": (None, None)}
