"""Zone forecasts, restated days and the run log on small inputs."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from cabflow import jobs
from cabflow.plans import pipeline, reconcile
from cabflow.plans.warehouse import Warehouse
from cabflow.sources.archive import archive_raw_trips


def test_forecast_covers_every_hour_and_beats_a_flat_mean(spark, mid_dir):
    found = jobs.zone_forecast(spark, mid_dir)
    per_zone = found.groupBy("pulocationid").agg(F.count_distinct("hour_start").alias("hours"), F.count("*").alias("n"))
    assert per_zone.where("hours <> 336 or n <> 336").count() == 0
    errors = found.where("held_out").agg(F.avg(F.expr("pow(actual_trips - forecast_trips, 2)")), F.avg(F.expr("pow(flat_rmse, 2)")), F.min("forecast_trips"))
    ours, flat, least = errors.first()
    assert ours <= flat and least >= 0


def test_a_day_is_restated_when_a_later_file_has_more_of_its_trips(spark, small_dir):
    trip = archive_raw_trips(spark, small_dir).where(
        "fare_amount > 0 and total_amount > 0 and trip_distance between 1 and 9 and passenger_count > 0"
        " and tpep_dropoff_datetime > tpep_pickup_datetime and pulocationid > 0 and dolocationid > 0"
    ).limit(1).withColumn("total_amount", F.lit(10.0))
    raw = trip.withColumn("file_name", F.explode(F.array(*map(F.lit, ["a", "a", "b", "never loaded"]))))
    loads = spark.createDataFrame([("a", dt.date(2024, 2, 1)), ("b", dt.date(2024, 3, 1))], "file_name string, loaded_on date")
    (day,) = reconcile.restated_days(raw, loads).collect()
    assert (day.first_published_on, day.first_nb_trajet, day.first_revenue) == (dt.date(2024, 2, 1), 2, 20.0)
    assert (day.nb_trajet, day.total_revenue, day.restatements, day.last_restated_on) == (3, 30.0, 1, dt.date(2024, 3, 1))


def test_runs_stay_in_the_log_and_can_raise(spark, small_dir, tmp_path):
    tag = uuid.uuid4().hex[:8]
    wh = Warehouse.at(str(tmp_path / "wh"), f"raw_{tag}", f"staging_{tag}", f"final_{tag}")
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "yellow_tripdata_2024-01.parquet").write_bytes(b"made up for the test: not a Parquet file")
    result = pipeline.run_daily(spark, str(landing), wh, years=[2024])
    first = pipeline.log_run(spark, wh, result).collect()
    assert {r.status for r in first if r.task == "load"} == {"failed", "missing"}
    assert [(r.status, r.n_rows) for r in first if r.task == "run"] == [("passed", 0)]
    result.check_report = result.check_report.withColumn("failures", F.lit(1).cast("long"))
    with pytest.raises(pipeline.ChecksFailed):
        pipeline.log_run(spark, wh, result, raise_on_failure=True)
    log = spark.table(f"{wh.final_db}.run_log")
    assert log.where("run = 1").count() == len(first) == log.where("run = 2").count()
