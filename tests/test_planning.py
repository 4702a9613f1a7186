"""Operational analyses checked against brute-force pandas versions and a
held-out week."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabflow.plans import planning, trips
from cabflow.sources.archive import archive_raw_trips
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def clean(spark):
    return trips.clean_trips(archive_raw_trips(spark, data_dir("sf0.01"))).cache()


@pytest.fixture(scope="module")
def frame(clean):
    pdf = clean.select("pulocationid", "tpep_pickup_datetime", "pickup_hour",
                       "trip_duration_min", "total_amount", "trip_distance").toPandas()
    pdf["pickup_date"] = pd.to_datetime(pdf["tpep_pickup_datetime"]).dt.normalize()
    pdf["weekday"] = pdf["pickup_date"].dt.dayofweek + 1
    return pdf


def test_anomalies_match_brute_force(clean, frame):
    counts = frame.groupby(["pickup_date", "pickup_hour", "weekday"]).size().rename("n").reset_index()
    base = counts.groupby(["weekday", "pickup_hour"])["n"].agg(["mean", "std", "count"]).reset_index()
    scored = counts.merge(base, on=["weekday", "pickup_hour"])
    scored["z"] = (scored["n"] - scored["mean"]) / scored["std"]
    want = scored[(scored["count"] >= 4) & (scored["z"].abs() >= 1.5)]
    got = planning.traffic_anomaly_alerts(clean, threshold=1.5).toPandas()
    assert len(got) == len(want) > 0
    got_z = sorted(got["z_score"].round(9))
    want_z = sorted(want["z"].round(9))
    assert got_z == pytest.approx(want_z, abs=1e-8)
    assert set(got["alert"]) <= {"spike", "drop"}


def test_roi_matches_brute_force(clean, frame):
    got = planning.roi_by_zone_period(clean).toPandas()
    assert got["nb_trajet"].sum() == len(frame)
    zone = got["pulocationid"].iloc[0]
    period = got["day_period"].iloc[0]
    bounds = {"night": (0, 5), "morning_rush": (6, 9), "daytime": (10, 15),
              "evening_rush": (16, 19), "evening": (20, 23)}[period]
    part = frame[(frame["pulocationid"] == zone) & frame["pickup_hour"].between(*bounds)]
    row = got[(got["pulocationid"] == zone) & (got["day_period"] == period)].iloc[0]
    hours = part["trip_duration_min"].sum() / 60.0
    assert row["revenue_per_engaged_hour"] == pytest.approx(part["total_amount"].sum() / hours)
    assert row["revenue_per_mile"] == pytest.approx(
        part["total_amount"].sum() / part["trip_distance"].sum())


def test_fleet_matches_brute_force(clean, frame):
    got = planning.fleet_optimisation(clean).toPandas()
    days = frame.groupby("weekday")["pickup_date"].nunique()
    slot = frame.groupby(["pulocationid", "weekday", "pickup_hour"]).agg(
        trips=("trip_duration_min", "size"), busy=("trip_duration_min", "sum")).reset_index()
    slot["avg_busy"] = slot["busy"] / 60.0 / slot["weekday"].map(days)
    merged = slot.merge(got, on=["pulocationid", "weekday", "pickup_hour"])
    assert len(merged) == len(got) == len(slot)
    assert np.allclose(merged["avg_busy"], merged["avg_busy_vehicles"])
    assert (merged["vehicles_needed"] == np.ceil(merged["avg_busy"]).astype(int)).all()


def test_forecast_beats_a_flat_mean_on_a_held_out_week(spark):
    clean = trips.clean_trips(archive_raw_trips(spark, data_dir("sf0.1")))
    counts = planning.hourly_counts(clean)
    daily = counts.groupBy("pickup_date").agg(F.sum("nb_trajet").alias("n"))
    end = planning._last_active_date(daily, 0.5)
    cutoff = daily.select(F.date_sub(end, 7).alias("c")).first()["c"]
    train = clean.where(F.to_date("tpep_pickup_datetime") <= F.lit(cutoff))
    forecast = planning.demand_forecast(train, weeks=4).toPandas()
    assert len(forecast) == 168
    held = counts.where((F.col("pickup_date") > F.lit(cutoff))
                        & (F.col("pickup_date") <= F.date_add(F.lit(cutoff), 7))).toPandas()
    actual = forecast.merge(
        held.assign(window_start=pd.to_datetime(held["pickup_date"])
                    + pd.to_timedelta(held["pickup_hour"], unit="h"))[["window_start", "nb_trajet"]],
        on="window_start", how="left").fillna({"nb_trajet": 0})
    seasonal = np.abs(actual["forecast_trips"] - actual["nb_trajet"]).sum()
    flat = np.abs(actual["nb_trajet"].mean() - actual["nb_trajet"]).sum()
    assert actual["nb_trajet"].sum() > 0
    assert seasonal < flat
    assert math.isfinite(seasonal)
