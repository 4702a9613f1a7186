"""Cleaning and derived measures on hand-written edge rows, in two time zones.

All trips here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.plans.trips import clean_trips, rejected_trips
from cabflow.sources.raw import RAW_COLUMNS, RAW_SCHEMA, conform


def _raw(spark, rows):
    """Rows given as dicts of overrides on a default valid trip."""
    base = dict(
        vendorid=1, tpep_pickup_datetime=dt.datetime(2024, 1, 5, 10, 0, 0),
        tpep_dropoff_datetime=dt.datetime(2024, 1, 5, 10, 15, 0), passenger_count=1.0,
        trip_distance=2.0, ratecodeid=1.0, store_and_fwd_flag="N", pulocationid=1,
        dolocationid=2, payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5,
        tip_amount=2.0, tolls_amount=0.0, improvement_surcharge=1.0, total_amount=13.0,
        congestion_surcharge=2.5, airport_fee=0.0, cbd_congestion_fee=None,
        file_name="yellow_tripdata_2024-01.parquet",
    )
    data = [tuple({**base, **r}[c] for c in RAW_COLUMNS) for r in rows]
    return conform(spark.createDataFrame(data, RAW_SCHEMA))


def T(*a):
    return dt.datetime(*a)


KEPT = [
    # (case, overrides, minutes, speed, tip %)
    ("ordinary", {}, 15, 8.0, 20.0),
    ("2 s across a minute boundary",
     {"tpep_pickup_datetime": T(2024, 1, 5, 10, 0, 59),
      "tpep_dropoff_datetime": T(2024, 1, 5, 10, 1, 1)}, 1, 120.0, 20.0),
    ("58 s inside one minute",
     {"tpep_pickup_datetime": T(2024, 1, 5, 10, 0, 1),
      "tpep_dropoff_datetime": T(2024, 1, 5, 10, 0, 59)}, 0, None, 20.0),
    ("across New Year",
     {"tpep_pickup_datetime": T(2024, 12, 31, 23, 50), "tpep_dropoff_datetime": T(2025, 1, 1, 0, 20)},
     30, 4.0, 20.0),
    ("inside the New York DST gap",
     {"tpep_pickup_datetime": T(2024, 3, 10, 2, 30), "tpep_dropoff_datetime": T(2024, 3, 10, 3, 10)},
     40, 3.0, 20.0),
    ("free ride", {"fare_amount": 0.0}, 15, 8.0, None),
    ("negative tip", {"tip_amount": -1.0}, 15, 8.0, -10.0),
    ("lower distance bound", {"trip_distance": 0.1}, 15, 0.4, 20.0),
    ("upper distance bound", {"trip_distance": 100.0}, 15, 400.0, 20.0),
]

DROPPED = [
    {"fare_amount": -0.01},
    {"total_amount": -0.01},
    {"trip_distance": 0.09},
    {"trip_distance": 100.01},
    {"tpep_dropoff_datetime": T(2024, 1, 5, 10, 0, 0)},
    {"tpep_dropoff_datetime": T(2024, 1, 5, 9, 59, 0)},
    {"tpep_pickup_datetime": T(2024, 1, 5, 10, 0, 0, 100000),
     "tpep_dropoff_datetime": T(2024, 1, 5, 10, 0, 0, 900000)},
    {"passenger_count": 0.0},
    {"fare_amount": float("nan")},
    {"fare_amount": None},
    {"total_amount": None},
    {"trip_distance": None},
    {"tpep_pickup_datetime": None},
    {"tpep_dropoff_datetime": None},
    {"passenger_count": None},
    {"pulocationid": None},
    {"dolocationid": None},
]


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_kept_rows_and_measures(spark, zone):
    raw = _raw(spark, [o for _, o, *_ in KEPT])
    got = clean_trips(raw).collect()
    assert len(got) == len(KEPT)
    by_key = {(r["tpep_pickup_datetime"], r["fare_amount"], r["tip_amount"], r["trip_distance"]): r
              for r in got}
    for case, over, minutes, speed, tip in KEPT:
        row = {**dict(tpep_pickup_datetime=T(2024, 1, 5, 10), fare_amount=10.0, tip_amount=2.0,
                      trip_distance=2.0), **over}
        r = by_key[(row["tpep_pickup_datetime"], row["fare_amount"], row["tip_amount"],
                    row["trip_distance"])]
        assert r["trip_duration_min"] == minutes, case
        assert (r["avg_speed_mph"] is None) == (speed is None), case
        if speed is not None:
            assert r["avg_speed_mph"] == pytest.approx(speed, rel=1e-12), case
        assert (r["tip_percentage"] is None) == (tip is None), case
        if tip is not None:
            assert r["tip_percentage"] == pytest.approx(tip, rel=1e-12), case
        assert r["pickup_hour"] == row["tpep_pickup_datetime"].hour, case


def test_dropped_rows_are_quarantined_with_reasons(spark, zone):
    raw = _raw(spark, DROPPED + [{}])
    assert clean_trips(raw).count() == 1
    rejected = rejected_trips(raw).collect()
    assert len(rejected) == len(DROPPED)
    assert all(r["reasons"] for r in rejected)
    nan_row = [r for r in rejected if r["reasons"] == ["fare"] and r["fare_amount"] is None]
    assert len(nan_row) == 2  # the NaN fare became NULL, like the NULL fare


def test_reasons_listed_in_rule_order(spark):
    raw = _raw(spark, [{"fare_amount": -5.0, "total_amount": -8.0, "trip_distance": 0.0,
                        "passenger_count": None, "dolocationid": None}])
    (row,) = rejected_trips(raw).collect()
    assert row["reasons"] == ["fare", "total", "distance", "passengers", "dropoff_zone"]


def test_repeated_rows_stay_repeated(spark):
    raw = _raw(spark, [{}, {}, {}])
    assert clean_trips(raw).count() == 3


def test_conform_matches_names_ignoring_case_and_fills_absent(spark):
    df = spark.createDataFrame(
        [(1, 2.5, float("nan"))], "VendorID int, Trip_Distance double, FARE_AMOUNT double"
    )
    (row,) = conform(df).collect()
    assert row["vendorid"] == 1 and row["trip_distance"] == 2.5
    assert row["fare_amount"] is None and row["total_amount"] is None
    assert conform(df).schema == RAW_SCHEMA or [f.dataType for f in conform(df).schema] == [
        f.dataType for f in RAW_SCHEMA
    ]


def test_unknown_column_is_refused_unless_dropped(spark):
    from cabflow.sources.raw import SchemaMismatch

    df = spark.createDataFrame([(1, 2)], "VendorID int, mystery int")
    with pytest.raises(SchemaMismatch):
        conform(df)
    assert conform(df, drop_unknown=True).columns == RAW_COLUMNS


def test_truncation_keeps_wall_clock_in_dst_gap(spark, zone):
    raw = _raw(spark, [{"tpep_pickup_datetime": T(2024, 3, 10, 2, 30, 0, 700000),
                        "tpep_dropoff_datetime": T(2024, 3, 10, 2, 45, 0, 200000)}])
    (row,) = raw.select("tpep_pickup_datetime", "tpep_dropoff_datetime").collect()
    assert row["tpep_pickup_datetime"] == T(2024, 3, 10, 2, 30, 0)
    assert row["tpep_dropoff_datetime"] == T(2024, 3, 10, 2, 45, 0)
    assert raw.select(F.hour("tpep_pickup_datetime")).first()[0] == 2
