"""Loading monthly files: schema drift, bad files, reruns and single-file reloads.

Every file here is made up for the test and written to a fresh folder.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabflow.sources import landing as ld
from cabflow.sources.tables import even_tasks, in_even_tasks

NAME = "yellow_tripdata_{}.parquet"


def _trips(n: int, vendor_type, passenger_type, airport_col: str, with_cbd: bool, **over):
    base = dt.datetime(2025, 1, 5, 10, 0, 0)
    cols = {
        "VendorID": pa.array([1] * n, vendor_type),
        "tpep_pickup_datetime": pa.array([base] * n, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([base + dt.timedelta(minutes=15)] * n, pa.timestamp("us")),
        "passenger_count": pa.array([1] * n, passenger_type),
        "trip_distance": pa.array([2.0] * n, pa.float64()),
        "RatecodeID": pa.array([1] * n, pa.int64()),
        "store_and_fwd_flag": pa.array(["N"] * n, pa.string()),
        "PULocationID": pa.array([132] * n, pa.int32()),
        "DOLocationID": pa.array([48] * n, pa.int32()),
        "payment_type": pa.array([1] * n, pa.int64()),
        "fare_amount": pa.array([10.0] * n, pa.float64()),
        "extra": pa.array([0.0] * n, pa.float64()),
        "mta_tax": pa.array([0.5] * n, pa.float64()),
        "tip_amount": pa.array([2.0] * n, pa.float64()),
        "tolls_amount": pa.array([0.0] * n, pa.float64()),
        "improvement_surcharge": pa.array([1.0] * n, pa.float64()),
        "total_amount": pa.array([13.5] * n, pa.float64()),
        "congestion_surcharge": pa.array([2.5] * n, pa.float64()),
        airport_col: pa.array([0.0] * n, pa.float64()),
    }
    if with_cbd:
        cols["cbd_congestion_fee"] = pa.array([0.75] * n, pa.float64())
    for k, v in over.items():
        cols[k] = v
    return pa.table(cols)


@pytest.fixture()
def folders(spark):
    root = tempfile.mkdtemp(prefix="cabflow-load-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    # 2022-01: older physical types, lower-case airport fee, no cbd fee column.
    pq.write_table(_trips(3, pa.int64(), pa.float64(), "airport_fee", False),
                   os.path.join(landing, NAME.format("2022-01")))
    # 2025-01: newer physical types and spelling, all columns.
    pq.write_table(_trips(4, pa.int32(), pa.int64(), "Airport_fee", True),
                   os.path.join(landing, NAME.format("2025-01")))
    # 2025-02: an old pickup, two identical rows, a NaN fare, a fractional second.
    odd = _trips(3, pa.int32(), pa.int64(), "Airport_fee", True)
    odd = odd.set_column(
        odd.schema.get_field_index("tpep_pickup_datetime"),
        "tpep_pickup_datetime",
        pa.array([dt.datetime(2009, 1, 1, 0, 0, 0), dt.datetime(2025, 2, 1, 10, 0, 0, 600000),
                  dt.datetime(2025, 2, 1, 10, 0, 0, 600000)], pa.timestamp("us")),
    )
    odd = odd.set_column(
        odd.schema.get_field_index("fare_amount"), "fare_amount",
        pa.array([float("nan"), 10.0, 10.0], pa.float64()),
    )
    pq.write_table(odd, os.path.join(landing, NAME.format("2025-02")))
    # 2025-03: not Parquet at all.
    with open(os.path.join(landing, NAME.format("2025-03")), "wb") as f:
        f.write(b"made-up bytes that are not a parquet file")
    # 2025-04 is absent. 2025-05 holds one unknown column.
    pq.write_table(
        _trips(2, pa.int32(), pa.int64(), "Airport_fee", True,
               surprise_column=pa.array([1, 2], pa.int64())),
        os.path.join(landing, NAME.format("2025-05")),
    )
    # 2025-06: valid and empty.
    pq.write_table(_trips(0, pa.int32(), pa.int64(), "Airport_fee", True),
                   os.path.join(landing, NAME.format("2025-06")))
    table = f"raw_{uuid.uuid4().hex[:8]}"
    ld.create_raw_table(spark, table, os.path.join(root, "raw"))
    return landing, table


def _manifest(spark, names):
    return spark.createDataFrame([(name,) for name in names], "file_name string")


def _statuses(report):
    return {r["file_name"]: (r["status"], r["n_rows"]) for r in report.collect()}


def test_load_statuses_and_conforming(spark, folders):
    landing, table = folders
    names = [NAME.format(m) for m in ("2022-01", "2025-01", "2025-02", "2025-03",
                                      "2025-04", "2025-05", "2025-06")]
    report = ld.load_expected(spark, landing, table, _manifest(spark, names))
    got = _statuses(report)
    assert got == {
        NAME.format("2022-01"): ("loaded", 3),
        NAME.format("2025-01"): ("loaded", 4),
        NAME.format("2025-02"): ("loaded", 3),
        NAME.format("2025-03"): ("failed", 0),
        NAME.format("2025-04"): ("missing", 0),
        NAME.format("2025-05"): ("failed", 0),
        NAME.format("2025-06"): ("empty", 0),
    }
    errors = {r["file_name"]: r["error"] for r in report.collect()}
    assert errors[NAME.format("2025-01")] is None
    assert "surprise_column" in errors[NAME.format("2025-05")]

    rows = spark.table(table)
    assert rows.count() == 10
    old = rows.where(F.col("file_name") == NAME.format("2022-01"))
    assert old.where(F.col("cbd_congestion_fee").isNull()).count() == 3
    assert old.where(F.col("airport_fee") == 0.0).count() == 3
    odd = rows.where(F.col("file_name") == NAME.format("2025-02")).collect()
    assert sum(r["fare_amount"] is None for r in odd) == 1
    assert all(r["tpep_pickup_datetime"].microsecond == 0 for r in odd)
    assert sorted(r["tpep_pickup_datetime"].year for r in odd) == [2009, 2025, 2025]


def test_rerun_adds_nothing_and_retries_the_rest(spark, folders):
    landing, table = folders
    first = _statuses(ld.load_missing(spark, landing, table, years=(2022, 2025)))
    from_rows = {r["file_name"] for r in spark.table(table).select("file_name").distinct().collect()}
    assert {r["file_name"] for r in ld.loaded_files(spark, table).collect()} == from_rows
    second = _statuses(ld.load_missing(spark, landing, table, years=(2022, 2025)))
    assert spark.table(table).count() == 10
    for name, (status, _) in first.items():
        assert second[name] == (("skipped", 0) if status == "loaded" else (status, 0))
    assert len(second) == 24


def test_reload_replaces_only_that_file(spark, folders):
    landing, table = folders
    ld.load_missing(spark, landing, table, years=(2022, 2025))
    assert spark.table(table).count() == 10  # the catalog has listed the old files now
    target = NAME.format("2025-01")
    pq.write_table(_trips(7, pa.int32(), pa.int64(), "Airport_fee", True),
                   os.path.join(landing, target))
    for _ in range(2):
        assert _statuses(ld.reload_file(spark, landing, table, target)) == {target: ("loaded", 7)}
    counts = {r["file_name"]: r["count"] for r in spark.table(table).groupBy("file_name").count().collect()}
    assert counts == {NAME.format("2022-01"): 3, target: 7, NAME.format("2025-02"): 3}
    # An unreadable replacement leaves the table as it was.
    with open(os.path.join(landing, target), "wb") as f:
        f.write(b"made-up broken upload")
    assert _statuses(ld.reload_file(spark, landing, table, target))[target][0] == "failed"
    # So does an empty one, which is reported as such and not by the rows of before.
    pq.write_table(_trips(0, pa.int32(), pa.int64(), "Airport_fee", True), os.path.join(landing, target))
    assert _statuses(ld.reload_file(spark, landing, table, target)) == {target: ("empty", 0)}
    assert spark.table(table).count() == 13


def test_month_in_several_parts_loads_whole_under_its_own_name(spark, folders):
    landing, table = folders
    target = NAME.format("2025-07")
    os.makedirs(os.path.join(landing, target))
    for part, n in (("part-0.parquet", 2), ("part-1.parquet", 5)):
        pq.write_table(_trips(n, pa.int32(), pa.int64(), "Airport_fee", True), os.path.join(landing, target, part))
    listed = {r["file_name"]: r["files"] for r in ld.deliveries_in(spark, landing).collect()}
    assert listed[target] == 2 and listed[NAME.format("2025-01")] == 1
    manifest = _manifest(spark, [target, NAME.format("2025-01")])
    assert _statuses(ld.load_expected(spark, landing, table, manifest)) == {target: ("loaded", 7), NAME.format("2025-01"): ("loaded", 4)}
    assert spark.table(table).where(F.col("file_name") == target).count() == 7
    # A part that can't be read fails its month alone.
    with open(os.path.join(landing, target, "part-2.parquet"), "wb") as f:
        f.write(b"made-up broken upload")
    report = _statuses(ld.load_expected(spark, landing, table, manifest, again=True))
    assert report[target][0] == "failed" and report[NAME.format("2025-01")] == ("loaded", 4)
    assert spark.table(table).count() == 11


def test_deliveries_are_written_as_they_are_read(spark, folders):
    """No job of a load shuffles, so none has a second stage."""
    landing, table = folders
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    outcomes = ld.load_files(spark, landing, table, [NAME.format(m) for m in ("2022-01", "2025-01", "2025-02")])
    assert [o.n_rows for o in outcomes.values()] == [3, 4, 3]
    jobs = [tracker.getJobInfo(job) for job in set(tracker.getJobIdsForGroup()) - before]
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)


def test_full_load_empties_the_table_first(spark, folders):
    landing, table = folders
    ld.reload_file(spark, landing, table, NAME.format("2022-01"))
    report = _statuses(ld.full_load(spark, landing, table, years=(2025,)))
    assert len(report) == 12
    files = {r["file_name"] for r in spark.table(table).select("file_name").distinct().collect()}
    assert files == {NAME.format("2025-01"), NAME.format("2025-02")}


def test_manifest_and_file_period(spark):
    manifest = ld.monthly_manifest(spark, [2024]).collect()
    assert [r["month"] for r in manifest] == list(range(1, 13))
    assert manifest[6]["file_name"] == "yellow_tripdata_2024-07.parquet"
    # Made-up delivered names, some malformed on purpose.
    names = spark.createDataFrame(
        [(" yellow_tripdata_2024-7.parquet ",), ("YELLOW_TRIPDATA_2024-08.PARQUET",),
         ("yellow_tripdata_2024-09.parquet.part",), ("green_tripdata_2024-01.parquet",),
         ("yellow_tripdata_2024-10.parquet",)],
        "file_name string",
    )
    got = [(r["file_year"], r["file_month"]) for r in ld.with_file_period(names).collect()]
    assert got == [(2024, 7), (None, None), (None, None), (None, None), (2024, 10)]


def test_a_large_file_is_dealt_over_even_tasks(spark):
    """One file with most of the rows doesn't end in one task, and no row is lost."""
    rows = spark.range(20_000).selectExpr("id", "IF(id < 18000, 'large', concat('small', id % 5)) AS file_name")
    dealt = in_even_tasks(rows, 1000).select("id", "file_name", F.spark_partition_id().alias("task")).toPandas()
    assert sorted(dealt["id"]) == list(range(20_000))
    assert dealt.groupby("task").size().max() < 2000
    assert dealt.groupby("task")["file_name"].nunique().max() <= 5


def test_rows_are_dealt_without_being_read_for_samples(spark):
    """What deals the rows reads only their names beforehand; rows without a name are dealt too."""
    rows = spark.range(20_000).selectExpr("id", "CASE id % 3 WHEN 0 THEN 'a' WHEN 1 THEN '' END AS file_name")
    dealt = in_even_tasks(rows, 1000)
    assert "rangepartitioning" not in dealt._jdf.queryExecution().executedPlan().toString()
    sizes = dealt.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 20_000 and sizes.max() < 1500
    assert in_even_tasks(rows.limit(0)).count() == 0


def test_very_many_rows_are_dealt_without_being_held(spark):
    """More tasks than Spark deals rows to directly are only made for four times as many rows each."""
    assert [even_tasks(spark.range(n), 100) for n in (15_000, 30_000, 79_000, 100_000)] == [151, 200, 200, 251]
    rows = spark.range(30_000).selectExpr("id", "concat('file', id % 3) AS file_name")
    dealt = in_even_tasks(rows, 100).select("id", F.spark_partition_id().alias("task")).toPandas()
    assert sorted(dealt["id"]) == list(range(30_000)) and dealt["task"].max() == 199
