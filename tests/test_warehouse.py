"""Layers, tables, views, comments and the daily refresh on made-up files."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabflow import jobs
from cabflow.plans import marts, quality, rollups
from cabflow.plans.pipeline import publish_marts, run_daily
from cabflow.plans.trips import clean_trips
from cabflow.plans.views import MART_SQL
from cabflow.plans.warehouse import (
    Warehouse,
    create_layers,
    layer_name,
    note_source,
    stored_docs,
    write_table,
)
from cabflow.session import materialize, shared_root
from cabflow.sources.archive import archive_raw_trips
from cabflow.sources.tables import table_location
from tests.conftest import data_dir
from tests.test_loading import NAME, _trips


def _warehouse():
    tag = uuid.uuid4().hex[:8]
    root = tempfile.mkdtemp(prefix="cabflow-wh-test-")
    return Warehouse.at(root, f" raw_{tag} ", f"staging_{tag}", f"final_{tag}")


def test_layer_names():
    assert layer_name(None, "staging") == "staging"
    assert layer_name("   ", "final") == "final"
    assert layer_name("  custom ", "final") == "custom"


def test_views_equal_the_dataframe_marts(spark):
    wh = _warehouse()
    create_layers(spark, wh)
    clean = clean_trips(archive_raw_trips(spark, data_dir("odd")))
    write_table(spark, clean, wh.staging_table, wh.table_path(wh.staging_table), "t", {"vendorid": "v"})
    publish_marts(spark, wh)
    staged = spark.table(wh.staging_table)
    for name in MART_SQL:
        view = spark.table(wh.view(name))
        want = getattr(marts, name)(staged)
        assert sorted(map(tuple, view.collect()), key=str) == sorted(
            map(tuple, want.collect()), key=str), name
    docs = {(r["object_name"], r["column_name"]): r["comment"]
            for r in stored_docs(spark, [wh.staging_table, wh.view("daily_summary")]).collect()}
    assert docs[(wh.staging_table, None)] == "t"
    assert docs[(wh.staging_table, "vendorid")] == "v"
    assert docs[(wh.view("daily_summary"), "nb_trajet")]


def test_daily_refresh_twice_adds_nothing(spark):
    wh = _warehouse()
    landing = tempfile.mkdtemp(prefix="cabflow-landing-test-")
    # Made-up monthly files: one good, one good with a NULL vendor, one broken.
    pq.write_table(_trips(4, pa.int32(), pa.int64(), "Airport_fee", True),
                   os.path.join(landing, NAME.format("2024-01")))
    pq.write_table(_trips(2, pa.int32(), pa.int64(), "Airport_fee", True,
                          VendorID=pa.array([None, 2], pa.int32())),
                   os.path.join(landing, NAME.format("2024-02")))
    with open(os.path.join(landing, NAME.format("2024-03")), "wb") as f:
        f.write(b"made-up broken upload")
    first = run_daily(spark, landing, wh, years=(2024,))
    statuses = {r["file_name"]: r["status"] for r in first.load_report.collect()}
    assert statuses[NAME.format("2024-03")] == "failed"
    report1 = sorted(map(tuple, first.check_report.collect()))
    assert len(report1) == 26
    failing = [r[1] for r in report1 if not r[3]]
    assert failing == ["not_null_vendorid"]
    second = run_daily(spark, landing, wh, years=(2024,))
    assert spark.table(wh.raw_table).count() == 6
    assert sorted(map(tuple, second.check_report.collect())) == report1
    # The report equals that of checks which read the published models themselves.
    models = {quality.STAGING: spark.table(wh.staging_table)} | {name: spark.table(wh.view(name)) for name in MART_SQL}
    assert sorted(map(tuple, quality.check_suite(models).collect())) == report1
    built = {r["model"]: r["n_rows"] for r in second.build_report.collect()}
    assert built == {name: rows.count() for name, rows in models.items()}
    assert spark.table(wh.quarantine_table).count() + built[quality.STAGING] == 6
    # A new session-level reader sees the same marts through the views.
    assert spark.table(wh.view("daily_summary")).count() == 1
    models = quality.models_from_staging(spark.table(wh.staging_table))
    assert models["zone_analysis"].count() == 1


def test_a_second_warehouse_with_the_same_names_uses_its_own_folders(spark):
    tag = uuid.uuid4().hex[:8]
    first = Warehouse.at(tempfile.mkdtemp(prefix="cabflow-wh-a-"), f"raw_{tag}", f"st_{tag}", f"fi_{tag}")
    second = Warehouse.at(tempfile.mkdtemp(prefix="cabflow-wh-b-"), f"raw_{tag}", f"st_{tag}", f"fi_{tag}")
    landing = tempfile.mkdtemp(prefix="cabflow-landing-test-")
    # A made-up monthly file.
    pq.write_table(_trips(3, pa.int32(), pa.int64(), "Airport_fee", True),
                   os.path.join(landing, NAME.format("2024-01")))
    run_daily(spark, landing, first, years=(2024,))
    assert spark.table(first.raw_table).count() == 3
    create_layers(spark, second)
    assert spark.table(second.raw_table).count() == 0
    create_layers(spark, first)
    assert spark.table(first.raw_table).count() == 3


def test_failed_rebuild_leaves_the_old_rows(spark):
    wh = _warehouse()
    create_layers(spark, wh)
    clean = clean_trips(archive_raw_trips(spark, data_dir("sf0.001")))
    write = lambda rows: write_table(spark, rows, wh.staging_table, wh.table_path(wh.staging_table))
    write(clean.limit(50))
    publish_marts(spark, wh)
    seen = lambda: (spark.table(wh.staging_table).count(), spark.table(wh.view("hourly_patterns")).agg(F.sum("nb_trajet")).first()[0])
    for n in (50, 30, 40):
        write(clean.limit(n))
        with pytest.raises(Exception, match="made-up failure"):
            write(clean.withColumn("extra", F.raise_error(F.lit("made-up failure")).cast("double")))
        assert seen() == (n, n)
    assert sorted(x for x in os.listdir(wh.table_path(wh.staging_table))) == ["a", "b"]


def test_marts_are_published_from_one_lasting_warehouse(spark):
    folder = data_dir("sf0.001")
    found = lambda: ({x.name for x in spark.catalog.listDatabases()}, sorted(x for x in os.listdir(shared_root(spark).removeprefix("file:")) if "archive" in x))
    for name in MART_SQL:
        jobs_view = getattr(jobs, name)(spark, folder)
        want = getattr(marts, name)(clean_trips(archive_raw_trips(spark, folder)))
        assert sorted(map(tuple, jobs_view.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    before = found()
    wh = jobs._warehouse(spark, folder)
    assert {x.name for x in spark.catalog.listTables(wh.final_db) if x.tableType == "VIEW"} == set(MART_SQL)
    place = table_location(spark, wh.staging_table)
    jobs.daily_summary(spark, folder)
    assert found() == before and table_location(spark, wh.staging_table) == place
    rejected = jobs.rejected_trips(spark, folder)
    assert rejected.count() == spark.table(wh.quarantine_table).count() > 0
    # Another state of the source has staging built again, in the other folder.
    note_source(spark, wh.staging_table, "made-up older state")
    jobs.daily_summary(spark, folder)
    assert table_location(spark, wh.staging_table) != place and found() == before


def test_checks_after_a_write_scan_staging_once(spark):
    wh = jobs._published(spark, data_dir("sf0.001"))
    counts = rollups.key_counts(spark.table(wh.staging_table))
    failures = {c.name: 0 for c in quality.trip_checks() if c.row_level}
    scans = lambda df: df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")
    assert scans(counts) == 1
    assert scans(rollups.check_suite_after_write(materialize(counts), failures)) == 0
