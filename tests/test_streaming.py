"""Streaming jobs: files arrive in waves, the job stops and restarts, and the
final results equal the batch jobs over everything that arrived."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cabflow.plans import marts, profile, quality, rollups, trips
from cabflow.sources.archive import archive_raw_trips
from cabflow.sources.landing import create_raw_table
from cabflow.streaming import ingest
from cabflow.streaming import marts as smarts
from tests.conftest import data_dir
from tests.test_loading import NAME, _trips


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _replay(spark, starters):
    raw = archive_raw_trips(spark, data_dir("odd"))
    names = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    # Late files first: older months arrive after newer ones.
    waves = [names[len(names) // 2:], names[: len(names) // 2]]
    work = tempfile.mkdtemp(prefix="cabflow-stream-test-")
    raw_path = os.path.join(work, "raw")
    for wave in waves:
        raw.where(F.col("file_name").isin(wave)).write.mode("append").partitionBy(
            "file_name").parquet(raw_path)
        for name, start in starters.items():
            queries = start(raw_path, os.path.join(work, name), os.path.join(work, f"cp-{name}"))
            for q in queries if isinstance(queries, list) else [queries]:
                q.awaitTermination()
    return raw, work


def test_streamed_results_equal_batch_results(spark):
    starters = {
        "daily": lambda r, o, c: smarts.start_daily_summary(spark, r, o, c),
        "hourly": lambda r, o, c: smarts.start_hourly_patterns(spark, r, o, c),
        "zone": lambda r, o, c: smarts.start_zone_analysis(spark, r, o, c),
        "quality": lambda r, o, c: smarts.start_quality_rates(spark, r, o, c),
        "checks": lambda r, o, c: smarts.start_check_suite(spark, r, o, c),
        "kpis": lambda r, o, c: smarts.start_live_trip_kpis(spark, r, o, c),
        "clean": lambda r, o, c: smarts.start_clean_trips(spark, r, f"{o}/staging",
                                                          f"{o}/quarantine", c),
    }
    raw, work = _replay(spark, starters)
    clean = trips.clean_trips(raw)

    def out(name):
        return spark.read.parquet(os.path.join(work, name))

    assert _rows(out("daily")) == _rows(marts.daily_summary(clean))
    assert _rows(out("hourly")) == _rows(marts.hourly_patterns(clean))
    assert _rows(out("zone")) == _rows(marts.zone_analysis(clean))
    assert _rows(out("quality")) == _rows(profile.quality_rates(raw))
    assert _rows(out("checks")) == _rows(quality.check_suite(quality.models_from_staging(clean)))
    assert _rows(out("clean/staging")) == _rows(clean)
    assert _rows(out("clean/quarantine")) == _rows(trips.rejected_trips(raw))
    kpis = out("kpis")
    assert kpis.agg(F.sum("nb_trajet")).first()[0] == clean.count()
    assert kpis.where(F.minute("window_start") != 0).count() == 0


def _reported(spark, reports):
    return {(r["batch_id"], r["file_name"][16:23]): (r["status"], r["n_rows"]) for r in ingest.read_reports(spark, reports).collect()}


def test_ingest_stream_survives_restarts_and_replacements(spark):
    work = tempfile.mkdtemp(prefix="cabflow-ingest-test-")
    landing, cp, reports = (os.path.join(work, p) for p in ("landing", "cp", "reports"))
    table = f"raw_{uuid.uuid4().hex[:8]}"
    create_raw_table(spark, table, os.path.join(work, "raw"))
    os.makedirs(landing)
    put = lambda month, n: pq.write_table(_trips(n, pa.int32(), pa.int64(), "Airport_fee", True), os.path.join(landing, NAME.format(month)))
    # Made-up deliveries: a corrupt upload, later replaced by a good file.
    with open(os.path.join(landing, NAME.format("2024-01")), "wb") as f:
        f.write(b"made-up partial upload")
    put("2024-02", 2)
    ingest.ingest_available(spark, landing, table, cp, reports, years=(2024,))
    assert _reported(spark, reports) == {(0, "2024-01"): ("failed", 0), (0, "2024-02"): ("loaded", 2)}
    put("2024-01", 5)
    put("2024-03", 3)
    put("2019-03", 1)  # never expected
    ingest.ingest_available(spark, landing, table, cp, reports, years=(2024,))
    # A restart with nothing new adds nothing.
    ingest.ingest_available(spark, landing, table, cp, reports, years=(2024,))
    assert {k: v for k, v in _reported(spark, reports).items() if k[0]} == {(1, "2024-01"): ("loaded", 5), (1, "2024-03"): ("loaded", 3)}
    assert spark.table(table).count() == 10


def test_running_stream_loads_what_arrives_later(spark):
    work = tempfile.mkdtemp(prefix="cabflow-ingest-test-")
    landing, reports = os.path.join(work, "landing"), os.path.join(work, "reports")
    table = f"raw_{uuid.uuid4().hex[:8]}"
    create_raw_table(spark, table, os.path.join(work, "raw"))
    os.makedirs(landing)
    query = ingest.start_file_ingest(spark, landing, table, os.path.join(work, "cp"), reports, trigger={"processingTime": "1 second"})
    try:
        for month in ("2024-05", "2024-06"):
            # Made-up deliveries in two parts, which appear as a whole.
            coming = os.path.join(work, month)
            os.makedirs(coming)
            for part in range(2):
                pq.write_table(_trips(3, pa.int32(), pa.int64(), "Airport_fee", True), os.path.join(coming, f"part-{part}.parquet"))
            os.rename(coming, os.path.join(landing, NAME.format(month)))
            query.processAllAvailable()
    finally:
        query.stop()
    assert _reported(spark, reports) == {(0, "2024-05"): ("loaded", 6), (1, "2024-06"): ("loaded", 6)}
    assert spark.table(table).count() == 12


def test_streamed_marts_keep_infinite_values(spark):
    # Made-up trips, one of them with an infinite amount.
    rows = trips.clean_trips(archive_raw_trips(spark, data_dir("sf0.001"))).limit(20)
    rows = rows.withColumn("total_amount", F.when(F.monotonically_increasing_id() == 3, F.lit(float("inf"))).otherwise(F.lit(10.0)))
    total = rollups.daily_from_totals(rows.groupBy(rollups.pickup_date().alias("pickup_date")).agg(*rollups.totals()))
    assert total.agg(F.sum("total_revenue")).first()[0] == float("inf")
