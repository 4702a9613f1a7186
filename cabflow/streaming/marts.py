"""Streaming staging, marts, quality rates, live KPIs and data checks.

All jobs read the raw table as a file stream with the fixed raw schema (the
loaders have already conformed every file), so each arriving monthly file is
processed whole, exactly once, across stops and restarts: the checkpoint
records which files were consumed.

* Staging and quarantine use the Parquet file sink, which commits each batch
  atomically through its metadata log.
* Aggregates keep running totals (counts and the parts of exact sums) in Spark's
  state store. No watermark is set, so late rows - whose pickup precedes rows
  already seen - are never dropped; they update their own group. The state
  holds one row per group (dates, hours, zones, hourly windows), which is
  bounded by the calendar and the zone list, not by the number of trips.
* After each batch the complete, small result is written over the result
  folder (replaying a batch writes the same result again).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.functions.timeparts import hour_start
from cabflow.plans.profile import quality_predicates
from cabflow.plans.rollups import (
    daily_from_totals,
    hourly_from_totals,
    kpis_from_totals,
    pickup_date,
    report_from_stream,
    stream_check_totals,
    totals,
    zone_from_totals,
)
from cabflow.plans.trips import clean_trips, rejected_trips
from cabflow.sources.raw import RAW_SCHEMA


def raw_stream(spark: SparkSession, raw_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table as a stream of newly committed files."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_path)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


# --- staging and quarantine ----------------------------------------------------


def start_clean_trips(
    spark: SparkSession,
    raw_path: str,
    staging_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Append clean trips to staging and rejected ones (with reasons) to quarantine."""
    raw = raw_stream(spark, raw_path)
    queries = []
    for name, frame, path in (
        ("staging", clean_trips(raw), staging_path),
        ("quarantine", rejected_trips(raw), quarantine_path),
    ):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        queries.append(_trigger(writer, trigger).start())
    return queries


def _overwrite_with(finish: Callable[[DataFrame], DataFrame], out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            finish(batch).write.mode("overwrite").parquet(out_path)
        finally:
            batch.unpersist()

    return write


def _start_totals(
    state: DataFrame, finish, out_path: str, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_with(finish, out_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def start_daily_summary(spark, raw_path, out_path, checkpoint, trigger=None) -> StreamingQuery:
    """Keep the daily summary current; late rows update their own date."""
    clean = clean_trips(raw_stream(spark, raw_path))
    state = clean.groupBy(pickup_date().alias("pickup_date")).agg(*totals())
    return _start_totals(state, daily_from_totals, out_path, checkpoint, trigger)


def start_hourly_patterns(spark, raw_path, out_path, checkpoint, trigger=None) -> StreamingQuery:
    """Keep the hour-of-day patterns current."""
    clean = clean_trips(raw_stream(spark, raw_path))
    state = clean.groupBy("pickup_hour").agg(*totals())
    return _start_totals(state, hourly_from_totals, out_path, checkpoint, trigger)


def start_zone_analysis(spark, raw_path, out_path, checkpoint, trigger=None) -> StreamingQuery:
    """Keep per-zone volume, revenue and share of all trips seen current."""
    clean = clean_trips(raw_stream(spark, raw_path))
    state = clean.groupBy("pulocationid").agg(*totals())
    return _start_totals(state, zone_from_totals, out_path, checkpoint, trigger)


def start_live_trip_kpis(spark, raw_path, out_path, checkpoint, trigger=None) -> StreamingQuery:
    """Clean trips and revenue per one-hour window of pickup time."""
    clean = clean_trips(raw_stream(spark, raw_path))
    state = clean.groupBy(hour_start("tpep_pickup_datetime").alias("window_start")).agg(
        *totals()
    )
    return _start_totals(state, kpis_from_totals, out_path, checkpoint, trigger)


def quality_from_totals(t: DataFrame) -> DataFrame:
    names = list(quality_predicates())
    return t.select(
        "total_rows",
        *names,
        *[
            F.try_divide(F.col(n).cast("double") * F.lit(100.0), F.col("total_rows").cast("double"))
            .alias(f"pct_{n}")
            for n in names
        ],
    )


def start_quality_rates(spark, raw_path, out_path, checkpoint, trigger=None) -> StreamingQuery:
    """Running counts and rates of the four raw data-quality violations."""
    raw = raw_stream(spark, raw_path)
    state = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(p).alias(n) for n, p in quality_predicates().items()],
    )
    return _start_totals(state, quality_from_totals, out_path, checkpoint, trigger)


def start_check_suite(spark, raw_path, out_path, checkpoint, trigger=None) -> StreamingQuery:
    """Keep the 26-check report current as trips stream in; checks never raise."""
    clean = clean_trips(raw_stream(spark, raw_path))
    return _start_totals(stream_check_totals(clean), report_from_stream, out_path, checkpoint, trigger)
