"""Reports on the landing folder's delivery log.

The delivery log has one row per file delivered (delivery_id, file_name,
delivered_at, content). These reports compare it with the monthly files a
load expects and with the trip rows that bear each name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.landing import monthly_manifest, with_file_period

LOAD_YEARS = (2022, 2023, 2024, 2025)


def _latest(col: str):
    """Value of ``col`` on the latest delivery; ties go to the larger delivery_id."""
    return F.max_by(F.col(col), F.struct("delivered_at", "delivery_id"))


def delivery_stats(deliveries: DataFrame) -> DataFrame:
    """Per delivered name: count, first and last arrival, latest content."""
    return deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        _latest("content").alias("latest_content"),
    )


def landing_audit(
    spark: SparkSession,
    deliveries: DataFrame,
    raw: DataFrame,
    years: Iterable[int] = LOAD_YEARS,
) -> DataFrame:
    """Per expected monthly file: its deliveries, latest content and trip rows."""
    manifest = monthly_manifest(spark, years)
    trip_rows = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("trip_rows"))
    return (
        manifest.join(delivery_stats(deliveries), "file_name", "left")
        .join(trip_rows, "file_name", "left")
        .select(
            "file_name",
            "year",
            "month",
            F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
            "first_delivered_at",
            "last_delivered_at",
            "latest_content",
            F.coalesce("trip_rows", F.lit(0)).cast("bigint").alias("trip_rows"),
        )
    )


def unexpected_landing_files(
    spark: SparkSession, deliveries: DataFrame, years: Iterable[int] = LOAD_YEARS
) -> DataFrame:
    """Delivered names no load expects (names compared exactly)."""
    manifest = monthly_manifest(spark, years).select("file_name")
    stray = deliveries.join(F.broadcast(manifest), "file_name", "left_anti")
    return delivery_stats(stray).select(
        "file_name", "deliveries", "last_delivered_at", "latest_content"
    )


def file_period(deliveries: DataFrame) -> DataFrame:
    """Each delivery with the year and month its file name covers."""
    return with_file_period(deliveries.select("delivery_id", "file_name"))
