"""The trip archive: a folder of Parquet tables of raw trips.

An archive folder holds ``yellow_trips.parquet`` (newer monthly files,
2024 onwards) and ``legacy_trips.parquet`` (older files), each with its own
physical schema and a ``file_name`` column naming the monthly file every row
arrived in, plus ``landing_files.parquet``, the landing folder's delivery log,
``taxi_zones.parquet``, the zones' names, and ``operating_costs.parquet``, cost rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.sources.raw import read_raw_trips

TRIP_TABLES = ("yellow_trips", "legacy_trips")
DELIVERY_LOG = "landing_files"
ZONES = "taxi_zones"
COSTS = "operating_costs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def trip_table_paths(folder: str) -> list[str]:
    return [table_path(folder, t) for t in TRIP_TABLES]


def archive_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived trip, conformed to the raw schema."""
    return read_raw_trips(spark, trip_table_paths(folder))


def delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, DELIVERY_LOG))


def taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, ZONES))


def operating_costs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, COSTS))
