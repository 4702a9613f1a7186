"""Stream newly delivered months from a landing folder into the raw table.

The stream's source is the landing folder, listed by the binary-file source (paths only, never content).
The checkpoint remembers which files were seen, across stops and restarts. Each micro-batch loads the
deliveries that its own files belong to and reports them. A delivery of a month that is already in the raw
table is skipped, so no month is loaded twice.

A corrupt or empty delivery is reported and stays wanted: it is tried again with every later micro-batch, as
a file that is replaced under its own name is no new file to the stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cabflow.sources.landing import REPORT_SCHEMA, delivery_name, load_expected, monthly_manifest

LOAD_YEARS = (2022, 2023, 2024, 2025)

# The binary-file source's fixed schema; ``content`` is never selected, so
# file bodies are not read.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)

# The load report with the micro-batch that wrote it.
STREAM_REPORT_SCHEMA = StructType([*REPORT_SCHEMA.fields, StructField("batch_id", LongType())])


def arrivals(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (path, modificationTime, length) for files landing in a folder or its subfolders."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select("path", "modificationTime", "length")


def read_reports(spark: SparkSession, report_path: str) -> DataFrame:
    """What every micro-batch loaded: a row for each delivery it was given or tried again."""
    return spark.read.schema(STREAM_REPORT_SCHEMA).parquet(report_path)


def start_file_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    report_path: str,
    *,
    years: Iterable[int] = LOAD_YEARS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ingestion stream into the raw table; every micro-batch loads what it delivers.

    Deliveries of other years or under other names are ignored. Reports are written below
    ``report_path``, one partition for each micro-batch, which a replay of that batch replaces.
    """
    years = tuple(years)
    spark.createDataFrame([], STREAM_REPORT_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(report_path)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        delivered = batch.select(delivery_name(F.col("path")).alias("file_name"))
        latest = read_reports(spark, report_path).where(F.col("batch_id") < batch_id).groupBy("file_name").agg(F.max_by("status", "batch_id").alias("status"))
        wanted = delivered.union(latest.where("status IN ('failed', 'empty')").select("file_name"))
        report = load_expected(spark, landing, table, monthly_manifest(spark, years).join(wanted, "file_name", "left_semi"))
        (
            report.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(report_path)
        )

    writer = arrivals(spark, landing).writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingest_available(
    spark: SparkSession, landing: str, table: str, checkpoint: str, report_path: str, years: Iterable[int] = LOAD_YEARS
) -> None:
    """Process every file that has arrived so far, then stop."""
    start_file_ingest(spark, landing, table, checkpoint, report_path, years=years).awaitTermination()


__all__ = ["arrivals", "ingest_available", "read_reports", "start_file_ingest"]
