"""Loading monthly trip deliveries from a landing folder into the raw table.

A delivery bears the name of its month. It is one Parquet file, or a folder of part files, and has to
appear in the landing folder as a whole, as by a rename. The raw table is a catalog table partitioned by
``file_name``: one partition per delivery. Loading a delivery overwrites that partition, so retrying it,
rerunning a load or restarting after a crash can never duplicate rows, and all other rows stay as they
were. Readers of the table see the new rows at once.

Which deliveries are loaded is answered by the catalog's list of partitions. Only names of deliveries and
the report pass through the driver. Each delivery is read, conformed, counted and written by a job of its own,
several of them side by side, so a bad one never stops the others. All its rows go to one partition, so they are
written as they are read: no shuffle and no sort, however large it is.

Statuses: ``loaded`` (rows written), ``skipped`` (already in the raw table), ``missing`` (no such
delivery), ``empty`` (no rows) and ``failed`` (unreadable, or holding a column outside the raw schema).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cabflow.sources.raw import RAW_SCHEMA, conform, unknown_columns
from cabflow.sources.tables import quoted, table_location

# Names of monthly deliveries: any digits for year and month, nothing else around.
FILE_PATTERN = r"^yellow_tripdata_(\d+)-(\d+)\.parquet$"

#: Deliveries loaded at the same time: most are too small to keep a cluster busy by themselves.
SIDE_BY_SIDE = 8

REPORT_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("status", StringType(), False),
        StructField("n_rows", LongType(), False),
        StructField("error", StringType(), True),
    ]
)


@dataclass
class FileOutcome:
    file_name: str
    status: str
    n_rows: int = 0
    error: str | None = None


# --- names -------------------------------------------------------------------


def monthly_manifest(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """year, month, file_name for every month of the given years."""
    years_df = spark.createDataFrame([(int(y),) for y in years], "year int")
    return years_df.select(
        "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    ).select(
        "year",
        "month",
        F.format_string("yellow_tripdata_%04d-%02d.parquet", "year", "month").alias("file_name"),
    )


def with_file_period(df: DataFrame, col: str = "file_name") -> DataFrame:
    """Add file_year and file_month read from a monthly file name.

    Surrounding white space is ignored; any other deviation from the name
    pattern (case, prefix, suffix) gives NULL for both.
    """
    name = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    matches = name.rlike(FILE_PATTERN)
    year = F.regexp_extract(name, FILE_PATTERN, 1)
    month = F.regexp_extract(name, FILE_PATTERN, 2)
    return df.withColumns(
        {
            "file_year": F.when(matches, year.try_cast(IntegerType())),
            "file_month": F.when(matches, month.try_cast(IntegerType())),
        }
    )


# --- the landing folder --------------------------------------------------------


def delivery_name(path: Column) -> Column:
    """The delivery a file belongs to: its folder if that is named like a Parquet file, else itself."""
    parts = F.split(path, "/")
    folder = F.try_element_at(parts, F.lit(-2))
    return F.when(folder.endswith(".parquet"), folder).otherwise(F.element_at(parts, -1))


def deliveries_in(spark: SparkSession, landing: str) -> DataFrame:
    """file_name, number of files, size and modified time of the deliveries in a landing folder.

    The binary-file source lists the folder without reading any content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing)
    return files.groupBy(delivery_name(F.col("path")).alias("file_name")).agg(
        F.count("*").alias("files"), F.sum("length").alias("size"), F.max("modificationTime").alias("modified")
    )


# --- the raw table ---------------------------------------------------------------


def create_raw_table(spark: SparkSession, table: str, path: str, *, keep_rows: bool = False) -> None:
    """Register the raw table over the folder ``path``.

    By default its rows are deleted; with ``keep_rows`` the partitions that the folder has are kept.
    """
    writer = spark.createDataFrame([], RAW_SCHEMA).write.partitionBy("file_name")
    if keep_rows:
        writer.mode("append").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY (file_name) LOCATION {quoted(path)}"
    )
    spark.catalog.recoverPartitions(table)


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """Names of the deliveries with rows in the raw table, from the catalog's partitions."""
    return spark.sql(f"SHOW PARTITIONS {table}").select(F.substring_index("partition", "=", -1).alias("file_name"))


def missing_files(manifest: DataFrame, loaded: DataFrame) -> DataFrame:
    """Expected deliveries that are not in the raw table."""
    return manifest.join(loaded, "file_name", "left_anti")


# --- loading -----------------------------------------------------------------------


def _first_line(e: BaseException) -> str:
    """A one-line reason for a failed file, preferring the JVM's own message."""
    java = getattr(e, "java_exception", None)
    text = ""
    if java is not None:
        cause = java
        while cause.getCause() is not None:
            cause = cause.getCause()
        text = str(cause.getMessage() or cause.toString())
    if not text:
        text = str(e)
    return text.strip() or type(e).__name__


def _load_file(spark: SparkSession, landing: str, table: str, name: str, drop_unknown: bool) -> FileOutcome:
    """Overwrite one delivery's partition and count its rows while they are written."""
    try:
        delivered = spark.read.parquet(f"{landing}/{name}")
        extra = unknown_columns(delivered.columns)
        if extra and not drop_unknown:
            return FileOutcome(name, "failed", 0, f"columns outside the raw schema: {sorted(extra)}")
        written = Observation()
        counted = delivered.observe(written, F.count("*").alias("n"))
        # With a constant name Spark needn't sort the rows by partition before it writes them.
        conform(counted, drop_unknown=drop_unknown, file_name=F.lit(name)).write.insertInto(table, overwrite=True)
        n = written.get["n"]
    except Exception as e:  # unreadable: not Parquet, truncated, ...
        return FileOutcome(name, "failed", 0, _first_line(e))
    return FileOutcome(name, "loaded" if n else "empty", n)


def load_files(
    spark: SparkSession, landing: str, table: str, names: Sequence[str], *, drop_unknown: bool = False
) -> dict[str, FileOutcome]:
    """Load the named deliveries into the raw table; one outcome for each.

    A delivery's partition is replaced, never appended to. If it has no rows or fails, the table stays as
    it was. Unknown columns fail the delivery unless ``drop_unknown`` is set.
    """
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        outcomes = pool.map(lambda name: _load_file(spark, landing, table, name, drop_unknown), names)
        return {outcome.file_name: outcome for outcome in outcomes}


def load_expected(
    spark: SparkSession, landing: str, table: str, manifest: DataFrame, *, again: bool = False, drop_unknown: bool = False
) -> DataFrame:
    """Load the expected deliveries that the raw table lacks, or with ``again`` all; report every one.

    ``manifest`` has a ``file_name`` for each expected month, so it is small. The report has ``file_name``,
    ``status``, ``n_rows`` and ``error``, in order of names.
    """
    expected = manifest.select("file_name").distinct()
    wanted = expected if again else missing_files(expected, loaded_files(spark, table))
    there = deliveries_in(spark, landing).select("file_name", F.lit(True).alias("there"))
    found = {r["file_name"]: r["there"] for r in wanted.join(there, "file_name", "left").collect()}
    outcomes = load_files(spark, landing, table, sorted(name for name, there in found.items() if there), drop_unknown=drop_unknown)
    for row in expected.collect():
        name = row["file_name"]
        if name not in found:
            outcomes[name] = FileOutcome(name, "skipped")
        elif not found[name]:
            outcomes[name] = FileOutcome(name, "missing", 0, "no such delivery in the landing folder")
    rows = [(o.file_name, o.status, int(o.n_rows), o.error) for _, o in sorted(outcomes.items())]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def full_load(spark: SparkSession, landing: str, table: str, years: Iterable[int] = (2024, 2025)) -> DataFrame:
    """Empty the raw table, then load every expected month of ``years``."""
    create_raw_table(spark, table, table_location(spark, table))
    return load_expected(spark, landing, table, monthly_manifest(spark, years))


def load_missing(
    spark: SparkSession, landing: str, table: str, years: Iterable[int] = (2022, 2023, 2024, 2025)
) -> DataFrame:
    """Load only expected deliveries that no raw row bears yet; a rerun adds nothing."""
    return load_expected(spark, landing, table, monthly_manifest(spark, years))


def reload_file(spark: SparkSession, landing: str, table: str, file_name: str) -> DataFrame:
    """Replace one delivery's raw rows with its current content.

    If it is missing, empty or unreadable the table is left unchanged.
    """
    manifest = spark.createDataFrame([(file_name,)], "file_name string")
    return load_expected(spark, landing, table, manifest, again=True)
