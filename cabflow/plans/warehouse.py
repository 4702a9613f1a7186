"""The layered warehouse: raw, staging and final databases in the catalog.

* ``raw.yellow_tripdata`` - external Parquet table partitioned by
  ``file_name``, written by the loaders in :mod:`cabflow.sources.landing`.
* ``staging.clean_trips`` - external Parquet table, rebuilt in full, and beside it
  ``staging.rejected_trips``, the raw trips that it leaves out, with reasons.
* ``final.<mart>`` - catalog views over the staging table, so they always
  show the current staging rows.

Every table has an explicit location below the warehouse root. A table that is
rebuilt has two folders there: the new rows go to the one not in use, and only
when all are written does the catalog switch to it. Until then, and if the
rebuild fails, readers and views see the old rows. Descriptions are stored as
table and column comments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cabflow.sources.landing import create_raw_table
from cabflow.sources.tables import quoted, table_location


def layer_name(custom: str | None, default: str) -> str:
    """A layer's database name: the custom name trimmed, else the default."""
    if custom is None or not custom.strip():
        return default
    return custom.strip()


@dataclass(frozen=True)
class Warehouse:
    root: str
    raw_db: str = "raw"
    staging_db: str = "staging"
    final_db: str = "final"

    @classmethod
    def at(cls, root: str, raw: str | None = None, staging: str | None = None,
           final: str | None = None) -> "Warehouse":
        return cls(
            root.rstrip("/"),
            layer_name(raw, "raw"),
            layer_name(staging, "staging"),
            layer_name(final, "final"),
        )

    def db_path(self, db: str) -> str:
        return f"{self.root}/{db}.db"

    @property
    def raw_table(self) -> str:
        return f"{self.raw_db}.yellow_tripdata"

    @property
    def raw_path(self) -> str:
        return f"{self.db_path(self.raw_db)}/yellow_tripdata"

    @property
    def staging_table(self) -> str:
        return f"{self.staging_db}.clean_trips"

    @property
    def quarantine_table(self) -> str:
        return f"{self.staging_db}.rejected_trips"

    def table_path(self, name: str) -> str:
        """Where the rows of ``database.table`` are kept."""
        db, table = name.split(".")
        return f"{self.db_path(db)}/{table}"

    def view(self, name: str) -> str:
        return f"{self.final_db}.{name}"


def create_layers(spark: SparkSession, wh: Warehouse) -> None:
    """Create the three databases and an empty typed raw table, if absent.

    Existing raw files are kept: the external table is registered again over
    this warehouse's raw folder (dropping an external table's entry leaves
    its files) and its partitions recovered, so the catalog never points at
    another warehouse's folder.
    """
    for db in (wh.raw_db, wh.staging_db, wh.final_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION {quoted(wh.db_path(db))}")
    create_raw_table(spark, wh.raw_table, wh.raw_path, keep_rows=True)


def with_comments(df: DataFrame, column_docs: Mapping[str, str]) -> DataFrame:
    """Attach column descriptions as ``comment`` metadata."""
    for name, text in column_docs.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


def _columns(schema: StructType) -> list[tuple]:
    return [(f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in schema.fields]


def write_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str,
    description: str | None = None,
    column_docs: Mapping[str, str] | None = None,
) -> None:
    """Rebuild an external Parquet table in full and register it with comments.

    Rows go to one of two folders below ``path`` in turn. The table moves to the new one
    once it is complete, so a failed rebuild leaves the old rows in place. Queries that are under
    way keep reading the old folder, which the next rebuild but one writes over.
    """
    documented = with_comments(df, column_docs or {})
    current = table_location(spark, name)
    following = f"{path}/{'b' if current and current.endswith('/a') else 'a'}"
    documented.write.mode("overwrite").parquet(following)
    same = current and _columns(spark.table(name).schema) == _columns(documented.schema) and spark.catalog.getTable(name).description == description
    if same:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(following)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=following, source="parquet", schema=documented.schema, description=description)
    spark.catalog.refreshTable(name)


BUILT_FROM = "built_from"


def note_source(spark: SparkSession, name: str, state: str) -> None:
    """Remember with a table which state of its source it was built from."""
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({quoted(BUILT_FROM)} = {quoted(state)})")


def is_current(spark: SparkSession, name: str, state: str) -> bool:
    """Was the table built from this state of its source, and are its files still there?"""
    folder = table_location(spark, name)
    if folder is None:
        return False
    noted = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == BUILT_FROM).first()
    return noted is not None and noted["value"] == state and folder_state(spark, [folder]) is not None


def folder_state(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """A text that changes when the files at the paths do; None if a path doesn't exist. Reads no content."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    marks = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return str(tuple(files.agg(F.count("*"), F.sum("length"), marks).first()))


def publish_view(
    spark: SparkSession,
    name: str,
    select_sql: str,
    columns: Sequence[str],
    description: str | None = None,
    column_docs: Mapping[str, str] | None = None,
) -> None:
    """Create or replace a catalog view with table and column comments."""
    docs = column_docs or {}
    cols = ", ".join(
        f"`{c}`" + (f" COMMENT {quoted(docs[c])}" if c in docs else "") for c in columns
    )
    comment = f" COMMENT {quoted(description)}" if description else ""
    spark.sql(f"CREATE OR REPLACE VIEW {name} ({cols}){comment} AS {select_sql}")


DOCS_SCHEMA = StructType(
    [
        StructField("object_name", StringType(), False),
        StructField("object_type", StringType(), False),
        StructField("column_name", StringType(), True),
        StructField("comment", StringType(), True),
    ]
)


def stored_docs(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """The comments the catalog holds for the named tables and views.

    One row per object (column_name NULL, the object's comment) and one per
    column. Built from catalog metadata only.
    """
    rows = []
    for name in names:
        table = spark.catalog.getTable(name)
        kind = "view" if table.tableType == "VIEW" else "table"
        rows.append((name, kind, None, table.description))
        for col in spark.catalog.listColumns(name):
            rows.append((name, kind, col.name, col.description))
    return spark.createDataFrame(rows, DOCS_SCHEMA).withColumn(
        "comment", F.col("comment").cast("string")
    )
