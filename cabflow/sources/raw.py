"""The raw trip schema and the conform step every reader goes through.

Monthly files do not agree on physical types or name case (``VendorID`` int32
in newer files, int64 in older ones; ``Airport_fee`` versus ``airport_fee``;
no ``cbd_congestion_fee`` before 2025). ``conform`` fits any such DataFrame to
one logical schema with a single ``select``: names are matched ignoring case,
types are cast, absent columns become NULL, NaN becomes NULL and timestamps
are cut to whole seconds. It is a narrow transformation: no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cabflow.functions.timeparts import truncate_to_second

# The 21 columns of the raw trips table, in table order.
RAW_SCHEMA = StructType(
    [
        StructField("vendorid", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", LongType()),
        StructField("dolocationid", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
        StructField("cbd_congestion_fee", DoubleType()),
        StructField("file_name", StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
TRIP_COLUMNS = [c for c in RAW_COLUMNS if c != "file_name"]


class SchemaMismatch(ValueError):
    """A file holds columns the target schema does not know."""


def unknown_columns(names: Iterable[str], schema: StructType = RAW_SCHEMA) -> list[str]:
    """Column names (any case) that the schema does not contain."""
    known = {f.name.lower() for f in schema.fields}
    return [n for n in names if n.lower() not in known]


def _conformed(source: Column, field: StructField) -> Column:
    value = source.cast(field.dataType)
    if isinstance(field.dataType, DoubleType):
        value = F.nanvl(value, F.lit(None).cast("double"))
    elif isinstance(field.dataType, TimestampNTZType):
        value = truncate_to_second(value)
    return value


def conform(
    df: DataFrame,
    schema: StructType = RAW_SCHEMA,
    *,
    drop_unknown: bool = False,
    file_name: Column | None = None,
) -> DataFrame:
    """Fit ``df`` to ``schema`` by name, ignoring case.

    Columns the schema lacks raise :class:`SchemaMismatch` unless
    ``drop_unknown`` is set. ``file_name``, when given, supplies the
    ``file_name`` column (for files that do not carry it themselves).
    """
    by_lower: dict[str, str] = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    extra = unknown_columns(df.columns, schema)
    if extra and not drop_unknown:
        raise SchemaMismatch(f"columns outside the raw schema: {sorted(extra)}")
    cols = []
    for field in schema.fields:
        if field.name == "file_name" and file_name is not None:
            cols.append(file_name.cast(field.dataType).alias(field.name))
        elif field.name.lower() in by_lower:
            src = F.col(f"`{by_lower[field.name.lower()]}`")
            cols.append(_conformed(src, field).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw_trips(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Raw trips from Parquet tables or files that already carry ``file_name``.

    Each path is read with its own physical schema and conformed, then the
    results are unioned by name; the plan grows with the number of paths, not
    with the data.
    """
    frames = [conform(spark.read.parquet(p)) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
