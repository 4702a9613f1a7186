"""Profiling of any DataFrame before cleaning.

Every profile is a single global aggregation (one scan, partial aggregates per
partition, one tiny exchange). ``profile_report`` fuses all of them into one
``agg`` so the whole profiling script costs one pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cabflow.functions.measures import exact_avg, safe_percent

QUARTILE_FRACTIONS = (0.25, 0.5, 0.75)
QUARTILE_PREFIXES = ("q1", "median", "q3")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def describe(spark: SparkSession, schema: StructType) -> DataFrame:
    """One row per column: position (from 1), column_name, data_type."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    out = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("column_name", StringType(), False),
            StructField("data_type", StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, out)


def completeness_aggs(columns: Mapping[str, str]) -> list[Column]:
    """``total_rows`` then ``<alias>_not_null`` for each (alias -> column)."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count(_c(col)).alias(f"{alias}_not_null") for alias, col in columns.items()]
    return aggs


def completeness(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Row count and the non-NULL count of each column, one row."""
    return df.agg(*completeness_aggs(columns))


def numeric_aggs(columns: Mapping[str, str]) -> list[Column]:
    aggs = []
    for alias, col in columns.items():
        aggs += [
            F.min(_c(col)).cast("double").alias(f"min_{alias}"),
            F.max(_c(col)).cast("double").alias(f"max_{alias}"),
            exact_avg(col).alias(f"avg_{alias}"),
        ]
    return aggs


def numeric_summary(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """min_, max_ and avg_ of each column over its non-NULL values, one row."""
    return df.agg(*numeric_aggs(columns))


def quartile_aggs(columns: Mapping[str, str], accuracy: int) -> list[Column]:
    """One percentile sketch per column, read out at three fractions."""
    aggs = []
    for alias, col in columns.items():
        aggs.append(
            F.percentile_approx(_c(col), list(QUARTILE_FRACTIONS), accuracy).alias(f"_p_{alias}")
        )
    return aggs


def quartile_columns(columns: Mapping[str, str]) -> list[Column]:
    cols = []
    for alias in columns:
        for i, prefix in enumerate(QUARTILE_PREFIXES):
            cols.append(F.col(f"_p_{alias}")[i].cast("double").alias(f"{prefix}_{alias}"))
    return cols


def quartiles(df: DataFrame, columns: Mapping[str, str], accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median and q3 of each column (observed values), one row.

    ``accuracy`` bounds the rank error at n / accuracy positions.
    """
    return df.agg(*quartile_aggs(columns, accuracy)).select(*quartile_columns(columns))


def cardinality_aggs(
    columns: Mapping[str, str], approximate: bool = False, rsd: float = 0.01
) -> list[Column]:
    if approximate:
        return [
            F.approx_count_distinct(_c(col), rsd).alias(alias) for alias, col in columns.items()
        ]
    return [F.count_distinct(_c(col)).alias(alias) for alias, col in columns.items()]


def cardinality(
    df: DataFrame, columns: Mapping[str, str], approximate: bool = False, rsd: float = 0.01
) -> DataFrame:
    """Distinct non-NULL values per column, exact or HyperLogLog++ estimates."""
    return df.agg(*cardinality_aggs(columns, approximate, rsd))


def violation_rate(df: DataFrame, predicate: Column) -> DataFrame:
    """invalid_trips = rows matching, percent_invalid = their share of all rows.

    One scan: both counts come from the same aggregate. The percentage is NULL
    on an empty input.
    """
    return df.agg(
        F.count_if(predicate).alias("invalid_trips"), F.count(F.lit(1)).alias("_rows")
    ).select("invalid_trips", safe_percent("invalid_trips", "_rows").alias("percent_invalid"))


def violation_rates(
    df: DataFrame, predicates: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Per group of ``keys`` (or overall): n_rows, each count, and pct_<name>."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(p).alias(name) for name, p in predicates.items()]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return grouped.select(
        *keys,
        "n_rows",
        *predicates.keys(),
        *[safe_percent(name, "n_rows").alias(f"pct_{name}") for name in predicates],
    )


def to_long(wide: DataFrame, entries: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row profile into (statement, metric, value DOUBLE) rows.

    ``entries`` lists (statement, metric, column of ``wide``) in output order.
    """
    structs = [
        F.struct(
            F.lit(statement).alias("statement"),
            F.lit(metric).alias("metric"),
            F.col(f"`{column}`").cast("double").alias("value"),
        )
        for statement, metric, column in entries
    ]
    return wide.select(F.explode(F.array(*structs)).alias("m")).select("m.*")
