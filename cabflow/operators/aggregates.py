"""Shares of a total and ranks over aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_share(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Add ``name`` = 100 * count / sum of all counts.

    The total is a window over the aggregated rows, so the input behind them
    is read once. (A scalar subquery would be pruned to a different plan and
    scan the input a second time.) The window gathers the aggregated rows in
    one partition: use it on group counts bounded by a small domain - zones,
    hours, distance bands, day periods - not on raw rows.
    """
    total = F.sum(F.col(count_col)).over(Window.partitionBy())
    return df.withColumn(
        name, F.try_divide(F.col(count_col).cast("double") * F.lit(100.0), total.cast("double"))
    )


def with_rank_desc(df: DataFrame, value_col: str, name: str) -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly larger value.

    Ranks over all rows need one ordered pass; use it on aggregated rows whose
    count is bounded by a small domain (zones, hours), not on raw rows.
    """
    w = Window.orderBy(F.col(value_col).desc())
    return df.withColumn(name, F.rank().over(w).cast("int"))
