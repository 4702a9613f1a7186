"""Declarative data checks and their report.

A :class:`Check` is one of

* ``not_null``: one failure per NULL in the column;
* ``unique``: one failure per non-NULL value that occurs more than once;
* ``expression``: one failure per row where the predicate is FALSE
  (a NULL result passes).

``run_checks`` evaluates all row-level checks of a model in a single
aggregation (one scan), and each ``unique`` check as a grouped count. Checks
never raise: every result is reported as (model, check_name, failures, passed).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    kind: str
    column: str
    predicate: Column | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.column}"

    @property
    def row_level(self) -> bool:
        return self.kind in ("not_null", "expression")

    def failing(self) -> Column:
        """TRUE on a row that fails a row-level check; never NULL."""
        if self.kind == "not_null":
            return F.col(self.column).isNull()
        if self.kind == "expression":
            return F.coalesce(~self.predicate, F.lit(False))
        raise ValueError(f"{self.kind} is not a row-level check")


def not_null(model: str, column: str) -> Check:
    return Check(model, "not_null", column)


def unique(model: str, column: str) -> Check:
    return Check(model, "unique", column)


def holds(model: str, column: str, predicate: Column) -> Check:
    return Check(model, "expression", column, predicate)


def _report(model: str, counts: DataFrame, checks: Sequence[Check]) -> DataFrame:
    structs = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(c.name).alias("check_name"),
            F.col(f"`{c.name}`").cast("bigint").alias("failures"),
        )
        for c in checks
    ]
    return counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def row_level_counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row with the failure count of every row-level check (one scan)."""
    return df.agg(*[F.count_if(c.failing()).alias(c.name) for c in checks])


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: the number of non-NULL values occurring more than once."""
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).alias("failures"))


def run_checks(
    models: Mapping[str, DataFrame | None],
    checks: Sequence[Check],
    row_counts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Evaluate every check on its model; one report row per check.

    ``row_counts`` may supply, per model, a one-row DataFrame of row-level
    failure counts already computed elsewhere (for example kept as streaming
    state), with one column per check name; the model itself is then not
    scanned for those checks.
    """
    parts = []
    row_counts = row_counts or {}
    for model, df in models.items():
        mine = [c for c in checks if c.model == model]
        row = [c for c in mine if c.row_level]
        if row:
            counts = row_counts[model] if model in row_counts else row_level_counts(df, row)
            parts.append(_report(model, counts, row))
        for c in mine:
            if c.kind == "unique":
                parts.append(
                    unique_failures(df, c.column).select(
                        F.lit(model).alias("model"),
                        F.lit(c.name).alias("check_name"),
                        F.col("failures").cast("bigint").alias("failures"),
                    )
                )
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.withColumn("passed", F.col("failures") == 0)


def failing_rows(df: DataFrame, checks: Sequence[Check], name_col: str = "check_name") -> DataFrame:
    """One row per (row, row-level check it fails), tagged with the check name.

    A narrow transformation: each row is tagged with the array of checks it
    fails and exploded; a row that fails nothing has an empty array and
    produces nothing. No separate filter is needed, so the check conditions
    are evaluated once per row.
    """
    row = [c for c in checks if c.row_level]
    tags = F.filter(
        F.array(*[F.when(c.failing(), F.lit(c.name)) for c in row]), lambda x: x.isNotNull()
    )
    return df.select(F.explode(tags).alias(name_col), *df.columns)
