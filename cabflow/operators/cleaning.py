"""Rule-based row filtering with a quarantine of what was dropped.

A :class:`Rule` pairs a name with a predicate that a good row satisfies. A row
whose predicate is false *or NULL* fails the rule (SQL ``WHERE`` semantics), so
``keep`` and ``reject`` are exact complements. Everything is a narrow
transformation: filtering and tagging never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named condition every kept row must satisfy."""

    name: str
    keep: Column

    def passes(self) -> Column:
        """TRUE when the row satisfies the rule; NULL counts as failing."""
        return F.coalesce(self.keep, F.lit(False))

    def fails(self) -> Column:
        return ~self.passes()


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_negative(col: Column | str) -> Column:
    return _c(col) >= 0


def in_range(col: Column | str, lo: float, hi: float) -> Column:
    """lo <= col <= hi, both ends included."""
    return _c(col).between(lo, hi)


def ordered(start: Column | str, end: Column | str) -> Column:
    """start strictly before end."""
    return _c(start) < _c(end)


def positive(col: Column | str) -> Column:
    return _c(col) > 0


def present(*cols: Column | str) -> Column:
    return reduce(lambda a, b: a & b, [_c(c).isNotNull() for c in cols])


def all_pass(rules: Sequence[Rule]) -> Column:
    """TRUE when every rule passes; never NULL."""
    return reduce(lambda a, b: a & b, [r.passes() for r in rules])


def keep(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that satisfy every rule.

    The raw predicates go into one ``where`` so that Catalyst can push the
    literal comparisons down to the file scan.
    """
    return df.where(reduce(lambda a, b: a & b, [r.keep for r in rules]))


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """ARRAY<STRING> of the names of failed rules, in rule order."""
    tagged = F.array(*[F.when(r.fails(), F.lit(r.name)) for r in rules])
    return F.filter(tagged, lambda x: x.isNotNull())


def reject(df: DataFrame, rules: Sequence[Rule], reasons: str = "reasons") -> DataFrame:
    """Rows failing at least one rule, with the failed rule names attached."""
    return df.where(~all_pass(rules)).withColumn(reasons, failed_rule_names(rules))


def failure_counts(df: DataFrame, rules: Sequence[Rule], any_name: str = "any") -> DataFrame:
    """One row: total rows, then per rule (and for any rule) the failing rows."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(r.fails()).alias(r.name) for r in rules]
    aggs.append(F.count_if(~all_pass(rules)).alias(any_name))
    return df.agg(*aggs)
