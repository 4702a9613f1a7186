"""Interleave sources so that every stretch of the output follows their target weights.

The output is a sequence of slots, and each slot takes one block of one source. As in proportionate-fair
scheduling, the i-th block of a source with ``a`` of ``n`` slots is released at slot ``floor((i - 1) * n / a)``
and due by slot ``ceil(i * n / a)``. Taking the released block that is due earliest meets every deadline,
so no source is ever a whole block ahead of or behind its weight.

Only the pattern of one period is scheduled. A longer mix repeats it, so scheduling costs the same for
any amount of data. Every row is kept and comes once. When a source ends, a new phase begins in which
the others share its slots in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at a time. Larger sources are dealt over more parts.
ROWS_PER_PART = 20_000
#: The plan holds a row per source; beyond this many it is joined by a shuffle instead of a broadcast.
BROADCAST_SOURCES = 2_000

#: The source (by place in ``shares``) that each of ``slots`` slots goes to, earliest deadline first.
EARLIEST_DEADLINE_FIRST = """
aggregate(
  sequence(0, slots - 1),
  named_struct('done', array_repeat(0, size(shares)), 'taken', cast(array() as array<int>)),
  (state, slot) -> transform(
    array(array_min(filter(
      transform(shares, (share, i) -> named_struct(
        'deadline', ((state.done[i] + 1) * slots + share - 1) div share,
        'i', i,
        'ready', state.done[i] < share and (state.done[i] * slots) div share <= slot)),
      block -> block.ready)).i),
    pick -> named_struct(
      'done', transform(state.done, (n, i) -> n + if(i = pick, 1, 0)),
      'taken', concat(state.taken, array(pick))))[0],
  state -> state.taken)
"""


def phases(totals: DataFrame, block_size: float, period: int) -> DataFrame:
    """One row per source with its phases: the stretch of the source it covers and the slots it gets.

    ``totals`` has ``__source``, ``__total`` and ``__weight``. A source lasts ``total / weight``, so that
    quotient orders the ends of the sources and thereby the phases.
    """
    ends = totals.agg(
        F.sort_array(
            F.collect_list(
                F.struct((F.col("__total") / F.col("__weight")).alias("end"), "__source", F.col("__weight").alias("weight"))
            )
        ).alias("ends")
    )
    return (
        ends.select(F.posexplode("ends").alias("phase", "last"), "ends")
        .withColumns({"begin": F.expr("if(phase = 0, 0D, ends[greatest(phase - 1, 0)].end)"), "end": F.col("last.end")})
        .where("end > begin")
        .withColumn("active", F.expr("slice(ends, phase + 1, size(ends) - phase)"))
        .withColumn("rate", F.expr("aggregate(active, 0D, (sum, a) -> sum + a.weight)"))
        .withColumn("shares", F.expr(f"transform(active, a -> greatest(1, int(round(a.weight / rate * {period}))))"))
        .withColumn("slots", F.expr("aggregate(shares, 0, (sum, share) -> sum + share)"))
        .withColumn("periods", F.expr(f"greatest(1L, bigint(round((end - begin) * rate / (slots * {float(block_size)}D))))"))
        .withColumn("taken", F.expr(EARLIEST_DEADLINE_FIRST))
        .select("phase", "begin", "end", "periods", "slots", "taken", F.posexplode("active").alias("i", "a"))
        .groupBy(F.col("a.__source").alias("__source"))
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "phase",
                        (F.col("a.weight") * F.col("begin")).alias("first"),
                        (F.col("a.weight") * F.col("end")).alias("stop"),
                        "periods",
                        F.expr("filter(sequence(0, slots - 1), slot -> taken[slot] = i)").alias("own"),
                    )
                )
            ).alias("__phases")
        )
    )


def mix(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    *,
    source: str = "source",
    order: Sequence[str] = ("doc_id",),
    size: Column | None = None,
    block_size: float = 1_000_000,
    period: int = 1_000,
    exponent: float = 0.7,
) -> DataFrame:
    """Add where each row comes in the mix: ``mix_phase``, ``mix_period``, ``mix_slot`` and ``mix_offset``.

    Sorting by these four columns (``in_order``) gives the mixed sequence. ``size`` is what the weights
    share out, such as characters or tokens; by default every row counts one. A row fills at least one
    unit; null sizes and sizes below one count as one. Rows larger than a block take up the slots that
    they cover.

    Without ``weights``, a source's weight is its total size to the power ``exponent``, which raises the
    share of small sources. A source that ``weights`` lacks gets the smallest given weight. Rows with a
    null source form a source of their own together with those whose source is empty. Within a source,
    rows come in a fixed pseudo-random order of their ``order`` columns; repeated rows stay and come
    next to each other. A table without rows gives none. Columns that already have one of the four
    names are replaced.
    """
    if weights is not None and (not weights or min(weights.values()) <= 0):
        raise ValueError("weights must be positive")
    rows, sources = docs.agg(F.count("*"), F.approx_count_distinct(source)).first()
    bits = max(1, (rows // ROWS_PER_PART).bit_length())
    names = ("mix_phase", "mix_period", "mix_slot", "mix_offset")
    sized = docs.drop(*names).withColumns({
        "__source": F.coalesce(F.col(source).cast("string"), F.lit("")),
        "__size": F.greatest(F.coalesce(F.lit(1) if size is None else size, F.lit(1)).cast("long"), F.lit(1).cast("long")),
        "__hash": F.xxhash64(*order),
    }).withColumn("__part", F.shiftrightunsigned("__hash", 64 - bits))

    parts = sized.groupBy("__source", "__part").agg(F.sum("__size").alias("__in_part"))
    earlier = Window.partitionBy("__source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("__source", "__part", F.coalesce(F.sum("__in_part").over(earlier), F.lit(0)).alias("__before"))

    if weights is None:
        weight = F.pow(F.col("__total").cast("double"), F.lit(float(exponent)))
    else:
        given = F.create_map(*(F.lit(x) for k, v in weights.items() for x in (k, float(v))))
        weight = F.coalesce(F.try_element_at(given, F.col("__source")), F.lit(float(min(weights.values()))))
    totals = parts.groupBy("__source").agg(F.sum("__in_part").alias("__total")).withColumn("__weight", weight)
    plan = phases(totals, block_size, period)

    inside = Window.partitionBy("__source", "__part").orderBy("__hash", *order, "__size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.join(starts, ["__source", "__part"]).withColumn(
        "mix_offset", F.col("__before") + F.sum("__size").over(inside) - F.col("__size")
    )
    return (
        placed.join(F.broadcast(plan) if sources <= BROADCAST_SOURCES else plan, "__source")
        .withColumn("__phase", F.expr("coalesce(get(filter(__phases, p -> mix_offset + 0.5D < p.stop), 0), element_at(__phases, -1))"))
        # The middle of the row's first unit, which no rounding moves into another block.
        .withColumn(
            "__at",
            F.expr("least(greatest((mix_offset + 0.5D - __phase.first) / (__phase.stop - __phase.first), 0D), 1 - 1e-12D) * __phase.periods"),
        )
        .withColumns({
            "mix_phase": F.col("__phase.phase"),
            "mix_period": F.floor("__at"),
            "mix_slot": F.expr("get(__phase.own, int(floor((__at - floor(__at)) * size(__phase.own))))"),
        })
        .select(*(c for c in docs.columns if c not in names), *names)
    )


def in_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix`` as one sorted sequence, dealt by range over the cluster."""
    return mixed.orderBy("mix_phase", "mix_period", "mix_slot", "mix_offset")
