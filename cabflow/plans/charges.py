"""What trips are charged for: the parts of the bill, and what a fee did to demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.measures import exact_sum, safe_percent, speed_mph
from cabflow.functions.timeparts import minutes_between
from cabflow.operators.cleaning import keep
from cabflow.plans.trips import DROPOFF, PICKUP, trip_rules
from cabflow.sources.landing import with_file_period

#: The parts that a trip's total should consist of.
PARTS = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
    "airport_fee", "cbd_congestion_fee",
)


def _cents(amount: str) -> Column:
    """Whole cents, half a cent rounded away from zero; 0 for absent and infinite amounts."""
    finite = F.when(F.abs(amount) < float("inf"), F.col(amount))
    return F.coalesce(F.round(F.round(finite, 2) * 100).cast("bigint"), F.lit(0).cast("bigint"))


def charge_reconciliation(raw: DataFrame) -> DataFrame:
    """Per monthly file: cents billed for each part, and what the totals hold beyond the parts.

    Cents are integers, so the ten amounts of a file add up to its billed total exactly.
    """
    parts = {name: _cents(name) for name in PARTS}
    in_cents = raw.select("file_name", _cents("total_amount").alias("total"), *(cents.alias(name) for name, cents in parts.items()))
    explained = sum((F.col(name) for name in PARTS[1:]), F.col(PARTS[0]))
    billed = in_cents.withColumn("unexplained", F.col("total") - explained)
    names = (*PARTS, "unexplained")
    files = billed.groupBy("file_name").agg(*(
        F.struct(F.lit(name).alias("part"), F.sum(name).alias("amount_cents"), F.count_if(F.col(name) != 0).alias("n_trips")).alias(name)
        for name in names
    ))
    return files.select("file_name", F.inline(F.array(*names)))


def congestion_fee_effect(raw: DataFrame, zones: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """Per month of the year: clean trips in the core zones and elsewhere, before and after the district fee.

    ``effect_ratio`` is the change of core trips relative to that of all others, which went through the same
    seasons and trends. Trips are counted per pair of zones before the zones' areas are looked up.
    """
    clean = keep(raw, trip_rules()).withColumn("speed", speed_mph("trip_distance", minutes_between(PICKUP, DROPOFF)))
    pairs = clean.groupBy("file_name", "pulocationid", "dolocationid").agg(
        F.count("*").alias("n"), F.count_if(F.col("cbd_congestion_fee") > 0).alias("charged"),
        exact_sum("speed").alias("speeds"), F.count("speed").alias("n_speeds"),
    )
    core = zones.where("service_area = 'core' and location_id is not null").select("location_id").distinct()
    for end in ("pulocationid", "dolocationid"):
        pairs = pairs.join(core.select(F.col("location_id").alias(end), F.lit(True).alias(f"core_{end}")), end, "left")
    is_core = F.coalesce("core_pulocationid", "core_dolocationid", F.lit(False))
    dated = with_file_period(pairs).withColumn("core", is_core)

    def total(value: str, core: bool, year: int) -> Column:
        return F.sum(F.when((F.col("core") == core) & (F.col("file_year") == year), F.col(value)))

    count = lambda core, year: F.coalesce(total("n", core, year), F.lit(0)).cast("bigint")
    speed = lambda year: F.try_divide(total("speeds", True, year), total("n_speeds", True, year).cast("double"))
    months = dated.where(F.col("file_year").isin(before, after)).groupBy(F.col("file_month").cast("int").alias("month")).agg(
        count(True, before).alias("core_before"), count(True, after).alias("core_after"),
        count(False, before).alias("other_before"), count(False, after).alias("other_after"),
        safe_percent(total("charged", True, after), count(True, after)).alias("charged_pct"),
        speed(before).alias("speed_before"), speed(after).alias("speed_after"),
    )
    change = lambda kind: F.try_divide(F.col(f"{kind}_after").cast("double"), F.col(f"{kind}_before").cast("double"))
    return months.where("core_before + other_before > 0 and core_after + other_after > 0").withColumn(
        "effect_ratio", F.try_divide(change("core"), change("other"))
    )
