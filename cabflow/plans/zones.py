"""Reports on pickup zones: names and boroughs, flows between zones, profit and demand.

The trips are grouped by zone and calendar keys first. Names, boroughs and cost rates join the groups, so
no lookup ever meets the single trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.measures import day_period, exact_avg, exact_sum, safe_percent
from cabflow.functions.timeparts import date_from_parts
from cabflow.session import materialize
from cabflow.sources.landing import with_file_period

LABELS = ("borough", "zone_name", "service_area")


def _labels(zones: DataFrame) -> DataFrame:
    """One row of labels per location; of repeated locations the first by its labels."""
    found = zones.where("location_id is not null").groupBy("location_id").agg(F.min(F.struct(*LABELS)).alias("label"))
    return found.select("location_id", "label.*")


def zone_report(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue of every pickup zone, every borough and the whole city, with shares of the level above."""
    per_zone = clean.groupBy("pulocationid").agg(F.count("*").alias("n"), exact_sum("total_amount").alias("revenue"))
    labels = _labels(zones)
    named = per_zone.join(labels, per_zone["pulocationid"] == labels["location_id"], "left")
    full = ["borough", "pulocationid", "zone_name", "service_area"]
    levels = named.groupingSets([[F.col(c) for c in full], [F.col("borough")], []], *full).agg(
        # One bit for each column that a level leaves out.
        F.when(F.grouping_id() == 0, "zone").when(F.grouping_id() == 7, "borough").otherwise("city").alias("level"),
        F.sum("n").alias("nb_trajet"),
        exact_sum("revenue").alias("total_revenue"),
    )
    above = Window.partitionBy("level", F.when(F.col("level") == "zone", F.col("borough")))
    return levels.select(
        "level", *full, "nb_trajet", "total_revenue", (F.col("total_revenue") / F.col("nb_trajet")).alias("avg_revenue"),
        safe_percent("nb_trajet", F.sum("nb_trajet").over(above)).alias("share_pct"),
    )


def zone_flows(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between every two zones, with the way back, typical duration and whether they leave the borough."""
    start, stop = F.col("pulocationid"), F.col("dolocationid")
    pairs = clean.groupBy("pulocationid", "dolocationid").agg(
        F.count("*").alias("nb_trajet"),
        F.median("trip_duration_min").alias("median_duration_min"),
        exact_avg("trip_distance").alias("avg_trip_distance"),
    )
    both_ways = F.sum("nb_trajet").over(Window.partitionBy(F.least(start, stop), F.greatest(start, stop)))
    from_zone = F.sum("nb_trajet").over(Window.partitionBy("pulocationid"))
    labels = _labels(zones)
    at_start = labels.select(F.col("location_id").alias("pulocationid"), F.col("borough").alias("from_borough"))
    at_stop = labels.select(F.col("location_id").alias("dolocationid"), F.col("borough").alias("to_borough"))
    return pairs.withColumns({
        "return_trips": F.when(start == stop, F.col("nb_trajet")).otherwise(both_ways - F.col("nb_trajet")),
        "share_pct": safe_percent("nb_trajet", from_zone),
    }).join(at_start, "pulocationid", "left").join(at_stop, "dolocationid", "left").select(
        "pulocationid", "dolocationid", "nb_trajet", "return_trips", "share_pct", "median_duration_min", "avg_trip_distance",
        (F.col("from_borough") != F.col("to_borough")).alias("crosses_borough"),
    )


def daily_rates(costs: DataFrame, last_day: Column) -> DataFrame:
    """Per day up to ``last_day``: how many kinds of cost have a rate, and the rates per mile and per hour.

    A rate holds until the next one of its kind. Of several entries for one day the latest recorded holds.
    """
    valid = costs.where("cost_kind is not null and valid_from is not null")
    entries = valid.groupBy("cost_kind", "valid_from").agg(F.max_by(F.struct("unit", "rate"), "cost_id").alias("entry"))
    following = F.lead("valid_from").over(Window.partitionBy("cost_kind").orderBy("valid_from"))
    days = entries.withColumn("last", F.least(F.date_sub(following, 1), last_day)).where("valid_from <= last")
    rate = lambda unit: F.coalesce(F.sum(F.when(F.col("entry.unit") == unit, F.col("entry.rate"))), F.lit(0.0))
    return (
        days.withColumn("pickup_date", F.explode(F.sequence("valid_from", "last")))
        .groupBy("pickup_date")
        .agg(F.count("entry.rate").alias("kinds"), rate("mile").alias("per_mile"), rate("hour").alias("per_hour"))
    )


def operating_profit(clean: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue against the costs in force on the day, per pickup zone and period of the day.

    Trips of days for which some kind of cost has no rate are counted apart and left out of the sums.
    """
    daily = materialize(
        clean.groupBy(
            "pulocationid", day_period("pickup_hour").alias("day_period"),
            date_from_parts("pickup_year", "pickup_month", "pickup_day").alias("pickup_date"),
        ).agg(
            F.count("*").alias("n"), exact_sum("total_amount").alias("revenue"),
            exact_sum("trip_distance").alias("miles"), F.sum("trip_duration_min").alias("minutes"),
        )
    )
    rates = daily_rates(costs, daily.select(F.max("pickup_date")).scalar())
    kinds = costs.select(F.count_distinct("cost_kind")).scalar()
    costed = F.coalesce("kinds", F.lit(0)) == kinds
    cost = F.coalesce(F.col("miles") * F.col("per_mile") + F.col("minutes") / 60 * F.col("per_hour"), F.lit(0.0))
    sums = daily.join(rates, "pickup_date", "left").select(
        "pulocationid", "day_period", "n", F.when(~costed, F.col("n")).alias("uncosted"),
        F.when(costed, F.col("revenue")).alias("revenue"), F.when(costed, cost).alias("cost"),
    ).groupBy("pulocationid", "day_period").agg(
        F.sum("n").alias("nb_trajet"),
        F.coalesce(F.sum("uncosted"), F.lit(0)).alias("uncosted_trips"),
        F.coalesce(exact_sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(exact_sum("cost"), F.lit(0.0)).alias("total_cost"),
    )
    profit = F.col("total_revenue") - F.col("total_cost")
    return sums.select("*", profit.alias("profit"), F.when(F.col("total_cost") > 0, 100 * profit / F.col("total_cost")).alias("roi_pct"))


def zone_forecast(clean: DataFrame, raw: DataFrame, *, recent_days: int = 28, long_days: int = 364, trust: float = 25.0) -> DataFrame:
    """Hourly trips of every pickup zone in the week before and the week after the last delivered month ends.

    A zone's level is its share of the city's trips over ``long_days``, moved towards its own count of the
    last ``recent_days`` as far as there are trips to tell. The hour of the day and the weekday raise or
    lower it as they do in the whole city; ``trust`` is the number of trips at which such a factor counts
    half. The week before is forecast from earlier trips only and shows the error, beside that of a flat mean.
    """
    month = F.make_date("file_year", "file_month", F.lit(1))
    named = with_file_period(raw.select("file_name").distinct()).where(F.col("file_month").between(1, 12))
    end_day = named.select(F.add_months(F.max(month), 1)).first()[0]
    end = F.lit(end_day).cast("date")
    date = date_from_parts("pickup_year", "pickup_month", "pickup_day")
    counts = materialize(clean.groupBy("pulocationid", date.alias("day"), F.col("pickup_hour").alias("hour")).agg(F.count("*").alias("n")))

    # Everything is summed twice: as known a week before the end ("past"), and at the end ("next").
    cuts = {"past": F.date_sub(end, 7), "next": end}
    within = lambda cut, days: F.coalesce(F.sum(F.when((F.col("day") < cut) & (F.col("day") >= F.date_sub(cut, days)), F.col("n"))), F.lit(0))
    known = lambda days, name: [within(cut, days).alias(f"{name}_{when}") for when, cut in cuts.items()]
    city = Window.partitionBy()

    def factors(by: Column, name: str, values: int) -> DataFrame:
        """How far each hour or weekday lies above the mean, pulled towards 1 where trips are few."""
        seen = counts.groupBy(by.alias(name)).agg(*known(long_days, "n"))
        factor = lambda n: (F.col(n) + trust) / (F.sum(n).over(city) / values + trust)
        return seen.select(name, *(factor(f"n_{when}").alias(f"{name}_{when}") for when in cuts))

    def level(when: str) -> Column:
        expected = F.col(f"long_{when}") * F.sum(f"recent_{when}").over(city) / F.sum(f"long_{when}").over(city)
        return F.coalesce(expected * (F.col(f"recent_{when}") + trust) / (expected + trust), F.lit(0.0)) / (24 * recent_days)

    zones = counts.groupBy("pulocationid").agg(*known(recent_days, "recent"), *known(long_days, "long"))
    first, last = (F.date_add(end, days).cast("timestamp_ntz") for days in (-7, 7))
    hours = F.explode(F.sequence(first, last - F.expr("interval 1 hour"), F.expr("interval 1 hour")))
    grid = zones.select("pulocationid", *(level(when).alias(f"level_{when}") for when in cuts), (F.col("recent_past") / (24 * recent_days)).alias("flat"), hours.alias("hour_start"))
    grid = grid.withColumns({"day": F.to_date("hour_start"), "hour": F.hour("hour_start"), "weekday": F.weekday("hour_start"), "held_out": F.col("hour_start") < end.cast("timestamp_ntz")})
    joined = (
        grid.join(factors(F.col("hour"), "hour", 24), "hour", "left")
        .join(factors(F.weekday("day"), "weekday", 7), "weekday", "left")
        .join(counts, ["pulocationid", "day", "hour"], "left")
    )
    forecast = lambda when: F.col(f"level_{when}") * F.coalesce(f"hour_{when}", F.lit(1.0)) * F.coalesce(f"weekday_{when}", F.lit(1.0))
    rows = joined.select(
        "pulocationid", "hour_start", "held_out", F.when(F.col("held_out"), F.coalesce("n", F.lit(0))).alias("actual_trips"),
        F.when(F.col("held_out"), forecast("past")).otherwise(forecast("next")).alias("forecast_trips"), "flat",
    )
    error = lambda guess: F.sqrt(F.avg((F.col("actual_trips") - F.col(guess)) ** 2).over(Window.partitionBy("pulocationid")))
    return rows.select("*", error("forecast_trips").alias("zone_rmse"), error("flat").alias("flat_rmse")).drop("flat")
