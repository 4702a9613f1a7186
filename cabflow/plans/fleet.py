"""Where taxis have to wait so that no trip of the day needs an empty drive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.plans.trips import DROPOFF, PICKUP

DAY_SECONDS = 24 * 60 * 60


def _second_of_day(time: str) -> Column:
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time).cast("int")


def fleet_positioning(clean: DataFrame) -> DataFrame:
    """Per date and zone: taxis that must wait there in the morning, those left in the evening, and those to bring in.

    A zone's need is its largest lead of pickups over drop-offs in the course of the day; a taxi can take a
    pickup in the second of its drop-off. Trips are counted by second first, so a busy zone has at most one
    row for each second of the day, however many trips there are.
    """
    date = F.to_date(PICKUP)
    # No pickup of the date comes after midnight, so later drop-offs need no order among themselves.
    arrival = F.when(F.to_date(DROPOFF) > date, DAY_SECONDS).otherwise(_second_of_day(DROPOFF))
    event = lambda zone, second, up, down: F.struct(
        F.col(zone).alias("zone_id"), second.alias("second"), F.lit(up).alias("up"), F.lit(down).alias("down")
    )
    events = clean.select(
        date.alias("pickup_date"),
        F.inline(F.array(event("pulocationid", _second_of_day(PICKUP), 1, 0), event("dolocationid", arrival, 0, 1))),
    )
    seconds = events.groupBy("pickup_date", "zone_id", "second").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    so_far = Window.partitionBy("pickup_date", "zone_id").orderBy("second")
    days = seconds.withColumn("lead", F.sum(F.col("up") - F.col("down")).over(so_far)).groupBy("pickup_date", "zone_id").agg(
        F.sum("up").alias("pickups"), F.sum("down").alias("dropoffs"), F.greatest(F.max("lead"), F.lit(0)).alias("taxis_at_start")
    )
    ended = days.withColumn("taxis_at_end", F.col("taxis_at_start") - F.col("pickups") + F.col("dropoffs"))
    by_date = Window.partitionBy("zone_id").orderBy("pickup_date")
    day_before = F.lag("pickup_date").over(by_date) == F.date_sub("pickup_date", 1)
    left_over = F.when(day_before, F.lag("taxis_at_end").over(by_date)).otherwise(0)
    return ended.withColumn("brought_in", F.greatest(F.col("taxis_at_start") - left_over, F.lit(0)))
