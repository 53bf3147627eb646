"""How long drivers wait for their next passenger.

Every drop-off looks for the earliest pick-up at or after it in the same zone. Both kinds of event are
summed by zone and instant first. The order of time is then cut into hours, so that a busy zone is not the
work of one task: an hour runs through its own instants, and the first pick-up after it is carried in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def whole_seconds(start: Column, end: Column) -> Column:
    """Seconds between two timestamps without time zone, fractions cut off."""
    return (end - start).cast("interval second").cast("bigint")


def next_fare_waits(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Per drop-off zone and hour of day: drop-offs, those without a later pick-up, median and 90th percentile wait.

    ``trips`` holds ``pick_up``, ``drop_off`` and the two times. Trips without both times, or that end no later
    than they start, are left out; repeated rows count. Several drop-offs may wait for one pick-up. Of n waits in
    order, the percentiles are those at the places n/2 and 9n/10, rounded up; null if there is none.
    """
    both = F.inline(F.array(
        F.struct(F.col("pick_up").alias("zone"), F.col(start).alias("at"), F.lit(0).alias("dropoffs"), F.lit(True).alias("fare")),
        F.struct(F.col("drop_off").alias("zone"), F.col(end).alias("at"), F.lit(1).alias("dropoffs"), F.lit(False).alias("fare")),
    ))
    instants = (
        trips.where(F.col(end) > F.col(start)).select(both)
        .groupBy("zone", "at").agg(F.sum("dropoffs").alias("dropoffs"), F.max("fare").alias("fare"))
        .withColumns({"day": F.to_date("at"), "hour": F.hour("at"), "fare_at": F.when(F.col("fare"), F.col("at"))})
    )
    later_hours = Window.partitionBy("zone").orderBy(F.desc("day"), F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("zone", "day", "hour").agg(F.min("fare_at").alias("first_fare"))
    carried = hours.select("zone", "day", "hour", F.min("first_fare").over(later_hours).alias("later_fare"))
    this_hour = Window.partitionBy("zone", "day", "hour").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    next_fare = F.coalesce(F.col("fare_in_hour"), F.col("later_fare"))
    waits = (
        instants.withColumn("fare_in_hour", F.min("fare_at").over(this_hour))
        .where("dropoffs > 0")
        .join(carried, ["zone", "day", "hour"])
        .groupBy("zone", "hour", whole_seconds(F.col("at"), next_fare).alias("wait"))
        .agg(F.sum("dropoffs").alias("n"))
    )
    group = Window.partitionBy("zone", "hour")
    known = F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)
    placed = waits.select(
        "zone", "hour", "wait", "n",
        F.sum(known).over(group).alias("all"),
        F.sum(known).over(group.orderBy(F.asc_nulls_first("wait"))).alias("up_to"),
    )
    return placed.groupBy("zone", "hour").agg(
        F.sum("n").alias("dropoffs"),
        F.sum(F.when(F.col("wait").isNull(), F.col("n")).otherwise(0)).alias("no_fare"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("all"), F.col("wait"))).alias("median_wait_s"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("all") * 9, F.col("wait"))).alias("p90_wait_s"),
    )
