"""How many trips are under way at one moment.

Every trip adds one at its pick-up and takes one off at its drop-off. Events are summed by
instant, map-side first, and then run through in time order. That order is cut into slices, so
that a busy day is not the work of one task: sums of whole days and slices are carried over, and
each slice runs through its own instants only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Minutes of a slice.
SLICE_MINUTES = 10


def busiest_moments(trips: DataFrame, start: str, end: str, slice_minutes: int = SLICE_MINUTES) -> DataFrame:
    """For each day, the largest number of trips under way at one moment, and the first such moment.

    A trip is under way from ``start`` (included) to ``end`` (excluded) and counts on every day it
    touches; trips without both times, or that end no later than they start, are left out.
    Columns: ``day``, ``peak_trips``, ``peak_at`` (midnight if the trips carried over reach the peak already).
    """
    timed = trips.select(F.col(start).alias("a"), F.col(end).alias("b")).where("b > a")
    change = F.inline(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("n")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("n"))))
    instants = timed.select(change).groupBy("at").agg(F.sum("n").alias("n")).withColumn("day", F.to_date("at"))
    instants = instants.persist(StorageLevel.MEMORY_AND_DISK)  # read at three grains, far fewer than trips
    part = F.floor((F.hour("at") * 60 + F.minute("at")) / slice_minutes)
    slices = instants.groupBy("day", part.alias("slice")).agg(F.sum("n").alias("n"))

    # One row for each day with an event: the calendar bounds this window, not the trips.
    by_day = Window.orderBy("day")
    days = slices.groupBy("day").agg(F.sum("n").alias("n")).select(
        "day",
        (F.sum("n").over(by_day) - F.col("n")).alias("before"),
        F.sum("n").over(by_day).alias("after"),
        F.lead("day").over(by_day).alias("next_day"),
    )
    # Trips can last over days on which nothing starts or ends.
    quiet = days.where((F.col("after") > 0) & (F.datediff("next_day", "day") > 1)).select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_add("next_day", -1))).alias("day"), F.col("after").alias("running")
    )
    midnight = F.col("day").cast("timestamp_ntz")
    earlier = Window.partitionBy("day").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # Each day begins with an instant that changes nothing, in its first slice.
    starts = days.select("day", F.lit(0).cast("long").alias("slice"), F.lit(0).cast("long").alias("n"))
    carried = (
        slices.unionByName(starts).groupBy("day", "slice").agg(F.sum("n").alias("n"))
        .withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(days.select("day", "before"), "day")
        .select("day", "slice", (F.col("earlier") + F.col("before")).alias("carried"))
    )
    events = instants.select("day", part.alias("slice"), "at", "n").unionByName(starts.withColumn("at", midnight))
    in_slice = Window.partitionBy("day", "slice").orderBy("at")  # a range frame: equal instants count together
    running = events.withColumn("sum", F.sum("n").over(in_slice)).join(carried, ["day", "slice"]).select(
        "day", "at", (F.col("sum") + F.col("carried")).alias("running")
    )
    running = running.unionByName(quiet.select("day", midnight.alias("at"), "running"))
    first = F.min(F.struct((-F.col("running")).alias("n"), "at"))
    peaks = running.groupBy("day").agg(first.alias("peak"))
    return peaks.select("day", (-F.col("peak.n")).alias("peak_trips"), F.col("peak.at").alias("peak_at")).where("peak_trips > 0")
