"""Model-based filling of missing passenger counts.

A file mean, or any one typical value, makes every filled trip alike. Here a missing count is drawn
from the known counts of trips like it, so filled trips spread as real ones do: those of the same
pick-up zone and hour of day, or of the zone, or of the whole city. The fewer trips a level has
seen, the more often the next one is asked. The draw is a hash of the row, so a rerun fills the same.

Training is one grouped count. The model has at most one row for each zone and hour, so it is
broadcast after a size check and applied without shuffling the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.cleaning import null_if_nan, truncate_to_int
from routewise.operators.lookup import bounded_broadcast

#: So many trips of a level weigh as much as all levels above it.
PRIOR = 5

_LEVELS = {"cell": ["zone", "hour"], "zone_wide": ["zone"], "city": ["all"]}


def _place() -> list[Column]:
    hour = F.coalesce(F.hour("lpep_pickup_datetime"), F.lit(-1))
    return [F.coalesce(F.col("PULocationID"), F.lit(-1)).alias("zone"), hour.alias("hour")]


def train_passenger_model(trips: DataFrame) -> DataFrame:
    """For every zone and hour with a trip, the known counts of the three levels: (count, trips up to it) pairs."""
    known = truncate_to_int(null_if_nan(F.col("passenger_count"))).alias("count")
    seen = trips.select(*_place(), known).groupBy("zone", "hour", "count").agg(F.count(F.lit(1)).alias("n"))
    seen = seen.withColumn("all", F.lit(0))
    model = seen.select("zone", "hour", "all").distinct()
    for name, keys in _LEVELS.items():
        counts = seen.where(F.col("count").isNotNull()).groupBy(*keys, "count").agg(F.sum("n").alias("n"))
        listed = counts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("count", "n"))).alias("counts"))
        steps = F.transform(
            "counts",
            lambda x: F.struct(
                x["count"].alias("count"),
                F.aggregate(
                    F.filter("counts", lambda y: y["count"] <= x["count"]), F.lit(0).cast("long"), lambda a, y: a + y["n"]
                ).alias("upto"),
            ),
        )
        model = model.join(listed.select(*keys, steps.alias(name)), keys, "left")
    return model.drop("all")


def predict_passengers(trips: DataFrame, model: DataFrame, prior: int = PRIOR) -> DataFrame:
    """Add ``predicted_passengers`` (INT), a count drawn for every trip; null if no count of any trip is known."""
    draw = lambda i: F.pmod(F.xxhash64(*trips.columns, F.lit(i)), F.lit(1 << 30)) / (1 << 30)
    seen = lambda level: F.coalesce(F.element_at(level, -1)["upto"], F.lit(0))
    pick = lambda level, i: F.filter(level, lambda x: x["upto"] > draw(i) * seen(level))[0]["count"]
    asked = lambda level, i: draw(i) * (seen(level) + prior) < seen(level)
    predicted = F.when(asked("cell", 1), pick("cell", 2)).when(asked("zone_wide", 3), pick("zone_wide", 4)).otherwise(pick("city", 5))
    placed = trips.select("*", F.struct(*_place()).alias("_place"))
    known = bounded_broadcast(model).select(F.struct("zone", "hour").alias("_place"), *_LEVELS)
    return placed.join(known, "_place", "left").select(*[trips[c] for c in trips.columns], predicted.alias("predicted_passengers"))
