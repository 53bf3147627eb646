"""Trips whose distance, duration or fare does not fit their route.

Measures are compared as logarithms with the median of their route, in units of its spread
(the range of the middle half, as a standard deviation). Neither is moved by the faulty readings
they are to find. A route of few trips leans on those of its pick-up zone, and these on
the whole city: each level counts as ``prior`` trips of the one below. One grouped pass finds
the quantiles of all three levels, and the table of routes is bounded by the square of the zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.operators.lookup import bounded_broadcast

#: What is measured, as columns of the input of :func:`implausible_trips`.
MEASURES = {"distance": "trip_distance", "duration": "duration_s", "fare": "fare_amount"}

#: Spreads from the median on which a trip is implausible, the least spread (about 10%), and the weight of a level above.
LIMIT, LEAST_SPREAD, PRIOR = 6.0, 0.1, 20


def _level(prefix: str) -> list[Column]:
    return [F.struct("n", *MEASURES).alias(prefix)]


def route_norms(trips: DataFrame, prior: int = PRIOR) -> DataFrame:
    """Median and spread of the logarithm of each measure, for every route."""
    logs = trips.select("pick_up", "drop_off", *[F.ln(F.when(F.col(c) > 0, F.col(c))).alias(m) for m, c in MEASURES.items()])
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES]
    levels = logs.rollup("pick_up", "drop_off").agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"), *quartiles)
    routes = levels.where("level = 0").select("pick_up", "drop_off", *_level("route"))
    zones = levels.where("level = 1").select("pick_up", *_level("zone"), F.lit(1).alias("all"))
    city = levels.where("level = 3").select(*_level("city"), F.lit(1).alias("all"))
    known = routes.join(zones.join(city, "all"), "pick_up")

    def blend(lower: Column, upper: Column, n: Column) -> Column:
        """Of the levels that have a value, the upper one counts as ``prior`` trips."""
        return F.coalesce((lower * n + upper * prior) / (n + prior), lower, upper)

    norms = []
    for m in MEASURES:
        median = lambda level: F.col(f"{level}.{m}")[1]
        # The middle half of a normal distribution is 1.349 standard deviations wide.
        spread = lambda level: (F.col(f"{level}.{m}")[2] - F.col(f"{level}.{m}")[0]) / 1.349
        for name, value in (("median", median), ("spread", spread)):
            above = blend(value("zone"), value("city"), F.col("zone.n"))
            norms.append(blend(value("route"), above, F.col("route.n")).alias(f"{m}_{name}"))
    return known.select("pick_up", "drop_off", *norms)


def implausible_trips(trips: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Trips at least ``limit`` spreads away from their route's median in any measure.

    ``trips`` holds ``pick_up``, ``drop_off`` and the columns of ``MEASURES``. Adds ``reasons``, such as
    ``distance_high`` or ``fare_low``, and ``score``, the most spreads found. A measure of zero or
    less has no logarithm: it is a reason of its own (``duration_none``) without a score. A missing one is none.
    """
    norms = bounded_broadcast(route_norms(trips))
    # Below the middle as well as above, the spread of a level above covers what a small route has not seen yet.
    off = {
        m: (F.ln(F.when(F.col(c) > 0, F.col(c))) - F.col(f"{m}_median")) / F.greatest(F.col(f"{m}_spread"), F.lit(LEAST_SPREAD))
        for m, c in MEASURES.items()
    }
    reasons = [
        F.when(F.col(c) <= 0, f"{m}_none").when(off[m] >= limit, f"{m}_high").when(off[m] <= -limit, f"{m}_low")
        for m, c in MEASURES.items()
    ]
    judged = trips.join(norms, ["pick_up", "drop_off"]).select(
        *[trips[c] for c in trips.columns],
        F.array_compact(F.array(*reasons)).alias("reasons"),
        F.round(F.greatest(*[F.abs(x) for x in off.values()]), 2).alias("score"),
    )
    return judged.where(F.size("reasons") > 0)
