"""Approximate route statistics from small, fixed-size summaries.

* route counts from a count-min sketch per month (never undercounts);
* distinct routes, pick-up zones and destinations from HyperLogLog++;
* distance quantiles from Spark's approximate percentile sketch;
* the top routes per month from one aggregation pass.

All sketches are built with map-side partial aggregation, so their state per
month stays bounded however many trips a month holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ["pick_up", "drop_off"]


def count_min_route_counts(
    staged: DataFrame, epsilon: float = 0.0005, delta: float = 0.005, weight: str | None = None
) -> DataFrame:
    """Estimated trips per (month, route) from a count-min sketch of each month.

    The sketch has ``depth = ceil(ln(1/delta))`` rows of ``width = ceil(e/epsilon)``
    counters. An estimate is the least counter a route hashes to, so it never
    undercounts and exceeds the true count by more than ``epsilon * N`` (N the
    month's trips) with probability at most ``delta`` per route. The sketch is
    a grouped sum over (month, row, column): its size is fixed by
    ``depth * width`` per month. The sketch is linear, so ``weight`` lets it be
    built from partial counts (for example the staging summary cells) as well
    as from single trips.
    """
    width = int(math.ceil(math.e / epsilon))
    depth = int(math.ceil(math.log(1.0 / delta)))
    rows = F.sequence(F.lit(0), F.lit(depth - 1))
    w = F.col(weight) if weight else F.lit(1).cast("long")
    cells = staged.select("month", *ROUTE, w.alias("_w"), F.explode(rows).alias("_row"))
    cells = cells.withColumn("_col", F.pmod(F.xxhash64("pick_up", "drop_off", "_row"), F.lit(width)))
    sketch = cells.groupBy("month", "_row", "_col").agg(F.sum("_w").alias("_n"))
    routes = staged.select("month", *ROUTE).distinct()
    probes = routes.select(
        "month", *ROUTE, F.explode(rows).alias("_row")
    ).withColumn("_col", F.pmod(F.xxhash64("pick_up", "drop_off", "_row"), F.lit(width)))
    return (
        probes.join(sketch, ["month", "_row", "_col"])
        .groupBy("month", *ROUTE)
        .agg(F.min("_n").alias("est_trips"))
    )


def approx_distinct_routes(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, HyperLogLog++ estimates of distinct routes and pick-up zones."""
    return staged.groupBy("month").agg(
        F.approx_count_distinct(F.struct(*ROUTE), rsd).alias("est_routes"),
        F.approx_count_distinct("pick_up", rsd).alias("est_pickup_zones"),
    )


def approx_destinations_per_zone(staged: DataFrame) -> DataFrame:
    """Per (month, pick_up), the number of distinct destinations.

    Counted exactly: a zone has at most as many destinations as there are zones, and a
    sketch of so few values can be off by one in six.
    """
    return staged.groupBy("month", "pick_up").agg(F.count_distinct("drop_off").alias("est_destinations"))


def approx_distance_quantiles(staged_with_distance: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (month, route): exact row count and approximate median and 90th percentile distance.

    ``percentile_approx`` returns observed values whose rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("trip_distance", [0.5, 0.9], accuracy)
    return (
        staged_with_distance.where(F.col("trip_distance").isNotNull())
        .groupBy("month", *ROUTE)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("month", *ROUTE, "n", F.col("_q")[0].alias("median_miles"), F.col("_q")[1].alias("p90_miles"))
    )


def top_routes(route_trips: DataFrame, k: int = 20) -> DataFrame:
    """Exactly ``k`` most popular routes per month (fewer if the month has fewer).

    Counts come from the one-pass route aggregation; ties at the cut are
    broken by name so the size is exact.
    """
    w = Window.partitionBy("month").orderBy(F.col("trips").desc(), "pick_up", "drop_off")
    return (
        route_trips.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= k)
        .select("month", *ROUTE, F.col("trips").alias("est_trips"))
    )
