"""Route-rank change history.

For a month ``m`` with full ranking ``R(m)``, the stored history is

    H(m) = rows of R(m) whose (pick_up, drop_off, rank) is not in H(m-1)

where ``m-1`` is the calendar month before and ``H(m-1)`` is empty when that
month has no ranking. The recursion compares with the previous month's *stored
changes*, so a route that holds one rank for consecutive months is stored in
the 1st, 3rd, 5th ... of them.

Instead of a month-by-month loop (one chained join per month), the history of
any number of months is computed in closed form with two windows over
(route, rank): consecutive months of one (route, rank) form a run, and within
a run the odd positions are kept. Window partitions hold at most one row per
month, so they stay small at any data size; both windows share one shuffle.

A run may start from rows stored earlier (a *seed*): a seed row always starts a
new run, as it is known to be stored, and is dropped from the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.months import month_index

ROUTE_RANK = ["pick_up", "drop_off", "rank"]


def history_changes(
    ranked: DataFrame,
    seed: DataFrame | None = None,
    baseline: str = "stored",
) -> DataFrame:
    """History rows for every month of ``ranked`` (``month, pick_up, drop_off, rank``).

    ``baseline="stored"`` compares each month with the previous month's stored
    changes; ``baseline="full"`` compares with its full ranking, so only the
    first month of each run is kept. ``seed`` holds the stored rows of months that
    ``ranked`` lacks (repeats count once); it only matters for the stored baseline.
    """
    if baseline not in ("stored", "full"):
        raise ValueError(f"baseline must be 'stored' or 'full', not {baseline!r}")
    rows = ranked.select("month", *ROUTE_RANK, F.lit(False).alias("_seed"))
    if seed is not None:
        rows = rows.unionByName(
            seed.select("month", *ROUTE_RANK).distinct().withColumn("_seed", F.lit(True))
        )
    idx = month_index(F.col("month"))
    by_route_rank = Window.partitionBy(*ROUTE_RANK).orderBy(idx)
    follows = ~F.col("_seed") & (F.lag(idx).over(by_route_rank) == idx - 1)
    rows = rows.withColumn("_starts", F.when(follows, 0).otherwise(1))
    rows = rows.withColumn("_run", F.sum("_starts").over(by_route_rank))
    by_run = Window.partitionBy(*ROUTE_RANK, "_run").orderBy(idx)
    rows = rows.withColumn("_pos", F.row_number().over(by_run))
    keep = (F.col("_pos") % 2 == 1) if baseline == "stored" else (F.col("_pos") == 1)
    return rows.where(keep & ~F.col("_seed")).select("month", *ROUTE_RANK)


def month_changes(ranked_month: DataFrame, stored_previous: DataFrame) -> DataFrame:
    """One month's changes: its ranking minus the stored rows of the month before.

    A null-safe anti join on (pick_up, drop_off, rank); both sides are one
    month of routes, so they are small.
    """
    prev = stored_previous.select(*ROUTE_RANK).distinct()
    cond = [ranked_month[c].eqNullSafe(prev[c]) for c in ROUTE_RANK]
    return ranked_month.join(prev, cond, "left_anti").select("month", *ROUTE_RANK)
