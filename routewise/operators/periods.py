"""Monthly rankings as validity periods.

A period is a longest run of consecutive calendar months in which a route holds one rank. The
stored history skips steady months; periods answer for any month with one range condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.months import month_index


def route_rank_periods(ranked: DataFrame) -> DataFrame:
    """Periods of a full monthly ranking (``month, pick_up, drop_off, rank``).

    Columns: ``pick_up, drop_off, rank, first_month, last_month`` (both included), ``months``, and
    ``open`` for periods that reach the last ranked month. One row of a route and month lies in one period.
    """
    by_rank = Window.partitionBy("pick_up", "drop_off", "rank").orderBy("month")
    run = month_index(F.col("month")) - F.row_number().over(by_rank)
    periods = ranked.withColumn("run", run).groupBy("pick_up", "drop_off", "rank", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months")
    )
    latest = ranked.agg(F.max("month").alias("latest"))
    return periods.join(F.broadcast(latest), F.col("last_month") == F.col("latest"), "left").select(
        "pick_up", "drop_off", "rank", "first_month", "last_month", "months", F.col("latest").isNotNull().alias("open")
    )


def ranks_in(periods: DataFrame, month: str) -> DataFrame:
    """The full ranking of any one month, looked up in the periods."""
    return periods.where(F.lit(month).between(F.col("first_month"), F.col("last_month"))).select("pick_up", "drop_off", "rank")
