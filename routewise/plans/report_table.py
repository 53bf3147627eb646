"""The report table: route figures by day, from which daily, monthly and yearly reports are drawn.

It is far smaller than the trips and spares every report a scan of them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.cleaning import null_if_nan
from routewise.operators.ranking import rank_by
from routewise.operators.staging import PICKUP, Staging, trip_summary
from routewise.session import scratch_location
from routewise.sources.landing import LandedBatches
from routewise.sources.tables import landing_lines, location_lookup, trip_records

log = logging.getLogger(__name__)

ROUTE = ["pick_up", "drop_off"]
#: What a report can cover: the day of the pick-up, or the month or year of the delivery.
PERIODS = {"day": F.col, "month": F.col, "year": lambda _: F.substring("month", 1, 4)}


def _daily_summary(trips: DataFrame, batch_col: str) -> DataFrame:
    known = {c: null_if_nan(F.col(c)) for c in ("trip_distance", "tip_amount")}
    return trip_summary(trips.withColumns(known), batch_col, F.to_date(PICKUP).alias("pickup_day"))


def update_report_table(trips: DataFrame, lines: DataFrame, lookup: DataFrame, target: str) -> DataFrame:
    """Put the accepted deliveries into the report table at ``target`` and return the whole table.

    ``trips`` are typed files, ``lines`` the text of landed month folders. All deliveries are checked first: rejected
    ones are logged and left out, and two accepted ones for a month are an error before anything is written. A month that
    is delivered again replaces its own rows only. Columns: ``month, day, pick_up, drop_off, trips, passengers,
    longest_miles, shortest_miles, tips, tip_rows``; trips without a pick-up time have no day, missing distances and tips
    are left out.
    """
    landed = LandedBatches(lines)
    summary = _daily_summary(trips, "source_file").unionByName(_daily_summary(landed.typed_rows(), "batch"))
    staging = Staging.from_summary(summary, lookup)
    for r in [*staging.rejected().collect(), *landed.rejected().collect()]:  # one row for each delivery
        log.warning("delivery %s is not in the report table: %s", r.batch, r.asDict())
    report = staging.cells().groupBy("month", F.col("pickup_day").alias("day"), *ROUTE).agg(
        F.sum("trips").alias("trips"),
        F.sum("passengers").alias("passengers"),
        F.max("dist_max").alias("longest_miles"),
        F.min("dist_min").alias("shortest_miles"),
        F.sum("tip_sum").alias("tips"),
        F.sum("tip_n").alias("tip_rows"),
    )
    by_month = report.repartition("month", F.pmod(F.xxhash64("day"), F.lit(8)))  # few files for each month
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target)
    staging.release()
    landed.release()
    return trips.sparkSession.read.schema(report.schema).parquet(target).select(report.columns)


def route_report(table: DataFrame, period: str) -> DataFrame:
    """Routes ranked by trips in each ``day``, ``month`` or ``year``, with passengers, trip lengths and mean tip.

    Reads the report table only. Trips without a pick-up time are in no daily report.
    """
    routes = table.withColumn(period, PERIODS[period](period)).where(F.col(period).isNotNull()).groupBy(period, *ROUTE).agg(
        F.sum("trips").alias("trips"),
        F.sum("passengers").alias("passengers"),
        F.max("longest_miles").alias("longest_miles"),
        F.min("shortest_miles").alias("shortest_miles"),
        F.try_divide(F.sum("tips"), F.sum("tip_rows")).alias("avg_tip"),
    )
    return rank_by(routes, [period], "trips")


def build_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """A new report table of everything delivered in ``folder``."""
    target = scratch_location(spark, "report_table")
    return update_report_table(trip_records(spark, folder), landing_lines(spark, folder), location_lookup(spark, folder), target)
