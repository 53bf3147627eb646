"""History jobs bound to a folder of tables, each writing to its own warehouse.

Every function here builds the stored tables in a fresh warehouse (a new
folder under the session's warehouse directory), runs the job, and returns the
result as read back from the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators.lookup import validate_lookup
from routewise.plans import jobs
from routewise.plans.reports import trip_staging
from routewise.plans.warehouse import RouteWarehouse
from routewise.sources.tables import location_lookup, prior_history


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """History of every delivery in ``folder``, written by month into a new warehouse."""
    wh = RouteWarehouse.fresh(spark, "history")
    return jobs.backfill_history(wh, trip_staging(spark, folder))


def report_history(warehouse: RouteWarehouse) -> DataFrame:
    """The whole stored history, ordered by month, pick-up and drop-off."""
    return warehouse.history().orderBy("month", "pick_up", "drop_off")


def report_current(warehouse: RouteWarehouse) -> DataFrame:
    """The stored current-month snapshot."""
    return warehouse.snapshot()


def history_for_month(warehouse: RouteWarehouse, month: str) -> DataFrame:
    """Stored history of one month; the month is bound as a parameter, never spliced.

    Text that is no month simply matches nothing.
    """
    return warehouse.spark.sql(
        "SELECT month, pick_up, drop_off, rank FROM {history} WHERE month = :month",
        args={"month": month},
        history=warehouse.history(),
    )


def backfilled_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill ``folder`` into a new warehouse and report its ordered history."""
    wh = RouteWarehouse.fresh(spark, "history")
    jobs.backfill_history(wh, trip_staging(spark, folder))
    return report_history(wh)


def backfilled_report_current(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery of ``folder`` in month order and return the snapshot left."""
    wh = RouteWarehouse.fresh(spark, "history")
    jobs.backfill_history(wh, trip_staging(spark, folder))
    return report_current(wh)


def backfilled_history_for_month(spark: SparkSession, folder: str, month: str = "2020-06") -> DataFrame:
    """Backfill ``folder`` into a new warehouse and read one month by parameter."""
    wh = RouteWarehouse.fresh(spark, "history")
    jobs.backfill_history(wh, trip_staging(spark, folder))
    return history_for_month(wh, month)


def snapshot_at(warehouse: RouteWarehouse, month: str) -> DataFrame:
    """The snapshot as it stood once ``month`` was loaded, read from its partition of the history.

    That is the history of the last loaded month up to then, empty if that month changed no rank.
    """
    loaded = [m for m in warehouse.loaded_months() if m <= month]
    return warehouse.history_month(loaded[-1] if loaded else month).select("pick_up", "drop_off", "rank")


def rank_changes_between(warehouse: RouteWarehouse, month_a: str, month_b: str) -> DataFrame:
    """Stored (route, rank) rows of either month that the other one lacks, each with its month."""
    stored = warehouse.history().where(F.col("month").isin(month_a, month_b)).distinct()
    route_rank = ("pick_up", "drop_off", "rank")
    lone = stored.groupBy(*route_rank).agg(F.min("month").alias("month"), F.count(F.lit(1)).alias("months"))
    return lone.where((F.col("months") == 1) & F.lit(month_a != month_b)).select("month", *route_rank)


def backfilled_snapshot_at(spark: SparkSession, folder: str, month: str = "2022-08") -> DataFrame:
    """Backfill ``folder`` into a new warehouse and look up an earlier snapshot."""
    wh = RouteWarehouse.fresh(spark, "history")
    jobs.backfill_history(wh, trip_staging(spark, folder))
    return snapshot_at(wh, month)


def backfilled_changes_between(
    spark: SparkSession, folder: str, month_a: str = "2022-07", month_b: str = "2022-11"
) -> DataFrame:
    """Backfill ``folder`` into a new warehouse and compare two of its months."""
    wh = RouteWarehouse.fresh(spark, "history")
    jobs.backfill_history(wh, trip_staging(spark, folder))
    return rank_changes_between(wh, month_a, month_b)


def dedupe_history(warehouse: RouteWarehouse) -> DataFrame:
    """Rewrite the history keeping each distinct stored row once (all columns, exact text)."""
    repaired = warehouse.history().distinct()
    warehouse.replace_history(repaired)
    return warehouse.history()


def dedupe_prior_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored history of ``folder`` as delivered, then repair repeated rows."""
    wh = RouteWarehouse.fresh(spark, "history")
    wh.append_history(prior_history(spark, folder))
    return dedupe_history(wh)


def continue_prior_history(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the stored history of ``folder`` with the months of its trip deliveries."""
    wh = RouteWarehouse.fresh(spark, "history")
    wh.append_history(prior_history(spark, folder))
    return jobs.continue_history(wh, trip_staging(spark, folder))


def reload_location_lookup(warehouse: RouteWarehouse, lookup: DataFrame) -> DataFrame:
    """Validate the zone lookup, then overwrite the lookup table with it as a whole."""
    validate_lookup(lookup, check_lengths=True)
    warehouse.create_tables()
    warehouse.replace_lookup(lookup)
    return warehouse.lookup()


def reload_lookup_from(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``location_lookup`` of ``folder`` into a new warehouse after validation."""
    return reload_location_lookup(RouteWarehouse.fresh(spark, "lookup"), location_lookup(spark, folder))
