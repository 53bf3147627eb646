"""Jobs over everything delivered so far: catching up, and taking rejected files back in.

* :func:`catch_up_deliveries` loads what is not stored yet, from typed files and landed folders
* :func:`recover_rejected_months` sets rows with unknown zone ids aside and loads the rest
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.months import is_month_label, previous_label
from routewise.operators.lookup import bounded_broadcast, resolve_zone_ids, zone_names
from routewise.operators.staging import Staging, trip_summary
from routewise.plans import jobs
from routewise.plans.warehouse import LedgerEntry, RouteWarehouse
from routewise.session import scratch_location
from routewise.sources.landing import LandedBatches
from routewise.sources.tables import landing_lines, location_lookup, prior_history, trip_records

log = logging.getLogger(__name__)

STATUS_DDL = "month STRING, status STRING, trips BIGINT, ranked_routes BIGINT, new_rows BIGINT"


def catch_up_deliveries(warehouse: RouteWarehouse, trips: DataFrame, lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Load every delivered month that the history lacks, and say where each month stands.

    ``trips`` are typed files, ``lines`` the text of landed month folders; two accepted
    deliveries for one month are an error. New months are loaded in calendar order, each against the stored
    month before it; stored months stay as they are. Every rejected delivery goes into the ledger
    with its reason. Nothing is written for what was settled before, so a second call only reports.
    """
    warehouse.create_tables()
    landed = LandedBatches(lines)
    summary = trip_summary(trips, "source_file").unionByName(trip_summary(landed.typed_rows(), "batch"))
    staging = Staging.from_summary(summary, lookup)
    jobs.continue_history(warehouse, staging)
    rejected = [
        # A folder is named for its month, whatever its rows say.
        LedgerEntry(r.batch if is_month_label(r.batch) else r.month, "rejected", r.batch, r.reason)
        for r in staging.rejected().collect()
    ]
    rejected += [
        LedgerEntry(r.batch, "rejected", r.batch, f"{r.bad_lines} bad lines, {r.files_missing_columns} files missing columns")
        for r in landed.rejected().collect()
    ]
    known = set(warehouse.ledger())
    new = [e for e in rejected if e not in known]
    for entry in new:
        log.warning("delivery %s rejected: %s", entry.delivery, entry.reason)
    warehouse.record(new)
    staging.release()
    landed.release()
    return month_status(warehouse)


def month_status(warehouse: RouteWarehouse) -> DataFrame:
    """One row for each calendar month from the first one loaded to the last one delivered.

    ``stored`` months were in the history before any job of this library, ``loaded`` ones have their trips,
    ranked routes and new history rows; of the others, those with a rejected delivery are ``rejected``, the
    rest is ``missing``.
    """
    ledger = warehouse.ledger()
    loaded = {e.month: e for e in ledger if e.status == "loaded"}
    rejected = {e.month for e in ledger if e.status == "rejected" and e.month}
    stored = warehouse.months_with_rows() - loaded.keys()
    month = max(stored | loaded.keys() | rejected, default=None)
    first = min(stored | loaded.keys() or rejected, default=None)
    rows = []
    while month is not None and month >= first:
        entry = loaded.get(month, LedgerEntry(month, "stored" if month in stored else "rejected" if month in rejected else "missing"))
        rows.append((month, entry.status, entry.trips, entry.ranked_routes, entry.new_rows))
        month = previous_label(month)
    return warehouse.spark.createDataFrame(rows[::-1], STATUS_DDL)


def set_aside_rows(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every trip with a missing or unknown zone id: all its columns, and ``bad_ids`` (``null`` for a missing one)."""
    named = resolve_zone_ids(trips, bounded_broadcast(zone_names(lookup)))
    bad = [
        F.when(F.col(name).isNull(), F.coalesce(F.col(of).cast("string"), F.lit("null")))
        for name, of in (("pick_up", "PULocationID"), ("drop_off", "DOLocationID"))
    ]
    found = named.withColumn("bad_ids", F.array_compact(F.array(*bad))).where(F.size("bad_ids") > 0)
    return found.drop("pick_up", "drop_off")


def recover_rejected_months(
    warehouse: RouteWarehouse, trips: DataFrame, lookup: DataFrame, quarantine: str, batch_col: str = "source_file"
) -> DataFrame:
    """Take files rejected for their zone ids again, without the rows at fault.

    Those rows are written to the folder ``quarantine`` first, partitioned by file. A file's month, passenger
    mean and ranking come from its other rows; it stays rejected if none is left, or if all their pick-up times or
    passenger counts are missing. The earliest recovered month and all later ones are then recomputed, so ``trips``
    has to hold their deliveries. Returns the whole history.
    """
    warehouse.create_tables()
    staging = Staging(trips, lookup, batch_col)
    rejected = {r.batch: r.month for r in staging.stats.where("bad_id_rows > 0").select("batch", "month").collect()}
    if not rejected:
        return warehouse.history()
    aside = set_aside_rows(trips.where(F.col(batch_col).isin(list(rejected))), lookup)
    aside.write.mode("overwrite").partitionBy(batch_col).parquet(quarantine)
    whole = staging.summary.where(F.col("pick_up").isNotNull() & F.col("drop_off").isNotNull()).drop("pick_up", "drop_off")
    rest = Staging.from_summary(whole, lookup)
    recovered = {r.batch: r.month for r in rest.accepted().collect() if r.batch in rejected}
    reasons = {r.batch: r.reason for r in rest.rejected().collect()}
    lost = [LedgerEntry(m, "rejected", b, reasons.get(b, "no row left")) for b, m in rejected.items() if b not in recovered]
    for entry in lost:
        log.warning("delivery %s stays rejected: %s", entry.delivery, entry.reason)
    known = set(warehouse.ledger())
    warehouse.record([e for e in lost if e not in known])
    if recovered:
        jobs.repair_history_from(warehouse, rest, min(recovered.values()))
    rest.release()
    staging.release()
    return warehouse.history()


def catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored history of ``folder`` up to date with all its deliveries; where each month stands."""
    warehouse = RouteWarehouse.fresh(spark, "history")
    warehouse.append_history(prior_history(spark, folder).distinct())
    return catch_up_deliveries(
        warehouse, trip_records(spark, folder), landing_lines(spark, folder), location_lookup(spark, folder)
    )


def recovered_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all deliveries of ``folder``, rejected files included but for their rows at fault."""
    trips, lookup = trip_records(spark, folder), location_lookup(spark, folder)
    warehouse = RouteWarehouse.fresh(spark, "history")
    staging = Staging(trips, lookup)
    jobs.backfill_history(warehouse, staging)
    staging.release()
    return recover_rejected_months(warehouse, trips, lookup, scratch_location(spark, "quarantine"))
