"""Monthly jobs that move staged trips into the stored route tables.

* :func:`run_month` - one delivery through staging, history and snapshot
* :func:`update_history` / :func:`refresh_current` - the two steps after staging
* :func:`backfill_history` - every month of many deliveries in one job
* :func:`continue_history` - new months on top of a stored history
* :func:`repair_history_from` - recompute a month and all later months

Each job validates its input before its first write and replaces whole
months, so running it twice leaves the tables as after one run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.months import is_month_label, previous_label
from routewise.operators.history import history_changes, month_changes
from routewise.operators.ranking import route_rank_monthly
from routewise.operators.staging import RejectedBatchError, Staging
from routewise.plans.warehouse import LedgerEntry, RouteWarehouse


log = logging.getLogger(__name__)


class MissingInputError(FileNotFoundError):
    """The delivery a job was asked to load is absent."""


class MissingDeliveriesError(ValueError):
    """A repair would have to recompute months whose deliveries it was not given."""

    def __init__(self, months: list[str]):
        super().__init__(f"no accepted delivery for the stored months {', '.join(months)}")
        self.months = months


def _single_batch(staging: Staging, batch: str) -> str:
    """The month of one accepted batch; raises when it is absent or rejected."""
    rows = staging.stats.where(F.col("batch") == F.lit(batch)).collect()
    if not rows:
        raise MissingInputError(f"no rows for batch {batch!r}")
    st = rows[0]
    if not st.accepted:
        reason = staging.rejected().where(F.col("batch") == F.lit(batch)).collect()[0].reason
        bad_ids = staging.bad_ids().where(F.col("batch") == F.lit(batch))
        detail = ""
        if st.bad_id_rows:
            n, first = bad_ids.agg(F.count("*"), F.min(F.coalesce("id", F.lit("null")))).first()
            detail = f"; {n} bad ids, such as {first}"
        raise RejectedBatchError(f"batch {batch!r} rejected: {reason}{detail}", bad_ids)
    return st.month


def stage_batches(warehouse: RouteWarehouse, staging: Staging) -> DataFrame:
    """Write the staged rows of every accepted batch to the staging table.

    Rejected batches are logged with their reasons before anything is written;
    ``staging.bad_ids()`` holds their unresolved zone ids. Returns the staging
    table as written.
    """
    counts = staging.bad_ids().groupBy("batch").agg(F.count("*").alias("n"))
    for r in staging.rejected().join(counts, "batch", "left").collect():
        log.warning("batch %s rejected: %s; %s bad zone ids", r.batch, r.reason, r.n or 0)
    warehouse.create_tables()
    warehouse.write_staging(staging.rows())
    return warehouse.staging()


def month_ranking(staged_rows: DataFrame) -> DataFrame:
    """Full ranking of staged rows (``month, pick_up, drop_off, passenger_count``)."""
    trips = staged_rows.groupBy("month", "pick_up", "drop_off").agg(F.count(F.lit(1)).alias("trips"))
    return route_rank_monthly(trips)


def update_history(warehouse: RouteWarehouse, month: str, ranked_month: DataFrame) -> DataFrame:
    """Store the changes of ``month`` against the stored rows of the month before.

    Replaces the month in the history table and leaves every other month as
    stored. Returns the changes as written.
    """
    prev = warehouse.history_month(previous_label(month))
    changes = month_changes(ranked_month.where(F.col("month") == F.lit(month)), prev)
    warehouse.replace_history_month(month, changes)
    return warehouse.history_month(month)


def refresh_current(warehouse: RouteWarehouse, month: str) -> DataFrame:
    """Replace the snapshot with the stored history rows of ``month``, without the month."""
    warehouse.replace_snapshot(
        warehouse.history_month(month).select("pick_up", "drop_off", "rank"), reads_snapshot=False
    )
    return warehouse.snapshot()


def run_month(
    warehouse: RouteWarehouse,
    trips: DataFrame,
    lookup: DataFrame,
    batch: str,
    batch_col: str = "source_file",
) -> DataFrame:
    """Take one batch through staging, history and snapshot, then empty staging.

    Only the batch's rows are read (the batch filter reaches the scan). Fails
    before any write when the batch is absent or rejected. Returns the snapshot
    after the run.
    """
    staging = Staging(trips.where(F.col(batch_col) == F.lit(batch)), lookup, batch_col)
    month = _single_batch(staging, batch)
    warehouse.create_tables()
    warehouse.write_staging(staging.rows())
    ranked = month_ranking(warehouse.staging().where(F.col("month") == F.lit(month)))
    update_history(warehouse, month, ranked)
    snapshot = refresh_current(warehouse, month)
    warehouse.truncate_staging()
    return snapshot


def backfill_history(
    warehouse: RouteWarehouse | None,
    staging: Staging,
    baseline: str = "stored",
) -> DataFrame:
    """History of every accepted month in one job, equal to loading them in order.

    With a warehouse, writes history partitioned by month (replacing the months
    covered) and sets the snapshot to the last month. Returns the history rows.
    """
    ranked = route_rank_monthly(staging.route_trips())
    changes = history_changes(ranked, baseline=baseline)
    if warehouse is None:
        return changes
    months = sorted(r.month for r in staging.accepted().select("month").collect())
    warehouse.create_tables()
    warehouse.replace_history_months(months, changes)
    if months:
        refresh_current(warehouse, months[-1])
    return warehouse.history().where(F.col("month").isin(months))


def ledger_entries(staging: Staging, months: list[str]) -> dict[str, LedgerEntry]:
    """What the ledger says about each accepted month: its delivery, trips and ranked routes."""
    volumes = staging.cells().groupBy("month", "batch").agg(
        F.sum("trips").alias("trips"), F.count_distinct("pick_up", "drop_off").alias("routes")
    )
    return {
        r.month: LedgerEntry(r.month, "loaded", r.batch, None, r.trips, r.routes)
        for r in volumes.where(F.col("month").isin(months)).collect()
    }


def continue_history(
    warehouse: RouteWarehouse,
    staging: Staging,
) -> DataFrame:
    """Append the history of new months, each resuming from the stored month before it.

    Months already loaded are skipped and never rewritten, also those that stored
    no rank change, so a second call adds nothing. Returns the new rows.
    """
    warehouse.create_tables()
    stored_months = set(warehouse.loaded_months())
    months = sorted(r.month for r in staging.accepted().select("month").collect())
    new = [m for m in months if m not in stored_months]
    if not new:
        return warehouse.history().where(F.lit(False))
    before = sorted({previous_label(m) for m in new} & stored_months)
    ranked = route_rank_monthly(staging.route_trips()).where(F.col("month").isin(new))
    changes = history_changes(ranked, seed=warehouse.history().where(F.col("month").isin(before)))
    warehouse.replace_history_months(new, changes, ledger_entries(staging, new))
    refresh_current(warehouse, new[-1])
    return warehouse.history().where(F.col("month").isin(new))


def repair_history_from(warehouse: RouteWarehouse, staging: Staging, month: str) -> DataFrame:
    """Recompute ``month`` and every later month from the stored month before it.

    Replaces those months in history and sets the snapshot to the last month.
    ``staging`` has to cover every loaded month from ``month`` on: one that it lacks
    can't be recomputed, so nothing is written then. Returns the recomputed rows.
    """
    if not is_month_label(month):
        raise ValueError(f"not a YYYY-MM month: {month!r}")
    warehouse.create_tables()
    months = sorted(r.month for r in staging.accepted().where(F.col("month") >= month).select("month").collect())
    lacking = sorted({m for m in warehouse.loaded_months() if m >= month} - set(months))
    if lacking:
        raise MissingDeliveriesError(lacking)
    ranked = route_rank_monthly(staging.route_trips()).where(F.col("month") >= F.lit(month))
    changes = history_changes(ranked, seed=warehouse.history_month(previous_label(month)))
    warehouse.replace_history_months(months, changes, ledger_entries(staging, months))
    if months:
        refresh_current(warehouse, months[-1])
    return warehouse.history().where(F.col("month") >= F.lit(month))
