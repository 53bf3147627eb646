"""Staging: turn delivered trip rows into cleaned, named, month-stamped rows.

Rules for one batch (a delivery file, or a landed month folder):

* its month is the ``YYYY-MM`` month holding most non-null pick-up times,
  ties to the earliest, and every row of the batch is stamped with it (late,
  junk and missing times included);
* NaN passenger counts are missing; missing counts take the batch mean of the
  known ones and every count is then truncated toward zero;
* both zone ids become lookup zone names;
* a batch is rejected whole when an id is null or unknown, or when all its
  pick-up times or all its passenger counts are missing; two accepted batches
  with one month are an error.

Plan shape: one scan of the trips aggregates them, map-side, to a compact
summary at the grain (batch, pick-up month, pick-up id, drop-off id). The per-
batch statistics and every route-level report come from that summary, so the
lookup join and the rank run on aggregated rows instead of trips. Row-level
output joins the per-batch statistics and the lookup by size-checked
broadcast; trip rows are never shuffled for staging.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.errors import RejectedRowsError
from routewise.functions.cleaning import null_if_nan, truncate_to_int
from routewise.functions.months import date_month_index, month_label, month_start, previous_month_label
from routewise.operators.lookup import (
    DEFAULT_BROADCAST_ROWS,
    resolve_zone_ids,
    validate_lookup,
    zone_names,
)
from routewise.sources.tables import require_columns

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


class DuplicateMonthError(RejectedRowsError):
    """Two accepted batches claim one month."""


class RejectedBatchError(RejectedRowsError):
    """A batch that a job must load was rejected by the staging rules."""


def summary_measures(columns: list[str]) -> list:
    """Additive per-cell measures of the staging summary (they re-aggregate by sum, max, min)."""
    pc = null_if_nan(F.col("passenger_count"))
    aggs = [
        F.count(F.lit(1)).alias("trips"),
        F.count(pc).alias("pc_known"),
        F.sum(pc).alias("pc_sum"),
        F.sum(truncate_to_int(pc)).alias("pc_int_sum"),
    ]
    if "trip_distance" in columns:
        aggs += [F.max("trip_distance").alias("dist_max"), F.min("trip_distance").alias("dist_min")]
    if "tip_amount" in columns:
        aggs += [F.sum("tip_amount").alias("tip_sum"), F.count("tip_amount").alias("tip_n")]
    return aggs


def trip_summary(trips: DataFrame, batch_col: str, *grain: Column) -> DataFrame:
    """Trips aggregated, map-side first, to batch, pick-up month, both zone ids and ``grain``."""
    return trips.groupBy(
        F.col(batch_col).alias("batch"),
        month_start(F.col(PICKUP)).alias("pickup_month"),
        F.col("PULocationID").alias("pu_id"),
        F.col("DOLocationID").alias("do_id"),
        *grain,
    ).agg(*summary_measures(trips.columns))


class Staging:
    """Staging of many batches in one job.

    ``trips`` needs a batch column plus the pick-up time, both zone ids and the
    passenger count; ``trip_distance`` and ``tip_amount`` are summarised when
    present. Building the object runs two small actions: the lookup check and
    the per-batch statistics (one scan of the trips, then cached).
    """

    def __init__(
        self,
        trips: DataFrame,
        lookup: DataFrame | None,
        batch_col: str = "source_file",
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        check_duplicates: bool = True,
        summary: DataFrame | None = None,
    ):
        if summary is None:
            require_columns(trips, (batch_col, PICKUP, "PULocationID", "DOLocationID", "passenger_count"))
        self.trips = trips
        self.batch_col = batch_col
        self.max_broadcast_rows = max_broadcast_rows
        self.names = None
        if lookup is not None:
            n_zones = validate_lookup(lookup)
            names = zone_names(lookup)
            self.names = F.broadcast(names) if n_zones <= max_broadcast_rows else names
        if summary is None:
            summary = self._summarise()
        elif self.names is not None:
            summary = resolve_zone_ids(summary, self.names, "pu_id", "do_id")
        self.summary = summary.persist(StorageLevel.MEMORY_AND_DISK)
        self.stats = self._batch_stats().persist(StorageLevel.MEMORY_AND_DISK)
        # One action: the batch count (which bounds the broadcast of per-batch
        # values) and the number of accepted batches that repeat a month.
        accepted_month = F.when(F.col("accepted"), F.col("month"))
        check = self.stats.agg(
            F.count(F.lit(1)).alias("n"),
            (F.count(accepted_month) - F.count_distinct(accepted_month)).alias("repeats"),
        ).collect()[0]
        self.n_batches = check.n
        if check_duplicates and check.repeats:
            self.check_duplicate_months()

    # ---- per-batch statistics -------------------------------------------------

    @classmethod
    def from_summary(cls, summary: DataFrame, lookup: DataFrame | None, **kwargs) -> "Staging":
        """Staging from rows already aggregated to the summary grain.

        ``summary`` holds ``batch, pickup_month, pu_id, do_id`` and the additive
        measures of :func:`summary_measures` (for example the state of a
        streaming aggregation). Row-level output is not available then.
        """
        return cls(None, lookup, summary=summary, **kwargs)

    def _summarise(self) -> DataFrame:
        summary = trip_summary(self.trips, self.batch_col)
        if self.names is None:
            return summary
        return resolve_zone_ids(summary, self.names, "pu_id", "do_id")

    def _batch_stats(self) -> DataFrame:
        """One row per batch, in two aggregations over the (small) summary."""
        if self.names is None:
            bad_ids = F.lit(None).cast("long")
        else:
            bad_ids = F.when(F.col("pick_up").isNull() | F.col("drop_off").isNull(), F.col("trips")).otherwise(0)
        per_month = self.summary.groupBy("batch", "pickup_month").agg(
            F.sum("trips").alias("n"),
            F.sum("pc_known").alias("pc_known"),
            F.sum("pc_sum").alias("pc_sum"),
            F.sum(bad_ids).alias("bad"),
        )
        timed = F.col("pickup_month").isNotNull()
        per_batch = per_month.groupBy("batch").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(~timed, F.col("n")).otherwise(0)).alias("null_pickups"),
            # Most pick-ups first, then the earliest month: the least (-n, month).
            F.min(F.when(timed, F.struct((-F.col("n")).alias("neg_n"), F.col("pickup_month").alias("m")))).alias(
                "best"
            ),
            F.sum("pc_known").alias("pc_known"),
            F.sum("pc_sum").alias("pc_sum"),
            F.sum("bad").alias("bad_id_rows"),
        )
        mean = F.when(F.col("pc_known") > 0, F.col("pc_sum") / F.col("pc_known"))
        month_date = F.col("best.m")
        month = month_label(month_date)
        return per_batch.select(
            "batch",
            month.alias("month"),
            previous_month_label(month).alias("previous_month"),
            month_date.alias("month_date"),
            mean.alias("passenger_mean"),
            truncate_to_int(mean).alias("fill_value"),
            F.col("rows"),
            F.col("null_pickups"),
            F.coalesce(F.col("rows") - F.col("null_pickups") + F.col("best.neg_n"), F.lit(0)).alias(
                "other_month_pickups"
            ),
            (F.col("rows") - F.col("pc_known")).alias("null_passengers"),
            F.col("bad_id_rows"),
            (month_date.isNotNull() & (F.col("pc_known") > 0) & (F.col("bad_id_rows") == 0)).alias("accepted"),
        )

    def check_duplicate_months(self) -> None:
        repeated = self.accepted().groupBy("month").agg(F.sort_array(F.collect_list("batch")).alias("batches"))
        repeated = repeated.where(F.size("batches") > 1)
        n, first = repeated.agg(F.count("*"), F.min(F.struct("month", "batches"))).first()
        if n:
            raise DuplicateMonthError(
                f"several accepted batches share a month, in {n} months; {first.month}: {', '.join(first.batches)}", repeated
            )

    def bad_ids(self) -> DataFrame:
        """Each zone id (as text, null for a missing one) that the lookup lacks, once for every batch that holds it."""
        ends = [
            self.summary.where(F.col(name).isNull()).select("batch", F.col(of).cast("string").alias("id"))
            for name, of in (("pick_up", "pu_id"), ("drop_off", "do_id"))
        ]
        return ends[0].union(ends[1]).distinct()

    def release(self) -> None:
        """Drop the cached summary and statistics (later use recomputes them)."""
        self.stats.unpersist()
        self.summary.unpersist()

    def accepted(self) -> DataFrame:
        """Accepted batches with their month and passenger fill value."""
        return self.stats.where("accepted").select("batch", "month", "month_date", "fill_value")

    def rejected(self) -> DataFrame:
        """Rejected batches with the reasons found."""
        reasons = F.concat_ws(
            "; ",
            F.when(F.col("month").isNull(), F.lit("all pick-up times missing")),
            F.when(F.col("null_passengers") == F.col("rows"), F.lit("all passenger counts missing")),
            F.when(F.col("bad_id_rows") > 0, F.concat(F.col("bad_id_rows").cast("string"), F.lit(" rows with bad zone ids"))),
        )
        return self.stats.where(~F.col("accepted")).select("batch", "month", reasons.alias("reason"))

    def _accepted_broadcast(self) -> DataFrame:
        acc = self.accepted()
        return F.broadcast(acc) if self.n_batches <= self.max_broadcast_rows else acc

    # ---- staged output ----------------------------------------------------------

    def cells(self) -> DataFrame:
        """Summary cells of accepted batches: month, names, ids and additive measures.

        ``passengers`` is the sum of filled, truncated passenger counts.
        """
        acc = self._accepted_broadcast().select("batch", "month", "fill_value")
        s = self.summary.join(acc, "batch")
        passengers = F.coalesce(F.col("pc_int_sum"), F.lit(0)) + (F.col("trips") - F.col("pc_known")) * F.col(
            "fill_value"
        )
        extra = [c for c in ("pickup_day", "dist_max", "dist_min", "tip_sum", "tip_n") if c in s.columns]
        return s.select(
            "batch",
            "month",
            "pickup_month",
            "pu_id",
            "do_id",
            "pick_up",
            "drop_off",
            "trips",
            passengers.cast("long").alias("passengers"),
            *extra,
        )

    def route_trips(self) -> DataFrame:
        """Trips per (month, pick_up, drop_off) over accepted batches."""
        return self.cells().groupBy("month", "pick_up", "drop_off").agg(F.sum("trips").alias("trips"))

    def accepted_trips(self) -> DataFrame:
        """Input rows of accepted batches as delivered, with their ``month``."""
        acc = self._accepted_broadcast().select(F.col("batch").alias(self.batch_col), "month")
        return self.trips.join(acc, self.batch_col)

    def rows(self, *extra_columns: str) -> DataFrame:
        """Row-level staged trips: one row per input row of accepted batches.

        Columns: ``month``, ``pick_up``, ``drop_off``, ``passenger_count`` plus
        ``extra_columns`` taken from the input rows as delivered.
        """
        acc = self._accepted_broadcast().select(
            F.col("batch").alias("_batch"), F.col("month"), F.col("fill_value")
        )
        t = self.trips.join(acc, self.trips[self.batch_col] == acc["_batch"])
        t = resolve_zone_ids(t, self.names, how="inner")
        pc = F.coalesce(truncate_to_int(null_if_nan(F.col("passenger_count"))), F.col("fill_value"))
        return t.select(
            "month",
            "pick_up",
            "drop_off",
            pc.alias("passenger_count"),
            *[F.col(c) for c in extra_columns],
        )

    def stray_months(self) -> DataFrame:
        """Per batch: rows by months between the batch month and their pick-up month."""
        acc = self.stats.where(F.col("month_date").isNotNull()).select("batch", "month_date")
        off = date_month_index(F.col("month_date")) - date_month_index(F.col("pickup_month"))
        return (
            self.summary.where(F.col("pickup_month").isNotNull())
            .join(acc, "batch")
            .groupBy("batch", off.alias("months_off"))
            .agg(F.sum("trips").alias("trips"))
            .where(F.col("months_off") != 0)
        )


def batch_month_stats(trips: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Per batch: modal month, the month before it, the passenger mean and fill value, row count.

    Needs no lookup: acceptance is not part of this report.
    """
    st = Staging(trips, None, batch_col, check_duplicates=False)
    return st.stats.select(
        F.col("batch").alias(batch_col),
        "month",
        "previous_month",
        "passenger_mean",
        "fill_value",
        "rows",
    )
