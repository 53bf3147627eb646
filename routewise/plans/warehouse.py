"""The stored tables of the route service, as Spark catalog tables.

* ``staging_table``: cleaned rows of the batch being loaded (emptied after use)
* ``popular_destination_history``: route-rank changes, partitioned by month
* ``popular_destination_current_month``: the snapshot of one month's changes
* ``location_lookup``: the zone dimension
* ``delivery_ledger``: which months were loaded, removed or rejected, when and from which delivery

Tables are Parquet with typed columns; VARCHAR limits are checked by Spark on
every write. Months of history are replaced by overwriting their partitions,
so reruns never duplicate rows and a failed write leaves the old months.

A month can be loaded without leaving a row of history, and be rejected while others
stand, so the ledger keeps that record apart from the history. It only grows: each job adds
a row for every month it settled, and the latest row of a month counts.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.months import is_month_label
from routewise.schemas import HISTORY_DDL, LEDGER_DDL, LOOKUP_DDL, SNAPSHOT_DDL, STAGING_DDL
from routewise.session import checkpoint_folder, scratch_location

STAGING = "staging_table"
HISTORY = "popular_destination_history"
CURRENT = "popular_destination_current_month"
LOOKUP = "location_lookup"
LEDGER = "delivery_ledger"

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _month_literal(month: str) -> str:
    if not is_month_label(month):
        raise ValueError(f"not a YYYY-MM month: {month!r}")
    return f"'{month}'"


@dataclass(frozen=True)
class LedgerEntry:
    """What became of one month: ``loaded``, ``removed`` or ``rejected``; the numbers are those of a loaded one."""

    month: str | None
    status: str
    delivery: str | None = None
    reason: str | None = None
    trips: int | None = None
    ranked_routes: int | None = None
    new_rows: int | None = None


class RouteWarehouse:
    """A database holding the route tables at a given location."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not _IDENT.match(database):
            raise ValueError(f"bad database name: {database!r}")
        self.spark = spark
        self.database = database
        self.location = location

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "routewise") -> "RouteWarehouse":
        """A new, empty warehouse in its own folder under the session's warehouse."""
        location = scratch_location(spark, purpose)
        name = location.rstrip("/").rsplit("/", 1)[-1]
        wh = cls(spark, name, location)
        wh.create_tables()
        return wh

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    # ---- definitions ------------------------------------------------------------

    def create_tables(self) -> None:
        """Create the database and the typed tables if absent."""
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{loc}")
        defs = {
            STAGING: (STAGING_DDL, ""),
            HISTORY: (HISTORY_DDL, " PARTITIONED BY (month)"),
            CURRENT: (SNAPSHOT_DDL, ""),
            LOOKUP: (LOOKUP_DDL, ""),
            LEDGER: (LEDGER_DDL, ""),
        }
        for name, (ddl, part) in defs.items():
            existed = self.spark.catalog.tableExists(self.table(name))
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({ddl}) USING parquet{part}")
            if part and not existed:
                # Pick up month folders written by an earlier session at this location.
                self.spark.sql(f"ALTER TABLE {self.table(name)} RECOVER PARTITIONS")

    # ---- reads --------------------------------------------------------------------

    def history(self) -> DataFrame:
        return self.spark.table(self.table(HISTORY)).select("month", "pick_up", "drop_off", "rank")

    def history_month(self, month: str) -> DataFrame:
        """Stored rows of one month; the month filter prunes to its partition."""
        return self.history().where(F.col("month") == F.lit(month))

    def snapshot(self) -> DataFrame:
        return self.spark.table(self.table(CURRENT)).select("pick_up", "drop_off", "rank")

    def staging(self) -> DataFrame:
        return self.spark.table(self.table(STAGING)).select("month", "pick_up", "drop_off", "passenger_count")

    def lookup(self) -> DataFrame:
        return self.spark.table(self.table(LOOKUP)).select("location_id", "borough", "zone", "service_zone")

    # ---- writes -------------------------------------------------------------------

    @contextmanager
    def _materialized(self, df: DataFrame) -> Iterator[DataFrame]:
        """Cut lineage before overwriting a table the rows were read from.

        The rows are written once as Parquet into the cluster's shared
        checkpoint folder and read back, so the overwrite no longer depends on
        the table it replaces. The files are removed afterwards.
        """
        path = f"{checkpoint_folder(self.spark)}/materialized/{uuid.uuid4().hex}"
        df.write.parquet(path)
        try:
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            files = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            files.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(files, True)

    def _overwrite_history(self, rows: DataFrame) -> dict[str, int]:
        """Overwrite the months that ``rows`` holds and no others; returns the rows of each."""
        mode = "spark.sql.sources.partitionOverwriteMode"  # catalog tables take it from the session only
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            rows.select("pick_up", "drop_off", "rank", "month").write.mode("overwrite").insertInto(self.table(HISTORY))
        finally:
            self.spark.conf.set(mode, before)
        return {r.month: r["count"] for r in rows.groupBy("month").count().collect()}

    def _drop_history_months(self, months: list[str]) -> None:
        if months:
            specs = [f"PARTITION (month = {_month_literal(m)})" for m in months]
            self.spark.sql(f"ALTER TABLE {self.table(HISTORY)} DROP IF EXISTS {', '.join(specs)}")

    # ---- the record of months -------------------------------------------------------

    def record(self, entries: list[LedgerEntry]) -> None:
        """Add what became of some months to the ledger."""
        if entries:
            rows = [(time.time_ns(), *astuple(e)) for e in entries]
            self.spark.createDataFrame(rows, LEDGER_DDL).coalesce(1).write.mode("append").insertInto(self.table(LEDGER))

    def ledger(self) -> list[LedgerEntry]:
        """The latest entry of each month that was loaded or removed, and all rejections, oldest first."""
        rows = self.spark.table(self.table(LEDGER)).orderBy("recorded_at").collect()  # some rows a month
        entries = [LedgerEntry(*r[1:]) for r in rows]
        settled = {e.month: e for e in entries if e.status != "rejected"}
        return [*settled.values(), *dict.fromkeys(e for e in entries if e.status == "rejected")]

    def months_with_rows(self) -> set[str]:
        parts = self.spark.sql(f"SHOW PARTITIONS {self.table(HISTORY)}").collect()
        return {r.partition.split("=", 1)[1] for r in parts}

    def loaded_months(self) -> list[str]:
        """Every month that the history was loaded for, also those without rank changes."""
        return sorted(self.months_with_rows() | {e.month for e in self.ledger() if e.status == "loaded"})

    def write_staging(self, rows: DataFrame) -> None:
        """Replace staging with the batch being loaded."""
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.table(STAGING)} "
            "SELECT month, pick_up, drop_off, passenger_count FROM {rows}",
            rows=rows,
        )

    def truncate_staging(self) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self.table(STAGING)}")

    def replace_history_month(self, month: str, changes: DataFrame) -> None:
        """Replace one month of history; an empty ``changes`` clears the month."""
        self.replace_history_months([month], changes)

    def replace_history_months(
        self, months: list[str], changes: DataFrame, entries: dict[str, LedgerEntry] | None = None
    ) -> None:
        """Replace every month in ``months`` with the rows of ``changes`` (one write) and record them as loaded.

        Months of ``months`` without rows are cleared once the others are written;
        all other months stay as stored. ``entries`` says more about the months for the ledger.
        """
        for m in months:
            _month_literal(m)
        with self._materialized(changes.where(F.col("month").isin(months))) as rows:
            written = self._overwrite_history(rows)
        self._drop_history_months([m for m in months if m not in written])
        known = entries or {}
        self.record([replace(known.get(m, LedgerEntry(m, "loaded")), new_rows=written.get(m, 0)) for m in months])

    def remove_history_months(self, months: list[str]) -> None:
        """Take months out of the history, so that a later delivery of them is loaded again."""
        self._drop_history_months(months)
        self.record([LedgerEntry(m, "removed") for m in months])

    def append_history(self, changes: DataFrame) -> None:
        changes.select("pick_up", "drop_off", "rank", "month").write.mode("append").insertInto(
            self.table(HISTORY)
        )

    def replace_snapshot(self, rows: DataFrame, reads_snapshot: bool = True) -> None:
        """Replace the whole snapshot (never appends).

        Rows computed from other tables (``reads_snapshot=False``) are written
        directly; otherwise they are materialized first.
        """
        rows = rows.select("pick_up", "drop_off", "rank")
        with self._materialized(rows) if reads_snapshot else nullcontext(rows) as snapshot:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.table(CURRENT)} SELECT pick_up, drop_off, rank FROM {{rows}}",
                rows=snapshot,
            )

    def replace_history(self, rows: DataFrame) -> None:
        """Overwrite the whole history table."""
        stored = self.months_with_rows()
        with self._materialized(rows.select("month", "pick_up", "drop_off", "rank")) as kept:
            written = self._overwrite_history(kept)
        self._drop_history_months(sorted(stored - written.keys()))

    def replace_lookup(self, lookup: DataFrame) -> None:
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.table(LOOKUP)} "
            "SELECT location_id, borough, zone, service_zone FROM {rows}",
            rows=lookup,
        )
