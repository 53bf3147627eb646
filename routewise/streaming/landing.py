"""Structured Streaming over landed CSV lines: validation and monthly history.

Landed lines arrive as a file stream. Each micro-batch is first appended to a
raw ("bronze") table partitioned by month folder and micro-batch id; a replay
of a micro-batch overwrites its own partition, so replays never duplicate
lines. Then every month the micro-batch touched is re-evaluated from the raw
table, which makes the result independent of how files are split across
micro-batches. The stream's checkpoint records which files were consumed, so
a restart neither skips nor repeats a file.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.operators.history import history_changes
from routewise.operators.ranking import route_rank_monthly
from routewise.operators.staging import Staging, trip_summary
from routewise.plans.warehouse import RouteWarehouse
from routewise.plans import jobs
from routewise.functions.months import previous_label
from routewise.sources import landing as L

log = logging.getLogger(__name__)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class RawLanding:
    """The raw table of landed lines, written per micro-batch, read per month."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def append(self, batch: DataFrame, epoch_id: int) -> list[str]:
        """Store one micro-batch (idempotent per epoch); returns the months it touched."""
        rows = batch.select(
            "file_path", "line_number", "line",
            L.batch_of(F.col("file_path")).alias("month"),
            F.lit(epoch_id).alias("epoch"),
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "epoch")
            .parquet(self.location)
        )
        return sorted(r.month for r in batch.select(L.batch_of(F.col("file_path")).alias("month")).distinct().collect())

    def lines(self, months: list[str] | None = None) -> DataFrame:
        """Stored lines (latest copy of each file line), pruned to ``months``."""
        df = self.spark.read.parquet(self.location)
        if months is not None:
            df = df.where(F.col("month").isin(months))
        latest = df.groupBy("file_path", "line_number").agg(F.max_by("line", "epoch").alias("line"))
        return latest.select("file_path", "line_number", "line")

    def months(self) -> list[str]:
        return sorted(r.month for r in self.spark.read.parquet(self.location).select("month").distinct().collect())


def _validation_for(raw: RawLanding, months: list[str]) -> tuple[DataFrame, DataFrame, L.LandedBatches]:
    """(per-file summary, bad lines, checks) for the given months, from all their stored lines."""
    batches = L.LandedBatches(raw.lines(months))
    per_file = batches.lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("long").alias("bad_lines"),
    )
    files = batches.headers.select("file_path", L.batch_of(F.col("file_path")).alias("month"))
    ok = batches.batch_checks.select(F.col("batch").alias("month"), F.col("accepted").alias("batch_ok"))
    summary = (
        files.join(per_file, "file_path", "left")
        .join(F.broadcast(ok), "month", "left")
        .select(
            "file_path",
            "month",
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
            F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
            F.coalesce("batch_ok", F.lit(False)).alias("batch_ok"),
        )
    )
    bad = batches.lines.where(F.col("reason").isNotNull()).select(
        "file_path", "line_number", "reason", "raw_value", F.col("batch").alias("month")
    )
    return summary, bad, batches


def run_landing_validation_stream(
    spark: SparkSession,
    stream: DataFrame,
    location: str,
    checkpoint: str,
) -> None:
    """Validate landed files as they arrive.

    Writes, under ``location``: ``raw`` (stored lines), ``files`` (per-file
    summary) and ``quarantine`` (bad lines), the last two partitioned by month
    and replaced month by month as files of that month arrive. A checked month
    keeps one line without a path in ``quarantine``, so that a month whose lines
    are all good now replaces what was found before; read it with
    :func:`quarantined_lines`.
    """
    raw = RawLanding(spark, f"{location}/raw")

    def process(batch: DataFrame, epoch_id: int) -> None:
        months = raw.append(batch, epoch_id)
        if not months:
            return
        summary, bad, checks = _validation_for(raw, months)
        bad = bad.unionByName(checks.batch_checks.select(F.col("batch").alias("month")), allowMissingColumns=True)
        for name, df in (("files", summary), ("quarantine", bad)):
            (
                df.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("month")
                .parquet(f"{location}/{name}")
            )
        checks.release()

    (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .queryName("landing_validation")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def validation_result(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/files").select("file_path", "month", "data_lines", "bad_lines", "batch_ok")


def quarantined_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every line that the validation stream could not parse, by the latest check of its month."""
    return spark.read.parquet(f"{location}/quarantine").where(F.col("file_path").isNotNull())


def rejected_months(spark: SparkSession, location: str) -> DataFrame:
    """The landed months that the history stream rejects, by the latest check of each month."""
    checks = spark.read.parquet(f"{location}/checks")
    return checks.where(~F.col("accepted")).select("month", "bad_lines", "files_missing_columns", "epoch")


def run_monthly_history_stream(
    spark: SparkSession,
    stream: DataFrame,
    warehouse: RouteWarehouse,
    lookup: DataFrame,
    location: str,
    checkpoint: str,
) -> None:
    """Continue the stored route-rank history as landed month folders arrive.

    Only the months that a micro-batch touches are parsed. What the history needs of them, the
    trips by pick-up month and zone ids, is kept in ``<location>/summary``, so the later months are ranked
    again without their lines. Each month is compared with the stored month before it, whichever
    source that came from, and the snapshot is set to the last landed month.

    The check of every month is kept in ``<location>/checks``, where a later one replaces it;
    :func:`rejected_months` reads those that stand. A rejected month leaves no rows and does not count as
    loaded, so a corrected delivery of it is taken by any job.
    """
    raw = RawLanding(spark, f"{location}/raw")
    warehouse.create_tables()

    def replace_months(df: DataFrame, name: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month").parquet(f"{location}/{name}")

    def process(batch: DataFrame, epoch_id: int) -> None:
        touched = raw.append(batch, epoch_id)
        if not touched:
            return
        batches = L.LandedBatches(raw.lines(touched))
        replace_months(batches.batch_checks.withColumnRenamed("batch", "month").withColumn("epoch", F.lit(epoch_id)), "checks")
        parsed = trip_summary(batches.typed_rows(), "batch")
        replace_months(parsed.withColumn("month", F.col("batch")), "summary")
        batches.release()
        checks = spark.read.parquet(f"{location}/checks").where(F.col("month") >= touched[0]).collect()
        for r in checks:
            if not r.accepted and r.month in touched:
                log.warning("landed month %s rejected: %s bad lines", r.month, r.bad_lines)
        # A month that is rejected now may still have the summary of an earlier check.
        summary = spark.read.schema(parsed.withColumn("month", F.col("batch")).schema).parquet(f"{location}/summary")
        summary = summary.where(F.col("month").isin([r.month for r in checks if r.accepted])).drop("month")
        st = Staging.from_summary(summary, lookup)
        months = sorted(r.month for r in st.accepted().select("month").collect())
        landed = {r.month for r in checks}
        gone = [e.month for e in warehouse.ledger() if e.status == "loaded" and e.delivery in landed and e.month not in months]
        if gone:
            warehouse.remove_history_months(gone)
        before = sorted({previous_label(m) for m in months} - set(months))
        seed = warehouse.history().where(F.col("month").isin(before))
        changes = history_changes(route_rank_monthly(st.route_trips()), seed=seed)
        warehouse.replace_history_months(months, changes, jobs.ledger_entries(st, months))
        if months:
            jobs.refresh_current(warehouse, months[-1])
        st.release()

    (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .queryName("landing_history")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
