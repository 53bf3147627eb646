"""Structured Streaming over trip rows: running route counts, hourly pick-ups, late trips.

Each stream keeps its aggregation state in Spark's state store, checkpointed
under ``checkpoint_dir``, so a restarted query resumes from the last committed
micro-batch: a row is neither lost nor counted twice. Results are written by
``foreachBatch`` into a Parquet table that each trigger replaces as a whole
(``complete`` output), which keeps replays idempotent.

Because a file's month, acceptance and zone names depend on the whole file,
the route-count stream keeps state at the compact staging-summary grain
(file, pick-up month, id pair) and stages from that state; the final route
counts equal the batch staging of the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.months import month_start
from routewise.operators.staging import PICKUP, Staging, summary_measures, trip_summary
from routewise.schemas import TRIP_RECORD_SCHEMA


def stream_table_path(folder: str, name: str) -> str:
    """A glob matching exactly ``<folder>/<name>.parquet``.

    File streams need a folder or a glob; the glob works whether the table is
    one Parquet file or a folder of them.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRIP_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run_complete(agg: DataFrame, target: str, checkpoint: str, name: str) -> None:
    """Run a streaming aggregate until the input is drained, replacing ``target`` per trigger."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_route_summary_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Maintain the staging summary of streamed trips in ``target``."""
    agg = trip_summary(stream, "source_file")
    _run_complete(agg, target, checkpoint, "route_summary")


def route_counts_from_summary(spark: SparkSession, target: str, lookup: DataFrame) -> DataFrame:
    """Trips per (month, pick_up, drop_off) staged from the streamed summary."""
    return Staging.from_summary(spark.read.parquet(target), lookup).route_trips()


def run_hourly_pickups_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Event-time hourly pick-up counts per zone id; late rows update their old window.

    No watermark is set, on purpose: rows months late must still count, so
    the state holds one counter per (hour, zone id), bounded by the calendar
    and the zone count.
    """
    agg = (
        stream.where(F.col(PICKUP).isNotNull())
        .groupBy(F.window(PICKUP, "1 hour").start.alias("window_start"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    _run_complete(agg, target, checkpoint, "hourly_pickups")


def run_late_trip_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Per file and pick-up month, row counts (the state the late-trip monitor reads)."""
    agg = stream.groupBy(
        F.col("source_file").alias("batch"),
        month_start(F.col(PICKUP)).alias("pickup_month"),
        F.lit(None).cast("int").alias("pu_id"),
        F.lit(None).cast("int").alias("do_id"),
    ).agg(*summary_measures(["passenger_count"]))
    _run_complete(agg, target, checkpoint, "late_trips")


def late_trips_from_state(spark: SparkSession, target: str) -> DataFrame:
    """Per file: trips by months between the file's month and their pick-up month."""
    st = Staging.from_summary(spark.read.parquet(target), None, check_duplicates=False)
    return st.stray_months().select(
        F.col("batch").alias("source_file"), F.col("months_off").cast("int").alias("months_off"), "trips"
    )
