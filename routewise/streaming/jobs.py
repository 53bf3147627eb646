"""Stream jobs bound to a folder of tables: ``f(spark, folder) -> DataFrame``.

Each job drains its input with an ``availableNow`` trigger, keeps its stream
checkpoint under the session's checkpoint folder and its outputs under a new
folder of the warehouse, and returns the final result read back from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from routewise.session import checkpoint_folder, scratch_location
from routewise.sources.tables import location_lookup
from routewise.streaming import landing as SL
from routewise.streaming import trips as ST


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A new checkpoint location for one stream, in the shared checkpoint folder."""
    return f"{checkpoint_folder(spark)}/streams/{name}_{uuid.uuid4().hex[:12]}"


def stream_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_location(spark, "route_summary")
    stream = ST.trip_stream(spark, ST.stream_table_path(folder, "trip_records"))
    ST.run_route_summary_stream(stream, out, stream_checkpoint(spark, "route_summary"))
    return ST.route_counts_from_summary(spark, out, location_lookup(spark, folder))


def stream_hourly_pickups(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_location(spark, "hourly_pickups")
    stream = ST.trip_stream(spark, ST.stream_table_path(folder, "trip_records"))
    ST.run_hourly_pickups_stream(stream, out, stream_checkpoint(spark, "hourly_pickups"))
    return spark.read.parquet(out).select("window_start", "PULocationID", "trips")


def stream_late_trip_monitor(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_location(spark, "late_trips")
    stream = ST.trip_stream(spark, ST.stream_table_path(folder, "trip_records"))
    ST.run_late_trip_stream(stream, out, stream_checkpoint(spark, "late_trips"))
    return ST.late_trips_from_state(spark, out)


def stream_landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_location(spark, "landing_validation")
    stream = SL.landing_stream(spark, ST.stream_table_path(folder, "landing_lines"))
    SL.run_landing_validation_stream(spark, stream, out, stream_checkpoint(spark, "landing_validation"))
    return SL.validation_result(spark, out)
