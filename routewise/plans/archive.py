"""The trip archive: every delivered trip with all its columns, in one table.

Typed files and landed CSV files of differing layouts meet here by column name, for analyses that
need more than the route history keeps.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.cleaning import null_if_nan
from routewise.operators.redelivery import distinct_trips, redeliveries
from routewise.session import scratch_location
from routewise.sources.landing import ARCHIVE_COLUMNS, LandedBatches
from routewise.sources.tables import landing_lines, trip_records

log = logging.getLogger(__name__)

_TYPES = {"digits": "int", "timestamp": "timestamp_ntz"}


def archive_trips(trips: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Write every row of ``trips`` and every line of accepted landed months to the table ``target``.

    ``delivery`` names the source file, with its folders for landed ones. Values stay as delivered, odd dates, ids
    and amounts included; only a passenger count that is no number becomes null. Columns that a source lacks
    are null. A landed month is left out whole, and logged, if a file lacks a column that every load needs, or
    if a line has another number of fields than its header or a value that is not of its column's type.
    """
    landed = LandedBatches(lines, columns=ARCHIVE_COLUMNS)
    for r in landed.rejected().collect():
        log.warning("landed month %s not archived: %s bad lines, %s files missing columns", r.batch, r.bad_lines, r.files_missing_columns)
    typed = trips.withColumnsRenamed({"source_file": "delivery"}).withColumn("passenger_count", null_if_nan(F.col("passenger_count")))
    columns = [
        (F.col(name) if name in typed.columns else F.lit(None)).cast(_TYPES.get(kind, kind)).alias(name)
        for name, kind in ARCHIVE_COLUMNS
    ]
    rows = landed.typed_rows().select(F.col("file_path").alias("delivery"), *[name for name, _ in ARCHIVE_COLUMNS])
    typed.select("delivery", *columns).unionByName(rows).write.mode("overwrite").parquet(target)
    landed.release()
    return trips.sparkSession.read.parquet(target)


def build_trip_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all deliveries of ``folder`` in a new table."""
    return archive_trips(trip_records(spark, folder), landing_lines(spark, folder), scratch_location(spark, "trip_archive"))


def find_redelivered_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trips of ``folder`` that were delivered before; a new table holds every trip once."""
    target = scratch_location(spark, "distinct_trips")
    distinct_trips(build_trip_archive(spark, folder)).write.parquet(target)
    return redeliveries(spark.read.parquet(target))
