"""Readers for the Parquet tables a route job starts from.

A table folder holds ``trip_records``, ``location_lookup``, ``landing_lines``
and ``prior_history`` as ``<name>.parquet``. Every reader selects columns by
name, so Parquet scans read only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewise.errors import RejectedRowsError
from routewise.schemas import REQUIRED_TRIP_COLUMNS


class MissingColumnsError(RejectedRowsError):
    """A delivery lacks a column the staging step needs."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, columns=REQUIRED_TRIP_COLUMNS, what: str = "trip input") -> None:
    """Fail before any write when a needed column is absent (checked on the schema only)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "trip_records")
    require_columns(df, ("source_file",) + REQUIRED_TRIP_COLUMNS, "trip_records")
    return df


def location_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "location_lookup").select(
        "location_id", "borough", "zone", "service_zone"
    )


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines").select("file_path", "line_number", "line")


def prior_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prior_history").select("month", "pick_up", "drop_off", "rank")
