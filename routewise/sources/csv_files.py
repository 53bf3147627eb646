"""Trip deliveries as CSV files on storage, read by header name.

Every file is read by its own header, so files with different columns or column
orders can be read together. Fields are typed and checked by the rules for landed
lines. Each row keeps the full path of its file, which is its batch: files of equal
name in two folders are two batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.sources import landing
from routewise.sources.tables import MissingColumnsError


def csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of CSV files. Line 1 is the one that names the pick-up time; the others are not numbered apart."""
    is_header = F.col("value").contains(landing.REQUIRED_HEADER[0])
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.when(is_header, 1).otherwise(2).alias("line_number"),
        F.col("value").alias("line"),
    )


def read_trip_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed trip rows of headered CSV deliveries, with ``source_file`` naming each file by its full path.

    Raises when a file lacks a required column or holds a line that cannot be parsed;
    the error carries all such files or lines. Other columns that a file lacks are null.
    """
    parsed = landing.parse_lines(csv_lines(spark, paths))
    headers = landing.file_headers(parsed)
    lacking = headers.where(~F.col("has_required")).select("file_path", "header")
    n, first = lacking.agg(F.count("*"), F.min("file_path")).first()
    if n:
        raise MissingColumnsError(f"{n} CSV files lack a required column, such as {first}", lacking)
    lines = landing.data_lines(parsed, headers)
    bad = lines.where(F.col("reason").isNotNull()).select("file_path", "reason", "raw_value")
    n, first = bad.agg(F.count("*"), F.min("file_path")).first()
    if n:
        raise landing.MalformedBatchError(f"{n} CSV lines cannot be parsed, such as in {first}", bad)
    return lines.select(F.col("file_path").alias("source_file"), *[name for name, _ in landing.INGEST_COLUMNS])
