"""Relational databases over JDBC: typed table creation, full replacement, parallel reads.

The stored tables keep their bounded text types in the database
(``createTableColumnTypes``), so a value too long for its column fails the
write there. Reads are split into ``num_partitions`` ranges of a numeric
column so executors read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types the database tables are created with.
HISTORY_COLUMN_TYPES = "month VARCHAR(20), pick_up VARCHAR(50), drop_off VARCHAR(50), rank INTEGER"
SNAPSHOT_COLUMN_TYPES = "pick_up VARCHAR(50), drop_off VARCHAR(50), rank INTEGER"


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Replace ``table`` with ``df``; the table is created with ``column_types`` when absent.

    ``truncate`` keeps an existing table definition (and its types) and only
    empties it before the insert.
    """
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("createTableColumnTypes", column_types)
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table``; with a partition column, ``num_partitions`` range reads run in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def export_history(
    history: DataFrame,
    snapshot: DataFrame,
    url: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Write history and snapshot as typed tables, then read the history back in parallel by rank."""
    write_table(history.select("month", "pick_up", "drop_off", "rank"), url,
                "popular_destination_history", HISTORY_COLUMN_TYPES, properties)
    write_table(snapshot.select("pick_up", "drop_off", "rank"), url,
                "popular_destination_current_month", SNAPSHOT_COLUMN_TYPES, properties)
    bounds = history.agg({"rank": "min"}).collect()[0][0], history.agg({"rank": "max"}).collect()[0][0]
    if bounds[0] is None:
        return read_table(history.sparkSession, url, "popular_destination_history", properties=properties)
    return read_table(
        history.sparkSession, url, "popular_destination_history", "rank",
        bounds[0], bounds[1] + 1, num_partitions, properties,
    )
