"""Trips that were delivered more than once, in one file or in several."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.operators.lookup import bounded_broadcast

#: Columns that only some layouts have; a trip is the same with or without them.
LAYOUT_COLUMNS = ("ehail_fee", "airport_fee")
#: Up to so many hashes of repeated trips are sent to every task; of more, the trips are shuffled by their hash.
SENT_HASHES = 1_000_000


def _compared(field: T.StructField) -> Column | None:
    """A value as it is compared, if not as it stands: times without fractions of a second, zero without a sign."""
    value = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return value + F.lit(0.0).cast(field.dataType)
    if isinstance(field.dataType, T.TimestampType):
        return F.date_trunc("second", value)
    if isinstance(field.dataType, T.TimestampNTZType):
        # Counted from the year 1, so that earlier times than 1970 round down too.
        start = F.lit("0001-01-01 00:00:00").cast(field.dataType)
        seconds = (value - start).cast("interval second").cast("long")
        return start + F.expr("interval '1' second") * seconds
    return None


def distinct_trips(archive: DataFrame) -> DataFrame:
    """Every trip once, as its first delivery by name holds it, with the number of its rows in each delivery.

    Rows are one trip if all columns but ``delivery`` and those of single layouts agree; nulls agree with nulls,
    NaN with NaN, 0.0 with -0.0, and times by whole seconds, which they keep here. The extra column ``deliveries`` lists
    (delivery, rows), at most one entry for each delivery. Only trips that share a hash are compared in full.
    """
    kept = [c for c in LAYOUT_COLUMNS if c in archive.columns]
    same = [f for f in archive.schema if f.name not in ("delivery", *kept)]
    keys = [f.name for f in same]
    compared = {f.name: _compared(f) for f in same}
    trips = archive.withColumns({c: v for c, v in compared.items() if v is not None}).withColumn("trip_hash", F.xxhash64(*keys))
    shared = trips.groupBy("trip_hash").count().where("count > 1").select("trip_hash").persist(StorageLevel.MEMORY_AND_DISK)
    shared = bounded_broadcast(shared, SENT_HASHES)
    once = trips.join(shared, "trip_hash", "left_anti").withColumn(
        "deliveries", F.array(F.struct("delivery", F.lit(1).cast("long").alias("rows")))
    )
    counted = trips.join(shared, "trip_hash", "left_semi").groupBy("delivery", *keys).agg(
        F.count(F.lit(1)).alias("rows"), *[F.max(c).alias(c) for c in kept]
    )
    # One sort brings the deliveries of a trip together; a hash in front settles nearly every comparison of two rows.
    trip = Window.partitionBy("trip_hash", *keys)
    held = F.collect_list(F.struct("delivery", "rows")).over(trip)
    merged = counted.withColumn("trip_hash", F.xxhash64(*keys)).withColumns(
        {"nth": F.row_number().over(trip.orderBy("delivery")), "deliveries": held}
    )
    columns = [*archive.columns, "deliveries"]
    return once.select(columns).unionByName(merged.where("nth = 1").select(columns))


def redeliveries(trips: DataFrame) -> DataFrame:
    """Per delivery and the delivery that had its trips first: rows that repeat an earlier one, and all rows.

    ``trips`` comes from :func:`distinct_trips`. A delivery that repeats its own rows stands beside itself.
    """
    held = trips.select(F.col("delivery").alias("first_delivery"), F.inline("deliveries"))
    original = F.when(F.col("delivery") == F.col("first_delivery"), 1).otherwise(0)
    pairs = held.groupBy("delivery", "first_delivery").agg(F.sum(F.col("rows") - original).alias("repeats"), F.sum("rows").alias("rows"))
    whole = F.sum("rows").over(Window.partitionBy("delivery")).alias("delivery_rows")
    return pairs.select("delivery", "first_delivery", "repeats", whole).where("repeats > 0")
