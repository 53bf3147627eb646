"""Changes in the delivered values from one file to the next.

One pass over the trips counts texts and whole numbers by value, amounts and times by narrow slices. The slices bound
the gap that can lie inside each of them. A second pass counts single values, only of columns and slices where a larger
gap may hide.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.operators.lookup import bounded_broadcast

#: Slices of a dollar, a mile or an hour: for times, ten seconds each.
SLICES = 360
#: Up to so many slices are sent to every task of the second pass; of more, their trips are shuffled.
SENT_SLICES = 1_000_000


def _value(field: T.StructField) -> tuple:
    """A value as text to compare for equality, or as a number to compare by order; the other one is null."""
    c, text, number = F.col(field.name), F.lit(None).cast("string"), F.lit(None).cast("double")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        number = F.when(~F.isnan(c), c.cast("double"))
    elif isinstance(field.dataType, T.TimestampNTZType):
        since_midnight = (c - F.to_date(c).cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)")
        number = since_midnight.cast("double") / 3600
    else:
        text = c.cast("string")
    return text.alias("text"), number.alias("number")


def _values(trips: DataFrame, batch_col: str, names: list[str]) -> DataFrame:
    """One row for each trip and named column, with its value and, for numbers, the slice that holds it."""
    cells = [F.struct(F.lit(name).alias("column_name"), *_value(trips.schema[name])) for name in names]
    values = trips.select(F.col(batch_col).alias("source_file"), F.inline(F.array(*cells)))
    return values.withColumn("slice", F.floor(F.col("number") * SLICES))


def delivery_drift(trips: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """For each file but the first by name, and each column: missing shares and distance to the file before.

    The distance lies between 0 and 1 and compares the shares of known values. For whole numbers and text it is
    the share of rows that would have to change (total variation); for amounts and times of day it is the largest gap
    between the two cumulative shares (Kolmogorov-Smirnov), so small shifts of many values count little. It is null if a file
    has no known value. NaN is missing. All rows count, repeated ones too.
    """
    key = ["source_file", "column_name"]
    values = _values(trips, batch_col, [c for c in trips.columns if c != batch_col])
    counts = (
        values.groupBy(*key, "text", "slice").agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("low"), F.max("number").alias("high"))
        .persist(StorageLevel.MEMORY_AND_DISK)  # read for totals and for comparisons
    )
    is_known = F.col("text").isNotNull() | F.col("slice").isNotNull()
    totals = counts.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.sum(F.when(is_known, F.col("n")).otherwise(0)).alias("known")
    )
    # One row for each file and column: the number of files bounds this window.
    by_file = Window.partitionBy("column_name").orderBy("source_file")
    before = {"previous_file": "source_file", "previous_rows": "rows", "previous_known": "known"}
    pairs = totals.withColumns({name: F.lag(c).over(by_file) for name, c in before.items()}).where("previous_file is not null")
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    comparable = bounded_broadcast(
        pairs.where("known > 0 and previous_known > 0").select(*key, "previous_file", "known", "previous_known")
    )

    # The counts of a file are compared with those of the file before, and again with those of the next.
    both_files = F.inline(F.array(
        F.struct(F.col("source_file").alias("file"), F.lit(1).alias("is_now")),
        F.struct(F.col("previous_file").alias("file"), F.lit(0).alias("is_now")),
    ))
    sides = comparable.select(*key, both_files)
    known = counts.where(is_known).withColumnRenamed("source_file", "file").join(sides, ["file", "column_name"])
    both = known.groupBy(*key, "text", "slice").agg(
        F.sum(F.col("n") * F.col("is_now")).alias("n"), F.sum(F.col("n") * (1 - F.col("is_now"))).alias("previous_n"),
        F.min("low").alias("low"), F.max("high").alias("high"),
    ).join(comparable, key)

    def gap(n: Column, previous_n: Column) -> Column:
        return n / F.col("known") - previous_n / F.col("previous_known")

    n, previous_n = F.col("n"), F.col("previous_n")
    changed = both.where("text is not null").groupBy(*key).agg((F.sum(F.abs(gap(n, previous_n))) / 2).alias("distance"))

    # Cumulative counts at the end of each slice; inside it, each lies between its values at both ends.
    so_far, whole = Window.partitionBy(*key).orderBy("slice"), Window.partitionBy(*key)
    upto, previous_upto = F.col("upto"), F.col("previous_upto")
    ends = (
        both.where("slice is not null")
        .withColumns({"upto": F.sum("n").over(so_far), "previous_upto": F.sum("previous_n").over(so_far)})
        .withColumn("distance", F.max(F.abs(gap(upto, previous_upto))).over(whole))
        .withColumn("bound", F.greatest(gap(upto, previous_upto - previous_n), -gap(upto - n, previous_upto)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Where one file has no value, or both have but one, the gap is largest at an end.
    unsure = ends.where("bound > distance and n > 0 and previous_n > 0 and low < high").select(
        *key, "previous_file", "slice", "known", "previous_known",
        (upto - n).alias("carried"), (previous_upto - previous_n).alias("previous_carried"),
    )
    unsure_slices = {r.column_name: r["count"] for r in unsure.groupBy("column_name").count().collect()}
    gaps = ends.select(*key, "distance")
    if unsure_slices:
        places = unsure.select(*key, "slice", both_files)
        numbers = _values(trips, batch_col, sorted(unsure_slices)).withColumnRenamed("source_file", "file").drop("text")
        inside = numbers.join(
            F.broadcast(places) if sum(unsure_slices.values()) <= SENT_SLICES else places, ["file", "column_name", "slice"]
        )
        single = inside.groupBy(*key, "slice", "number").agg(F.sum("is_now").alias("n"), F.sum(1 - F.col("is_now")).alias("previous_n"))
        in_slice = Window.partitionBy(*key, "slice").orderBy("number")
        running = single.select(*key, "slice", F.sum("n").over(in_slice).alias("n"), F.sum("previous_n").over(in_slice).alias("previous_n"))
        gaps = gaps.unionByName(running.join(unsure, [*key, "slice"]).select(
            *key, F.abs(gap(n + F.col("carried"), previous_n + F.col("previous_carried"))).alias("distance")
        ))
    moved = gaps.groupBy(*key).agg(F.max("distance").alias("distance"))
    distances = changed.unionByName(moved)
    return pairs.join(distances, key, "left").select(
        "source_file", "previous_file", "column_name",
        ((F.col("rows") - F.col("known")) / F.col("rows")).alias("null_share"),
        ((F.col("previous_rows") - F.col("previous_known")) / F.col("previous_rows")).alias("previous_null_share"),
        "distance",
    )
