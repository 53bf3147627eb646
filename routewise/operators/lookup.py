"""Zone lookup: validation, size-checked broadcast and id -> name resolution.

Routes are keyed by zone *name*, not id: several ids can share a name, and
they then form one route end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.errors import RejectedRowsError
from routewise.schemas import LOOKUP_TEXT_LIMITS

# A dimension is broadcast only when its row count has been checked against this bound.
DEFAULT_BROADCAST_ROWS = 2_000_000


class LookupError_(RejectedRowsError):
    """The zone lookup cannot serve as a dimension (repeated or null ids, text too long)."""


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows.

    The count is an explicit check of the size; beyond it the caller's join
    stays a shuffle join (AQE may still pick a broadcast from runtime sizes).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_problems(lookup: DataFrame) -> DataFrame:
    """Rows describing why a lookup is unusable: null or repeated ids, over-long text."""
    ids = (
        lookup.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("location_id").isNull() | (F.col("n") > 1))
        .select(
            F.when(F.col("location_id").isNull(), F.lit("null_id"))
            .otherwise(F.lit("repeated_id"))
            .alias("problem"),
            F.col("location_id").cast("string").alias("value"),
        )
    )
    long_text = [
        lookup.where(F.char_length(F.col(c)) > limit).select(
            F.lit(f"{c}_too_long").alias("problem"), F.col(c).alias("value")
        )
        for c, limit in LOOKUP_TEXT_LIMITS.items()
    ]
    out = ids
    for part in long_text:
        out = out.unionByName(part)
    return out


def validate_lookup(lookup: DataFrame, check_lengths: bool = False) -> int:
    """Raise when ids repeat or are null (a join would multiply or lose trips).

    ``check_lengths`` also enforces the table's character limits. One
    aggregate answers every check; returns the row count, which also bounds
    the size of a broadcast of the lookup.
    """
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count("location_id").alias("ids"),
        F.count_distinct("location_id").alias("distinct_ids"),
    ]
    if check_lengths:
        aggs += [F.max(F.char_length(c)).alias(f"{c}_chars") for c in LOOKUP_TEXT_LIMITS]
    r = lookup.agg(*aggs).collect()[0]
    problems = []
    if r.ids < r.rows:
        problems.append(f"{r.rows - r.ids} null location_id")
    if r.distinct_ids < r.ids:
        problems.append(f"{r.ids - r.distinct_ids} repeated location_id")
    if check_lengths:
        for c, limit in LOOKUP_TEXT_LIMITS.items():
            longest = r[f"{c}_chars"]
            if longest is not None and longest > limit:
                problems.append(f"{c} longer than {limit} characters")
    if problems:
        raise LookupError_(f"zone lookup rejected: {'; '.join(problems)}", lookup_problems(lookup))
    return r.rows


def zone_names(lookup: DataFrame) -> DataFrame:
    """``location_id -> zone`` pairs."""
    return lookup.select("location_id", "zone")


def zone_name_attributes(lookup: DataFrame) -> DataFrame:
    """One row per zone name with the borough and service zone of its smallest id."""
    return lookup.groupBy("zone").agg(
        F.min_by("borough", "location_id").alias("borough"),
        F.min_by("service_zone", "location_id").alias("service_zone"),
    )


def resolve_zone_ids(
    df: DataFrame,
    names: DataFrame,
    pu_col: str = "PULocationID",
    do_col: str = "DOLocationID",
    how: str = "left",
) -> DataFrame:
    """Add ``pick_up`` and ``drop_off`` zone names for both id roles (one dimension, two joins)."""
    pu = names.select(F.col("location_id").alias("_pu_id"), F.col("zone").alias("pick_up"))
    do = names.select(F.col("location_id").alias("_do_id"), F.col("zone").alias("drop_off"))
    return (
        df.join(pu, df[pu_col] == pu["_pu_id"], how)
        .join(do, df[do_col] == do["_do_id"], how)
        .drop("_pu_id", "_do_id")
    )
