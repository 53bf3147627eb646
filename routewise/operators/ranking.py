"""Route popularity rankings.

``rank = 1 + number of routes of the same group with more trips``: ties share a
rank and leave a gap (1, 2, 2, 4). Rankings run after aggregation, so a
window partition holds at most one row per route of a month (bounded by the
square of the zone count), however many trips the month has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, partition_cols: list[str], measure: str, name: str = "rank") -> DataFrame:
    """Add a gap-leaving descending rank of ``measure`` within ``partition_cols``."""
    w = Window.partitionBy(*partition_cols).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w))


def route_rank_monthly(route_trips: DataFrame) -> DataFrame:
    """Full monthly leaderboard from ``(month, pick_up, drop_off, trips)``."""
    return rank_by(route_trips, ["month"], "trips").select("month", "pick_up", "drop_off", "trips", "rank")


def latest_leaderboard(ranked: DataFrame) -> DataFrame:
    """Leaderboard rows of the greatest month present, without the month column."""
    latest = ranked.agg(F.max("month").alias("_latest"))
    return ranked.join(F.broadcast(latest), F.col("month") == F.col("_latest")).select(
        "pick_up", "drop_off", "trips", "rank"
    )
