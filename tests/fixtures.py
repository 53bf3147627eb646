"""Hand-built trips and lookup rows for the golden scenarios.

All rows are made up for the tests. Routes: A = 74 -> 75, B = 41 -> 74,
C = 56 or 57 -> 7 (both ids are named Corona), D = 264 -> 265 (NV -> NA).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from routewise.schemas import LOOKUP_SCHEMA

LOOKUP_ROWS = [
    (7, "Queens", "Astoria", "Boro Zone"),
    (41, "Manhattan", "Central Harlem", "Boro Zone"),
    (56, "Queens", "Corona", "Boro Zone"),
    (57, "Queens", "Corona", "Boro Zone"),
    (74, "Manhattan", "East Harlem North", "Boro Zone"),
    (75, "Manhattan", "East Harlem South", "Boro Zone"),
    (103, "Manhattan", "Governor's Island/Ellis Island/Liberty Island", "Yellow Zone"),
    (264, "Unknown", "NV", "N/A"),
    (265, "Unknown", "NA", "N/A"),
]

TRIP_DDL = (
    "source_file STRING, VendorID INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "PULocationID INT, DOLocationID INT, passenger_count DOUBLE, trip_distance DOUBLE, tip_amount DOUBLE"
)


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def first_batch(name: str = "green_tripdata_2020-11.csv") -> list[tuple]:
    """One delivery with a stray month, a junk date, a null time, null counts and a shared zone name."""
    rows = [
        ("2020-11-01 00:00:00", 74, 75, 1.0, 0.0),
        ("2020-11-05 08:15:00", 74, 75, 2.0, 1.5),
        ("2009-01-01 00:03:00", 74, 75, None, 0.0),
        ("2020-11-10 12:00:00", 41, 74, 5.0, 2.0),
        ("2020-12-01 00:00:05", 41, 74, 0.0, 0.0),
        ("2020-11-20 18:30:00", 56, 7, 1.0, 1.0),
        (None, 57, 7, 2.0, 0.0),
        ("2020-11-30 23:59:59", 264, 265, None, 0.0),
    ]
    return [
        (name, 2, ts(p), ts(p), pu, do, pc, 1.0, tip)
        for p, pu, do, pc, tip in rows
    ]


def month_batch(month: str, counts: dict[tuple[int, int], int]) -> list[tuple]:
    """A delivery for ``month`` with ``counts[(pu, do)]`` trips per id pair."""
    name = f"green_tripdata_{month}.csv"
    out = []
    day = 1
    for (pu, do), n in counts.items():
        for _ in range(n):
            t = ts(f"{month}-{day:02d} 10:00:00")
            out.append((name, 1, t, t, pu, do, 1.0, 2.0, 0.5))
            day = day % 27 + 1
    return out


A, B, C, D = (74, 75), (41, 74), (56, 7), (264, 265)

SIX_MONTHS = {
    "2020-12": {A: 3, B: 2, C: 1},
    "2021-01": {A: 3, B: 2, (57, 7): 1},
    "2021-02": {A: 3, B: 2},
    "2021-03": {A: 1, B: 2},
    "2021-05": {A: 1, B: 2},
}

NAMES = {
    A: ("East Harlem North", "East Harlem South"),
    B: ("Central Harlem", "East Harlem North"),
    C: ("Corona", "Astoria"),
    D: ("NV", "NA"),
}

# Expected history (stored baseline) and full-baseline history of the six months.
EXPECTED_HISTORY = {
    ("2020-11", *NAMES[A], 1), ("2020-11", *NAMES[B], 2), ("2020-11", *NAMES[C], 2), ("2020-11", *NAMES[D], 4),
    ("2020-12", *NAMES[C], 3),
    ("2021-01", *NAMES[A], 1), ("2021-01", *NAMES[B], 2),
    ("2021-03", *NAMES[B], 1), ("2021-03", *NAMES[A], 2),
    ("2021-05", *NAMES[B], 1), ("2021-05", *NAMES[A], 2),
}
EXPECTED_FULL = {
    ("2020-11", *NAMES[A], 1), ("2020-11", *NAMES[B], 2), ("2020-11", *NAMES[C], 2), ("2020-11", *NAMES[D], 4),
    ("2020-12", *NAMES[C], 3),
    ("2021-03", *NAMES[B], 1), ("2021-03", *NAMES[A], 2),
    ("2021-05", *NAMES[B], 1), ("2021-05", *NAMES[A], 2),
}


def lookup_df(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or LOOKUP_ROWS, LOOKUP_SCHEMA)


def trips_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TRIP_DDL)


def six_month_trips(spark: SparkSession) -> DataFrame:
    rows = first_batch()
    for month, counts in SIX_MONTHS.items():
        rows += month_batch(month, counts)
    return trips_df(spark, rows)


def month_by_month_history(ranked_rows: list[tuple], seed: set | None = None) -> set:
    """Brute-force model: apply H(m) = R(m) - H(m-1) one calendar month at a time."""
    by_month: dict[str, set] = {}
    for month, pu, do, rank in ranked_rows:
        by_month.setdefault(month, set()).add((pu, do, rank))
    stored: dict[str, set] = {}
    if seed:
        for month, pu, do, rank in seed:
            stored.setdefault(month, set()).add((pu, do, rank))
    out = set()
    for month in sorted(by_month):
        y, m = int(month[:4]), int(month[5:7])
        prev = f"{y - 1:04d}-12" if m == 1 else f"{y:04d}-{m - 1:02d}"
        h = by_month[month] - stored.get(prev, set())
        stored[month] = h
        out |= {(month, *r) for r in h}
    return out
