"""Forecast equals a per-route least-squares fit; the fill model is scored on held-out counts."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from routewise.functions.cleaning import null_if_nan
from routewise.operators.forecast import route_demand_forecast
from routewise.operators.imputation import predict_passengers, train_passenger_model
from routewise.operators.plausibility import implausible_trips
from routewise.plans import reports as P
from routewise.sources.tables import trip_records


def test_forecast_covers_routes_that_stopped_long_ago(spark):
    months = [f"2020-{m:02d}" for m in range(1, 13)]
    rows = [(m, "a", "b", 10) for m in months] + [("2020-01", "old", "route", 5)]
    df = spark.createDataFrame(rows, "month string, pick_up string, drop_off string, trips long")
    got = {(r.pick_up, r.drop_off): r for r in route_demand_forecast(df, months).collect()}
    assert set(got) == {("a", "b"), ("old", "route")}
    assert got[("old", "route")].forecast_trips == 0 and got[("a", "b")].months_fitted == 12


def test_forecast_matches_polyfit(spark):
    months = ["2020-08", "2020-09", "2020-10", "2020-11", "2020-12", "2021-01", "2021-02"]
    rows = []
    for i, m in enumerate(months):
        rows.append((m, "a", "b", 10 + 2 * i))  # rising line
        if i % 2 == 0:
            rows.append((m, "c", "d", 5))  # present every second month, 0 otherwise
    rows.append(("2021-02", "e", "f", 1))
    df = spark.createDataFrame(rows, "month STRING, pick_up STRING, drop_off STRING, trips BIGINT")
    got = {(r.pick_up, r.drop_off): r for r in route_demand_forecast(df, months, window=6).collect()}
    fit_months = months[-6:]
    for route in [("a", "b"), ("c", "d"), ("e", "f")]:
        y = [next((t for m, pu, do, t in rows if m == fm and (pu, do) == route), 0) for fm in fit_months]
        slope, intercept = np.polyfit(np.arange(6), np.array(y, dtype=float), 1)
        expect = max(0.0, intercept + slope * 6)
        r = got[route]
        assert abs(r.forecast_trips - expect) < 1e-9 and r.month == "2021-03" and r.months_fitted == 6
    assert got[("a", "b")].forecast_rank == 1


def test_model_fill_learns_zone_signal(spark):
    # Made-up trips: zone 1 always carries 4 passengers, zone 2 always 1.
    t = dt.datetime(2020, 1, 5, 10)
    rows = [("f.csv", t, 1, 2, 4.0)] * 40 + [("f.csv", t, 2, 1, 1.0)] * 40
    rows += [("f.csv", t, 1, 2, None), ("f.csv", t, 2, 1, float("nan"))]
    df = spark.createDataFrame(
        rows, "source_file STRING, lpep_pickup_datetime TIMESTAMP_NTZ, PULocationID INT, DOLocationID INT, passenger_count DOUBLE"
    )
    out = predict_passengers(df, train_passenger_model(df)).where(null_if_nan(F.col("passenger_count")).isNull())
    assert sorted((r.PULocationID, r.predicted_passengers) for r in out.collect()) == [(1, 4), (2, 1)]


def count_shares(df, column: str) -> dict[int, float]:
    rows = df.groupBy(F.col(column).cast("int").alias("value")).agg(F.count(F.lit(1)).alias("n")).collect()
    return {r.value: r.n for r in rows}


def test_model_fill_spreads_like_held_out_counts(spark, sf_small):
    trips = trip_records(spark, sf_small)
    known = trips.where(null_if_nan(F.col("passenger_count")).isNotNull())
    held = F.pmod(F.xxhash64(*trips.columns), F.lit(3)) == 0
    train = trips.withColumn("passenger_count", F.when(~held, F.col("passenger_count")))
    scored = predict_passengers(known.where(held), train_passenger_model(train)).cache()
    n = scored.count()

    def distance(a: dict[int, int], b: dict[int, int]) -> float:
        return sum(abs(a.get(k, 0) - b.get(k, 0)) for k in a.keys() | b.keys()) / n / 2

    real = count_shares(scored, "passenger_count")
    constant = {max(real, key=real.get): n}
    assert distance(count_shares(scored, "predicted_passengers"), real) < 0.03 < distance(constant, real)


def test_model_fill_query_keeps_rows(spark, sf_small):
    filled = P.passenger_count_model_fill(spark, sf_small)
    staged = P.stage_trips(spark, sf_small)
    assert filled.count() == staged.count()
    assert filled.where(F.col("passenger_count").isNull()).count() == 0


def made_up_trips(spark, seed: int = 1):
    """Busy, quiet and rare routes with ordinary spread, a few long trips, and planted meter faults."""
    rng = np.random.default_rng(seed)
    rows = []
    for route, (n, miles) in {("a", "b"): (400, 2.0), ("a", "c"): (300, 9.0), ("b", "a"): (3, 4.0), ("c", "a"): (1, 20.0)}.items():
        for x in miles * np.exp(rng.normal(0, 0.25, n)):
            rows.append((*route, "fine", float(x), float(x * 240), float(3 + 2.5 * x)))
    rows += [("a", "b", "long", 5.0, 1200.0, 16.0), ("a", "c", "long", 22.0, 5000.0, 60.0)]
    rows += [
        ("a", "b", "distance_high", 900.0, 480.0, 8.0), ("a", "b", "duration_high", 2.0, 86_000.0, 8.0),
        ("a", "c", "fare_high", 9.0, 2160.0, 9000.0), ("a", "c", "distance_none", 0.0, 2160.0, 25.0),
        ("b", "a", "distance_high", 5000.0, 960.0, 13.0), ("a", "b", "fare_none", 2.0, 480.0, -8.0),
        ("a", "c", "duration_low", 9.0, 1.0, 25.0),
    ]
    return spark.createDataFrame(rows, "pick_up string, drop_off string, kind string, trip_distance double, duration_s double, fare_amount double")


def test_implausible_trips_are_the_planted_ones(spark):
    trips = made_up_trips(spark)
    found = implausible_trips(trips).collect()
    assert sorted(r.kind for r in found) == sorted(r.kind for r in trips.where("kind not in ('fine', 'long')").collect())
    assert all(r.reasons == [r.kind] for r in found)
    missing = trips.withColumn("fare_amount", F.lit(None).cast("double"))
    assert {r.kind for r in implausible_trips(missing).collect()} == {r.kind for r in found if not r.kind.startswith("fare")}


def test_implausible_trip_query_leaves_most_trips_alone(spark, sf_small):
    found = P.implausible_trips(spark, sf_small)
    assert 0 < found.count() < 0.1 * P.stage_trips(spark, sf_small).count()
