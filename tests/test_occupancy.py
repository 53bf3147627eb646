"""Trips under way against a count at every instant. All times are made up."""

from __future__ import annotations

import datetime as dt
import random

from routewise.operators.occupancy import busiest_moments
from routewise.operators.periods import ranks_in, route_rank_periods

DAY = dt.timedelta(days=1)


def brute(trips):
    trips = [(a, b) for a, b in trips if a and b and b > a]
    instants = {a for a, _ in trips} | {b for _, b in trips}
    for a, b in trips:
        day = dt.datetime.combine(a.date(), dt.time())
        while day < b:
            instants.add(day)
            day += DAY
    peaks = {}
    for at in sorted(instants):
        n = sum(a <= at < b for a, b in trips)
        if n > peaks.get(at.date(), (0, None))[0]:
            peaks[at.date()] = (n, at)
    return {day: peak for day, peak in peaks.items()}


def test_peaks_equal_a_count_at_every_instant(spark):
    rng = random.Random(6)
    start = dt.datetime(2020, 2, 27, 20)
    trips = [(start + dt.timedelta(minutes=rng.randint(0, 3000)), rng.randint(-5, 400)) for _ in range(250)]
    trips = [(a, a + dt.timedelta(minutes=n)) for a, n in trips]
    midnight = dt.datetime(2020, 3, 10)
    trips += [
        (midnight - DAY, midnight), (midnight, midnight + DAY), (midnight - DAY / 2, midnight + 5 * DAY),  # ends and starts at midnight, quiet days
        (midnight, midnight + dt.timedelta(microseconds=1)), (None, midnight), (midnight, None),
        (dt.datetime(2035, 7, 1), dt.datetime(2035, 7, 1, 1)), (dt.datetime(1, 1, 1), dt.datetime(1, 1, 2)),
    ]
    df = spark.createDataFrame(trips, "a timestamp_ntz, b timestamp_ntz")
    for minutes in (1, 10, 1440):
        got = {r.day: (r.peak_trips, r.peak_at) for r in busiest_moments(df, "a", "b", minutes).collect()}
        assert got == brute(trips)
    assert busiest_moments(df.limit(0), "a", "b").count() == 0


def test_periods_answer_for_every_month(spark):
    ranks = {"2020-11": [1, 2], "2020-12": [1, 3], "2021-01": [1, 2], "2021-03": [1, 2], "2021-04": [2, 1]}
    rows = [(m, "a", d, r) for m, two in ranks.items() for d, r in zip("xy", two, strict=True)]
    periods = route_rank_periods(spark.createDataFrame(rows, "month string, pick_up string, drop_off string, rank int")).cache()
    assert sum(r.months for r in periods.collect()) == len(rows)
    assert {(r.first_month, r.last_month, r.open) for r in periods.where("drop_off = 'x'").collect()} == {
        ("2020-11", "2021-01", False), ("2021-03", "2021-03", False), ("2021-04", "2021-04", True)
    }
    for month in [*ranks, "2021-02"]:
        assert {tuple(r) for r in ranks_in(periods, month).collect()} == {r[1:] for r in rows if r[0] == month}
