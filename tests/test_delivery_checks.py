"""Drift, repeated deliveries and the report table against plain Python. All trips are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from routewise.operators import redelivery
from routewise.operators.drift import delivery_drift
from routewise.operators.redelivery import distinct_trips, redeliveries
from routewise.operators.reports import repeated_rows_per_batch
from routewise.operators.staging import DuplicateMonthError
from routewise.plans import reports
from routewise.plans.archive import build_trip_archive
from routewise.plans.report_table import build_report_table, route_report, update_report_table
from routewise.sources.tables import landing_lines, location_lookup, trip_records


def brute_distance(now: list, then: list, ordered: bool) -> float | None:
    if not now or not then:
        return None
    a, b = Counter(now), Counter(then)
    if not ordered:
        return sum(abs(a[v] / len(now) - b[v] / len(then)) for v in a | b) / 2
    sums, gaps = [0, 0], []
    for v in sorted(a | b):
        sums = [sums[0] + a[v], sums[1] + b[v]]
        gaps.append(abs(sums[0] / len(now) - sums[1] / len(then)))
    return max(gaps)


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_drift_equals_a_count_of_values(spark, request, tables):
    trips = trip_records(spark, request.getfixturevalue(tables))
    files: dict[str, list] = {}
    for r in trips.collect():
        files.setdefault(r.source_file, []).append(r)
    got = {(r.source_file, r.column_name): r for r in delivery_drift(trips).collect()}
    names = sorted(files)
    assert len(got) == (len(names) - 1) * (len(trips.columns) - 1)
    for then, now in zip(names, names[1:]):
        for column, kind in trips.dtypes[1:]:
            known = [[r[column] for r in files[f] if r[column] is not None and r[column] == r[column]] for f in (now, then)]
            if kind == "timestamp_ntz":
                known = [[v.time() for v in values] for values in known]
            r = got[now, column]
            assert r.previous_file == then
            assert r.null_share == pytest.approx(1 - len(known[0]) / len(files[now]))
            assert r.previous_null_share == pytest.approx(1 - len(known[1]) / len(files[then]))
            assert r.distance == pytest.approx(brute_distance(*known, kind in ("double", "timestamp_ntz")))


def test_equal_files_do_not_drift(spark):
    rows = [(1, "a", 0.1), (2, None, float("nan")), (1, "A", -7.25), (3, "a", float("inf"))]
    trips = spark.createDataFrame([(f, *r) for f in ("x", "y") for r in rows], "source_file string, i int, s string, d double")
    assert [r.distance for r in delivery_drift(trips).collect()] == [0, 0, 0]
    assert delivery_drift(trips.limit(0)).count() == 0


def test_repeats_name_the_first_delivery(spark):
    t, nan = dt.datetime(2020, 1, 1, 8), float("nan")
    trip, other = (t, 5, 1.0, "N"), (t, None, nan, None)
    rows = [
        ("b", *trip, None), ("b", *trip, 1.0), ("a/2", *trip, None), ("a/2", t.replace(microsecond=5), *trip[1:], 2.0),
        ("c", *other, None), ("d", *other, None), ("d", *other, None), ("d", t, 5, 1.0, "n", None), ("e", t, 5, -0.0, "N", None), ("f", t, 5, 0.0, "N", None),
    ]
    archive = spark.createDataFrame(rows, "delivery string, at timestamp_ntz, id int, miles double, flag string, airport_fee double")
    once = distinct_trips(archive)
    assert once.columns == [*archive.columns, "deliveries"] and once.count() == 4
    assert {tuple(r) for r in redeliveries(once).collect()} == {("a/2", "a/2", 1, 2), ("b", "a/2", 2, 2), ("d", "c", 2, 3), ("f", "e", 1, 1)}
    assert redeliveries(distinct_trips(archive.limit(0))).count() == 0


def test_repeats_add_up_over_delivered_tables(spark, odd_dir):
    archive = build_trip_archive(spark, odd_dir).cache()
    same = Counter(tuple("NaN" if v != v else v for k, v in r.asDict().items() if k not in ("delivery", "ehail_fee", "airport_fee")) for r in archive.collect())
    got = redeliveries(distinct_trips(archive)).collect()
    assert sum(r.repeats for r in got) == sum(same.values()) - len(same) > 0
    sizes = {r.delivery: r["count"] for r in archive.groupBy("delivery").count().collect()}
    assert all(r.delivery_rows == sizes[r.delivery] and r.first_delivery <= r.delivery for r in got)


def test_report_table_serves_every_period(spark, sf_small, tmp_path):
    trips, lookup = trip_records(spark, sf_small), location_lookup(spark, sf_small)
    no_lines = landing_lines(spark, sf_small).limit(0)
    table = update_report_table(trips, no_lines, lookup, str(tmp_path / "report"))
    columns = ["pick_up", "drop_off", "trips", "rank"]
    for period, report in (("day", reports.daily_route_ranks), ("month", reports.route_rank_monthly)):
        got = route_report(table, period).select(period, *columns)
        assert sorted(got.collect()) == sorted(report(spark, sf_small).select(period, *columns).collect())
    passengers = {tuple(r) for r in reports.route_passenger_ranks(spark, sf_small).select("month", *columns[:2], "passengers").collect()}
    assert {tuple(r) for r in route_report(table, "month").select("month", *columns[:2], "passengers").collect()} == passengers
    assert table.agg(F.sum("trips")).first()[0] == route_report(table, "year").agg(F.sum("trips")).first()[0]

    # A month that comes again, here with every row twice, replaces itself and no other.
    before = {r.month: r.n for r in table.groupBy("month").agg(F.sum("trips").alias("n")).collect()}
    again = trips.where("source_file like '%2020-03%'")
    table = update_report_table(again.union(again), no_lines, lookup, str(tmp_path / "report"))
    after = {r.month: r.n for r in table.groupBy("month").agg(F.sum("trips").alias("n")).collect()}
    assert after == before | {"2020-03": 2 * before["2020-03"]}

    copy = trips.where("source_file like '%2020-0%'").withColumn("source_file", F.concat(F.lit("copy of "), "source_file"))
    with pytest.raises(DuplicateMonthError):
        update_report_table(trips.unionByName(copy), no_lines, lookup, str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()


def test_report_table_holds_landed_months(spark, sf_small):
    months = {r.month for r in build_report_table(spark, sf_small).select("month").distinct().collect()}
    assert {"2019-01", "2023-01", "2023-04"} <= months and "2023-05" not in months


def test_drift_looks_inside_slices(spark):
    """The largest gap lies between times of one second, and amounts of one cent, that a slice holds together."""
    at = lambda micros: dt.datetime(2020, 1, 1, 8, 0, 5, micros)
    rows = [(f, at(i + 100 * (f == "y")), (i + 100 * (f == "y")) / 1e6) for f in ("x", "y") for i in range(100)]
    trips = spark.createDataFrame([*rows, ("x", at(900_000), 5.0), ("y", at(900_000), 5.0)], "source_file string, t timestamp_ntz, d double")
    assert [r.distance for r in delivery_drift(trips).collect()] == [pytest.approx(100 / 101)] * 2


def test_repeated_rows_are_counted_by_value(spark):
    nan = float("nan")
    rows = [("a", 1, None, 0.0), ("a", None, 1, 0.0), ("a", 1, None, -0.0), ("a", None, None, nan), ("a", None, None, nan), ("b", 1, None, 0.0)]
    trips = spark.createDataFrame(rows, "source_file string, i int, j int, d double")
    counted = repeated_rows_per_batch(trips)
    assert {tuple(r) for r in counted.collect()} == {("a", 2), ("b", 0)}
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert not any(f"keys=[{c}" in line or f", {c}#" in line for line in plan.splitlines() if "HashAggregate(keys" in line for c in ("i", "j", "d"))


def test_deliveries_of_a_trip_meet_in_one_sort(spark):
    t = dt.datetime(1969, 12, 31, 23, 59, 58, 700_000)
    rows = [("b", t, t, 1), ("a", t.replace(microsecond=0), t, 1), ("a", t.replace(second=59), t, 1)]
    once = distinct_trips(spark.createDataFrame(rows, "delivery string, at timestamp_ntz, seen timestamp, id int"))
    assert sorted((r.delivery, r["at"], len(r.deliveries)) for r in once.collect()) == [
        ("a", t.replace(microsecond=0), 2), ("a", t.replace(second=59, microsecond=0), 1)
    ]
    assert "ObjectHashAggregate" not in once._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sent", [0, redelivery.SENT_HASHES])
def test_trips_that_come_once_are_not_grouped(spark, monkeypatch, sent):
    monkeypatch.setattr(redelivery, "SENT_HASHES", sent)
    nan = float("nan")
    rows = [("a", None, None, 1.0), ("b", None, None, 2.0), ("b", None, None, None), ("a", 1, -0.0, None), ("c", 1, nan, 3.0), ("a", 2, 0.0, None), ("b", 2, -0.0, None)]
    once = distinct_trips(spark.createDataFrame(rows, "delivery string, id int, miles double, ehail_fee double"))
    got = [(r.delivery, r.id, str(r.miles), r.ehail_fee, [tuple(d) for d in r.deliveries]) for r in once.collect()]
    assert sorted(got, key=str) == [
        ("a", 1, "0.0", None, [("a", 1)]), ("a", 2, "0.0", None, [("a", 1), ("b", 1)]),
        ("a", None, "None", 1.0, [("a", 1), ("b", 2)]), ("c", 1, "nan", 3.0, [("c", 1)]),
    ]
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan.split("Aggregate")[0]  # rows of their own pass by the grouping


def test_drift_reads_again_only_columns_with_close_values(spark, tmp_path):
    at = lambda second: dt.datetime(2020, 1, 1, 8, 0, second)
    rows = [(f, at(i + 5 * (f == "y")), i / 4, i, None) for f in ("x", "y", "z") for i in range(5)]
    spark.createDataFrame(rows, "source_file string, t timestamp_ntz, d double, i int, s string").write.parquet(str(tmp_path / "trips"))
    trips = spark.read.parquet(str(tmp_path / "trips"))
    drift = delivery_drift(trips)
    assert sorted((r.source_file, r.column_name, r.distance) for r in drift.collect()) == [
        (f, c, d) for f in ("y", "z") for c, d in (("d", 0), ("i", 0), ("s", None), ("t", 1))
    ]
    scans = re.findall(r"FileScan parquet \[(.*?)\]", drift._jdf.queryExecution().executedPlan().toString())
    assert {"source_file t", "source_file t d i s"} == {" ".join(re.findall(r"(\w+)#", scan)) for scan in scans}
    plan = delivery_drift(trips.drop("t"))._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert {plan.apply(i).nodeName() for i in range(plan.size())} == {"InMemoryRelation"}  # the counts settle it


def test_drift_of_a_file_without_a_name(spark):
    """A file is compared only if both it and the one before are named."""
    rows = [(None, 1), (None, 2), ("a", 1), ("b", 2), ("b", None), ("c", None)]
    got = delivery_drift(spark.createDataFrame(rows, "source_file string, i int")).collect()
    assert sorted(map(tuple, got)) == [("b", "a", "i", 0.5, 0.0, 1.0), ("c", "b", "i", 1.0, 0.5, None)]
