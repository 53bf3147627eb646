"""Catching up with all deliveries, the ledger of months, and the recovery of rejected files.

All trips and CSV lines here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from routewise.operators.staging import DuplicateMonthError, Staging
from routewise.plans import deliveries, history, jobs
from routewise.plans.history import history_backfill
from routewise.plans.warehouse import LedgerEntry, RouteWarehouse
from routewise.sources.tables import landing_lines, location_lookup, trip_records
from routewise.streaming import landing as SL
from routewise.streaming.jobs import stream_checkpoint
from tests.fixtures import SIX_MONTHS, A, B, lookup_df, month_batch, month_by_month_history, trips_df

HEADER = (
    "lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,PULocationID,DOLocationID,"
    "passenger_count,trip_distance,tip_amount,total_amount"
)
HISTORY = "month STRING, pick_up STRING, drop_off STRING, rank INT"


def month_lines(month: str, counts: dict, bad: str | None = None) -> list[tuple]:
    rows = [HEADER]
    for (pu, do), n in counts.items():
        rows += [f"{month}-05 10:00:00,{month}-05 10:09:00,N,{pu},{do},1.0,2.0,0.0,5.0"] * n
    rows += [bad] if bad else []
    return [(f"landing/{month}/part-0.csv", i + 1, line) for i, line in enumerate(rows)]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, SL.LINE_SCHEMA)


def all_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def delivered(spark):
    rows = [r for month, counts in SIX_MONTHS.items() for r in month_batch(month, counts)]
    rows += month_batch("2021-04", {A: 2, (999, 7): 1})
    lines = month_lines("2021-06", SIX_MONTHS["2021-05"]) + month_lines("2021-07", {A: 2, B: 1}, "cut off")
    return trips_df(spark, rows), lines_df(spark, lines + month_lines("2021-09", {B: 1}))


def test_catching_up_loads_each_month_once(spark, delivered):
    trips, lines = delivered
    wh = RouteWarehouse.fresh(spark, "t")
    wh.append_history(spark.createDataFrame([("2020-11", "x", "y", 1), ("2020-12", "x", "y", 2)], HISTORY))
    first = deliveries.catch_up_deliveries(wh, trips, lines, lookup_df(spark)).collect()
    assert [(r.month, r.status) for r in first] == [
        ("2020-11", "stored"), ("2020-12", "stored"), ("2021-01", "loaded"), ("2021-02", "loaded"), ("2021-03", "loaded"),
        ("2021-04", "rejected"), ("2021-05", "loaded"), ("2021-06", "loaded"), ("2021-07", "rejected"),
        ("2021-08", "missing"), ("2021-09", "loaded"),
    ]
    by_month = {r.month: r for r in first}
    assert tuple(by_month["2021-01"])[2:] == (6, 3, 3)
    assert tuple(by_month["2021-06"])[2:] == (3, 2, 0)  # loaded, without a change of rank
    assert tuple(by_month["2021-07"])[2:] == (None, None, None)
    assert {e.delivery: e.reason for e in wh.ledger() if e.status == "rejected"} == {
        "green_tripdata_2021-04.csv": "1 rows with bad zone ids", "2021-07": "1 bad lines, 0 files missing columns",
    }
    assert wh.snapshot().count() == 1
    stored, record = all_rows(wh.history()), wh.ledger()
    assert deliveries.catch_up_deliveries(wh, trips, lines, lookup_df(spark)).collect() == first
    assert all_rows(wh.history()) == stored and wh.ledger() == record
    # The corrected month loads, and only that one.
    lines = lines.where("line <> 'cut off'")
    again = {r.month: r for r in deliveries.catch_up_deliveries(wh, trips, lines, lookup_df(spark)).collect()}
    assert again.pop("2021-07").status == "loaded"
    assert all(again[r.month] == r for r in first if r.month != "2021-07")


def test_two_deliveries_of_one_month_are_an_error(spark, delivered):
    wh = RouteWarehouse.fresh(spark, "t")
    lines = lines_df(spark, month_lines("2021-01", {A: 1}))
    with pytest.raises(DuplicateMonthError):
        deliveries.catch_up_deliveries(wh, delivered[0], lines, lookup_df(spark))
    assert wh.loaded_months() == []


def test_repair_refuses_to_empty_months_it_cannot_recompute(spark):
    trips = trips_df(spark, [r for m, c in SIX_MONTHS.items() for r in month_batch(m, c)])
    wh = RouteWarehouse.fresh(spark, "t")
    jobs.backfill_history(wh, Staging(trips, lookup_df(spark)))
    before = all_rows(wh.history())
    early = Staging(trips.where("source_file < 'green_tripdata_2021-03'"), lookup_df(spark))
    with pytest.raises(jobs.MissingDeliveriesError, match="2021-03, 2021-05"):
        jobs.repair_history_from(wh, early, "2021-01")
    assert all_rows(wh.history()) == before


def test_rejected_files_are_recovered_without_their_bad_rows(spark, tmp_path):
    good = [r for m, c in SIX_MONTHS.items() for r in month_batch(m, c)]
    odd = month_batch("2021-04", {A: 2, B: 3}) + month_batch("2021-06", {(999, 7): 2})
    bad = [r[:4] + ids + r[6:] for r, ids in zip(month_batch("2021-04", {A: 3}), [(None, 75), (999, None), (74, 0)], strict=True)]
    trips, lookup = trips_df(spark, good + odd + bad), lookup_df(spark)
    wh = RouteWarehouse.fresh(spark, "t")
    jobs.backfill_history(wh, Staging(trips, lookup))
    got = deliveries.recover_rejected_months(wh, trips, lookup, str(tmp_path / "aside"))
    clean = Staging(trips_df(spark, good + odd[:5]), lookup)
    assert all_rows(got) == all_rows(jobs.backfill_history(None, clean))
    aside = spark.read.parquet(str(tmp_path / "aside"))
    assert sorted((r.source_file[-11:-4], r.bad_ids) for r in aside.collect()) == [
        ("2021-04", ["0"]), ("2021-04", ["999", "null"]), ("2021-04", ["null"]), ("2021-06", ["999"]), ("2021-06", ["999"]),
    ]
    assert [(e.month, e.reason) for e in wh.ledger() if e.status == "rejected"] == [("2021-06", "no row left")]
    assert all_rows(wh.snapshot()) == sorted(r[1:] for r in all_rows(got) if r[0] == "2021-05")


def test_recovery_equals_the_model_and_the_backfill(spark, sf_small, odd_dir, odd_accepted_dir):
    lookup = location_lookup(spark, sf_small)
    known = lookup.select("location_id")
    rows = trip_records(spark, sf_small)
    for end in ("PULocationID", "DOLocationID"):
        rows = rows.join(F.broadcast(known), rows[end] == known.location_id, "left_semi")
    ranked = jobs.route_rank_monthly(Staging(rows, lookup).route_trips()).select("month", "pick_up", "drop_off", "rank")
    got = deliveries.recovered_history(spark, sf_small)
    assert {tuple(r) for r in got.collect()} == month_by_month_history([tuple(r) for r in ranked.collect()])
    # Every odd file holds a bad id; without those rows nothing is rejected.
    expected = all_rows(history_backfill(spark, odd_accepted_dir))
    assert all_rows(deliveries.recovered_history(spark, odd_dir)) == all_rows(deliveries.recovered_history(spark, odd_accepted_dir)) == expected


def test_stream_keeps_a_true_record_and_parses_only_touched_months(spark, tmp_path, monkeypatch):
    wh = RouteWarehouse.fresh(spark, "t")
    parsed = []
    whole = SL.RawLanding.lines
    monkeypatch.setattr(SL.RawLanding, "lines", lambda self, months=None: parsed.append(months) or whole(self, months))
    months = {"2021-01": {A: 2, B: 1}, "2021-03": {A: 2, B: 1}, "2021-04": {A: 2, B: 1}, "2021-02": {A: 2, B: 1}}

    def land(rows):
        lines_df(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = SL.landing_stream(spark, str(tmp_path / "in"))
        SL.run_monthly_history_stream(spark, stream, wh, lookup_df(spark), str(tmp_path / "out"), str(tmp_path / "checkpoint"))

    for month, counts in months.items():
        land(month_lines(month, counts))
    assert parsed == [[m] for m in months]
    assert {r.month for r in wh.history().collect()} == {"2021-01", "2021-03"} and wh.loaded_months() == sorted(months)
    # More lines of a month arrive, one of them cut off: the month is not loaded any more.
    land([("landing/2021-03/part-1.csv", i + 1, line) for i, line in enumerate([HEADER, "cut off"])])
    assert wh.loaded_months() == ["2021-01", "2021-02", "2021-04"]
    assert {r.month for r in wh.history().collect()} == {"2021-01", "2021-04"}
    corrected = trips_df(spark, month_batch("2021-03", {A: 1, B: 2}))
    assert jobs.continue_history(wh, Staging(corrected, lookup_df(spark))).count() == 2


def test_corrected_delivery_of_a_month_the_stream_rejected_is_loaded(spark, sf_small):
    wh = RouteWarehouse.fresh(spark, "t")
    out = str(wh.location) + "_stream"
    stream = SL.landing_stream(spark, f"{sf_small}/landing_lines.parquet*")
    SL.run_monthly_history_stream(spark, stream, wh, location_lookup(spark, sf_small), out, stream_checkpoint(spark, "h"))
    assert wh.loaded_months() == ["2023-01", "2023-02", "2023-03", "2023-04", "2023-06"]
    good = landing_lines(spark, sf_small).where("file_path like '%/2023-05/%'")
    checked = deliveries.LandedBatches(good).lines.where("reason is not null").select("file_path", "line_number")
    status = deliveries.catch_up_deliveries(
        wh, trip_records(spark, sf_small).limit(0), good.join(checked, ["file_path", "line_number"], "left_anti"), location_lookup(spark, sf_small)
    )
    assert {r.month: r.status for r in status.collect()}["2023-05"] == "loaded"
    assert LedgerEntry("2023-05", "removed") not in wh.ledger()


def test_snapshots_and_months_are_read_back_from_the_history(spark):
    months = {"2021-01": {A: 2, B: 1}, "2021-02": {A: 2, B: 1}, "2021-03": {A: 1, B: 2}, "2021-05": {A: 1, B: 2}}
    wh = RouteWarehouse.fresh(spark, "t")
    trips, at = [r for m, c in months.items() for r in month_batch(m, c)], {}
    for month in months:
        jobs.run_month(wh, trips_df(spark, trips), lookup_df(spark), f"green_tripdata_{month}.csv")
        at[month] = all_rows(wh.snapshot())
    assert at["2021-02"] == []  # no rank changed
    at |= {"2020-12": [], "2021-04": at["2021-03"], "2022-01": at["2021-05"]}
    for month, rows in at.items():
        assert all_rows(history.snapshot_at(wh, month)) == rows
    a, b = {r[1:] for r in all_rows(wh.history_month("2021-01"))}, {r[1:] for r in all_rows(wh.history_month("2021-03"))}
    expected = sorted([("2021-01", *r) for r in a - b] + [("2021-03", *r) for r in b - a])
    assert len(expected) == 4
    for pair in (("2021-01", "2021-03"), ("2021-03", "2021-01")):
        assert all_rows(history.rank_changes_between(wh, *pair)) == expected
    assert all_rows(history.rank_changes_between(wh, "2021-03", "2021-05")) == []
    assert all_rows(history.rank_changes_between(wh, "2021-01", "2021-01")) == []
    assert all_rows(history.rank_changes_between(wh, "2021-01", "2021-02")) == [("2021-01", *r) for r in sorted(a)]
