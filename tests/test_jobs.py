"""Table jobs: monthly runs, reruns, rejection, backfill, continuation and repair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from routewise.operators.lookup import LookupError_
from routewise.operators.staging import DuplicateMonthError, RejectedBatchError, Staging
from routewise.plans import history as H
from routewise.plans import jobs
from routewise.plans.warehouse import RouteWarehouse
from tests.fixtures import (
    EXPECTED_HISTORY,
    LOOKUP_ROWS,
    SIX_MONTHS,
    first_batch,
    lookup_df,
    month_batch,
    six_month_trips,
    trips_df,
)


def hist_set(wh):
    return {tuple(r) for r in wh.history().collect()}


def snap_set(wh):
    return {tuple(r) for r in wh.snapshot().collect()}


def file_names(trips):
    return sorted(r.source_file for r in trips.select("source_file").distinct().collect())


def test_monthly_runs_build_the_golden_history(spark):
    trips = six_month_trips(spark)
    lookup = lookup_df(spark)
    wh = RouteWarehouse.fresh(spark, "t")
    for f in file_names(trips):
        snapshot = jobs.run_month(wh, trips, lookup, f)
        month = f[len("green_tripdata_"):-4]
        assert {tuple(r) for r in snapshot.collect()} == {r[1:] for r in EXPECTED_HISTORY if r[0] == month}
        assert wh.staging().count() == 0
    assert hist_set(wh) == EXPECTED_HISTORY


def test_rerun_changes_nothing_and_empty_result_clears_month(spark):
    trips = six_month_trips(spark)
    lookup = lookup_df(spark)
    wh = RouteWarehouse.fresh(spark, "t")
    for f in file_names(trips)[:3]:
        jobs.run_month(wh, trips, lookup, f)
    before_h, before_s = hist_set(wh), snap_set(wh)
    jobs.run_month(wh, trips, lookup, "green_tripdata_2021-01.csv")
    assert hist_set(wh) == before_h and snap_set(wh) == before_s
    # Reloading December over the stored months makes January's stored rows stale;
    # running January again replaces them.
    jobs.run_month(wh, trips, lookup, "green_tripdata_2020-12.csv")
    jobs.run_month(wh, trips, lookup, "green_tripdata_2021-01.csv")
    assert hist_set(wh) == before_h


def test_old_month_loaded_last_leaves_later_months(spark):
    trips = six_month_trips(spark)
    lookup = lookup_df(spark)
    wh = RouteWarehouse.fresh(spark, "t")
    for f in file_names(trips):
        jobs.run_month(wh, trips, lookup, f)
    jobs.run_month(wh, trips, lookup, "green_tripdata_2020-12.csv")
    assert hist_set(wh) == EXPECTED_HISTORY
    assert snap_set(wh) == {r[1:] for r in EXPECTED_HISTORY if r[0] == "2020-12"}


def test_rejected_or_missing_file_writes_nothing(spark):
    bad = first_batch("green_tripdata_2020-11.csv") + [
        ("green_tripdata_2020-11.csv", 1, None, None, 999, 7, 1.0, 1.0, 0.0)
    ]
    trips = trips_df(spark, bad)
    wh = RouteWarehouse.fresh(spark, "t")
    with pytest.raises(RejectedBatchError, match="999"):
        jobs.run_month(wh, trips, lookup_df(spark), "green_tripdata_2020-11.csv")
    with pytest.raises(jobs.MissingInputError):
        jobs.run_month(wh, trips, lookup_df(spark), "green_tripdata_1999-01.csv")
    assert wh.history().count() == 0 and wh.snapshot().count() == 0


def test_null_id_rejects_batch(spark):
    rows = first_batch() + [("green_tripdata_2020-11.csv", 1, None, None, 74, None, 1.0, 1.0, 0.0)]
    st = Staging(trips_df(spark, rows), lookup_df(spark))
    assert st.stats.collect()[0].accepted is False
    assert st.rows().count() == 0


def test_all_null_counts_or_times_reject(spark):
    rows = [r[:6] + (None,) + r[7:] for r in first_batch()]
    st = Staging(trips_df(spark, rows), lookup_df(spark))
    assert st.stats.collect()[0].accepted is False
    rows = [r[:2] + (None, None) + r[4:] for r in first_batch()]
    st = Staging(trips_df(spark, rows), lookup_df(spark))
    assert st.stats.collect()[0].accepted is False and st.stats.collect()[0].month is None


def test_tied_month_goes_to_earliest(spark):
    rows = month_batch("2020-03", {(74, 75): 2}) + month_batch("2020-02", {(74, 75): 2})
    rows = [("f.csv",) + r[1:] for r in rows]
    st = Staging(trips_df(spark, rows), lookup_df(spark))
    assert st.stats.collect()[0].month == "2020-02"


def test_two_files_one_month_is_an_error(spark):
    rows = first_batch("a.csv") + first_batch("b.csv")
    with pytest.raises(DuplicateMonthError):
        Staging(trips_df(spark, rows), lookup_df(spark))


def test_repeated_lookup_id_is_rejected(spark):
    with pytest.raises(LookupError_):
        Staging(trips_df(spark, first_batch()), lookup_df(spark, LOOKUP_ROWS + [(7, "Queens", "Other", "Boro Zone")]))


def test_backfill_continue_and_repair(spark):
    trips = six_month_trips(spark)
    st = Staging(trips, lookup_df(spark))
    wh = RouteWarehouse.fresh(spark, "t")
    jobs.backfill_history(wh, st)
    assert hist_set(wh) == EXPECTED_HISTORY
    assert snap_set(wh) == {r[1:] for r in EXPECTED_HISTORY if r[0] == "2021-05"}
    # Repair from 2021-01 after corrupting the later months.
    stale = wh.history().where(F.col("month") >= "2021-01").withColumn("rank", F.col("rank") + 5)
    wh.replace_history_months(["2021-01", "2021-03", "2021-05"], stale)
    jobs.repair_history_from(wh, st, "2021-01")
    assert hist_set(wh) == EXPECTED_HISTORY
    # Continue: store the first two months, then add the rest.
    wh2 = RouteWarehouse.fresh(spark, "t")
    early = Staging(trips.where(F.col("source_file") <= "green_tripdata_2020-12.csv"), lookup_df(spark))
    jobs.backfill_history(wh2, early)
    new = jobs.continue_history(wh2, st)
    assert {tuple(r) for r in new.collect()} == {r for r in EXPECTED_HISTORY if r[0] >= "2021-01"}
    assert hist_set(wh2) == EXPECTED_HISTORY


def test_continuing_again_or_month_by_month_equals_the_backfill(spark):
    trips = six_month_trips(spark)
    steady = [r for month in ("2021-06", "2021-07") for r in month_batch(month, SIX_MONTHS["2021-05"])]
    trips = trips.union(trips_df(spark, steady))  # June changes no rank, so it stores no row
    st = Staging(trips, lookup_df(spark))
    whole = {tuple(r) for r in jobs.backfill_history(None, st).collect()}
    assert "2021-06" not in {r[0] for r in whole} and "2021-07" in {r[0] for r in whole}
    wh = RouteWarehouse.fresh(spark, "t")
    files = file_names(trips)
    for f in [*files[:3], files[4], *files[5:]]:  # the fourth month comes late, into a gap
        jobs.continue_history(wh, Staging(trips.where(F.col("source_file") == f), lookup_df(spark)))
    jobs.continue_history(wh, st)
    assert hist_set(wh) - whole == set() and {r[0] for r in whole} == {r[0] for r in hist_set(wh)}
    before, snapshot = sorted(map(tuple, wh.history().collect())), snap_set(wh)
    assert jobs.continue_history(wh, st).count() == 0
    assert sorted(map(tuple, wh.history().collect())) == before and snap_set(wh) == snapshot


def test_failed_write_keeps_the_old_months(spark):
    wh = RouteWarehouse.fresh(spark, "t")
    ddl = "month STRING, pick_up STRING, drop_off STRING, rank INT"
    old = [("2020-01", "a", "b", 1), ("2020-02", "a", "b", 2)]
    wh.append_history(spark.createDataFrame(old, ddl))
    too_long = spark.createDataFrame([("2020-01", "x" * 51, "b", 1)], ddl)
    with pytest.raises(Exception):
        wh.replace_history_months(["2020-01", "2020-02"], too_long)
    assert hist_set(wh) == set(old)


def test_rejected_batch_carries_every_bad_id(spark):
    name = "green_tripdata_2020-11.csv"
    bad = [(name, 1, None, None, 1000 + i, 7, 1.0, 1.0, 0.0) for i in range(60)]
    wh = RouteWarehouse.fresh(spark, "t")
    with pytest.raises(RejectedBatchError, match="60 bad ids") as error:
        jobs.run_month(wh, trips_df(spark, first_batch(name) + bad), lookup_df(spark), name)
    assert {r.id for r in error.value.rows.collect()} == {str(1000 + i) for i in range(60)}


def test_dedupe_and_bound_month_parameter(spark):
    wh = RouteWarehouse.fresh(spark, "t")
    rows = [("2018-12", "a", "b", 1), ("2018-12", "a", "b", 1), ("2018-12", "a ", "b", 1), ("2018-11", "a", "b", 1)]
    wh.append_history(spark.createDataFrame(rows, "month STRING, pick_up STRING, drop_off STRING, rank INT"))
    out = H.dedupe_history(wh)
    assert sorted(tuple(r) for r in out.collect()) == sorted(set(rows))
    assert H.history_for_month(wh, "2018-12").count() == 2
    assert H.history_for_month(wh, "2018-12' OR '1'='1").count() == 0
    assert H.history_for_month(wh, "nonsense").count() == 0


def test_lookup_reload_checks_lengths(spark):
    wh = RouteWarehouse.fresh(spark, "t")
    assert H.reload_location_lookup(wh, lookup_df(spark)).count() == len(LOOKUP_ROWS)
    too_long = LOOKUP_ROWS + [(300, "Queens", "x" * 46, "Boro Zone")]
    with pytest.raises(LookupError_):
        H.reload_location_lookup(wh, lookup_df(spark, too_long))
    assert wh.lookup().count() == len(LOOKUP_ROWS)


def test_varchar_limit_fails_the_write(spark):
    wh = RouteWarehouse.fresh(spark, "t")
    rows = spark.createDataFrame([("2020-01", "x" * 51, "b", 1)], "month STRING, pick_up STRING, drop_off STRING, rank INT")
    with pytest.raises(Exception):
        wh.replace_history_month("2020-01", rows)


def test_rejected_batches_name_their_bad_ids(spark, sf_small):
    from routewise.plans import reports as P

    got = P.rejected_batches(spark, sf_small).collect()
    unmatched = P.unmatched_location_ids(spark, sf_small).collect()
    bad_files = {r.source_file for r in unmatched}
    assert {r.source_file for r in got} == bad_files
    for r in got:
        ids = {"null" if u.location_id is None else str(u.location_id) for u in unmatched if u.source_file == r.source_file}
        assert set(r.bad_ids) == ids and "bad zone ids" in r.reason
