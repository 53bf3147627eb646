"""History recursion: golden six months, a brute-force model, and seeded continuation."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from routewise.operators.history import history_changes, month_changes
from routewise.operators.ranking import route_rank_monthly
from routewise.operators.staging import Staging
from routewise.plans import reports as P
from routewise.sources.tables import prior_history
from tests.fixtures import (
    EXPECTED_FULL,
    EXPECTED_HISTORY,
    first_batch,
    lookup_df,
    month_by_month_history,
    six_month_trips,
    trips_df,
)


def as_set(df):
    return {tuple(r) for r in df.select("month", "pick_up", "drop_off", "rank").collect()}


def test_first_batch_staging(spark):
    st = Staging(trips_df(spark, first_batch()), lookup_df(spark))
    rows = sorted(tuple(r) for r in st.rows().collect())
    assert rows == sorted(
        [
            ("2020-11", "East Harlem North", "East Harlem South", 1),
            ("2020-11", "East Harlem North", "East Harlem South", 2),
            ("2020-11", "East Harlem North", "East Harlem South", 1),
            ("2020-11", "Central Harlem", "East Harlem North", 5),
            ("2020-11", "Central Harlem", "East Harlem North", 0),
            ("2020-11", "Corona", "Astoria", 1),
            ("2020-11", "Corona", "Astoria", 2),
            ("2020-11", "NV", "NA", 1),
        ]
    )
    stats = st.stats.collect()[0]
    assert stats.month == "2020-11" and stats.previous_month == "2020-10"
    assert abs(stats.passenger_mean - 11 / 6) < 1e-12 and stats.fill_value == 1


def test_golden_six_months(spark):
    st = Staging(six_month_trips(spark), lookup_df(spark))
    ranked = route_rank_monthly(st.route_trips())
    assert as_set(history_changes(ranked)) == EXPECTED_HISTORY
    assert as_set(history_changes(ranked, baseline="full")) == EXPECTED_FULL


def test_closed_form_equals_month_by_month_model(spark, sf_small):
    ranked = P.route_rank_monthly(spark, sf_small)
    rows = [tuple(r) for r in ranked.select("month", "pick_up", "drop_off", "rank").collect()]
    assert as_set(history_changes(ranked)) == month_by_month_history(rows)


def test_closed_form_on_every_short_pattern(spark):
    """All 3^6 patterns of {absent, rank 1, rank 2} over six consecutive months, plus a gap."""
    months = ["2020-01", "2020-02", "2020-03", "2020-04", "2020-06", "2020-07"]
    rows = []
    for n, pattern in enumerate(itertools.product([None, 1, 2], repeat=len(months))):
        for month, rank in zip(months, pattern):
            if rank is not None:
                rows.append((month, f"z{n}", "x", rank))
    ranked = spark.createDataFrame(rows, "month STRING, pick_up STRING, drop_off STRING, rank INT")
    assert as_set(history_changes(ranked)) == month_by_month_history(rows)


def test_seeded_continuation_equals_model(spark, sf_small):
    seed = prior_history(spark, sf_small)
    ranked = P.route_rank_monthly(spark, sf_small)
    rows = [tuple(r) for r in ranked.select("month", "pick_up", "drop_off", "rank").collect()]
    seed_rows = {tuple(r) for r in seed.collect()}
    expected = month_by_month_history(rows, seed_rows)
    assert as_set(history_changes(ranked, seed=seed.where(F.col("month") == "2018-12"))) == expected


def test_single_month_changes_match_closed_form(spark):
    st = Staging(six_month_trips(spark), lookup_df(spark))
    ranked = route_rank_monthly(st.route_trips())
    full = history_changes(ranked)
    jan = month_changes(ranked.where(F.col("month") == "2021-01"), full.where(F.col("month") == "2020-12"))
    assert as_set(jan) == {r for r in EXPECTED_HISTORY if r[0] == "2021-01"}


def test_anti_join_equals_union_and_window_count(spark, sf_small):
    """One month's changes equal: union of this ranking and last month's stored rows
    (distinct), count rows per (route, rank) over the whole union, keep this month's
    rows with count 1."""
    from pyspark.sql import Window

    ranked = P.route_rank_monthly(spark, sf_small).select("month", "pick_up", "drop_off", "rank").cache()
    stored = history_changes(ranked).cache()
    months = sorted(r.month for r in ranked.select("month").distinct().collect())
    for prev, cur in zip(months, months[1:]):
        if int(cur[:4]) * 12 + int(cur[5:7]) - (int(prev[:4]) * 12 + int(prev[5:7])) != 1:
            continue
        r_cur = ranked.where(F.col("month") == cur)
        h_prev = stored.where(F.col("month") == prev)
        union = r_cur.unionByName(h_prev).distinct()
        n = F.count(F.lit(1)).over(Window.partitionBy("pick_up", "drop_off", "rank"))
        spelled = union.withColumn("n", n).where((F.col("n") == 1) & (F.col("month") == cur)).drop("n")
        assert as_set(spelled) == as_set(month_changes(r_cur, h_prev))
        assert as_set(spelled) == as_set(stored.where(F.col("month") == cur))


def test_routes_are_directed_and_same_zone_routes_count(spark):
    from tests.fixtures import month_batch

    rows = month_batch("2020-06", {(74, 75): 3, (75, 74): 2, (74, 74): 1})
    st = Staging(trips_df(spark, rows), lookup_df(spark))
    got = {(r.pick_up, r.drop_off): r.trips for r in st.route_trips().collect()}
    assert got == {
        ("East Harlem North", "East Harlem South"): 3,
        ("East Harlem South", "East Harlem North"): 2,
        ("East Harlem North", "East Harlem North"): 1,
    }


def test_closed_form_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st_

    months = ["2019-11", "2019-12", "2020-01", "2020-02", "2020-04", "2020-05"]
    cell = st_.one_of(st_.none(), st_.integers(min_value=1, max_value=3))

    @settings(max_examples=12, deadline=None)
    @given(st_.lists(st_.lists(cell, min_size=len(months), max_size=len(months)), min_size=1, max_size=4))
    def check(patterns):
        rows = [
            (m, f"r{i}", "x", rank)
            for i, pattern in enumerate(patterns)
            for m, rank in zip(months, pattern)
            if rank is not None
        ]
        if not rows:
            return
        ranked = spark.createDataFrame(rows, "month STRING, pick_up STRING, drop_off STRING, rank INT")
        assert as_set(history_changes(ranked)) == month_by_month_history(rows)

    check()
