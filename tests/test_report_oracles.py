"""Every staged-trip report equals its reference SQL run in DuckDB.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from routewise.operators import report_sql as S
from routewise.plans import reports as P
from tests.conftest import assert_same_rows, duck

CASES = [
    (P.stage_trips, S.STAGE_TRIPS),
    (P.batch_month_stats, S.BATCH_MONTH_STATS),
    (P.route_trip_counts, S.ROUTE_TRIP_COUNTS),
    (P.route_rank_monthly, S.ROUTE_RANK_MONTHLY),
    (P.current_full_leaderboard, S.CURRENT_FULL_LEADERBOARD),
    (P.route_trip_stats, S.ROUTE_TRIP_STATS),
    (P.route_passenger_ranks, S.ROUTE_PASSENGER_RANKS),
    (P.borough_flow_matrix, S.BOROUGH_FLOW_MATRIX),
    (P.zone_pickup_dropoff_balance, S.ZONE_PICKUP_DROPOFF_BALANCE),
    (P.service_zone_share, S.SERVICE_ZONE_SHARE),
    (P.destination_rank_monthly, S.DESTINATION_RANK_MONTHLY),
    (P.top_destinations_per_zone, S.TOP_DESTINATIONS_PER_ZONE),
    (P.borough_route_ranks, S.BOROUGH_ROUTE_RANKS),
    (P.yearly_route_ranks, S.YEARLY_ROUTE_RANKS),
    (P.daily_route_ranks, S.DAILY_ROUTE_RANKS),
    (P.hourly_demand_profile, S.HOURLY_DEMAND_PROFILE),
    (P.route_trip_durations, S.ROUTE_TRIP_DURATIONS),
    (P.route_reciprocity, S.ROUTE_RECIPROCITY),
    (P.route_rank_movement, S.ROUTE_RANK_MOVEMENT),
    (P.route_trip_growth, S.ROUTE_TRIP_GROWTH),
    (P.new_and_dropped_routes, S.NEW_AND_DROPPED_ROUTES),
    (P.route_top10_tenure, S.ROUTE_TOP10_TENURE),
    (P.route_concentration, S.ROUTE_CONCENTRATION),
    (P.unmatched_location_ids, S.UNMATCHED_LOCATION_IDS),
    (P.lookup_audit, S.LOOKUP_AUDIT),
    (P.batch_quality_report, S.BATCH_QUALITY_REPORT),
    (P.monthly_summary, S.MONTHLY_SUMMARY),
    (P.busiest_moment_daily, S.BUSIEST_MOMENT_DAILY),
    (P.route_rank_periods, S.ROUTE_RANK_PERIODS),
    (P.next_fare_wait, S.NEXT_FARE_WAIT),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_small(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), duck(sf_small, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_odd(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck(odd_dir, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_odd_accepted(spark, odd_accepted_dir, query, sql):
    assert_same_rows(query(spark, odd_accepted_dir), duck(odd_accepted_dir, sql))
