"""Reports bound to a folder of trip tables: ``f(spark, folder) -> DataFrame``.

Each function reads ``trip_records`` (and ``location_lookup`` where names are
needed) from ``folder``, stages them, and returns the report lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import approx as A
from routewise.operators import reports as R
from routewise.functions.cleaning import null_if_nan, truncate_to_int
from routewise.operators.drift import delivery_drift as drift_of
from routewise.operators.fares import next_fare_waits
from routewise.operators.flow import zone_flow_rank as flow_rank
from routewise.operators.forecast import route_demand_forecast as demand_forecast
from routewise.operators.imputation import predict_passengers, train_passenger_model
from routewise.operators.lookup import resolve_zone_ids
from routewise.operators.history import history_changes
from routewise.operators.occupancy import busiest_moments
from routewise.operators.periods import route_rank_periods as rank_periods
from routewise.operators.plausibility import implausible_trips as find_implausible
from routewise.operators.ranking import latest_leaderboard, route_rank_monthly as rank_routes
from routewise.operators.staging import Staging, batch_month_stats as stats_of
from routewise.sources.tables import location_lookup, trip_records


def trip_staging(spark: SparkSession, folder: str) -> Staging:
    """Staging of every delivery file in ``folder`` (one scan, cached summary)."""
    return Staging(trip_records(spark, folder), location_lookup(spark, folder))


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows of every accepted delivery, written to a new staging table and read back.

    Columns: month, pick_up, drop_off, passenger_count.
    """
    from routewise.plans.jobs import stage_batches
    from routewise.plans.warehouse import RouteWarehouse

    return stage_batches(RouteWarehouse.fresh(spark, "staging"), trip_staging(spark, folder))


def batch_month_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats_of(trip_records(spark, folder))


def route_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return trip_staging(spark, folder).route_trips()


def route_rank_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return rank_routes(trip_staging(spark, folder).route_trips())


def current_full_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return latest_leaderboard(rank_routes(trip_staging(spark, folder).route_trips()))


def route_trip_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_trip_stats(trip_staging(spark, folder))


def route_passenger_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_passenger_ranks(trip_staging(spark, folder))


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return R.borough_flow_matrix(trip_staging(spark, folder), location_lookup(spark, folder))


def zone_pickup_dropoff_balance(spark: SparkSession, folder: str) -> DataFrame:
    return R.zone_pickup_dropoff_balance(trip_staging(spark, folder).route_trips())


def service_zone_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.service_zone_share(trip_staging(spark, folder), location_lookup(spark, folder))


def destination_rank_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return R.destination_rank_monthly(trip_staging(spark, folder).route_trips())


def top_destinations_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_destinations_per_zone(trip_staging(spark, folder).route_trips())


def borough_route_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return R.borough_route_ranks(trip_staging(spark, folder).route_trips(), location_lookup(spark, folder))


def yearly_route_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return R.yearly_route_ranks(trip_staging(spark, folder).route_trips())


def daily_route_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_route_ranks(trip_staging(spark, folder))


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_demand_profile(trip_staging(spark, folder))


def route_trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_trip_durations(trip_staging(spark, folder))


def route_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_reciprocity(trip_staging(spark, folder).route_trips())


def route_rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_rank_movement(rank_routes(trip_staging(spark, folder).route_trips()))


def new_and_dropped_routes(spark: SparkSession, folder: str) -> DataFrame:
    st = trip_staging(spark, folder)
    return R.new_and_dropped_routes(st.route_trips(), st)


def route_top10_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_top10_tenure(rank_routes(trip_staging(spark, folder).route_trips()))


def route_trip_growth(spark: SparkSession, folder: str) -> DataFrame:
    st = trip_staging(spark, folder)
    return R.route_trip_growth(st.route_trips(), st)


def route_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_concentration(rank_routes(trip_staging(spark, folder).route_trips()))


def history_change_volume(spark: SparkSession, folder: str) -> DataFrame:
    st = trip_staging(spark, folder)
    return R.history_change_volume(rank_routes(st.route_trips()), st)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_summary(trip_staging(spark, folder))


def unmatched_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    return R.unmatched_location_ids(trip_staging(spark, folder))


def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    trips = trip_records(spark, folder)
    return R.batch_quality_report(Staging(trips, location_lookup(spark, folder)), trips)


def lookup_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.lookup_audit(location_lookup(spark, folder))


def history_backfill_full_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """History where each month is compared with the full ranking of the month before."""
    ranked = rank_routes(trip_staging(spark, folder).route_trips())
    return history_changes(ranked, baseline="full")


def history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored-baseline history of every accepted month, computed without writing."""
    return history_changes(rank_routes(trip_staging(spark, folder).route_trips()))


def approx_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count-min estimates per route and month, sketched from the staging summary cells."""
    return A.count_min_route_counts(trip_staging(spark, folder).cells(), weight="trips")


def approx_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_routes(trip_staging(spark, folder).route_trips())


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_routes(trip_staging(spark, folder).rows())


def approx_destinations_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_destinations_per_zone(trip_staging(spark, folder).rows())


def approx_trip_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distance_quantiles(trip_staging(spark, folder).rows("trip_distance"))


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    return flow_rank(trip_staging(spark, folder).route_trips())


def route_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's trips and rank per route from the trend of its whole history."""
    st = trip_staging(spark, folder)
    months = [r.month for r in st.accepted().select("month").collect()]
    return demand_forecast(st.route_trips(), months)


def passenger_count_model_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose missing passenger counts are drawn from those of similar trips.

    Columns: ``month, pick_up, drop_off, passenger_count, imputed``.
    """
    st = trip_staging(spark, folder)
    trips = st.accepted_trips()
    named = resolve_zone_ids(predict_passengers(trips, train_passenger_model(trips)), st.names, how="inner")
    known = truncate_to_int(null_if_nan(F.col("passenger_count")))
    return named.select(
        "month",
        "pick_up",
        "drop_off",
        F.coalesce(known, F.col("predicted_passengers")).alias("passenger_count"),
        known.isNull().alias("imputed"),
    )


def busiest_moment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the most trips under way at one moment and when that was first reached."""
    return busiest_moments(trip_records(spark, folder), "lpep_pickup_datetime", "lpep_dropoff_datetime")


def route_rank_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of months in which a route keeps its rank."""
    return rank_periods(rank_routes(trip_staging(spark, folder).route_trips()))


def implausible_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trips whose distance, duration or fare does not fit their route, with reasons and score."""
    times = "lpep_pickup_datetime", "lpep_dropoff_datetime"
    trips = trip_staging(spark, folder).rows("source_file", *times, "trip_distance", "fare_amount")
    seconds = F.timestamp_diff("SECOND", *map(F.col, times))
    return find_implausible(trips.drop("passenger_count").withColumn("duration_s", seconds))


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file and column, how far its values moved from those of the file before."""
    return drift_of(trip_records(spark, folder))


def next_fare_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination and hour of day, how long drivers wait there for the next pick-up."""
    times = "lpep_pickup_datetime", "lpep_dropoff_datetime"
    return next_fare_waits(trip_staging(spark, folder).rows(*times), *times)


def rejected_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery the staging rules reject, with the reasons and the bad zone ids found."""
    st = trip_staging(spark, folder)
    bad_ids = (
        R.unmatched_location_ids(st)
        .groupBy(F.col("source_file").alias("batch"))
        .agg(F.array_sort(F.collect_set(F.coalesce(F.col("location_id").cast("string"), F.lit("null")))).alias("bad_ids"))
    )
    return st.rejected().join(bad_ids, "batch", "left").select(
        F.col("batch").alias("source_file"), "month", "reason", F.coalesce("bad_ids", F.array().cast("array<string>")).alias("bad_ids")
    )
