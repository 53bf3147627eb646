"""Route, zone and borough reports over staged trips.

Every report starts from :class:`~routewise.operators.staging.Staging`:
route-level reports use its compact summary cells (already aggregated per
batch, month and id pair), other grains (day, hour, duration) aggregate the
staged rows with map-side partial aggregation. Windows run on aggregated rows
only, with partitions bounded by the zone count or the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.functions.months import month_index
from routewise.operators.history import history_changes
from routewise.operators.lookup import zone_name_attributes
from routewise.operators.ranking import rank_by, route_rank_monthly
from routewise.operators.staging import DROPOFF, PICKUP, Staging

ROUTE = ["pick_up", "drop_off"]


def route_trip_stats(st: Staging) -> DataFrame:
    """Per route and month: trips, longest and shortest distance, mean tip."""
    return (
        st.cells()
        .groupBy("month", *ROUTE)
        .agg(
            F.sum("trips").alias("trips"),
            F.max("dist_max").alias("longest_miles"),
            F.min("dist_min").alias("shortest_miles"),
            (F.sum("tip_sum") / F.sum("tip_n")).alias("avg_tip"),
        )
    )


def route_passenger_ranks(st: Staging) -> DataFrame:
    """Routes ranked per month by passengers carried (filled counts)."""
    agg = (
        st.cells()
        .groupBy("month", *ROUTE)
        .agg(F.sum("passengers").alias("passengers"), F.sum("trips").alias("trips"))
    )
    return rank_by(agg, ["month"], "passengers").select(
        "month", *ROUTE, "passengers", "trips", "rank"
    )


def borough_flow_matrix(st: Staging, lookup: DataFrame) -> DataFrame:
    """Trips and passengers between boroughs per month (each id maps to its own borough)."""
    boroughs = F.broadcast(lookup.select("location_id", "borough"))
    fb = boroughs.select(F.col("location_id").alias("pu_id"), F.col("borough").alias("from_borough"))
    tb = boroughs.select(F.col("location_id").alias("do_id"), F.col("borough").alias("to_borough"))
    return (
        st.cells()
        .join(fb, "pu_id")
        .join(tb, "do_id")
        .groupBy("month", "from_borough", "to_borough")
        .agg(F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"))
    )


def zone_pickup_dropoff_balance(route_trips: DataFrame) -> DataFrame:
    """Per zone and month: trips starting and ending there and the net inflow."""
    ends = route_trips.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.col("pick_up").alias("zone"), F.col("trips").alias("pu"), F.lit(0).cast("long").alias("do")),
                F.struct(F.col("drop_off").alias("zone"), F.lit(0).cast("long").alias("pu"), F.col("trips").alias("do")),
            )
        ).alias("e"),
    )
    return (
        ends.groupBy("month", F.col("e.zone").alias("zone"))
        .agg(F.sum("e.pu").alias("pickups"), F.sum("e.do").alias("dropoffs"))
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )


def service_zone_share(st: Staging, lookup: DataFrame) -> DataFrame:
    """Share of each month's trips starting in each service area."""
    sz = F.broadcast(lookup.select(F.col("location_id").alias("pu_id"), "service_zone"))
    agg = st.cells().join(sz, "pu_id").groupBy("month", "service_zone").agg(F.sum("trips").alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return agg.withColumn("share", F.col("trips") / month_total)


def destination_rank_monthly(route_trips: DataFrame) -> DataFrame:
    """Drop-off zones ranked each month by trips arriving there."""
    agg = route_trips.groupBy("month", "drop_off").agg(
        F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("origins")
    )
    return rank_by(agg, ["month"], "trips").select("month", "drop_off", "trips", "origins", "rank")


def top_destinations_per_zone(route_trips: DataFrame, k: int = 5) -> DataFrame:
    """For each pick-up zone and month, destinations of rank at most ``k`` (ties kept)."""
    ranked = rank_by(route_trips, ["month", "pick_up"], "trips", "dest_rank")
    return ranked.where(F.col("dest_rank") <= k).select("month", *ROUTE, "trips", "dest_rank")


def borough_route_ranks(route_trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Routes ranked per month within the borough their pick-up zone lies in."""
    attrs = F.broadcast(
        zone_name_attributes(lookup).select(F.col("zone").alias("pick_up"), F.col("borough").alias("from_borough"))
    )
    joined = route_trips.join(attrs, "pick_up", "left")
    return rank_by(joined, ["month", "from_borough"], "trips").select(
        "month", "from_borough", *ROUTE, "trips", "rank"
    )


def yearly_route_ranks(route_trips: DataFrame) -> DataFrame:
    """Routes ranked by trips over each year of batch months."""
    agg = route_trips.groupBy(F.substring("month", 1, 4).cast("int").alias("year"), *ROUTE).agg(
        F.sum("trips").alias("trips")
    )
    return rank_by(agg, ["year"], "trips").select("year", *ROUTE, "trips", "rank")


def daily_route_ranks(st: Staging) -> DataFrame:
    """Routes ranked by trips on each calendar day of their own pick-up time."""
    agg = (
        st.rows(PICKUP)
        .where(F.col(PICKUP).isNotNull())
        .groupBy(F.to_date(PICKUP).alias("day"), *ROUTE)
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return rank_by(agg, ["day"], "trips").select("day", *ROUTE, "trips", "rank")


def hourly_demand_profile(st: Staging) -> DataFrame:
    """Trips by pick-up zone, weekday (1 Monday .. 7 Sunday) and hour of pick-up."""
    return (
        st.rows(PICKUP)
        .where(F.col(PICKUP).isNotNull())
        .groupBy(
            "pick_up",
            (F.weekday(PICKUP) + 1).alias("weekday"),
            F.hour(PICKUP).alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def route_trip_durations(st: Staging) -> DataFrame:
    """Per route and month: count, longest, shortest and lower-median trip time in seconds.

    The lower median is ``percentile_disc(0.5)``, an exact aggregate whose
    state holds one counter per distinct duration, not one entry per trip.
    """
    duration = F.timestamp_diff("SECOND", F.col(PICKUP), F.col(DROPOFF))
    return (
        st.rows(PICKUP, DROPOFF)
        .where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())
        .withColumn("duration", duration)
        .groupBy("month", *ROUTE)
        .agg(
            F.count(F.lit(1)).alias("timed_trips"),
            F.max("duration").alias("longest_s"),
            F.min("duration").alias("shortest_s"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration)").cast("long").alias("median_s"),
        )
    )


def route_reciprocity(route_trips: DataFrame) -> DataFrame:
    """Each unordered pair of distinct zones with trips both ways per month."""
    a = F.least("pick_up", "drop_off")
    b = F.greatest("pick_up", "drop_off")
    return (
        route_trips.where(F.col("pick_up") != F.col("drop_off"))
        .groupBy("month", a.alias("zone_a"), b.alias("zone_b"))
        .agg(
            F.sum(F.when(F.col("pick_up") == a, F.col("trips")).otherwise(0)).alias("a_to_b"),
            F.sum(F.when(F.col("pick_up") == b, F.col("trips")).otherwise(0)).alias("b_to_a"),
        )
        .withColumn("imbalance", F.col("a_to_b") - F.col("b_to_a"))
    )


def _with_index(df: DataFrame) -> DataFrame:
    return df.withColumn("_idx", month_index(F.col("month")))


def accepted_month_index(st: Staging) -> DataFrame:
    """Month indexes of accepted batches (at most one row per calendar month)."""
    return st.accepted().select(month_index(F.col("month")).alias("_acc_idx")).distinct()


def route_rank_movement(ranked: DataFrame) -> DataFrame:
    """Each route's rank, its rank the calendar month before, and the move."""
    w = Window.partitionBy(*ROUTE).orderBy("_idx")
    r = _with_index(ranked)
    prev_idx = F.lag("_idx").over(w)
    prev_rank = F.lag("rank").over(w)
    r = r.withColumn("prev_rank", F.when(prev_idx == F.col("_idx") - 1, prev_rank))
    return r.select(
        "month", *ROUTE, "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("movement")
    )


def new_and_dropped_routes(route_trips: DataFrame, st: Staging) -> DataFrame:
    """Routes that appear in, or vanish from, a month compared with the month before.

    Only months whose previous calendar month is an accepted batch month count.
    """
    acc = F.broadcast(accepted_month_index(st))
    r = _with_index(route_trips.select("month", *ROUTE))
    w = Window.partitionBy(*ROUTE).orderBy("_idx")
    r = r.withColumn("_prev", F.lag("_idx").over(w)).withColumn("_next", F.lead("_idx").over(w))
    new = (
        r.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_idx") - 1))
        .join(acc, F.col("_acc_idx") == F.col("_idx") - 1)
        .select("month", *ROUTE, F.lit("new").alias("status"))
    )
    dropped_idx = F.col("_idx") + 1
    dropped = (
        r.where(F.col("_next").isNull() | (F.col("_next") != dropped_idx))
        .join(acc, F.col("_acc_idx") == dropped_idx)
        .select(
            F.format_string("%04d-%02d", F.floor((F.col("_acc_idx") - 1) / 12), (F.col("_acc_idx") - 1) % 12 + 1).alias("month"),
            *ROUTE,
            F.lit("dropped").alias("status"),
        )
    )
    return new.unionByName(dropped)


def route_top10_tenure(ranked: DataFrame, top: int = 10) -> DataFrame:
    """How long each route stayed among the ``top`` ranks (ties may admit more)."""
    r = _with_index(ranked.where(F.col("rank") <= top))
    w = Window.partitionBy(*ROUTE).orderBy("_idx")
    r = r.withColumn("_island", F.col("_idx") - F.row_number().over(w))
    streaks = r.groupBy(*ROUTE, "_island").agg(
        F.count(F.lit(1)).alias("streak"),
        F.count(F.lit(1)).alias("months"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
    )
    return streaks.groupBy(*ROUTE).agg(
        F.sum("months").alias("months_top10"),
        F.min("first").alias("first_month"),
        F.max("last").alias("last_month"),
        F.max("streak").cast("int").alias("longest_streak"),
    )


def route_trip_growth(route_trips: DataFrame, st: Staging) -> DataFrame:
    """Month-over-month change in trips per route.

    ``prev_trips`` is 0 when the previous calendar month is accepted but lacks
    the route, and null when that month has no accepted batch.
    """
    acc = F.broadcast(accepted_month_index(st))
    r = _with_index(route_trips)
    w = Window.partitionBy(*ROUTE).orderBy("_idx")
    r = r.withColumn("_prev_idx", F.lag("_idx").over(w)).withColumn("_prev_trips", F.lag("trips").over(w))
    r = r.join(acc, F.col("_acc_idx") == F.col("_idx") - 1, "left")
    prev = (
        F.when(F.col("_prev_idx") == F.col("_idx") - 1, F.col("_prev_trips"))
        .when(F.col("_acc_idx").isNotNull(), F.lit(0))
        .cast("long")
    )
    r = r.withColumn("prev_trips", prev).withColumn("change", F.col("trips") - F.col("prev_trips"))
    growth = F.when(F.col("prev_trips") != 0, F.col("change") / F.col("prev_trips"))
    return r.select("month", *ROUTE, "trips", "prev_trips", "change", growth.alias("growth"))


def route_concentration(ranked: DataFrame, top: int = 10) -> DataFrame:
    """Per month: routes, trips, share of the top ranks, and routes holding half the trips."""
    w_month = Window.partitionBy("month")
    w_order = w_month.orderBy(F.col("trips").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = (
        ranked.withColumn("_total", F.sum("trips").over(w_month))
        .withColumn("_cum", F.sum("trips").over(w_order))
        .withColumn("_k", F.row_number().over(w_month.orderBy(F.col("trips").desc())))
    )
    return r.groupBy("month").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("trips").alias("trips"),
        (F.sum(F.when(F.col("rank") <= top, F.col("trips")).otherwise(0)) / F.sum("trips")).alias("top10_share"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("_k"))).cast("long").alias("routes_for_half"),
    )


def history_change_volume(ranked: DataFrame, st: Staging) -> DataFrame:
    """Per accepted month: ranked routes, stored changes, full-baseline changes."""
    stored = history_changes(ranked).groupBy("month").agg(F.count(F.lit(1)).alias("stored_rows"))
    full = history_changes(ranked, baseline="full").groupBy("month").agg(F.count(F.lit(1)).alias("full_rows"))
    counts = ranked.groupBy("month").agg(F.count(F.lit(1)).alias("ranked_routes"))
    months = st.accepted().select("month")
    acc = F.broadcast(accepted_month_index(st))
    out = (
        months.join(counts, "month", "left")
        .join(stored, "month", "left")
        .join(full, "month", "left")
        .withColumn("_idx", month_index(F.col("month")))
        .join(acc, F.col("_acc_idx") == F.col("_idx") - 1, "left")
    )
    return out.select(
        "month",
        F.coalesce("ranked_routes", F.lit(0)).alias("ranked_routes"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.coalesce("full_rows", F.lit(0)).alias("full_rows"),
        F.col("_acc_idx").isNotNull().alias("compared"),
    )


def monthly_summary(st: Staging) -> DataFrame:
    """One line per batch month: trips, passengers, routes, zones, rejected files."""
    cells = st.cells()
    routes = cells.groupBy("month", *ROUTE).agg(F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"))
    zones = (
        routes.select("month", F.explode(F.array("pick_up", "drop_off")).alias("zone"))
        .groupBy("month")
        .agg(F.count_distinct("zone").alias("zones"))
    )
    per_month = (
        routes.groupBy("month")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("passengers").alias("passengers"),
            F.count(F.lit(1)).alias("routes"),
        )
        .join(zones, "month")
    )
    files = (
        st.stats.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum(F.when(~F.col("accepted"), 1).otherwise(0)).cast("long").alias("rejected_files"))
    )
    out = files.join(per_month, "month", "left")
    return out.select(
        "month",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("passengers", F.lit(0)).cast("long").alias("passengers"),
        F.coalesce("routes", F.lit(0)).cast("long").alias("routes"),
        F.coalesce("zones", F.lit(0)).cast("long").alias("zones"),
        (F.col("passengers") / F.col("trips")).alias("avg_passengers"),
        "rejected_files",
    )


def unmatched_location_ids(st: Staging) -> DataFrame:
    """Zone ids the lookup cannot resolve, per file and role, with their trip counts."""
    s = st.summary
    pu = s.where(F.col("pick_up").isNull()).select(
        "batch", F.lit("pick_up").alias("role"), F.col("pu_id").alias("location_id"), "trips"
    )
    do = s.where(F.col("drop_off").isNull()).select(
        "batch", F.lit("drop_off").alias("role"), F.col("do_id").alias("location_id"), "trips"
    )
    return (
        pu.unionByName(do)
        .groupBy(F.col("batch").alias("source_file"), "role", "location_id")
        .agg(F.sum("trips").alias("trips"))
    )


def repeated_rows_per_batch(trips: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Rows minus distinct rows per batch, all columns compared with nulls equal.

    Rows are counted by two independent 64-bit hashes of all columns, so a task holds two numbers for each
    distinct row instead of the row. Among ten billion rows, two that differ are taken for one with a chance of
    less than one in 10^18. Identical rows collapse before the shuffle, so a batch made mostly of copies does not skew it.
    """
    cells = [x for c in trips.columns for x in (F.isnull(c), F.col(c))]  # a hash passes over nulls
    counted = trips.groupBy(
        F.col(batch_col).alias("batch"), F.xxhash64(*cells).alias("hash"), F.xxhash64(F.lit(1), *reversed(cells)).alias("other_hash")
    ).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy("batch").agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))


def batch_quality_report(st: Staging, trips: DataFrame, batch_col: str = "source_file") -> DataFrame:
    """Per delivery: month, stray and missing times, missing counts, bad ids, copies, acceptance."""
    rep = repeated_rows_per_batch(trips, batch_col)
    return st.stats.join(rep, "batch", "left").select(
        F.col("batch").alias(batch_col),
        "rows",
        "month",
        "null_pickups",
        "other_month_pickups",
        "null_passengers",
        "passenger_mean",
        "bad_id_rows",
        F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows"),
        "accepted",
    )


def lookup_audit(lookup: DataFrame, max_chars: int = 45) -> DataFrame:
    """Zone names shared by several ids, their boroughs and their length."""
    return lookup.groupBy("zone").agg(
        F.array_sort(F.collect_list("location_id")).alias("location_ids"),
        F.array_sort(F.collect_set("borough")).alias("boroughs"),
        F.char_length(F.first("zone")).alias("name_chars"),
        (F.char_length(F.first("zone")) > max_chars).alias("too_long"),
    )


def ranked_routes(st: Staging) -> DataFrame:
    return route_rank_monthly(st.route_trips())
