"""Reference SQL (DuckDB dialect) for the staged-trip reports.

Each constant states a report in plain SQL over the tables ``trip_records`` and
``location_lookup``; the tests run them in DuckDB and compare with the Spark
reports. They share the staging rules of ``staged_trips.sql``.
"""

from __future__ import annotations

from pathlib import Path

STAGED_TRIPS = (Path(__file__).with_name("staged_trips.sql")).read_text()

_WITH_STAGED = f"WITH staged AS ({STAGED_TRIPS})"
_ROUTES = (
    _WITH_STAGED
    + ", routes AS (SELECT month, pick_up, drop_off, count(*) AS trips FROM staged GROUP BY month, pick_up, drop_off)"
)
_RANKED = (
    _ROUTES
    + ", ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY trips DESC) AS INTEGER) AS rank FROM routes)"
)

STAGE_TRIPS = _WITH_STAGED + " SELECT month, pick_up, drop_off, passenger_count FROM staged"

ROUTE_TRIP_COUNTS = _ROUTES + " SELECT * FROM routes"

ROUTE_RANK_MONTHLY = _RANKED + " SELECT month, pick_up, drop_off, trips, rank FROM ranked"

CURRENT_FULL_LEADERBOARD = (
    _RANKED + " SELECT pick_up, drop_off, trips, rank FROM ranked WHERE month = (SELECT max(month) FROM ranked)"
)

BATCH_MONTH_STATS = """
WITH clean AS (
  SELECT source_file, lpep_pickup_datetime AS ts,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS pc
  FROM trip_records
), mc AS (
  SELECT source_file, date_trunc('month', ts) AS m, count(*) AS n FROM clean
  WHERE ts IS NOT NULL GROUP BY source_file, date_trunc('month', ts)
), modal AS (
  SELECT source_file, m FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, m) AS rn FROM mc) WHERE rn = 1
)
SELECT c.source_file,
       strftime(any_value(modal.m), '%Y-%m') AS month,
       strftime(any_value(modal.m) - INTERVAL 1 MONTH, '%Y-%m') AS previous_month,
       avg(c.pc) AS passenger_mean,
       CAST(trunc(avg(c.pc)) AS INTEGER) AS fill_value,
       count(*) AS rows
FROM clean c LEFT JOIN modal ON modal.source_file = c.source_file
GROUP BY c.source_file
"""

ROUTE_TRIP_STATS = (
    _WITH_STAGED
    + """ SELECT month, pick_up, drop_off, count(*) AS trips, max(trip_distance) AS longest_miles,
       min(trip_distance) AS shortest_miles, avg(tip_amount) AS avg_tip
FROM staged GROUP BY month, pick_up, drop_off"""
)

ROUTE_PASSENGER_RANKS = (
    _WITH_STAGED
    + """, p AS (SELECT month, pick_up, drop_off, sum(passenger_count) AS passengers, count(*) AS trips
            FROM staged GROUP BY month, pick_up, drop_off)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY passengers DESC) AS INTEGER) AS rank FROM p"""
)

BOROUGH_FLOW_MATRIX = (
    _WITH_STAGED
    + """ SELECT s.month, a.borough AS from_borough, b.borough AS to_borough,
       count(*) AS trips, sum(s.passenger_count) AS passengers
FROM staged s JOIN location_lookup a ON a.location_id = s.pu_id JOIN location_lookup b ON b.location_id = s.do_id
GROUP BY s.month, a.borough, b.borough"""
)

ZONE_PICKUP_DROPOFF_BALANCE = (
    _WITH_STAGED
    + """, ends AS (SELECT month, pick_up AS zone, 1 AS pu, 0 AS dr FROM staged
                    UNION ALL SELECT month, drop_off, 0, 1 FROM staged)
SELECT month, zone, sum(pu) AS pickups, sum(dr) AS dropoffs, sum(dr) - sum(pu) AS net_inflow
FROM ends GROUP BY month, zone"""
)

SERVICE_ZONE_SHARE = (
    _WITH_STAGED
    + """, z AS (SELECT s.month, l.service_zone, count(*) AS trips
             FROM staged s JOIN location_lookup l ON l.location_id = s.pu_id GROUP BY s.month, l.service_zone)
SELECT *, trips / sum(trips) OVER (PARTITION BY month) AS share FROM z"""
)

DESTINATION_RANK_MONTHLY = (
    _WITH_STAGED
    + """, d AS (SELECT month, drop_off, count(*) AS trips, count(DISTINCT pick_up) AS origins
             FROM staged GROUP BY month, drop_off)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY trips DESC) AS INTEGER) AS rank FROM d"""
)

TOP_DESTINATIONS_PER_ZONE = (
    _ROUTES
    + """ SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY month, pick_up ORDER BY trips DESC) AS INTEGER) AS dest_rank FROM routes
) WHERE dest_rank <= 5"""
)

BOROUGH_ROUTE_RANKS = (
    _ROUTES
    + """, zb AS (SELECT zone, arg_min(borough, location_id) AS borough FROM location_lookup GROUP BY zone)
SELECT r.month, zb.borough AS from_borough, r.pick_up, r.drop_off, r.trips,
       CAST(rank() OVER (PARTITION BY r.month, zb.borough ORDER BY r.trips DESC) AS INTEGER) AS rank
FROM routes r LEFT JOIN zb ON zb.zone = r.pick_up"""
)

YEARLY_ROUTE_RANKS = (
    _WITH_STAGED
    + """, y AS (SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, pick_up, drop_off, count(*) AS trips
             FROM staged GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY trips DESC) AS INTEGER) AS rank FROM y"""
)

DAILY_ROUTE_RANKS = (
    _WITH_STAGED
    + """, d AS (SELECT CAST(pickup_ts AS DATE) AS day, pick_up, drop_off, count(*) AS trips
             FROM staged WHERE pickup_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY trips DESC) AS INTEGER) AS rank FROM d"""
)

HOURLY_DEMAND_PROFILE = (
    _WITH_STAGED
    + """ SELECT pick_up, CAST(isodow(pickup_ts) AS INTEGER) AS weekday, CAST(hour(pickup_ts) AS INTEGER) AS hour,
       count(*) AS trips
FROM staged WHERE pickup_ts IS NOT NULL GROUP BY 1, 2, 3"""
)

ROUTE_TRIP_DURATIONS = (
    _WITH_STAGED
    + """, t AS (SELECT month, pick_up, drop_off,
                  CAST(trunc(epoch_us(dropoff_ts - pickup_ts) / 1e6) AS BIGINT) AS d
           FROM staged WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL)
SELECT month, pick_up, drop_off, count(*) AS timed_trips, max(d) AS longest_s, min(d) AS shortest_s,
       CAST(quantile_disc(d, 0.5) AS BIGINT) AS median_s
FROM t GROUP BY month, pick_up, drop_off"""
)

ROUTE_RECIPROCITY = (
    _ROUTES
    + """ SELECT month, least(pick_up, drop_off) AS zone_a, greatest(pick_up, drop_off) AS zone_b,
       sum(CASE WHEN pick_up < drop_off THEN trips ELSE 0 END) AS a_to_b,
       sum(CASE WHEN pick_up > drop_off THEN trips ELSE 0 END) AS b_to_a,
       sum(CASE WHEN pick_up < drop_off THEN trips ELSE -trips END) AS imbalance
FROM routes WHERE pick_up <> drop_off GROUP BY 1, 2, 3"""
)

_MONTH_IDX = "(CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER))"

ROUTE_RANK_MOVEMENT = (
    _RANKED
    + f""", ri AS (SELECT *, {_MONTH_IDX} AS idx FROM ranked)
SELECT a.month, a.pick_up, a.drop_off, a.rank, b.rank AS prev_rank, b.rank - a.rank AS movement
FROM ri a LEFT JOIN ri b ON b.pick_up = a.pick_up AND b.drop_off = a.drop_off AND b.idx = a.idx - 1"""
)

ROUTE_TRIP_GROWTH = (
    _ROUTES
    + f""", ri AS (SELECT *, {_MONTH_IDX} AS idx FROM routes),
months AS (SELECT DISTINCT idx FROM ri)
SELECT a.month, a.pick_up, a.drop_off, a.trips,
       CASE WHEN b.trips IS NOT NULL THEN b.trips WHEN m.idx IS NOT NULL THEN 0 END AS prev_trips,
       a.trips - (CASE WHEN b.trips IS NOT NULL THEN b.trips WHEN m.idx IS NOT NULL THEN 0 END) AS change,
       CASE WHEN b.trips IS NOT NULL AND b.trips <> 0 THEN (a.trips - b.trips) / b.trips END AS growth
FROM ri a
LEFT JOIN ri b ON b.pick_up = a.pick_up AND b.drop_off = a.drop_off AND b.idx = a.idx - 1
LEFT JOIN months m ON m.idx = a.idx - 1"""
)

NEW_AND_DROPPED_ROUTES = (
    _ROUTES
    + f""", ri AS (SELECT *, {_MONTH_IDX} AS idx FROM routes),
months AS (SELECT DISTINCT idx, month FROM ri)
SELECT m.month, a.pick_up, a.drop_off, 'new' AS status
FROM ri a JOIN months m ON m.idx = a.idx JOIN months p ON p.idx = a.idx - 1
WHERE NOT EXISTS (SELECT 1 FROM ri b WHERE b.idx = a.idx - 1 AND b.pick_up = a.pick_up AND b.drop_off = a.drop_off)
UNION ALL
SELECT m.month, b.pick_up, b.drop_off, 'dropped'
FROM ri b JOIN months m ON m.idx = b.idx + 1
WHERE NOT EXISTS (SELECT 1 FROM ri a WHERE a.idx = b.idx + 1 AND a.pick_up = b.pick_up AND a.drop_off = b.drop_off)"""
)

ROUTE_TOP10_TENURE = (
    _RANKED
    + f""", t AS (SELECT *, {_MONTH_IDX} AS idx FROM ranked WHERE rank <= 10),
isl AS (SELECT *, idx - row_number() OVER (PARTITION BY pick_up, drop_off ORDER BY idx) AS g FROM t),
streaks AS (SELECT pick_up, drop_off, g, count(*) AS n FROM isl GROUP BY 1, 2, 3)
SELECT t.pick_up, t.drop_off, count(*) AS months_top10, min(month) AS first_month, max(month) AS last_month,
       CAST((SELECT max(n) FROM streaks s WHERE s.pick_up = t.pick_up AND s.drop_off = t.drop_off) AS INTEGER)
         AS longest_streak
FROM t GROUP BY t.pick_up, t.drop_off"""
)

ROUTE_CONCENTRATION = (
    _RANKED
    + """, c AS (SELECT *, sum(trips) OVER (PARTITION BY month) AS total,
                 sum(trips) OVER (PARTITION BY month ORDER BY trips DESC ROWS UNBOUNDED PRECEDING) AS cum,
                 row_number() OVER (PARTITION BY month ORDER BY trips DESC) AS k FROM ranked)
SELECT month, count(*) AS routes, sum(trips) AS trips,
       sum(CASE WHEN rank <= 10 THEN trips ELSE 0 END) / sum(trips) AS top10_share,
       min(CASE WHEN cum * 2 >= total THEN k END) AS routes_for_half
FROM c GROUP BY month"""
)

UNMATCHED_LOCATION_IDS = """
SELECT source_file, role, location_id, count(*) AS trips FROM (
  SELECT source_file, 'pick_up' AS role, PULocationID AS location_id FROM trip_records
  WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT location_id FROM location_lookup)
  UNION ALL
  SELECT source_file, 'drop_off', DOLocationID FROM trip_records
  WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT location_id FROM location_lookup)
) GROUP BY ALL
"""

LOOKUP_AUDIT = """
SELECT zone, list_sort(list(location_id)) AS location_ids, list_sort(list(DISTINCT borough)) AS boroughs,
       CAST(length(zone) AS INTEGER) AS name_chars, length(zone) > 45 AS too_long
FROM location_lookup GROUP BY zone
"""

BATCH_QUALITY_REPORT = """
WITH clean AS (
  SELECT *, CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS pc FROM trip_records
), mc AS (
  SELECT source_file, date_trunc('month', lpep_pickup_datetime) AS m, count(*) AS n FROM clean
  WHERE lpep_pickup_datetime IS NOT NULL GROUP BY source_file, date_trunc('month', lpep_pickup_datetime)
), modal AS (
  SELECT source_file, m FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, m) AS rn FROM mc)
  WHERE rn = 1
), distinct_rows AS (
  SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM trip_records) GROUP BY source_file
), per_file AS (
  SELECT c.source_file, count(*) AS rows,
         count(*) FILTER (WHERE c.lpep_pickup_datetime IS NULL) AS null_pickups,
         count(*) FILTER (WHERE date_trunc('month', c.lpep_pickup_datetime) <> modal.m) AS other_month_pickups,
         count(*) FILTER (WHERE c.pc IS NULL) AS null_passengers,
         avg(c.pc) AS passenger_mean,
         count(c.pc) AS n_pc,
         count(*) FILTER (WHERE pl.location_id IS NULL OR dl.location_id IS NULL) AS bad_id_rows
  FROM clean c
  LEFT JOIN modal ON modal.source_file = c.source_file
  LEFT JOIN location_lookup pl ON pl.location_id = c.PULocationID
  LEFT JOIN location_lookup dl ON dl.location_id = c.DOLocationID
  GROUP BY c.source_file
)
SELECT p.source_file, p.rows, strftime(m.m, '%Y-%m') AS month, p.null_pickups, p.other_month_pickups,
       p.null_passengers, p.passenger_mean, p.bad_id_rows, p.rows - d.n AS repeated_rows,
       (m.m IS NOT NULL AND p.n_pc > 0 AND p.bad_id_rows = 0) AS accepted
FROM per_file p
LEFT JOIN modal m ON m.source_file = p.source_file
JOIN distinct_rows d ON d.source_file = p.source_file
"""

MONTHLY_SUMMARY = f"""
WITH q AS ({BATCH_QUALITY_REPORT}),
staged AS ({STAGED_TRIPS}),
acc AS (SELECT month, count(*) AS trips, sum(passenger_count) AS passengers,
               count(DISTINCT (pick_up, drop_off)) AS routes FROM staged GROUP BY month),
z AS (SELECT month, count(DISTINCT zone) AS zones FROM (
        SELECT month, pick_up AS zone FROM staged UNION ALL SELECT month, drop_off FROM staged) GROUP BY month),
f AS (SELECT month, count(*) FILTER (WHERE NOT accepted) AS rejected_files FROM q
      WHERE month IS NOT NULL GROUP BY month)
SELECT f.month, coalesce(acc.trips, 0) AS trips, coalesce(acc.passengers, 0) AS passengers,
       coalesce(acc.routes, 0) AS routes, coalesce(z.zones, 0) AS zones,
       acc.passengers / acc.trips AS avg_passengers, f.rejected_files
FROM f LEFT JOIN acc ON acc.month = f.month LEFT JOIN z ON z.month = f.month
"""

BUSIEST_MOMENT_DAILY = """
WITH t AS (SELECT lpep_pickup_datetime AS a, lpep_dropoff_datetime AS b FROM trip_records
           WHERE lpep_dropoff_datetime > lpep_pickup_datetime),
days AS (SELECT DISTINCT unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS moment FROM t),
changes AS (SELECT a AS moment, 1 AS n FROM t UNION ALL SELECT b, -1 FROM t UNION ALL SELECT moment, 0 FROM days),
running AS (SELECT moment, sum(n) OVER (ORDER BY moment) AS n FROM changes),
peaks AS (SELECT CAST(moment AS DATE) AS day, moment, n, row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) AS place
          FROM running)
SELECT day, CAST(n AS BIGINT) AS peak_trips, moment AS peak_at FROM peaks WHERE place = 1 AND n > 0
"""

ROUTE_RANK_PERIODS = (
    _RANKED
    + """, runs AS (SELECT *, CAST(month[:4] AS INT) * 12 + CAST(month[6:] AS INT)
                         - row_number() OVER (PARTITION BY pick_up, drop_off, rank ORDER BY month) AS run FROM ranked)
SELECT pick_up, drop_off, rank, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months,
       max(month) = (SELECT max(month) FROM ranked) AS open
FROM runs GROUP BY pick_up, drop_off, rank, run"""
)

NEXT_FARE_WAIT = (
    _WITH_STAGED
    + """, t AS (SELECT pick_up, drop_off, pickup_ts AS a, dropoff_ts AS b FROM staged WHERE dropoff_ts > pickup_ts),
fares AS (SELECT DISTINCT pick_up AS zone, a AS fare FROM t),
waits AS (SELECT t.drop_off AS zone, CAST(hour(t.b) AS INTEGER) AS hour,
                 CAST(trunc(epoch_us(f.fare - t.b) / 1e6) AS BIGINT) AS wait
          FROM t ASOF LEFT JOIN fares f ON t.drop_off = f.zone AND t.b <= f.fare),
placed AS (SELECT *, count(wait) OVER (PARTITION BY zone, hour) AS n,
                  row_number() OVER (PARTITION BY zone, hour ORDER BY wait NULLS LAST) AS place FROM waits)
SELECT zone, hour, count(*) AS dropoffs, count(*) FILTER (WHERE wait IS NULL) AS no_fare,
       max(wait) FILTER (WHERE place = (n + 1) // 2) AS median_wait_s,
       max(wait) FILTER (WHERE place = (9 * n + 9) // 10) AS p90_wait_s
FROM placed GROUP BY zone, hour"""
)
