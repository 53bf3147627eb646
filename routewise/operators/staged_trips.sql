-- Staged trips in plain SQL (DuckDB dialect), used to check the Spark staging.
-- One row per trip of every accepted delivery file, with the file's modal
-- month, the filled and truncated passenger count and both zone names.
-- Extra columns (ids, times, distance, tip) serve the reports built on it.
WITH clean AS (
  SELECT source_file,
         lpep_pickup_datetime AS pickup_ts,
         lpep_dropoff_datetime AS dropoff_ts,
         PULocationID AS pu_id,
         DOLocationID AS do_id,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS pc,
         trip_distance,
         tip_amount
  FROM trip_records
), month_counts AS (
  SELECT source_file, date_trunc('month', pickup_ts) AS m, count(*) AS n
  FROM clean WHERE pickup_ts IS NOT NULL GROUP BY source_file, date_trunc('month', pickup_ts)
), modal AS (
  SELECT source_file, strftime(m, '%Y-%m') AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, m) AS rn FROM month_counts)
  WHERE rn = 1
), named AS (
  SELECT c.*, pl.zone AS pick_up, dl.zone AS drop_off
  FROM clean c
  LEFT JOIN location_lookup pl ON pl.location_id = c.pu_id
  LEFT JOIN location_lookup dl ON dl.location_id = c.do_id
), files AS (
  SELECT source_file, avg(pc) AS mean, count(pc) AS n_pc,
         count(*) FILTER (WHERE pick_up IS NULL OR drop_off IS NULL) AS bad
  FROM named GROUP BY source_file
), accepted AS (
  SELECT f.source_file, m.month, f.mean
  FROM files f JOIN modal m ON m.source_file = f.source_file
  WHERE f.bad = 0 AND f.n_pc > 0
)
SELECT a.month, n.pick_up, n.drop_off,
       CAST(trunc(coalesce(n.pc, a.mean)) AS INTEGER) AS passenger_count,
       n.source_file, n.pu_id, n.do_id, n.pickup_ts, n.dropoff_ts, n.trip_distance, n.tip_amount
FROM named n JOIN accepted a ON a.source_file = n.source_file
