"""Streams equal their batch counterparts, also across a restart with new files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from routewise.operators.ranking import route_rank_monthly
from routewise.plans import reports as P
from routewise.sources.tables import location_lookup, trip_records
from routewise.streaming import landing as SL
from routewise.streaming import jobs as stream_jobs
from routewise.streaming import trips as ST
from routewise.streaming.jobs import stream_checkpoint
from tests.conftest import assert_same_rows, duck


def split_files(df, column, folder):
    """Append one Parquet file per value of ``column`` into ``folder`` (several arrivals)."""
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    for v in values:
        df.where(F.col(column) == v).drop("m").coalesce(1).write.mode("append").parquet(folder)
    return values


def test_route_count_stream_survives_restart(spark, sf_small):
    scratch = tempfile.mkdtemp(prefix="stream-")
    trips = trip_records(spark, sf_small)
    src = os.path.join(scratch, "staged")
    first = trips.where(F.col("source_file") < "green_tripdata_2021")
    later = trips.where(F.col("source_file") >= "green_tripdata_2021")
    split_files(first, "source_file", src)
    out, ck = os.path.join(scratch, "out"), stream_checkpoint(spark, "t")
    ST.run_route_summary_stream(ST.trip_stream(spark, src, max_files_per_trigger=5), out, ck)
    split_files(later, "source_file", src)
    ST.run_route_summary_stream(ST.trip_stream(spark, src, max_files_per_trigger=5), out, ck)
    got = ST.route_counts_from_summary(spark, out, location_lookup(spark, sf_small))
    assert_same_rows(got, P.route_trip_counts(spark, sf_small).toPandas())


def test_hourly_and_late_streams_match_sql(spark, sf_small):
    hourly = stream_jobs.stream_hourly_pickups(spark, sf_small)
    assert_same_rows(
        hourly,
        duck(sf_small, """SELECT date_trunc('hour', lpep_pickup_datetime) AS window_start, PULocationID,
                                 count(*) AS trips FROM trip_records WHERE lpep_pickup_datetime IS NOT NULL
                          GROUP BY ALL"""),
    )
    late = stream_jobs.stream_late_trip_monitor(spark, sf_small)
    assert_same_rows(
        late,
        duck(sf_small, """
        WITH mc AS (SELECT source_file, date_trunc('month', lpep_pickup_datetime) AS m, count(*) AS n
                    FROM trip_records WHERE lpep_pickup_datetime IS NOT NULL GROUP BY ALL),
        modal AS (SELECT source_file, m FROM (SELECT *, row_number() OVER (PARTITION BY source_file
                  ORDER BY n DESC, m) AS rn FROM mc) WHERE rn = 1)
        SELECT mc.source_file, CAST((year(modal.m) * 12 + month(modal.m)) - (year(mc.m) * 12 + month(mc.m)) AS INTEGER)
               AS months_off, sum(n) AS trips
        FROM mc JOIN modal USING (source_file) WHERE mc.m <> modal.m GROUP BY ALL"""),
    )


def test_late_header_clears_quarantined_lines(spark, tmp_path):
    header = "lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,PULocationID,DOLocationID," \
             "passenger_count,trip_distance,tip_amount,total_amount"
    lines = [(2, "2023-01-02 10:00:00,2023-01-02 10:05:00,N,74,75,1.0,1.5,0.0,3.0"), (1, header)]
    left = []
    for number, line in lines:  # the made-up trip arrives before its header
        rows = spark.createDataFrame([("land/2023-01/a.csv", number, line)], SL.LINE_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = SL.landing_stream(spark, str(tmp_path / "in"))
        SL.run_landing_validation_stream(spark, stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        left.append(SL.quarantined_lines(spark, str(tmp_path / "out")).count())
    assert left == [1, 0]
