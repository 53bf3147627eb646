"""Column layouts of the trip input and of the four stored tables.

The stored tables keep the bounded text columns of the original relational
schema (VARCHAR(n)); Spark checks those lengths when rows are written into a
table declared with them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns the staging step needs from every trip delivery.
REQUIRED_TRIP_COLUMNS = ("lpep_pickup_datetime", "PULocationID", "DOLocationID", "passenger_count")

TRIP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("trip_type", T.IntegerType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("pick_up", T.StringType()),
        T.StructField("drop_off", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("pick_up", T.StringType()),
        T.StructField("drop_off", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("pick_up", T.StringType()),
        T.StructField("drop_off", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

# Typed table definitions; history is partitioned by month so one month can be
# replaced, and read, without touching the others.
STAGING_DDL = "month VARCHAR(20), pick_up VARCHAR(50), drop_off VARCHAR(50), passenger_count INT"
HISTORY_DDL = "pick_up VARCHAR(50), drop_off VARCHAR(50), rank INT, month VARCHAR(20)"
SNAPSHOT_DDL = "pick_up VARCHAR(50), drop_off VARCHAR(50), rank INT"
LEDGER_DDL = (
    "recorded_at BIGINT, month STRING, status STRING, delivery STRING, reason STRING, "
    "trips BIGINT, ranked_routes BIGINT, new_rows BIGINT"
)
LOOKUP_DDL = "location_id INT, borough VARCHAR(15), zone VARCHAR(45), service_zone VARCHAR(15)"

# Length limits of the lookup's text columns, in characters.
LOOKUP_TEXT_LIMITS = {"borough": 15, "zone": 45, "service_zone": 15}
