"""Physical plans: broadcasts, pruned scans, pushed filters, partition pruning, no Python UDFs."""

from __future__ import annotations

from pyspark.sql import functions as F

from routewise.plans import reports as P
from routewise.plans.warehouse import RouteWarehouse
from routewise.sources.tables import trip_records
from tests.fixtures import EXPECTED_HISTORY


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_rows_join_by_broadcast_without_shuffling_trips(spark, sf_small):
    st = P.trip_staging(spark, sf_small)
    plan = plan_of(st.rows())
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    row_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in row_side


def test_summary_scan_reads_only_needed_columns(spark, sf_small):
    st = P.trip_staging(spark, sf_small)
    plan = st.summary._jdf.queryExecution().optimizedPlan().toString() + plan_of(st.summary)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "source_file" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    for unused in ("fare_amount", "payment_type", "congestion_surcharge", "VendorID"):
        assert unused not in read_schema


def test_file_filter_reaches_the_scan(spark, sf_small):
    one = trip_records(spark, sf_small).where(F.col("source_file") == "green_tripdata_2022-12.csv")
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,green_tripdata_2022-12.csv)]" in plan_of(one)


def test_history_month_read_prunes_partitions(spark):
    wh = RouteWarehouse.fresh(spark, "t")
    rows = spark.createDataFrame(sorted(EXPECTED_HISTORY), "month STRING, pick_up STRING, drop_off STRING, rank INT")
    wh.append_history(rows)
    plan = plan_of(wh.history_month("2021-01"))
    assert "PartitionFilters: [isnotnull(month" in plan and "2021-01" in plan.split("PartitionFilters:")[1]
    assert wh.history_month("2021-01").count() == 2


def test_reports_run_without_python(spark, sf_small):
    for query in (P.route_rank_monthly, P.route_trip_durations, P.daily_route_ranks, P.batch_quality_report,
                  P.history_rows, P.approx_route_counts):
        plan = plan_of(query(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
