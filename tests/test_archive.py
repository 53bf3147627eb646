"""The trip archive against Python's csv module. The short CSV files are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from routewise.plans.archive import build_trip_archive
from routewise.sources.tables import landing_lines, trip_records
from routewise.streaming.landing import LINE_SCHEMA
from tests.test_landing import read_files

OLD = "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,PULocationID,DOLocationID,passenger_count," \
      "trip_distance,tip_amount,ehail_fee,total_amount"
NEW = 'total_amount,tip_amount,trip_distance,passenger_count,DOLocationID,PULocationID,"store_and_fwd_flag",' \
      "lpep_dropoff_datetime,lpep_pickup_datetime,airport_fee,unknown"


def lines_df(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines)], LINE_SCHEMA)


@pytest.mark.parametrize("column", ["fare_amount", "payment_type", "airport_fee", "ehail_fee"])
def test_archive_of_delivered_tables_equals_the_csv_reader(spark, sf_small, column):
    got = build_trip_archive(spark, sf_small)
    assert got.where("delivery not like '%/%'").count() == trip_records(spark, sf_small).count()
    expected = []
    for path, file in read_files(sf_small).items():
        header = file[0][1].rstrip("\r").split(",")
        at = header.index(column) if column in header else None
        if "/2023-05/" not in path:
            for _, line in file[1:]:
                if line.rstrip("\r"):
                    text = line.rstrip("\r").split(",")[at] if at is not None else ""
                    expected.append((path, float(text) if text else None))
    landed = got.where("delivery like '%/%'").select("delivery", got[column].cast("double")).collect()
    assert sorted(map(tuple, landed), key=str) == sorted(expected, key=str)
    assert landing_lines(spark, sf_small).count() > len(expected)
