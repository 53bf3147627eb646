"""Landed CSV parsing checked against a brute-force reader built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import math
import os
import re

import pandas as pd
import pytest
from routewise.sources.manifest import EmptyLandingError, input_manifest
from routewise.sources.tables import landing_lines

NUMERIC = {"PULocationID": "int", "DOLocationID": "int", "passenger_count": "double",
           "trip_distance": "double", "tip_amount": "double", "total_amount": "double"}
TIMES = ("lpep_pickup_datetime", "lpep_dropoff_datetime")


def read_files(folder):
    df = pd.read_parquet(os.path.join(folder, "landing_lines.parquet"))
    files = {}
    for path, grp in df.groupby("file_path"):
        files[path] = list(grp.sort_values("line_number")[["line_number", "line"]].itertuples(index=False))
    return files


def parse_ts(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_num(text, kind, name):
    try:
        v = float(text)
    except ValueError:
        return None, True
    if math.isnan(v):
        return (None, name != "passenger_count")
    if kind == "int":
        if not v.is_integer():
            return None, True
        return int(v), False
    return v, False


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def test_manifest_matches_hashlib(spark, sf_small):
    got = {r.file_path: r for r in input_manifest(landing_lines(spark, sf_small)).collect()}
    files = read_files(sf_small)
    assert set(got) == set(files)
    for path, lines in files.items():
        content = b"".join(line.encode("utf-8") + b"\n" for _, line in lines)
        r = got[path]
        assert r.sha1 == hashlib.sha1(content).hexdigest()
        assert r.size_bytes == len(content) and r.n_lines == len(lines)
        assert r.month == re.search(r"(\d{4}-\d{2})/", path).group(1)


def test_manifest_of_empty_folder_fails(spark, sf_small):
    empty = landing_lines(spark, sf_small).where("false")
    with pytest.raises(EmptyLandingError):
        input_manifest(empty)


def test_manifest_digest_spans_arrow_batches(spark, sf_small):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        got = {r.file_path: r.sha1 for r in input_manifest(landing_lines(spark, sf_small)).collect()}
    finally:
        spark.conf.set(key, old)
    for path, lines in read_files(sf_small).items():
        content = b"".join(line.encode("utf-8") + b"\n" for _, line in lines)
        assert got[path] == hashlib.sha1(content).hexdigest()


def test_csv_without_required_column_fails(spark, tmp_path):
    from routewise.sources.csv_files import read_trip_csv
    from routewise.sources.tables import MissingColumnsError

    target = tmp_path / "bad.csv"
    target.write_text("lpep_pickup_datetime,PULocationID\n2023-01-01 10:00:00,4\n")
    with pytest.raises(MissingColumnsError):
        read_trip_csv(spark, str(target))
