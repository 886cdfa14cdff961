"""Typed scans of historical archives, as CSV and as landed tables."""

from __future__ import annotations

import datetime as dt

import pytest

from grantflow import jobs
from grantflow.sources.historical import HISTORICAL_SCHEMAS, scan_historical

VALUES = {"bigint": 7, "string": 'a "quoted", text', "double": 1.5, "boolean": True, "timestamp": dt.datetime(2021, 3, 4, 5, 6, 7)}


@pytest.mark.parametrize("table", sorted(HISTORICAL_SCHEMAS))
def test_a_csv_archive_reads_back(spark, tmp_path, table):
    """A made-up row with every column and one with only its id."""
    schema = HISTORICAL_SCHEMAS[table]
    full = tuple(VALUES[field.dataType.simpleString()] for field in schema)
    rows = [full, (8, *[None] * (len(schema) - 1))]
    spark.createDataFrame(rows, schema).write.option("header", True).option("escape", '"').option(
        "timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{tmp_path}/{table}")
    assert sorted(map(tuple, scan_historical(spark, str(tmp_path), table).collect())) == rows


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_landed_archives_are_counted(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["table"]: tuple(r)[1:] for r in jobs.load_historical(spark, folder).collect()}
    assert sorted(got) == jobs.ARCHIVES
    for name, (rows, ids, filled) in got.items():
        table = spark.read.parquet(f"{folder}/{name}.parquet").toPandas()
        assert (rows, ids, filled) == (len(table), table["id"].nunique(), int(table.notna().sum().sum()))
