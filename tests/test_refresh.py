"""Stored panel features stay equal to features computed at once, whatever order batches come in."""

import datetime as dt
import json

import pytest

from basketry.plans.refresh import refresh_features

START = dt.date(2011, 1, 7)


def record(store, week, sales, at, rid, kind="A"):
    """A made-up sales record of a store's n-th week."""
    day = START + dt.timedelta(days=7 * week)
    values = {"date": f"{day.month}/{day.day}/{day.year}", "store": store, "storeType": kind, "weeklySales": sales, "storeSize": 10,
              "temperature": 1.0, "regionalFuelPrice": 2.0, "markdown": 3.0, "cpi": 4.0, "unemployment": 5.0, "isHoliday": False}
    return rid, dt.datetime(2011, 6, 1) + dt.timedelta(hours=at), values


SCHEMA = ("_id string, timestamp timestamp, _tenant struct<date:string,store:bigint,storeType:string,weeklySales:double,storeSize:bigint,"
          "temperature:double,regionalFuelPrice:double,markdown:double,cpi:double,unemployment:double,isHoliday:boolean>")
INGESTED = [record(1, w, 10.0 + w, 0, f"a{w}") for w in range(6)]
UPLOADED = {
    1: [record(1, 6, 16.0, 1, "b6"), record(1, 2, 99.0, 0, "a2")],  # a new week, and an equal record with other sales
    2: [record(1, 2, 55.0, 5, "c2"), record(2, 0, 1.0, 1, "d0", "B"), record(2, 1, 2.0, 1, "d1", "B")],
    3: [record(1, 2, 44.0, 4, "e2"), record(2, 2, 3.0, 1, "d2", "B"), record(2, 3, 5.0, 1, "d3", "B"), record(2, 4, 6.0, 1, "d4", "B")],
    4: [record(1, 3, -1.0, 9, "f3")],  # never closed
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("records") / "store_weeks.parquet")
    spark.createDataFrame(INGESTED, SCHEMA).repartition(2).write.parquet(path)
    body = [(b, i, json.dumps({"_id": r[0], "timestamp": r[1].isoformat() + "Z", "_tenant": r[2]})) for b, rows in UPLOADED.items() for i, r in enumerate(rows, 1)]
    return path, spark.createDataFrame([*body, (1, 9, "{"), body[0]], "batch_id long, line_no int, body string")


def batches(spark, closed):
    now = dt.datetime(2011, 7, 1)
    rows = [(b, "success", now) if b in closed else (b, "failed", now) for b in (1, 2, 3)] + [(4, "open", None)]
    return spark.createDataFrame(rows, "batch_id long, status string, closed_at timestamp")


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_batches_in_any_order_give_the_same_features(spark, tables, tmp_path):
    path, lines = tables
    records = spark.read.parquet(path)
    at_once = rows_of(refresh_features(spark, records, lines, batches(spark, [1, 2, 3]), str(tmp_path / "all")))
    sales = {(r[0], r[1]): r[3] for r in at_once}
    assert sales[1, "2011-01-21"] == 55.0 and (1, "2011-02-04") in sales and (2, "2011-01-14") in sales
    for i, order in enumerate([(1, 2, 3), (3, 1, 2)]):
        target = str(tmp_path / str(i))
        for n in range(4):
            step = refresh_features(spark, records, lines, batches(spark, order[:n]), target)
        assert rows_of(step) == at_once
        refresh_features(spark, records, lines, batches(spark, order), target)
        assert spark.read.parquet(f"{target}/runs").count() == 4  # the last call had no news


def test_equal_records_prefer_the_upload_and_a_withdrawn_batch_leaves(spark, tables, tmp_path):
    path, lines = tables
    records, target = spark.read.parquet(path), str(tmp_path / "t")
    before = rows_of(refresh_features(spark, records, lines, batches(spark, []), target))
    first = {(r[0], r[1]): r[3] for r in rows_of(refresh_features(spark, records, lines, batches(spark, [1]), target))}
    assert first[1, "2011-01-21"] == 99.0
    assert rows_of(refresh_features(spark, records, lines, batches(spark, []), target)) == before
    spark.createDataFrame([record(1, 6, 77.0, 0, "z6")], SCHEMA).write.mode("append").parquet(path)
    grown = refresh_features(spark, spark.read.parquet(path), lines, batches(spark, []), target)
    assert len(rows_of(grown)) == len(before) + 1

