"""Panel parsing, calendar conventions and window trimming on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from basketry.functions import dates
from basketry.operators import panel

D = dt.date


def test_parse_date_layouts_and_junk(spark):
    texts = ["2/5/2010", "02/05/2010", " 2/5/10 ", "2010-02-05", "31/02/2011", "TBD", "", "2/30/2010", None, "2010-2-5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dates.parse_date("t")).collect()]
    feb5 = D(2010, 2, 5)
    assert got == [feb5, feb5, feb5, feb5, None, None, None, None, None, None]


def test_week_conventions(spark):
    # expected values: (iso week, us week, ordinal week, calendar year, us year)
    cases = {
        D(2010, 2, 5): (5, 6, 6, 2010, 2010),
        D(2010, 12, 31): (52, 1, 53, 2010, 2011),
        D(2011, 1, 7): (1, 2, 1, 2011, 2011),
        D(2011, 12, 30): (52, 53, 52, 2011, 2011),
        D(2012, 1, 1): (52, 1, 1, 2012, 2012),
    }
    df = spark.createDataFrame([(d,) for d in cases], "d date")
    out = df.select("d", dates.iso_week("d"), dates.us_week("d"), dates.ordinal_week("d"), F.year("d"), dates.us_year("d"))
    for r in out.collect():
        assert tuple(r[1:]) == cases[r[0]]


def _store_rows(values):
    start = D(2011, 1, 7)
    return [
        (f"id{t}", dt.datetime(2011, 1, 1), {"date": (start + dt.timedelta(days=7 * t)).strftime("%-m/%-d/%Y"), "store": 1,
         "storeType": "A", "weeklySales": v, "storeSize": 10, "temperature": 1.0, "regionalFuelPrice": 1.0,
         "markdown": 1.0, "cpi": 1.0, "unemployment": 1.0, "isHoliday": False})
        for t, v in enumerate(values, start=1)
    ]


SCHEMA = ("_id string, timestamp timestamp, _tenant struct<date:string,store:bigint,storeType:string,weeklySales:double,"
          "storeSize:bigint,temperature:double,regionalFuelPrice:double,markdown:double,cpi:double,unemployment:double,"
          "isHoliday:boolean>")


def test_stepwise_trimming_example(spark):
    values = [10.0 * t if t != 5 else None for t in range(1, 11)]
    df = spark.createDataFrame(_store_rows(values), SCHEMA)
    feats = panel.panel_features(panel.panel_rows(df), trim="stepwise").orderBy("date").collect()
    assert [r["weeklySales"] for r in feats] == [20.0, 30.0, 70.0, 80.0]
    assert feats[1]["weeklySalesScaled"] == 70.0


def test_single_projection_keeps_n_minus_three(spark):
    df = spark.createDataFrame(_store_rows([float(t) for t in range(1, 9)]), SCHEMA)
    feats = panel.panel_features(panel.panel_rows(df)).collect()
    assert len(feats) == 5
    r = min(feats, key=lambda r: r["date"])
    assert (r["weeklySalesLag"], r["weeklySalesAhead"], r["weeklySalesScaled"], r["weeklySalesDiff"]) == (1.0, 3.0, 4.0, 1.0)


def test_zero_lag_gives_null_change_and_latest_record_wins(spark):
    rows = _store_rows([0.0, 5.0, 6.0])
    newer = list(rows[1])
    newer[0], newer[1] = "id9", dt.datetime(2011, 3, 1)
    newer[2] = dict(newer[2], weeklySales=7.0)
    df = spark.createDataFrame(rows + [tuple(newer), rows[0]], SCHEMA)  # a correction and an exact copy
    change = {r["date"]: r for r in panel.sales_change(panel.panel_rows(df)).collect()}
    second = change[D(2011, 1, 21)]
    assert second["weeklySales"] == 7.0 and second["prev_sales"] == 0.0 and second["change"] is None
    assert len(change) == 3
