"""Descriptions against numpy, trailing-window bounds and the positional shift on a full panel."""

import datetime as dt
import math

import numpy as np

from basketry.operators import panel, profile, rows


def test_describe_numeric_matches_numpy(spark):
    vals = [3.0, None, float("nan"), 1.0, 7.5, 7.5, -2.0, 10.0]
    df = spark.createDataFrame([(v, None, 5.0) for v in vals], "a double, b double, c double")
    out = {r["field"]: r for r in profile.describe_numeric(df, ["a", "b", "c"]).collect()}
    clean = np.array([v for v in vals if v is not None and not math.isnan(v)])
    a = out["a"]
    assert a["count"] == len(clean) and abs(a["mean"] - clean.mean()) < 1e-12
    assert abs(a["std"] - clean.std(ddof=1)) < 1e-12 and a["min"] == clean.min() and a["max"] == clean.max()
    for name, p in (("q25", 25), ("q50", 50), ("q75", 75)):
        assert abs(a[name] - np.percentile(clean, p)) < 1e-12
    assert out["b"]["count"] == 0 and out["b"]["mean"] is None and out["b"]["q50"] is None
    assert out["c"]["std"] == 0.0 and out["c"]["q75"] == 5.0


def test_describe_text_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("C",)], "t string")
    r = profile.describe_text(df, ["t"]).first()
    assert (r["count"], r["unique"], r["top"], r["freq"]) == (5, 3, "a", 2)


def test_trailing_filter_bounds(spark):
    days = [dt.date(2012, 10, 26), dt.date(2012, 10, 27), dt.date(2012, 10, 28), dt.date(2012, 10, 20)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    now = "2012-10-27T00:00:00"
    pick = lambda b: sorted(r[0] for r in rows.filter_trailing(df, "d", 60 * 24 * 2, now, b).collect())
    assert pick("lower") == days[:3]
    assert pick("closed") == [days[0], days[1]]
    assert pick("open") == [days[0]]
    assert rows.filter_trailing(df, "d", None, now).count() == 4


def test_positional_shift_equals_store_lag_on_a_full_panel(spark):
    stores, weeks = 3, 6
    start = dt.date(2011, 1, 7)
    data = [(s, start + dt.timedelta(days=7 * w), float(100 * s + w)) for w in range(weeks) for s in range(1, stores + 1)]
    df = spark.createDataFrame(data, "store long, date date, weeklySales double")
    shifted = {(r["store"], r["date"]): r["shifted_back"] for r in panel.positional_shift(df, stores).collect()}
    lagged = {(r["store"], r["date"]): r["prev_sales"] for r in panel.sales_change(df).collect()}
    assert shifted == lagged
