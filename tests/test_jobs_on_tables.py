"""Jobs without a fixed statement, checked by held-out accuracy, brute force or bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F
from basketry.operators import panel
from basketry.plans import images, interactions, ratings, retail, summaries
from basketry.sources.tables import read_table


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_stepwise_features_match_a_pandas_walk(spark, small_dir):
    p = panel.panel_rows(read_table(spark, small_dir, "store_weeks"))
    payload = ["storeType", "weeklySales", "storeSize", "temperature", "regionalFuelPrice", "markdown", "cpi",
               "unemployment", "isHoliday"]
    rows = p.select("store", "date", *payload).toPandas()
    kept = {}
    for store, g in rows.sort_values(["store", "date"]).groupby("store"):
        g = g.copy()
        g["lag"] = g["weeklySales"].shift(1)
        g = g[g["lag"].notna()].copy()
        g["ahead"] = g["weeklySales"].shift(-1)
        g = g[g["ahead"].notna()].copy()
        g["scaled"] = g["ahead"].shift(-1)
        g = g[g["scaled"].notna()].copy()
        g["diff"] = [(v - lg) / lg if lg != 0 else None for v, lg in zip(g["weeklySales"], g["lag"])]
        g = g[g[payload + ["diff"]].notna().all(axis=1)]
        for _, r in g.iterrows():
            kept[(store, r["date"].isoformat())] = (r["lag"], r["ahead"], r["scaled"], r["diff"])
    got = retail.retail_panel_features_stepwise(spark, small_dir).select(
        "store", "date", "weeklySalesLag", "weeklySalesAhead", "weeklySalesScaled", "weeklySalesDiff").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == kept


def test_image_classifier_learns(spark, mid_dir):
    train = images.image_classifier_train(spark, mid_dir).first()
    assert train["train_loss"] < math.log(10)
    scored = images.image_classifier_score(spark, mid_dir)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.2


def test_als_beats_one_and_a_half_times_the_mean_baseline(spark, mid_dir):
    r = ratings.ratings_als_fit(spark, mid_dir).first()
    assert math.isfinite(r["rmse"]) and r["rmse"] < 1.5 * r["rmse_baseline"]


def test_als_fit_is_finite_and_recommends(spark, mid_dir):
    r = ratings.ratings_als_fit(spark, mid_dir).first()
    assert r["n_test"] > 0 and math.isfinite(r["rmse"])
    recs = ratings.ratings_als_recommend(spark, mid_dir)
    assert recs.count() > 0 and recs.where(F.col("rank") > 5).count() == 0


def test_approximate_summaries_within_bounds(spark, mid_dir):
    exact = {r["itemId"]: r for r in interactions.item_user_counts(spark, mid_dir).collect()}
    for r in summaries.approx_users_per_item(spark, mid_dir).collect():
        users = exact[r["itemId"]]["users"]
        assert abs(r["users_est"] - users) <= 0.05 * users and r["rows"] == exact[r["itemId"]]["events"]
    log = interactions.interaction_log(spark, mid_dir).where(F.col("itemId").isNotNull())
    n = log.count()
    counts = {r["itemId"]: r["c"] for r in log.groupBy("itemId").agg(F.count(F.lit(1)).alias("c")).collect()}
    top = summaries.approx_top_items(spark, mid_dir).collect()
    kth = sorted(counts.values(), reverse=True)[19]
    assert all(abs(r["rows_est"] - counts[r["itemId"]]) <= 0.001 * n for r in top)
    returned = {r["itemId"] for r in top}
    assert all(i in returned for i, c in counts.items() if c > kth + 0.002 * n)
    sw = read_table(spark, mid_dir, "store_weeks").select(
        F.col("_tenant.storeType").alias("t"), F.col("_tenant.weeklySales").alias("v")).toPandas()
    sw = sw[sw["t"].notna() & sw["v"].notna()]
    for r in summaries.approx_sales_quantiles(spark, mid_dir).collect():
        vals = sorted(sw.loc[sw["t"] == r["storeType"], "v"])
        assert r["n"] == len(vals)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q95", 0.95)):
            lo = sum(v < r[name] for v in vals)
            hi = sum(v <= r[name] for v in vals)
            assert r[name] in vals and lo - 0.01 * len(vals) <= p * len(vals) <= hi + 0.01 * len(vals)
