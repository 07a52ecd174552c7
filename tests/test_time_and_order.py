"""Visits, as-of values, search outcomes, ordered files and later-row evaluation on built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from basketry.operators.as_of import known_at
from basketry.operators.ratings import search_outcomes, taxonomy_nodes
from basketry.operators.visits import group_visits
from basketry.plans import handover
from basketry.plans.interactions import category_demand, evaluate_on_later_rows
from basketry.sources.tables import read_in_order

T0 = dt.datetime(2024, 3, 1, 23, 10)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_visits_follow_pauses_across_hours_and_midnight(spark):
    rnd = random.Random(4)
    times = {"u": [0, 30, 60, 90.001, 90.001, 200, 229, 230.5], "v": sorted(rnd.choice([0, 29.9, 30, 30.1, 55, 61]) + 45 * rnd.randrange(60) for _ in range(200))}
    rows = [(f"{u}{i:03}", at(m), u, rnd.choice([None, "home", "cart"]), rnd.choice([None, None, "mail"]), rnd.random() < 0.2, rnd.choice([None, 1.5]))
            for u, ms in times.items() for i, m in enumerate(ms)]
    expected = []
    for u in times:
        visits = []
        for r in sorted((r for r in rows if r[2] == u), key=lambda r: (r[1], r[0])):
            if not visits or r[1] - visits[-1][-1][1] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(r)
        for n, v in enumerate(visits, 1):
            expected.append((u, n, v[0][1], v[-1][1], len(v), v[0][3], next((r[4] for r in v if r[4]), None), sum(r[5] for r in v), sum(r[6] or 0 for r in v)))
    columns = "_id string, timestamp timestamp, userId string, page string, campaign string, purchase boolean, revenue double"
    hits = spark.createDataFrame([*rows, rows[0], ("x", at(1), None, "home", None, True, 9.0)], columns)
    got = sorted(map(tuple, group_visits(hits).collect()))
    assert got == sorted(expected) and got[0][4] == 3 and sum(r[4] for r in got) == len(rows)
    assert group_visits(hits.where("false")).count() == 0


def test_known_sales_equal_a_search_through_all_records(spark):
    rnd = random.Random(9)
    weeks = [dt.date(2012, 1, 6) + dt.timedelta(days=7 * i) for i in range(4)]
    records = [(rnd.choice([1, 2, None]), rnd.choice([*weeks, None]), rnd.choice([None, 1.0, 2.0, 3.0]), at(rnd.randrange(20)), f"r{i:03}") for i in range(120)]
    runs = [(f"s{i}", rnd.choice([1, 2, 3, None]), rnd.choice([*weeks, None]), at(rnd.randrange(-2, 22))) for i in range(60)]
    expected = []
    for rid, store, week, run_at in runs:
        of_store = [r for r in records if store is not None and r[0] == store and r[1] is not None]
        known = [r for r in of_store if r[3] <= run_at]
        same, ever = ([r for r in rows if r[1] == week] for rows in (known, of_store))
        best, final = (max(rows, key=lambda r: (r[3], r[4]), default=(None,) * 5) for rows in (same, ever))
        expected.append((rid, best[2], best[3], max((r[1] for r in known), default=None), final[2]))
    got = known_at(spark.createDataFrame(runs, "rid string, store long, week date, run_at timestamp"),
                   spark.createDataFrame(records, "store long, week date, weeklySales double, timestamp timestamp, _id string"))
    assert sorted(map(tuple, got.select("rid", "known_sales", "known_at", "newest_week", "final_sales").collect())) == sorted(expected)


def test_search_outcomes_reach_over_hours(spark):
    events = [("a", 0, "search", " Café "), ("a", 70, "view", None), ("a", 200, "Purchase", None), ("a", 201, "search", "CAFÉ"),
              ("b", 5, "view", None), ("b", 6, "search", ""), ("b", 7, "search", None), ("b", 8, "add-to-cart", None), ("b", 300, "other", None)]
    rows = [(i, v, at(m), a, t) for i, (v, m, a, t) in enumerate(events)]
    got = search_outcomes(spark.createDataFrame([*rows, rows[1]], "hit_id long, visitor_id string, event_time timestamp, action string, search_term string"))
    assert {tuple(r) for r in got.collect()} == {("café", 2, 1, 1, 0, 1, 1), (None, 2, 1, 0, 1, 0, 1)}


def test_taxonomy_counts_add_up(spark):
    catalog = spark.createDataFrame([("p1", "A > b>"), ("p2", "a"), ("p3", "c > b > d"), ("p4", " > "), ("p5", None)], "product_id string, taxonomy string")
    events = spark.createDataFrame([(1, "v", "view", "p1"), (2, "v", "view", "p2"), (3, "w", "view", "p1"), (3, "w", "view", "p1"), (4, "w", "search", "p3"), (5, "v", "view", "p5")],
                                   "hit_id long, visitor_id string, action string, product_id string")
    got = {r.path: tuple(r)[1:] for r in taxonomy_nodes(catalog, events).select("path", "level", "parent", "products", "own_products", "events", "visitors").collect()}
    assert got == {"a": (1, None, 2, 1, 3, 2), "a > b": (2, "a", 1, 1, 2, 2), "c": (1, None, 1, 0, 0, 0), "c > b": (2, "c", 1, 0, 0, 0), "c > b > d": (3, "c > b", 1, 1, 0, 0)}


def test_positions_hold_over_many_files(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("_t.x")).orderBy("`_t.x`")
    rows.write.option("maxRecordsPerFile", 300).parquet(str(tmp_path / "r"))
    values = [r[0] for r in read_in_order(spark, str(tmp_path / "r")).orderBy("pos").select("`_t.x`").collect()]
    assert values == sorted(values) and len(values) == 5000
    assert read_in_order(spark, str(tmp_path / "r")).agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first() == (1, 5000, 5000)


def test_handed_over_files_have_dotted_names_and_are_replaced(spark, small_dir, tmp_path):
    records = spark.read.parquet(f"{small_dir}/store_weeks.parquet")
    first = handover.hand_over(spark, records, str(tmp_path), validate=("2012-02-03", "2012-03-02"))
    count = first.count()
    assert handover.hand_over(spark, records, str(tmp_path), validate=("2012-02-03", "2012-03-02")).count() == count
    written = spark.read.parquet(str(tmp_path / "validate"))
    assert "_tenant.storeType" in written.columns and "_id" in written.columns and "pos" not in written.columns
    assert written.agg(F.max("`_tenant.date`")).first()[0] <= "2012-03-02"


def test_demand_matches_spellings_and_keeps_unknown_items(spark):
    log = [("1", " sku-1 ", "u", "purchase"), ("2", "SKU-1", "u", "view"), ("3", "Sku-1", None, " Purchase"), ("4", "nope", "w", "purchase"), ("5", None, "w", "view")]
    rows = [(i, at(0), item, user, kind, at(0)) for i, item, user, kind in log]
    table = spark.createDataFrame([*rows, rows[0]], "_id string, timestamp timestamp, itemId string, userId string, interactionType string, event_time timestamp")
    catalog = spark.createDataFrame([("SKU-1", "A > B > C", 2.0), ("sku-1", "X > Y", 5.0)], "product_id string, taxonomy string, price double")
    assert {tuple(r) for r in category_demand(table, catalog).collect()} == {(T0.date(), "a > b", 3, 1, 2, 4.0), (T0.date(), None, 1, 1, 1, 0.0)}


@pytest.mark.parametrize("shift", [0, 1])
def test_models_learn_from_the_past_only(spark, tmp_path, shift):
    past = [(f"p{i}", at(i), "u1" if i % 2 else "u2", "old" if i % 4 else "rare") for i in range(10)]
    later = [(f"q{i}", at(100 + i), "u1" if i % 2 else "u3", "new") for i in range(10 + shift)]
    log = spark.createDataFrame([*past, *later, (None, at(0), "u1", None)], "_id string, timestamp timestamp, userId string, itemId string")
    metrics = {(r.model, r.name): r.value for r in evaluate_on_later_rows(spark, log, str(tmp_path)).collect()}
    assert set(metrics.values()) == {0.0} and len(metrics) == 4
    assert {r.itemId for r in spark.read.parquet(str(tmp_path / "models/popularity")).collect()} == {"old", "rare"}
    assert {r.userId for r in spark.read.parquet(str(tmp_path / "lists/model=popularity")).collect()} == {"u1", "u3"}
