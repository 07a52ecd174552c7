"""Distributed row numbering against a brute-force sort."""

import random

from basketry.operators.ranking import PART, dense_ids, place_in_order, rank_collapsed, rank_rows


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        ts = rnd.choice([None, rnd.randint(0, 50)])  # many ties and some nulls in the first key
        out.append((f"id{rnd.randint(0, 10_000):05d}-{i}", ts, rnd.choice(["a", "b", None, "é", ""])))
    return out


def test_rank_rows_matches_sorted_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, ts int, s string")
    got = {r["id"]: r["rank"] for r in rank_rows(df, ["ts", "id"], parts=7).collect()}
    expected = sorted(rows, key=lambda r: ((r[1] is not None), r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_rank_rows_string_key_and_partitioning(spark):
    rows = _rows(300, seed=3)
    df = spark.createDataFrame(rows, "id string, ts int, s string")
    a = {r["id"]: r["rank"] for r in rank_rows(df, ["id"], parts=5).collect()}
    b = {r["id"]: r["rank"] for r in rank_rows(df.repartition(13), ["id"], parts=11).collect()}
    expected = {rid: i + 1 for i, rid in enumerate(sorted(r[0] for r in rows))}
    assert a == expected and b == expected


def test_rank_collapsed_gives_copies_consecutive_positions(spark):
    base = [("k1", 3), ("k2", 1), ("k3", 2)]
    rows = base + [("k2", 1)] * 5 + [("k3", 2)]  # repeated copies of two keys
    df = spark.createDataFrame(rows, "k string, v int")
    ranked = sorted((r["rank"], r["k"]) for r in rank_collapsed(df, ["v", "k"], ["k"]).collect())
    assert [k for _, k in ranked] == ["k2"] * 6 + ["k3"] * 2 + ["k1"]
    assert [r for r, _ in ranked] == list(range(1, 10))


def test_dense_ids_are_gapless_in_binary_order(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "a", "B", None, "a", "é", "aa"]], "v string")
    got = {r["v"]: r["id"] for r in dense_ids(df, "v").collect()}
    assert got == {v: i for i, v in enumerate(sorted({"b", "a", "B", "é", "aa"}, key=lambda s: s.encode()))}


def _spread_and_ranks(df, order_by, parts):
    """Rows of each range, and whether the ranks follow the order of the keys."""
    sizes = [r["count"] for r in place_in_order(df, order_by, parts).groupBy(PART).count().collect()]
    ranked = sorted(rank_rows(df, order_by, parts=parts).collect(), key=lambda r: r["rank"])
    keys = [tuple(r[c] for c in order_by) for r in ranked]
    return sizes, [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and keys == sorted(keys)


def test_values_with_one_prefix_spread_over_all_ranges(spark):
    df = spark.range(20_000).selectExpr("format_string('SKU-%08d', id) AS v").repartition(5)
    sizes, right = _spread_and_ranks(df, ["v"], 64)
    assert right and len(sizes) == 64 and max(sizes) < 4 * 20_000 / 64


def test_few_leading_values_spread_over_all_ranges(spark):
    df = spark.range(14_300).selectExpr("id % 11 AS day", "id AS store").repartition(5)
    sizes, right = _spread_and_ranks(df, ["day", "store"], 64)
    assert right and len(sizes) == 64 and max(sizes) < 4 * 14_300 / 64


def test_no_rows_have_no_ranks(spark):
    assert rank_rows(spark.createDataFrame([], "v string"), ["v"]).count() == 0


def test_number_duplicates_in_a_hot_group(spark):
    import datetime as dt

    from basketry.operators.panel import number_duplicates

    t0 = dt.datetime(2011, 1, 1)
    rows = [(1, "2/5/2010", f"id{i:03d}", t0 + dt.timedelta(hours=i % 40)) for i in range(300)]  # one hot group
    rows += [(2, "2/5/2010", "x", t0), (2, "2/5/2010", "x", t0), (3, "2/5/2010", "y", t0)]  # exact copies; a single row
    df = spark.createDataFrame(rows, "store long, date string, _id string, timestamp timestamp")
    got = number_duplicates(df, ["store", "date"], ["timestamp", "_id"]).collect()
    hot = sorted((r["timestamp"], r["_id"], r["seq"]) for r in got if r["store"] == 1)
    assert [x[2] for x in hot] == list(range(1, 301))
    assert sorted(r["seq"] for r in got if r["store"] == 2) == [1, 2]
    assert all(r["group_size"] == (300 if r["store"] == 1 else 2) for r in got)
    assert not [r for r in got if r["store"] == 3]


def test_number_duplicates_collapses_copies(spark):
    import datetime as dt

    from basketry.operators.panel import number_duplicates

    t0 = dt.datetime(2011, 1, 1)
    rows = [(1, "d", "a", t0)] * 50 + [(1, "d", "b", t0 - dt.timedelta(hours=1))]  # one record copied 50 times
    df = spark.createDataFrame(rows, "store long, date string, _id string, timestamp timestamp")
    got = number_duplicates(df, ["store", "date"], ["timestamp", "_id"], copy_key=["_id"]).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r["_id"], []).append(r["seq"])
    assert by_id["b"] == [1] and sorted(by_id["a"]) == list(range(2, 52))
    assert all(r["group_size"] == 51 for r in got)
