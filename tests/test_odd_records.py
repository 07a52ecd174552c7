"""Records at the edges of what the jobs accept.  All rows are made up for the tests."""

from pyspark.sql import functions as F

from basketry.operators.panel import number_duplicates, store_calendar
from basketry.sources.uploads import validate_bodies

BODY = '{"_id": "a", "timestamp": "2024-01-05T00:00:00Z", "_tenant": {"date": "1/5/2024", "store": 1, "weeklySales": 2.5}}'


def test_text_after_the_json_object_is_rejected(spark):
    bodies = [BODY, f" {BODY}\n", f"{BODY} trailing", BODY + BODY, f"{BODY}, {BODY}", f"{BODY}] x", f"{BODY}}} x"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    valid = {r.i for r in validate_bodies(rows).where(F.col("reason").isNull()).select("i").collect()}
    assert valid == {0, 1}


def test_rows_with_a_null_date_are_numbered(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "b"), (1, "x", "c"), (2, None, "d")], "store int, date string, id string")
    got = {(r.id, r.seq, r.group_size) for r in number_duplicates(rows, ["store", "date"], ["id"]).collect()}
    assert got == {("a", 1, 2), ("b", 2, 2)}


def test_store_without_a_friday_has_no_calendar(spark):
    rows = spark.sql("SELECT 1 AS store, DATE'2024-01-03' AS date UNION ALL SELECT 2, DATE'2024-01-05'")
    assert [(r.store, str(r.date)) for r in store_calendar(rows).collect()] == [(2, "2024-01-05")]
