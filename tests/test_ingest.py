"""Upload validation on made-up bodies, and exactly-once batch loading."""

import json

from pyspark.sql import functions as F

from basketry.plans import ingest
from basketry.sources.uploads import field_types, members, validate_bodies

GOOD = {"_id": "x1", "eventType": "retail.sales", "timestamp": "2010-02-08T00:00:00Z",
        "_tenant": {"date": "2/5/2010", "store": 7, "storeType": "A", "weeklySales": 10.5, "storeSize": 3,
                    "temperature": 1, "regionalFuelPrice": 2.5, "markdown": None, "cpi": 1.0, "unemployment": 5.0,
                    "isHoliday": False}}


def _variant(**tenant):
    body = json.loads(json.dumps(GOOD))
    for k, v in tenant.items():
        if v is ...:
            body["_tenant"].pop(k)
        else:
            body["_tenant"][k] = v
    return json.dumps(body)


def test_validation_rules(spark):
    # all bodies below are made up for the test
    bodies = {
        "good": json.dumps(GOOD),
        "nan_text": _variant(temperature="NaN"),
        "extra_field": _variant(promo="x" * 500),
        "absent_optional": _variant(markdown=..., cpi=...),
        "store_text": _variant(store="7"),
        "store_float": _variant(store=7.0),
        "no_store": _variant(store=...),
        "sales_unit": _variant(weeklySales="10.5 USD"),
        "bool_text": _variant(isHoliday="false"),
        "truncated": json.dumps(GOOD)[:60],
        "no_tenant": json.dumps({k: v for k, v in GOOD.items() if k != "_tenant"}),
        "array": "[1, 2]",
        "id_number": json.dumps(dict(GOOD, _id=5)),
        "bad_time": json.dumps(dict(GOOD, timestamp="yesterday")),
    }
    df = spark.createDataFrame(list(bodies.items()), "name string, body string")
    got = {r["name"]: r for r in validate_bodies(df).collect()}
    valid = {n for n, r in got.items() if r["reason"] is None}
    assert valid == {"good", "nan_text", "extra_field", "absent_optional"}
    assert got["good"]["store"] == 7 and got["good"]["weeklySales"] == 10.5 and got["good"]["temperature"] == 1.0
    assert got["nan_text"]["temperature"] != got["nan_text"]["temperature"]  # NaN
    assert str(got["good"]["timestamp"]) == "2010-02-08 00:00:00"


def _lines(spark):
    rows = []
    for batch in (1, 2, 3):
        for line in (1, 2):
            body = json.loads(json.dumps(GOOD))
            body["_id"] = f"b{batch}l{line}"
            rows.append((batch, line, json.dumps(body)))
    rows.append((1, 1, rows[0][2]))  # an exact repeated upload row
    rows.append((2, 3, "{broken"))  # made-up truncated line
    return spark.createDataFrame(rows, "batch_id long, line_no int, body string")


def _batches(spark):
    return spark.createDataFrame(
        [(1, "success", True), (2, "success", True), (3, "failed", True)], "batch_id long, status string, closed boolean"
    ).select("batch_id", "status", F.when(F.col("closed"), F.current_timestamp()).alias("closed_at"))


def test_ingest_once_in_slices_equals_one_run(spark, tmp_path):
    lines, batches = _lines(spark), _batches(spark)
    one = sorted(map(tuple, ingest.ingest_once(spark, lines, batches, str(tmp_path / "a")).collect()))
    target = str(tmp_path / "b")
    first = ingest.ingest_once(spark, lines, batches, target, max_batches=1).count()
    rest = sorted(map(tuple, ingest.ingest_once(spark, lines, batches, target).collect()))
    again = sorted(map(tuple, ingest.ingest_once(spark, lines, batches, target).collect()))
    assert first == 2
    assert one == rest == again
    assert {r[0] for r in one} == {1, 2} and len(one) == 4


def test_json_files_load_once(spark, tmp_path):
    from basketry.sources.tables import ingest_json_once
    from basketry.sources.uploads import RECORD_SCHEMA

    src = tmp_path / "in"
    src.mkdir()
    (src / "part.json").write_text(json.dumps(GOOD) + "\n")
    dst = str(tmp_path / "out")
    first = sorted(map(str, ingest_json_once(spark, str(src), dst, RECORD_SCHEMA).collect()))
    (src / "more.json").write_text(json.dumps(dict(GOOD, _id="x2")) + "\n")
    second = sorted(map(str, ingest_json_once(spark, str(src), dst, RECORD_SCHEMA).collect()))
    assert first == second and len(first) == 1


def test_upload_times_are_read_as_utc(spark):
    from basketry.sources.uploads import parse_time

    texts = ["2010-02-08T00:00:00Z", "2010-02-08T01:00:00+01:00", "2010-02-08T00:00:00", "2010-02-08 00:00:00", "08/02/2010"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_time(F.col("t")))).collect()]
    midnight = 1265587200 * 1_000_000
    assert got == [midnight] * 4 + [None]


def test_json_records_keep_microseconds(spark, tmp_path):
    from basketry.sources.tables import write_json

    rows = spark.sql("SELECT TIMESTAMP '2024-03-01 10:11:12.123456' AS t")
    write_json(rows, str(tmp_path / "json"))
    assert spark.read.schema("t timestamp").json(str(tmp_path / "json")).collect() == rows.collect()


def test_models_of_different_splits_have_their_own_folders(spark, small_dir):
    from basketry.plans import brakes

    fitted = brakes.brake_split_sides(spark, small_dir).orderBy("run_label").collect()
    brakes.brake_linear_job(spark, small_dir, ratio=0.5).collect()
    assert brakes.brake_split_sides(spark, small_dir).orderBy("run_label").collect() == fitted


def test_members_of_records_of_any_shape():
    # all bodies below are made up for the test
    body = '{"a": 7, "b": 7.0, "c": 7e0, "d": {"a": {"x": null}, "e": [{"y": 1}]}, "f": "NaN", "A": true, "g": 99999999999999999999999, "h": {}}'
    assert dict(members(body)) == {
        "a": "integer", "b": "number", "c": "number", "d": "object", "d.a": "object", "d.a.x": "null", "d.e": "array",
        "f": "string", "A": "boolean", "g": "integer", "h": "object",
    }
    for odd in (None, "", "[1]", "3", '{"a": NaN}', '{"a": 1} {}', '{"a": 1', '{"a":' * 100_000):
        assert list(members(odd)) == []
    assert dict(members(' {"a": ' + "9" * 10_000 + "}\n")) == {"a": "integer"}


def test_field_types_keep_the_lines_key(spark):
    lines = spark.createDataFrame([(1, '{"a": 1, "\\ud800": 2}'), (2, None), (3, '{"a": "x"}')], "batch_id long, body string")
    assert sorted(map(tuple, field_types(lines).collect())) == [(1, "?", "integer"), (1, "a", "integer"), (3, "a", "string")]
