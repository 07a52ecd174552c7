"""Streams survive a restart without duplicates; approximate summaries stay inside their bounds."""

import os
import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.operators import approx
from basketry.streaming import jobs, latest


def _copy_table(src_dir, name, dst_dir):
    os.makedirs(dst_dir, exist_ok=True)
    shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{name}.parquet"))


def test_item_counts_restart_adds_nothing(spark, small_dir, tmp_path):
    tables = str(tmp_path / "tables")
    _copy_table(small_dir, "interactions", tables)
    out = str(tmp_path / "out")
    first = sorted(map(tuple, jobs.item_counts_stream(spark, tables, out).collect()))
    second = sorted(map(tuple, jobs.item_counts_stream(spark, tables, out).collect()))
    assert first == second and first


def test_upload_stream_restart_keeps_each_line_once(spark, small_dir, tmp_path):
    tables = str(tmp_path / "tables")
    _copy_table(small_dir, "sales_uploads", tables)
    out = str(tmp_path / "out")
    n1 = jobs.ingest_uploads_stream(spark, tables, out).count()
    n2 = jobs.ingest_uploads_stream(spark, tables, out).count()
    keys = jobs.ingest_uploads_stream(spark, tables, out).groupBy("batch_id", "line_no").count()
    assert n1 == n2 and keys.where(F.col("count") > 1).count() == 0


def test_heavy_hitters_find_the_most_frequent(spark):
    rnd = random.Random(5)
    items = [f"i{min(int(rnd.paretovariate(1.2)), 3000)}" for _ in range(20000)]
    df = spark.createDataFrame([(x,) for x in items] + [(None,)] * 9000, "item string").repartition(6)
    exact = sorted(Counter(items).values(), reverse=True)[:20]
    got = approx.heavy_hitters(df, "item", 20).collect()
    assert sorted((r["est"] for r in got), reverse=True) == exact
    assert all(r["est"] == items.count(r["item"]) for r in got)


def test_approx_quantiles_return_values_of_the_column(spark):
    vals = [float(v) for v in range(1000)]
    df = spark.createDataFrame([("A", v) for v in vals], "g string, v double")
    row = approx.quantiles_per_group(df, "g", "v", [0.25, 0.5, 0.95]).first()
    assert row["n"] == 1000
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q95", 0.95)):
        assert row[name] in vals and abs(row[name] - p * 1000) <= 10


def test_distinct_per_group_in_small_and_large_groups(spark):
    sizes = [1, 40, 3_000, 60_000]
    rows = spark.range(2 * max(sizes)).withColumn("g", F.explode(F.array(*[F.lit(n) for n in sizes]))).where("id < 2 * g")
    got = approx.distinct_per_group(rows.selectExpr("g", "id % g AS u").repartition(5), "g", "u").collect()
    assert len(got) == len(sizes)
    for r in got:
        assert abs(r["est"] - r["g"]) <= 0.03 * r["g"] and r["rows"] == 2 * r["g"]


def _newest_first(spark, small_dir, tables, name, files=4):
    """Table ``name`` as several files that arrive newest records first, with the oldest ones repeated in the end."""
    rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).orderBy(F.col("timestamp").desc()).toPandas()
    size = len(rows) // files + 1
    parts = [rows[i : i + size] for i in range(0, len(rows), size)]
    parts.append(parts[0])
    for i, part in enumerate(parts):
        schema = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).schema
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")
    return len(parts)


def test_dedup_stream_loses_and_repeats_nothing_out_of_order(spark, small_dir, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    _newest_first(spark, small_dir, tables, "interactions")
    got = jobs.dedup_interactions_stream(spark, tables, out, max_files_per_trigger=1)
    ids = spark.read.parquet(f"{tables}/interactions.parquet").select("_id").distinct()
    assert got.count() == ids.count() == got.select("_id").distinct().count()


def test_redelivered_records_add_nothing_and_unreadable_ones_stop_the_batch(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    batch = jobs._flat_interactions(spark.read.parquet(os.path.join(small_dir, "interactions.parquet")))
    write = jobs.new_record_writer(data)
    write(batch, 0)
    n = spark.read.parquet(data).count()
    write(batch, 0)
    assert spark.read.parquet(data).count() == n
    for file in (tmp_path / "data").rglob("*.parquet"):
        file.write_bytes(b"deliberately not a Parquet file")
        (file.parent / f".{file.name}.crc").unlink()
    with pytest.raises(Exception):
        write(batch, 1)


def test_hourly_windows_over_several_batches_match_the_table(spark, small_dir, tmp_path):
    tables = str(tmp_path / "tables")
    _newest_first(spark, small_dir, tables, "interactions")
    got = jobs.hourly_windows_stream(spark, tables, str(tmp_path / "out"), lateness="200 days", max_files_per_trigger=1)
    rows = jobs._flat_interactions(spark.read.parquet(f"{tables}/interactions.parquet")).where("event_time IS NOT NULL")
    hours = rows.groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "interactionType")
    want = hours.agg(F.count("*").alias("rows"), F.countDistinct("userId").alias("users"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_dedup_stream_keeps_one_row_per_id_across_restarts(spark, small_dir, tmp_path):
    tables = str(tmp_path / "tables")
    _copy_table(small_dir, "interactions", tables)
    out = str(tmp_path / "out")
    first = jobs.dedup_interactions_stream(spark, tables, out)
    n_ids = spark.read.parquet(os.path.join(tables, "interactions.parquet")).select("_id").distinct().count()
    assert first.count() == n_ids
    assert jobs.dedup_interactions_stream(spark, tables, out).count() == n_ids


def test_hits_stream_restart_does_not_repeat_rows(spark, small_dir, tmp_path):
    tables = str(tmp_path / "tables")
    _copy_table(small_dir, "hits", tables)
    out = str(tmp_path / "out")
    n1 = jobs.hits_interactions_stream(spark, tables, out).count()
    assert jobs.hits_interactions_stream(spark, tables, out).count() == n1 > 0


def test_writer_runs_continuously_and_matches_the_run_to_end(spark, small_dir, tmp_path):
    tables = str(tmp_path / "tables")
    _copy_table(small_dir, "interactions", tables)
    query = jobs.item_counts_writer(spark, tables, str(tmp_path / "live")).trigger(processingTime="1 second").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    live = latest.current_values(spark, str(tmp_path / "live"), *jobs.ITEM_COUNTS)
    once = jobs.item_counts_stream(spark, tables, str(tmp_path / "once"))
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, once.collect()))


def test_snapshots_give_the_newest_values_and_survive_a_replay(spark, tmp_path):
    out, key, schema = str(tmp_path), ["k"], "k string, n long"
    assert latest.current_values(spark, out, key, schema).count() == 0
    write = latest.update_writer(out, key, schema, snapshot_every=2)
    batches = [{"a": 1, None: 1}, {"a": 2, "b": 1}, {"b": 5}, {"a": 3}, {"c": None}, {}]
    want = {}
    for number, updates in enumerate(batches):
        batch = spark.createDataFrame(list(updates.items()), schema)
        want |= updates
        for _ in range(2):
            write(batch, number)
            assert sorted(map(str, latest.current_values(spark, out, key, schema).collect())) == sorted(
                map(str, spark.createDataFrame(list(want.items()), schema).collect()))
    assert {r[0] for r in spark.read.parquet(f"{out}/snapshots").select("__upto").distinct().collect()} == {1, 3, 5}


def test_updates_that_a_snapshot_covers_may_expire(spark, tmp_path):
    out, key, schema = str(tmp_path), ["k"], "k string, n long"
    write = latest.update_writer(out, key, schema, snapshot_every=3)
    for number in range(4):
        write(spark.createDataFrame([("a", number), (f"only in {number}", 1)], schema), number)
    for number in range(3):
        shutil.rmtree(tmp_path / "updates" / f"__batch={number}")
    values = dict(map(tuple, latest.current_values(spark, out, key, schema).collect()))
    assert values == {"a": 3} | {f"only in {n}": 1 for n in range(4)}


def test_partitioned_appends_write_few_files(spark, tmp_path):
    """Three days, one with most rows: no day gets a file from every task."""
    rows = spark.range(6000).selectExpr(
        "'i' || id AS _id", "timestamp_seconds(86400 * if(id < 5000, 0, id % 3)) AS timestamp", "'x' AS itemId", "'u' AS userId",
        "'view' AS interactionType", "timestamp_seconds(id) AS event_time").repartition(8)
    jobs.new_record_writer(str(tmp_path / "data"))(rows, 0)
    files = list((tmp_path / "data").rglob("*.parquet"))
    assert len(files) <= 3 + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.read.parquet(str(tmp_path / "data")).count() == 6000
