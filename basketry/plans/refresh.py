"""Upkeep of stored panel features as new sales batches are uploaded.

The panel keeps one record for each store and week, so what a batch adds is known once its records are compared with
the stored panel: the records that earlier runs have reduced are never read again.  A ledger names the record files
and upload batches that the stored panel holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import parse_date
from basketry.operators.panel import PAYLOAD, flat_records, panel_features
from basketry.operators.rows import latest_per_key
from basketry.plans.ingest import flat_valid, loadable_batches, upload_lines
from basketry.sources.tables import job_dir, read_stored, read_table, write_dataset
from basketry.sources.uploads import validate_bodies

#: Of a store's records for one week the largest in this order counts; an uploaded record beats an equal older one.
PRECEDENCE = ["timestamp", "_id", "batch_id", "line_no"]
VALUES = [c for c in PAYLOAD if c not in ("store", "date")]


def _latest(records: DataFrame) -> DataFrame:
    return latest_per_key(records, ["store", "week"], PRECEDENCE, [*VALUES, *PRECEDENCE])


def _dated(records: DataFrame) -> DataFrame:
    dated = records.withColumn("week", parse_date("date")).where(F.col("week").isNotNull())
    return dated.select("store", "week", *VALUES, *PRECEDENCE)


def record_files(records: DataFrame) -> dict[str, str]:
    """The files that ``records`` are read from, with size and time of change (no column is read)."""
    stamp = F.concat_ws("|", "_metadata.file_size", "_metadata.file_modification_time")
    return {r[0]: r[1] for r in records.select("_metadata.file_path", stamp).distinct().collect()}


def refresh_features(spark: SparkSession, records: DataFrame, lines: DataFrame, batches: DataFrame, target: str) -> DataFrame:
    """Bring the panel features stored under ``target`` up to date and return them.

    ``records`` is a scan of ingested sales records; ``lines`` and ``batches`` are the uploads, of which closed and
    successful batches count.  Only files and batches that the ledger lacks are read.  If one that it names is gone,
    changed or no longer successful, the panel is built anew.  Batches may come one at a time, in any order, or all
    at once: the stored rows are the same, and a run without news changes nothing.

    Two copies are kept in turn, and the last step of a run names the one that counts, so a run that stops half-way
    leaves the features of the run before it.
    """
    version = read_stored(spark, f"{target}/runs", "version long").agg(F.max("version")).first()[0]
    files = record_files(records)
    current = {("file", f"{path}|{stamp}") for path, stamp in files.items()}
    current |= {("batch", str(r.batch_id)) for r in loadable_batches(batches).collect()}
    done = set() if version is None else {tuple(r) for r in spark.read.parquet(f"{target}/{version % 2}/ledger").collect()}
    if done and done == current:
        return spark.read.parquet(f"{target}/{version % 2}/features")
    kept = done if done <= current else set()

    added = [path for path, stamp in files.items() if ("file", f"{path}|{stamp}") not in kept]
    if len(added) < len(files):
        records = records.where(F.col("_metadata.file_path").isin(added))
    ingested = flat_records(records).withColumns({"batch_id": F.lit(None).cast("long"), "line_no": F.lit(None).cast("int")})
    new_batches = [int(key) for kind, key in current - kept if kind == "batch"]
    uploaded = flat_valid(validate_bodies(lines.where(F.col("batch_id").isin(new_batches)).dropDuplicates(["batch_id", "line_no"])))
    panel = _latest(_dated(ingested).unionByName(_dated(uploaded)))
    if kept:
        panel = _latest(panel.unionByName(spark.read.parquet(f"{target}/{version % 2}/panel")))

    version = (version or 0) + 1
    out = f"{target}/{version % 2}"
    write_dataset(panel, f"{out}/panel", mode="overwrite")
    stored = spark.read.parquet(f"{out}/panel").withColumnRenamed("week", "date")
    write_dataset(panel_features(stored), f"{out}/features", mode="overwrite")
    write_dataset(spark.createDataFrame(sorted(current), "kind string, name string"), f"{out}/ledger", mode="overwrite")
    write_dataset(spark.range(version, version + 1, numPartitions=1).toDF("version"), f"{target}/runs", mode="append")
    return spark.read.parquet(f"{out}/features")


def retail_features_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Panel features over all ingested records and the upload batches that are ready, kept up to date in ``target``."""
    return refresh_features(
        spark, read_table(spark, tables_dir, "store_weeks"), upload_lines(spark, tables_dir),
        read_table(spark, tables_dir, "upload_batches"), target or job_dir(spark, "retail_features_refresh", tables_dir),
    )
