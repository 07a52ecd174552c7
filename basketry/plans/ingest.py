"""Ingestion of uploaded JSON sales lines (``sales_uploads``, ``upload_batches``).

- ``retail_ingest_json``: validate every line, quarantine the bad ones with a reason and
  store the good ones as a Parquet dataset in the declared record layout.
- ``retail_ingest_once``: restartable load of closed, successful batches.  The dataset is
  partitioned by batch; a batch is written with dynamic partition overwrite and recorded in a
  ledger only after its data is committed, so a rerun skips it and a restart after a stop
  rewrites a half-written batch instead of duplicating it.
- ``upload_batch_audit``: line, validity and duplicate-body counts per batch.
- ``upload_field_profile``: the fields and value types that records carry, beside the declared ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import job_dir, read_stored, read_table, write_dataset
from basketry.sources.uploads import NAMESPACE, PAYLOAD_KINDS, field_types, nest_payload, validate_bodies

DECLARED_TYPES = {"_id": "string", "eventType": "string", "timestamp": "string", NAMESPACE: "object"} | {
    f"{NAMESPACE}.{name}": kind for name, kind in PAYLOAD_KINDS.items()
}
FLAT_COLUMNS = ["batch_id", "line_no", "_id", "eventType", "timestamp", *PAYLOAD_KINDS]


def upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload lines with exact repeats removed (rows equal in batch_id, line_no are copies)."""
    return read_table(spark, tables_dir, "sales_uploads").dropDuplicates(["batch_id", "line_no"])


def flat_valid(validated: DataFrame) -> DataFrame:
    """Valid lines as flat typed columns in the declared field order."""
    return validated.where(F.col("reason").isNull()).select(*FLAT_COLUMNS)


def ingest_json(spark: SparkSession, lines: DataFrame, out: str, mode: str = "overwrite") -> DataFrame:
    """Validate ``lines`` (batch_id, line_no, body), write quarantine and dataset under ``out``.

    Returns the stored dataset, flattened.
    """
    validated = validate_bodies(lines.dropDuplicates(["batch_id", "line_no"])).cache()
    quarantine = validated.where(F.col("reason").isNotNull()).select("batch_id", "line_no", "reason", "body")
    write_dataset(quarantine, f"{out}/quarantine", mode=mode)
    write_dataset(nest_payload(flat_valid(validated)), f"{out}/dataset", mode=mode)
    validated.unpersist()
    stored = spark.read.parquet(f"{out}/dataset")
    return stored.select("batch_id", "line_no", "_id", "eventType", "timestamp", *[F.col(f"_tenant.{k}").alias(k) for k in PAYLOAD_KINDS])


def retail_ingest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid uploaded records as flat typed rows; invalid lines go to a quarantine table."""
    out = job_dir(spark, "retail_ingest_json", tables_dir, fresh=True)
    return ingest_json(spark, upload_lines(spark, tables_dir), out)


def loadable_batches(batches: DataFrame) -> DataFrame:
    """Batches that finished successfully: status ``success`` and a close time."""
    return batches.where((F.col("status") == "success") & F.col("closed_at").isNotNull()).select("batch_id")


def ingest_once(spark: SparkSession, lines: DataFrame, batches: DataFrame, target: str, max_batches: int | None = None) -> DataFrame:
    """Load each loadable batch into ``target`` exactly once and return the dataset.

    The ledger ``<target>/_loaded`` lists loaded batch ids.  Batches not in it are written
    with dynamic partition overwrite (replacing any partial output of an earlier stopped
    run), then appended to the ledger.  ``max_batches`` stops after that many new batches,
    which a caller can use to load in slices.
    """
    data, ledger = f"{target}/data", f"{target}/_loaded"
    done = read_stored(spark, ledger, "batch_id long").select("batch_id")
    todo = loadable_batches(batches).join(done, "batch_id", "left_anti")
    if max_batches is not None:
        todo = todo.orderBy("batch_id").limit(max_batches)
    todo = todo.cache()
    if todo.take(1):
        todo_lines = lines.join(todo, "batch_id", "left_semi").dropDuplicates(["batch_id", "line_no"])
        valid = flat_valid(validate_bodies(todo_lines))
        (valid.select("batch_id", "line_no", "_id", "store", "date", "weeklySales").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(data))
        write_dataset(todo.withColumn("loaded_at", F.current_timestamp()), ledger, mode="append")
    todo.unpersist()
    stored = read_stored(spark, data, "batch_id long, line_no int, _id string, store long, date string, weeklySales double")
    loaded = read_stored(spark, ledger, "batch_id long").select("batch_id")
    return stored.join(loaded, "batch_id", "left_semi").select("batch_id", "line_no", "_id", "store", "date", "weeklySales")


def retail_ingest_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load closed, successful upload batches into the sales dataset exactly once."""
    target = job_dir(spark, "retail_ingest_once", tables_dir)
    lines = upload_lines(spark, tables_dir)
    return ingest_once(spark, lines, read_table(spark, tables_dir, "upload_batches"), target)


def upload_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: distinct lines, valid and invalid records, and lines whose body text also
    occurs in another batch (compared through a SHA-256 digest, so only digests shuffle)."""
    lines = upload_lines(spark, tables_dir)
    checked = validate_bodies(lines).select("batch_id", "line_no", (F.col("reason").isNull()).alias("ok"),
                                            F.sha2("body", 256).alias("h"))
    spread = checked.select("batch_id", "h").distinct().groupBy("h").agg(F.count(F.lit(1)).alias("n_batches"))
    per_line = checked.join(spread, "h")
    per_batch = per_line.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("ok").cast("long")).alias("valid"),
        F.sum((F.col("n_batches") > 1).cast("long")).alias("duplicate_bodies"),
    )
    batches = read_table(spark, tables_dir, "upload_batches").select("batch_id", "file_name", "status")
    out = batches.join(per_batch, "batch_id", "left")
    lines_n = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    valid_n = F.coalesce(F.col("valid"), F.lit(0)).cast("long")
    return out.select(
        "batch_id", "file_name", "status", lines_n.alias("lines"), valid_n.alias("valid"),
        (lines_n - valid_n).alias("invalid"), F.coalesce(F.col("duplicate_bodies"), F.lit(0)).cast("long").alias("duplicate_bodies"),
    )


def upload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member path and JSON type of the uploaded records: lines and batches that have it, and the declared type.

    Lines are counted by batch first, so a field that every record has is spread over the batches.
    """
    by_batch = field_types(upload_lines(spark, tables_dir)).groupBy("batch_id", "path", "type").agg(F.count(F.lit(1)).alias("n"))
    profile = by_batch.groupBy("path", "type").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("batches"))
    declared = F.create_map(*[F.lit(x) for pair in DECLARED_TYPES.items() for x in pair])
    return profile.withColumn("declared", F.try_element_at(declared, F.col("path")))
