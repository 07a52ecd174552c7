"""Structured Streaming versions of the ingestion and interaction jobs.

Each ``*_writer`` function returns the configured ``DataStreamWriter`` (source, transformation,
sink and checkpoint); start it with any trigger for continuous operation, for example
``.trigger(processingTime="1 minute").start()``.  The ``*_stream`` functions run the same
writer over everything available now and return the stored result.

Every job keeps its progress in a checkpoint folder, so a stopped query restarts where it
left off.  Sinks are exactly-once:

- appends go to a Parquet file sink, whose commit log ignores replayed batches;
- the upload and de-duplicating streams write through ``foreachBatch`` and anti-join each batch
  against keys already stored for the same upload batches or days (reading only those
  partitions), so a replayed micro-batch adds nothing;
- running aggregates are emitted in update mode and kept by ``streaming.latest``: updates by
  micro-batch id and a regular snapshot, so reading the current values never goes through
  the whole history of updates.

Appends to partitioned folders are sorted into ranges of the partition column and the key first.
Every task then writes few folders, and a folder that holds most of a micro-batch is written by
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.clickstream import hits_to_interactions
from basketry.plans.ingest import flat_valid
from basketry.sources.tables import job_dir, read_stored
from basketry.sources.uploads import validate_bodies
from basketry.streaming.latest import current_values, update_writer
from basketry.streaming.sources import run_to_end, stream_table

INTERACTION_COLUMNS = ["_id", "timestamp", "itemId", "userId", "interactionType", "event_time"]
#: Key columns and schema of the stored running aggregates.
ITEM_COUNTS = (["itemId"], "itemId string, rows long, last_seen timestamp")
USER_HOURS = (["window_start", "interactionType", "userId"], "window_start timestamp, interactionType string, userId string, rows long")
UPLOAD_COLUMNS = ["batch_id", "line_no", "_id", "timestamp", "store", "date", "weeklySales"]


def _flat_interactions(stream: DataFrame) -> DataFrame:
    return stream.select(
        "_id", "timestamp", F.col("_tenant.itemId").alias("itemId"), F.col("_tenant.userId").alias("userId"),
        F.col("_tenant.interactionType").alias("interactionType"), F.col("_tenant.timestamp").alias("event_time"),
    )


# --- uploads ----------------------------------------------------------------------------

def upload_batch_writer(data: str, quarantine: str):
    """foreachBatch function: validate, drop keys already stored, append rows and rejects.

    Stored keys are read through a semi-join on the upload batch ids of the micro-batch; the
    target is partitioned by batch id, so dynamic partition pruning reads only those
    partitions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = validate_bodies(batch.dropDuplicates(["batch_id", "line_no"])).cache()
        ids = checked.select("batch_id").distinct()
        bad = checked.where(F.col("reason").isNotNull()).select("batch_id", "line_no", "reason", "body")
        for rows, path in ((flat_valid(checked).select(*UPLOAD_COLUMNS), data), (bad, quarantine)):
            stored = read_stored(spark, path, "batch_id long, line_no int").join(ids, "batch_id", "left_semi")
            fresh = rows.join(stored.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
            fresh.repartitionByRange("batch_id", "line_no").write.mode("append").partitionBy("batch_id").parquet(path)
        checked.unpersist()
    return write


def uploads_writer(spark: SparkSession, tables_dir: str, out: str, max_files_per_trigger: int | None = None):
    """The upload stream's writer (checkpoint under ``out``); ``.start()`` it with any trigger."""
    stream = stream_table(spark, tables_dir, "sales_uploads", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(upload_batch_writer(f"{out}/data", f"{out}/quarantine"))
    return writer.option("checkpointLocation", f"{out}/checkpoint")


def ingest_uploads_stream(spark: SparkSession, tables_dir: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream upload lines into ``out``/data exactly once; rejects go to ``out``/quarantine."""
    run_to_end(uploads_writer(spark, tables_dir, out, max_files_per_trigger))
    return read_stored(spark, f"{out}/data", "batch_id long, line_no int, _id string, timestamp timestamp, store long, date string, weeklySales double").select(*UPLOAD_COLUMNS)


def uploads_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded lines ingested continuously: valid rows once each, invalid lines quarantined."""
    return ingest_uploads_stream(spark, tables_dir, job_dir(spark, "uploads_stream", tables_dir, fresh=True))


# --- clickstream ------------------------------------------------------------------------

def hits_interactions_writer(spark: SparkSession, tables_dir: str, out: str):
    """Writer appending interaction records of arriving hits to ``out``/data (file sink)."""
    records = hits_to_interactions(stream_table(spark, tables_dir, "hits")).drop("_tenant")
    return (records.writeStream.format("parquet").option("path", f"{out}/data").outputMode("append")
            .option("checkpointLocation", f"{out}/checkpoint"))


def hits_interactions_stream(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Stream hits into interaction records appended to ``out``/data."""
    run_to_end(hits_interactions_writer(spark, tables_dir, out))
    return spark.read.parquet(f"{out}/data")


def hits_stream_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clickstream-to-interactions job over arriving hits."""
    return hits_interactions_stream(spark, tables_dir, job_dir(spark, "hits_stream", tables_dir, fresh=True))


# --- interactions -----------------------------------------------------------------------

def new_record_writer(data: str):
    """foreachBatch function: append the records whose ``_id`` is not stored yet.

    Copies of a record carry its recorded ``timestamp``, so only the stored days of the micro-batch
    are read.  No record is too late: one that arrives out of order is compared with its own day.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_micros("timestamp") / 86_400_000_000)
        records = batch.dropDuplicates(["_id"]).withColumn("day", F.coalesce(day, F.lit(-1))).cache()
        days = [r["day"] for r in records.select("day").distinct().collect()]
        stored = read_stored(batch.sparkSession, data, "_id string, day long").where(F.col("day").isin(days))
        stored = stored.select(F.col("_id").alias("stored_id"))
        fresh = records.join(stored, F.col("_id").eqNullSafe(F.col("stored_id")), "left_anti")
        fresh.repartitionByRange("day", "_id").write.mode("append").partitionBy("day").parquet(data)
        records.unpersist()
    return write


def dedup_writer(spark: SparkSession, tables_dir: str, out: str, max_files_per_trigger: int | None = None):
    """Writer keeping one record of each ``_id``, in whatever order the files arrive."""
    flat = _flat_interactions(stream_table(spark, tables_dir, "interactions", max_files_per_trigger))
    return flat.writeStream.foreachBatch(new_record_writer(f"{out}/data")).option("checkpointLocation", f"{out}/checkpoint")


def dedup_interactions_stream(spark: SparkSession, tables_dir: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the de-duplicating stream over everything available and return the stored records."""
    run_to_end(dedup_writer(spark, tables_dir, out, max_files_per_trigger))
    empty = "_id string, timestamp timestamp, itemId string, userId string, interactionType string, event_time timestamp"
    return read_stored(spark, f"{out}/data", empty).select(*INTERACTION_COLUMNS)


def interactions_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per interaction id from the arriving stream."""
    return dedup_interactions_stream(spark, tables_dir, job_dir(spark, "interactions_dedup", tables_dir, fresh=True))


def item_counts_writer(spark: SparkSession, tables_dir: str, out: str):
    """Writer of running rows and last-seen time per item; updated counts every micro-batch."""
    flat = _flat_interactions(stream_table(spark, tables_dir, "interactions")).where(F.col("itemId").isNotNull())
    counts = flat.groupBy("itemId").agg(F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("last_seen"))
    writer = counts.writeStream.outputMode("update").foreachBatch(update_writer(out, *ITEM_COUNTS))
    return writer.option("checkpointLocation", f"{out}/checkpoint")


def item_counts_stream(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Run the item-count stream over everything available and return the current counts."""
    run_to_end(item_counts_writer(spark, tables_dir, out))
    return current_values(spark, out, *ITEM_COUNTS)


def interactions_stream_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live event counts per item over the interaction stream."""
    return item_counts_stream(spark, tables_dir, job_dir(spark, "item_counts_stream", tables_dir, fresh=True))


def hourly_windows_writer(spark: SparkSession, tables_dir: str, out: str, lateness: str = "4 days", max_files_per_trigger: int | None = None):
    """Writer of rows per event-time hour, type and user, accepting rows up to ``lateness`` late.

    Users have state rows of their own, so that a busy hour is spread over tasks; they are counted
    when the result is read.

    The watermark on event time bounds the state: a window's state is dropped once the
    watermark passes its end, after its final update has been written.
    """
    flat = _flat_interactions(stream_table(spark, tables_dir, "interactions", max_files_per_trigger))
    flat = flat.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    agg = flat.groupBy(F.window("event_time", "1 hour"), "interactionType", "userId").agg(F.count(F.lit(1)).alias("rows"))
    per_user = agg.select(F.col("window.start").alias("window_start"), "interactionType", "userId", "rows")
    writer = per_user.writeStream.outputMode("update").foreachBatch(update_writer(out, *USER_HOURS))
    return writer.option("checkpointLocation", f"{out}/checkpoint")


def hourly_windows_stream(spark: SparkSession, tables_dir: str, out: str, lateness: str = "4 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly-window stream over everything available; current rows and distinct users per hour and type."""
    run_to_end(hourly_windows_writer(spark, tables_dir, out, lateness, max_files_per_trigger))
    per_user = current_values(spark, out, *USER_HOURS)
    return per_user.groupBy("window_start", "interactionType").agg(F.sum("rows").alias("rows"), F.count("userId").alias("users"))


def interactions_hourly_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions per UTC hour and type over the stream, with distinct users."""
    return hourly_windows_stream(spark, tables_dir, job_dir(spark, "hourly_windows", tables_dir, fresh=True))
