"""Dataset locations, table scans and writes.

A *tables directory* holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs that write (features, scores, models, quarantine tables, streaming sinks) put their
output under the shared work folder named by ``spark.checkpoint.dir`` so that every
executor of a cluster sees it and a lost executor can be replaced without losing data.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a tables directory."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Full scan of one table; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Full scan of a Parquet dataset, or of a catalog table when ``location`` has no slash."""
    if location is None or location == "":
        raise ValueError("a dataset location is required")
    if "/" not in location and ":" not in location:
        return spark.table(location)
    return spark.read.parquet(location)


def read_where(spark: SparkSession, location: str, predicate: Column) -> DataFrame:
    """Scan with a predicate; comparisons on (nested) columns are pushed to Parquet."""
    return read_dataset(spark, location).where(predicate)


def read_limit(spark: SparkSession, location: str, n: int, order_by=None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the rows are the first n in that order."""
    df = read_dataset(spark, location)
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """CSV with a header line; types are inferred unless a schema is given.

    An empty first header name becomes ``_c0``, the name Spark gives unnamed columns.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists.  A failure to look is raised, not taken for an answer."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet dataset at ``path``, or no rows of ``schema`` while no file is stored there.

    Every other failure is raised: taking an unreadable dataset for an empty one would load rows twice.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def read_in_order(spark: SparkSession, location: str, position: str = "pos") -> DataFrame:
    """A Parquet dataset that was written in a global order, with each row's 1-based ``position`` in it.

    The position follows from the number of the row's file and its place there, so no row is sorted again.
    """
    rows = spark.read.parquet(location).select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    # One row for each file: few enough for one window and a broadcast.  Numbers of more than five digits are longer names.
    before = F.sum("__n").over(Window.orderBy(F.length("__file"), "__file")) - F.col("__n")
    starts = rows.groupBy("__file").agg(F.count(F.lit(1)).alias("__n")).select("__file", before.alias("__start"))
    placed = rows.join(F.broadcast(starts), "__file").withColumn(position, F.col("__start") + F.col("__row") + 1)
    return placed.drop("__file", "__row", "__start")


def write_dataset(df: DataFrame, location: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Write a Parquet dataset with an explicit save mode."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def write_json(df: DataFrame, location: str, mode: str = "errorifexists") -> None:
    """Write JSON records, one object per line, with timestamps to the microsecond."""
    df.write.mode(mode).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(location)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, ``spark.checkpoint.dir``.

    When the setting is absent on a local master (a laptop or a test) a private folder is
    created and registered as the checkpoint directory; on a cluster the setting is required,
    since a folder local to the driver machine is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="basketry-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str, fresh: bool = False) -> str:
    """Work folder of ``job`` for input ``source`` under the shared root.

    The same job over the same input gets the same folder, so a training run and a later
    scoring run meet there.  ``fresh`` gives a new folder for a single run instead.
    """
    where = source if "://" in source else os.path.abspath(source)
    key = hashlib.sha1(where.encode()).hexdigest()[:12]
    parts = [shared_root(spark), "basketry", job, key]
    if fresh:
        parts.append(uuid.uuid4().hex[:12])
    return "/".join(parts)


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut a long lineage by a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def utc_timestamp(text: str) -> Column:
    """A timestamp literal given as ISO text in UTC, independent of the session time zone."""
    moment = datetime.fromisoformat(text.replace("Z", "")).replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def load_json_records(spark: SparkSession, src: str, schema, mode: str = "FAILFAST") -> DataFrame:
    """JSON records read under a declared schema; ``FAILFAST`` rejects a malformed file."""
    return spark.read.schema(schema).option("mode", mode).json(src)


def ingest_json_files(spark: SparkSession, src: str, dst: str, schema) -> DataFrame:
    """Load JSON record files into a Parquet dataset under a declared schema and return it."""
    write_dataset(load_json_records(spark, src, schema), dst, mode="errorifexists")
    return spark.read.parquet(dst)


def ingest_json_once(spark: SparkSession, src: str, dst: str, schema) -> DataFrame:
    """As ``ingest_json_files``, but only when ``dst`` has no successful load yet.

    A completed write leaves Spark's ``_SUCCESS`` marker; a dataset without it (a failed or
    stopped load) is replaced.
    """
    if not is_stored(spark, f"{dst}/_SUCCESS"):
        write_dataset(load_json_records(spark, src, schema), dst, mode="overwrite")
    return spark.read.parquet(dst)


def save_model(model, path: str) -> None:
    """Save a Spark ML model (or pipeline model), replacing an older one."""
    model.write().overwrite().save(path)


def load_model(path: str):
    """Load a saved ``PipelineModel``."""
    from pyspark.ml import PipelineModel

    return PipelineModel.load(path)
