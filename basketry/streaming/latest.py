"""The current values of a running aggregate, kept as updates and snapshots.

A stream in update mode emits a key again whenever its value changes.  Each micro-batch is written
to ``updates``, in a folder of its own that a replay replaces.  After every few micro-batches the
current values of all keys are written to ``snapshots``.  A reader takes the newest snapshot and
only the updates that came after it, so a read costs as much as the current values, however long
the stream has been running.

A snapshot folder appears whole or not at all, and nothing that a reader may be using is changed.
Folders of ``updates`` with numbers up to that of a snapshot, and older snapshots, are no longer
read; a retention rule of the storage may expire them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import read_stored

SNAPSHOT_EVERY = 20


def _write_version(rows: DataFrame, path: str, column: str, version: int) -> None:
    """Write ``rows`` as folder ``column=version`` of ``path``, in place of an earlier attempt at it."""
    writer = rows.withColumn(column, F.lit(version).cast("long")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def _newest(spark: SparkSession, out: str, key: list[str], schema: str, before: int | None = None) -> DataFrame:
    """The newest row of each key with its micro-batch ``__batch``, from snapshots older than micro-batch ``before``."""
    rows = read_stored(spark, f"{out}/updates", f"{schema}, __batch long")
    snapshots = read_stored(spark, f"{out}/snapshots", f"{schema}, __batch long, __upto long")
    usable = snapshots if before is None else snapshots.where(F.col("__upto") < before)
    upto = usable.agg(F.max("__upto")).first()[0]
    if upto is not None:
        rows = rows.where(F.col("__batch") > upto).unionByName(snapshots.where(F.col("__upto") == upto).drop("__upto"))
    values = [c for c in rows.columns if c not in key]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "__batch").alias("v"))
    return newest.select(*key, *[F.col(f"v.{c}").alias(c) for c in values])


def update_writer(out: str, key: list[str], schema: str, snapshot_every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that keeps a running aggregate under ``out``: columns ``schema``, one row for each ``key``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_version(batch, f"{out}/updates", "__batch", batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            _write_version(_newest(batch.sparkSession, out, key, schema, batch_id), f"{out}/snapshots", "__upto", batch_id)
    return write


def current_values(spark: SparkSession, out: str, key: list[str], schema: str) -> DataFrame:
    """One row for each key (nulls are a key too) with its latest values; no rows before the first update."""
    return _newest(spark, out, key, schema).drop("__batch")
