"""The sales panel as flat, date-ordered files for tools that read one file after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import format_date
from basketry.operators.panel import NAMESPACE, PAYLOAD, panel_rows
from basketry.operators.reshape import add_envelope, add_prefix, drop_envelope, strip_prefix
from basketry.operators.rows import filter_date_range
from basketry.operators.sampling import sort_rows
from basketry.plans.retail import STORE_TYPES
from basketry.sources.tables import job_dir, read_in_order, read_table, write_dataset

TRAIN_DATES = ("2010-02-12", "2012-01-27")
VALIDATE_DATES = ("2012-02-03", None)


def write_flat(panel: DataFrame, location: str, start: str | None, end: str | None) -> None:
    """Write the weeks from ``start`` to ``end`` in order of (date, store) under dotted names, replacing older files."""
    weeks = sort_rows(filter_date_range(panel, "date", start, end), ["date", "store"])
    flat = add_prefix(weeks.withColumn("date", format_date("date")).select(*PAYLOAD), NAMESPACE)
    write_dataset(add_envelope(flat), location, mode="overwrite")


def read_flat(spark: SparkSession, location: str) -> DataFrame:
    """The records of such files with plain names, in ``pos`` order, store types as 0/1 columns."""
    rows = strip_prefix(drop_envelope(read_in_order(spark, location)), NAMESPACE)
    rows = rows.withColumn("isHoliday", F.col("isHoliday").cast("int"))
    types = [(F.coalesce(F.col("storeType") == t, F.lit(False))).cast("int").alias(t) for t in STORE_TYPES]
    return rows.select("pos", *[c for c in PAYLOAD if c != "storeType"], *types)


def hand_over(spark: SparkSession, records: DataFrame, out: str, train: tuple = TRAIN_DATES, validate: tuple = VALIDATE_DATES) -> DataFrame:
    """Write training and validation files under ``out``, each for an inclusive range of dates, and read them back."""
    panel = panel_rows(records).where(F.col("store").isNotNull()).cache()
    sides = []
    for side, dates in (("train", train), ("validate", validate)):
        write_flat(panel, f"{out}/{side}", *dates)
        sides.append(read_flat(spark, f"{out}/{side}").select(F.lit(side).alias("side"), "*"))
    panel.unpersist()
    return sides[0].unionByName(sides[1])


def retail_flat_handover(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Flat training and validation files of the sales panel, read back with each record's position."""
    return hand_over(spark, read_table(spark, tables_dir, "store_weeks"), out or job_dir(spark, "flat_handover", tables_dir))
