"""Visits: runs of one user's hits without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["timestamp", "_id"]


def _number_runs(rows: DataFrame, number: str, of: list[str], order: list[str], start: str, end: str, pause_minutes: int) -> DataFrame:
    """Add ``number``: 1 for the first row in each group, one more after every pause over ``pause_minutes``."""
    window = Window.partitionBy(*of).orderBy(*order)
    pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(window))
    begins = F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True)).cast("long")
    return rows.withColumn("begins", begins).withColumn(number, F.sum("begins").over(window)).drop("begins")


def group_visits(hits: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row for each visit: a user's hits, in order of (``timestamp``, ``_id``), without a pause over ``pause_minutes``.

    ``hits`` has ``_id``, ``timestamp``, ``userId``, ``page``, ``campaign``, ``purchase`` (boolean) and ``revenue``; rows
    with equal ``_id`` count once, hits without a user don't count.  Returns ``userId``, ``visit`` (1, 2, ... in time),
    ``started_at``, ``ended_at``, ``hits``, ``landing_page`` (of the first hit), ``campaign`` (the first that isn't null),
    ``purchases`` and ``revenue``.

    Hits are first grouped within each hour of a user, then these parts of visits are joined up.  An hour has few
    parts however many hits it holds, so a very active user's hits are spread over one task for each hour.
    """
    hits = hits.where(F.col("userId").isNotNull()).dropDuplicates(["_id"]).withColumn("hour", F.floor(F.unix_micros("timestamp") / 3_600_000_000))
    parts = _number_runs(hits, "part", ["userId", "hour"], ORDER, "timestamp", "timestamp", pause_minutes)
    place = F.struct(*ORDER)
    parts = parts.groupBy("userId", "hour", "part").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("hits"),
        F.min_by(F.struct("page"), place).alias("landing"),
        F.min(F.when(F.col("campaign").isNotNull(), F.struct(*ORDER, "campaign"))).alias("first_campaign"),
        F.sum(F.coalesce("purchase", F.lit(False)).cast("long")).alias("purchases"), F.sum("revenue").alias("revenue"),
    )
    visits = _number_runs(parts, "visit", ["userId"], ["hour", "part"], "started_at", "ended_at", pause_minutes)
    return visits.groupBy("userId", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("hits").alias("hits"),
        F.min_by("landing", F.struct("hour", "part"))["page"].alias("landing_page"), F.min("first_campaign")["campaign"].alias("campaign"),
        F.sum("purchases").alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
