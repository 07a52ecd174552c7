"""What was known about weekly sales at a given moment, from records that arrive late and are corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_at(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Add to each run what the records that had arrived by ``run_at`` said about its store and week.

    ``runs`` has ``store``, ``week`` and ``run_at``; ``records`` has ``store``, ``week``, ``weeklySales``,
    ``timestamp`` and ``_id``.  Adds ``known_sales`` and ``known_at`` (the latest such record of the same week),
    ``newest_week`` (the latest week of the store with any such record) and ``final_sales`` (the latest record
    whenever it arrived).  A null store or week matches nothing.

    Runs and records are put in one order of time, and each run takes the last record before it.  Records are first
    reduced to one for each store, week and moment, and for the newest week to the first arrival of each week.
    """
    at_moment = F.max_by(F.struct("weeklySales", "timestamp"), "_id").alias("record")
    moments = records.where("store IS NOT NULL AND week IS NOT NULL").groupBy("store", "week", F.col("timestamp").alias("at")).agg(at_moment)
    # A record that arrives at the very moment of a run is known to it.
    runs = runs.withColumns({"at": F.col("run_at"), "is_run": F.lit(1)})
    ordered = moments.withColumn("is_run", F.lit(0)).unionByName(runs, allowMissingColumns=True)
    of_week = Window.partitionBy("store", "week").orderBy("at", "is_run")
    known = F.last("record", ignorenulls=True).over(of_week)
    final = F.last("record", ignorenulls=True).over(of_week.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    same_week = ordered.withColumns({"known": known, "final": final}).where("is_run = 1")

    arrivals = moments.groupBy("store", F.col("week").alias("seen")).agg(F.min("at").alias("at")).withColumn("is_run", F.lit(0))
    moments_of_runs = runs.where("store IS NOT NULL").select("store", "at", "is_run").distinct()
    newest = F.max("seen").over(Window.partitionBy("store").orderBy("at", "is_run"))
    newest = arrivals.unionByName(moments_of_runs, allowMissingColumns=True).withColumn("newest_week", newest).where("is_run = 1")
    added = [
        F.col("known.weeklySales").alias("known_sales"), F.col("known.timestamp").alias("known_at"), "newest_week",
        F.col("final.weeklySales").alias("final_sales"),
    ]
    kept = [c for c in runs.columns if c not in ("at", "is_run")]
    return same_week.join(newest.select("store", "at", "newest_week"), ["store", "at"], "left").select(*kept, *added)
