"""Approximate summaries over the large tables, each in one bounded-memory pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import approx
from basketry.plans.interactions import interaction_log
from basketry.sources.tables import read_table


def approx_users_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: estimated distinct users (HyperLogLog) and exact rows with a user."""
    est = approx.distinct_per_group(interaction_log(spark, tables_dir), "itemId", "userId")
    return est.select("itemId", F.col("est").alias("users_est"), F.col("rows").cast("long"))


def approx_sales_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store type: rows, approximate quartiles and 95th percentile of weekly sales."""
    sw = read_table(spark, tables_dir, "store_weeks").select(
        F.col("_tenant.storeType").alias("storeType"), F.col("_tenant.weeklySales").alias("weeklySales")
    )
    return approx.quantiles_per_group(sw, "storeType", "weeklySales", [0.25, 0.5, 0.75, 0.95])


def approx_top_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent items from a frequent-item sketch."""
    hh = approx.heavy_hitters(interaction_log(spark, tables_dir), "itemId", k)
    return hh.select(
        F.col("item").alias("itemId"), F.col("est").cast("long").alias("rows_est")
    )
