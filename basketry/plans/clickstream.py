"""Jobs over the wide nested clickstream (``hits``).

A hit carries a user id, a double-pipe-joined item list and an interaction type deep in
``_exp.analytics.custom.dims``.  The interactions job turns each (hit, listed item) into one
record; splitting is a generator (``posexplode``) inside the scan stage, so it needs no
shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.lists import split_list
from basketry.operators.reshape import flatten_structs, select_rename
from basketry.operators.visits import group_visits
from basketry.sources.tables import job_dir, read_table, table_path, write_json

DIMS = "_exp.analytics.custom.dims"
# Paths of the clickstream fields used by the interactions job.
CLICK_PATHS = {
    "hit_id": "_id",
    "userId": f"{DIMS}.v1",
    "items": f"{DIMS}.v13",
    "interactionType": f"{DIMS}.v15",
    "timestamp": "timestamp",
}
ITEM_SEPARATOR = "||"
NAMESPACE = "_tenant"

# Declared layout of a clickstream hit (the fields the jobs read).
HITS_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("_exp", T.StructType([T.StructField("analytics", T.StructType([T.StructField("custom", T.StructType([
        T.StructField("dims", T.StructType([T.StructField(v, T.StringType()) for v in ("v1", "v13", "v15", "v22")])),
    ]))]))])),
    T.StructField("web", T.StructType([T.StructField(f, T.StringType()) for f in ("pageName", "url", "referrer")])),
    T.StructField("device", T.StructType([T.StructField(f, T.StringType()) for f in ("kind", "os")])),
    T.StructField("commerce", T.StructType([T.StructField("revenue", T.DoubleType()), T.StructField("units", T.IntegerType())])),
])

INTERACTION_RECORD = T.StructType([
    T.StructField("hit_id", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("itemId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("interactionType", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField(NAMESPACE, T.StructType([
        T.StructField("itemId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("interactionType", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ])),
])


def explode_items(df: DataFrame, col: str, sep: str = ITEM_SEPARATOR, pos: str = "pos", item: str = "item") -> DataFrame:
    """One row per piece of a delimited list with its 0-based position.

    Every occurrence of ``sep`` splits; empty pieces (also trailing ones) and repeats stay.
    """
    return df.select("*", F.posexplode(split_list(col, sep)).alias(pos, item)).withColumn(pos, F.col(pos).cast("int"))


def hits_to_interactions(hits: DataFrame) -> DataFrame:
    """Clickstream hits to (hit_id, pos, itemId, userId, interactionType, timestamp, _tenant)."""
    picked = select_rename(hits, CLICK_PATHS)
    picked = picked.where(F.col("userId").isNotNull() & F.col("items").isNotNull() & F.col("interactionType").isNotNull())
    exploded = explode_items(picked, "items", item="itemId")
    event: Column = F.struct("itemId", "userId", "interactionType", "timestamp").alias(NAMESPACE)
    return exploded.select("hit_id", "pos", "itemId", "userId", "interactionType", "timestamp", event)


def hit_item_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double-pipe item lists split into one row per piece, with position and piece count."""
    hits = read_table(spark, tables_dir, "hits").select(F.col("_id").alias("hit_id"), F.col(f"{DIMS}.v13").alias("v13"))
    hits = hits.where(F.col("v13").isNotNull()).withColumn("pieces", F.size(split_list("v13", ITEM_SEPARATOR)).cast("int"))
    return explode_items(hits, "v13").select("hit_id", "pos", "item", "pieces")


def hits_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every struct expanded into leaf-named columns."""
    return flatten_structs(read_table(spark, tables_dir, "hits"))


def clickstream_interactions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Hits to interaction records, written as JSON under the namespace and read back."""
    out = out or job_dir(spark, "clickstream_interactions", tables_dir, fresh=True)
    hits = spark.read.schema(HITS_SCHEMA).parquet(table_path(tables_dir, "hits"))
    records = hits_to_interactions(hits)
    write_json(records, out, mode="overwrite")
    return spark.read.schema(INTERACTION_RECORD).json(out)


def hits_campaign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign (null its own group): distinct hits, users, purchases, revenue and units.

    Copies of a hit (same ``_id``) are counted once, so replayed rows do not inflate revenue.
    """
    hits = read_table(spark, tables_dir, "hits").select(
        "_id", F.col(f"{DIMS}.v22").alias("campaign"), F.col(f"{DIMS}.v1").alias("userId"),
        F.col("commerce.revenue").alias("revenue"), F.col("commerce.units").alias("units"),
    ).dropDuplicates(["_id"])
    return hits.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("userId").alias("users"),
        F.count("revenue").alias("purchases"), F.sum("revenue").alias("revenue"),
        F.sum("units").cast("long").alias("units"),
    )


def hit_visits(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Each shopper's visits: times, hits, landing page, campaign, purchases and revenue."""
    hits = select_rename(read_table(spark, tables_dir, "hits"), {
        "_id": "_id", "timestamp": "timestamp", "userId": f"{DIMS}.v1", "page": "web.pageName", "campaign": f"{DIMS}.v22",
        "type": f"{DIMS}.v15", "revenue": "commerce.revenue",
    })
    return group_visits(hits.withColumn("purchase", F.col("type") == "purchase"), pause_minutes)
