"""Ratings recipe over shopper actions (``visitor_events``) and the product ``catalog``."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import utc_day
from basketry.operators import ratings as R
from basketry.sources.tables import is_stored, job_dir, read_table, write_dataset

LEVEL = 2
TRAIN_DAYS = 7


def _events(spark, tables_dir):
    return read_table(spark, tables_dir, "visitor_events")


def _visitor_ids(spark, tables_dir):
    return R.dense_ids(_events(spark, tables_dir), "visitor_id", "userid")


def _weighted(spark, tables_dir):
    cats = R.product_categories(read_table(spark, tables_dir, "catalog"), LEVEL)
    return R.weighted_events(_events(spark, tables_dir), cats)


def visitor_dense_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct visitor id with its dense index (binary order from 0) and row count."""
    counts = _events(spark, tables_dir).groupBy("visitor_id").agg(F.count(F.lit(1)).alias("events"))
    return _visitor_ids(spark, tables_dir).join(counts, "visitor_id").select("visitor_id", "userid", "events")


def category_at_level(spark: SparkSession, tables_dir: str, level: int = LEVEL) -> DataFrame:
    """Each product's taxonomy cut at ``level`` and the category's number."""
    return R.product_categories(read_table(spark, tables_dir, "catalog"), level)


def implicit_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor × category ratings: summed action weights and the number of events."""
    return R.implicit_ratings(_weighted(spark, tables_dir), _visitor_ids(spark, tables_dir)).select(
        "userid", "catid", "ratings", "events"
    )


def ratings_time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings computed separately for the last day (test) and the seven days before (train)."""
    split = R.split_last_days(_weighted(spark, tables_dir), train_days=TRAIN_DAYS)
    rated = R.implicit_ratings(split, _visitor_ids(spark, tables_dir), keys=("side", "userid", "catid"))
    return rated.select("side", "userid", "catid", "ratings")


def ratings_visitor_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 1) -> DataFrame:
    """Split ratings of a repeatable one-percent sample of visitors."""
    ids = _visitor_ids(spark, tables_dir)
    taken = R.sample_entities(ids, "visitor_id", fraction, seed).select("userid")
    return ratings_time_split(spark, tables_dir).join(taken, "userid", "left_semi").select("side", "userid", "catid", "ratings")


def visitor_ratings_prep(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole ratings recipe; writes the train and test datasets (replaced on rerun)."""
    out = out or job_dir(spark, "visitor_ratings", tables_dir)
    sample = ratings_visitor_sample(spark, tables_dir).cache()
    for side in ("train", "test"):
        write_dataset(sample.where(F.col("side") == side).select("userid", "catid", "ratings"), f"{out}/{side}", mode="overwrite")
    sample.unpersist()
    parts = [spark.read.parquet(f"{out}/{s}").select(F.lit(s).alias("side"), "userid", "catid", "ratings") for s in ("train", "test")]
    return parts[0].unionByName(parts[1])


def visitor_action_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per UTC day after name normalization: events, visitors and late arrivals."""
    ev = _events(spark, tables_dir).dropDuplicates(["hit_id"])
    late = (F.unix_micros("received_at") - F.unix_micros("event_time")) > F.lit(3_600_000_000)
    return ev.groupBy(utc_day("event_time").alias("day"), R.normalize_action(F.col("action")).alias("action")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("visitor_id").alias("visitors"),
        F.sum(late.cast("long")).alias("late"),
    )


def _als_parts(spark, tables_dir):
    split = ratings_time_split(spark, tables_dir)
    train = split.where(F.col("side") == "train").select("userid", "catid", "ratings").cache()
    test = split.where(F.col("side") == "test").select("userid", "catid", "ratings")
    test = test.join(train.select("userid").distinct(), "userid", "left_semi").join(
        train.select("catid").distinct(), "catid", "left_semi")
    return train, test


def ratings_als_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALS on the training days; saves the model and reports test RMSE against the mean.

    A training rating sums the actions of ``TRAIN_DAYS`` days and a test rating those of one, so predictions and the
    mean are divided by that number before they are compared with test ratings.
    """
    train, test = _als_parts(spark, tables_dir)
    model = R.fit_als(train)
    model.write().overwrite().save(job_dir(spark, "ratings_als", tables_dir) + "/model")
    mean = train.agg(F.avg("ratings")).first()[0]
    scored = model.transform(test)
    out = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("ratings") - F.col("prediction") / TRAIN_DAYS, 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("ratings") - F.lit(mean) / TRAIN_DAYS, 2))).alias("rmse_baseline"),
    )
    return out.select(F.col("n_test").cast("long"), F.col("rmse").cast("double"), F.col("rmse_baseline").cast("double"))


def ratings_als_recommend(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top-k categories for each sampled visitor from the saved (or freshly fitted) model."""
    path = job_dir(spark, "ratings_als", tables_dir) + "/model"
    if not is_stored(spark, path):
        ratings_als_fit(spark, tables_dir)
    model = ALSModel.load(path)
    users = R.sample_entities(_visitor_ids(spark, tables_dir), "visitor_id").select("userid")
    recs = model.recommendForUserSubset(users, k)
    return recs.select("userid", F.posexplode("recommendations").alias("pos", "rec")).select(
        "userid", (F.col("pos") + 1).cast("int").alias("rank"), F.col("rec.catid").alias("catid"),
        F.col("rec.rating").cast("double").alias("score"),
    )


def product_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of product categories with products and shopper activity at each node."""
    nodes = R.taxonomy_nodes(read_table(spark, tables_dir, "catalog"), _events(spark, tables_dir))
    return nodes.select("path", "level", "parent", "products", "own_products", "events", "visitors")


def search_term_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each search term, how many searches lead to a view, a cart, a purchase or nothing."""
    return R.search_outcomes(_events(spark, tables_dir))
