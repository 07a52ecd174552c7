"""Visitor × category ratings from shopping actions, for a latent-factor recommender.

Visitor ids become dense integers, product taxonomies are cut at a level and numbered,
weighted actions are summed per (visitor, category), the last day is held out, and a seeded
share of visitors can be sampled whole.  Dense numbering uses the distributed
``rank_rows`` so that no step orders all ids in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import utc_day
from basketry.operators.ranking import dense_ids, md5_order_key, rank_rows, round_half_even

# Weight of each normalized shopping action; other actions (searches) carry no rating.
ACTION_WEIGHTS = {"view": 1.0, "add-to-cart": 2.0, "checkout": 3.0, "purchase": 4.0}


def normalize_action(c: Column) -> Column:
    """Trimmed, lower-cased action name."""
    return F.lower(F.trim(c))


def action_weight(action: Column, weights: dict[str, float] = ACTION_WEIGHTS) -> Column:
    """Weight of a normalized action, null for unweighted actions."""
    expr = None
    for name, w in weights.items():
        expr = F.when(action == name, F.lit(w)) if expr is None else expr.when(action == name, F.lit(w))
    return expr


def taxonomy_levels(taxonomy: Column, sep: str = ">") -> Column:
    """The levels of a taxonomy text, top first: trimmed, lower-cased, without empty ones."""
    return F.filter(F.transform(F.split(taxonomy, "\\" + sep), lambda x: F.lower(F.trim(x))), lambda x: x != "")


def category_at_level(taxonomy: Column, level: int, sep: str = ">") -> Column:
    """First ``level`` taxonomy levels (trimmed, lower-cased, empty levels dropped) joined by
    `` > ``; null when the taxonomy is null or has fewer levels."""
    levels = taxonomy_levels(taxonomy, sep)
    return F.when(F.size(levels) >= level, F.array_join(F.slice(levels, 1, level), f" {sep} "))


def product_categories(catalog: DataFrame, level: int = 2) -> DataFrame:
    """(product_id, category, catid) with catid numbering the distinct categories."""
    cats = catalog.select("product_id", category_at_level(F.col("taxonomy"), level).alias("category"))
    numbered = dense_ids(cats, "category", "catid")
    return cats.join(numbered, "category", "left").select("product_id", "category", "catid")


def weighted_events(events: DataFrame, catalog_categories: DataFrame) -> DataFrame:
    """Distinct events (by hit_id) with a weighted action and a known product category."""
    ev = events.dropDuplicates(["hit_id"]).withColumn("weight", action_weight(normalize_action(F.col("action"))))
    ev = ev.where(F.col("weight").isNotNull())
    cats = catalog_categories.where(F.col("catid").isNotNull()).select("product_id", "catid")
    return ev.join(cats, "product_id", "inner")


def implicit_ratings(weighted: DataFrame, visitor_ids: DataFrame, keys=("userid", "catid")) -> DataFrame:
    """Sum of weights and number of events per (visitor, category)."""
    rated = weighted.join(visitor_ids, "visitor_id", "inner")
    return rated.groupBy(*keys).agg(F.sum("weight").cast("double").alias("ratings"), F.count(F.lit(1)).alias("events"))


def split_last_days(weighted: DataFrame, time: str = "event_time", train_days: int = 7, test_days: int = 1) -> DataFrame:
    """Label events ``test`` on the last ``test_days`` days with an event and ``train`` on
    the ``train_days`` days before; earlier events are dropped.  Days are UTC days."""
    with_day = weighted.withColumn("day", utc_day(time))
    last = with_day.agg(F.max("day")).first()[0]
    if last is None:
        return with_day.withColumn("side", F.lit(None).cast("string")).where(F.lit(False))
    d = F.datediff(F.lit(last), F.col("day"))
    side = F.when(d < test_days, "test").when(d < test_days + train_days, "train")
    return with_day.withColumn("side", side).where(F.col("side").isNotNull())


def sample_entities(ids: DataFrame, key: str, fraction: float = 0.01, seed: int = 1, at_least: int = 1) -> DataFrame:
    """A repeatable share of distinct entities: the first round-half-even(f·m) (at least
    ``at_least``) in the order of the md5 of ``"<seed>:" + key``, then key."""
    m = ids.count()
    take = max(at_least, round_half_even(fraction * m)) if m else 0
    keyed = ids.withColumn("__h", md5_order_key(seed, key))
    return rank_rows(keyed, ["__h", key], "__r").where(F.col("__r") <= take).drop("__h", "__r")


def fit_als(train: DataFrame, user: str = "userid", item: str = "catid", rating: str = "ratings",
            rank: int = 10, reg: float = 0.1, iterations: int = 10, seed: int = 1,
            ratings_per_block: int = 1_000_000) -> ALSModel:
    """Explicit-feedback alternating least squares.

    The user and item factor blocks are sized from the number of ratings (about
    ``ratings_per_block`` per block), so a small table trains in one
    block per side and a very large one spreads over many tasks.
    """
    n = train.count()
    blocks = max(1, math.ceil(n / ratings_per_block))
    als = ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, regParam=reg, maxIter=iterations,
              nonnegative=False, implicitPrefs=False, coldStartStrategy="drop", seed=seed,
              numUserBlocks=blocks, numItemBlocks=blocks)
    return als.fit(train)


def taxonomy_nodes(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """The tree of product categories: each node with the products and weighted events at or below it.

    A node is a prefix of some product's levels.  Returns ``path``, ``level``, ``parent``, ``products``,
    ``own_products`` (whose levels end there), ``events`` and distinct ``visitors``.  Products without a level are
    at no node.  Events are counted for each product and visitor before they are spread over the nodes above.
    """
    levels = taxonomy_levels(F.col("taxonomy"))
    leaves = catalog.select("product_id", levels.alias("levels")).where(F.size("levels") > 0)
    depth = F.explode(F.sequence(F.lit(1), F.size("levels"))).alias("level")

    def path(end: Column) -> Column:
        return F.when(end > 0, F.array_join(F.slice("levels", 1, end), " > "))

    nodes = leaves.groupBy("levels").agg(F.count(F.lit(1)).alias("n")).select("levels", "n", depth)
    own = F.when(F.col("level") == F.size("levels"), F.col("n")).otherwise(0)
    nodes = nodes.groupBy(path(F.col("level")).alias("path"), "level", path(F.col("level") - 1).alias("parent")).agg(
        F.sum("n").alias("products"), F.sum(own).alias("own_products"))
    weighted = events.dropDuplicates(["hit_id"]).where(action_weight(normalize_action(F.col("action"))).isNotNull())
    active = weighted.groupBy("product_id", "visitor_id").agg(F.count(F.lit(1)).alias("n")).join(leaves, "product_id")
    active = active.select("visitor_id", "n", "levels", depth).groupBy(path(F.col("level")).alias("path"), "visitor_id").agg(F.sum("n").alias("n"))
    active = active.groupBy("path").agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("visitors"))
    return nodes.join(active, "path", "left").fillna(0, ["events", "visitors"])


def search_outcomes(events: DataFrame) -> DataFrame:
    """What follows each search term: (``term``, searches, visitors, searches followed by a view, a cart, a purchase, by nothing).

    An event follows the same visitor's latest search before it, in order of (``event_time``, ``hit_id``).  Terms are
    compared without spaces around them and in lower case; null and empty terms are one.  Events are grouped within
    each hour of a visitor; those before the hour's first search then go to the last search of an earlier hour, so no
    task holds all events of a very active visitor.
    """
    action = normalize_action(F.col("action"))
    seen = events.dropDuplicates(["hit_id"]).select(
        "visitor_id", "event_time", "hit_id", action.alias("action"), F.nullif(F.lower(F.trim("search_term")), F.lit("")).alias("term"),
        F.floor(F.unix_micros("event_time") / 3_600_000_000).alias("hour"))
    searched = F.coalesce(F.col("action") == "search", F.lit(False))
    in_hour = Window.partitionBy("visitor_id", "hour").orderBy("event_time", "hit_id")
    numbered = seen.withColumn("search", F.sum(searched.cast("int")).over(in_hour))
    follows = {"viewed": "view", "carted": "add-to-cart", "purchased": "purchase"}
    parts = numbered.groupBy("visitor_id", "hour", "search").agg(
        F.max(F.when(searched, F.col("term"))).alias("term"), F.max(~searched).alias("followed"),
        *[F.coalesce(F.max(F.col("action") == name), F.lit(False)).alias(flag) for flag, name in follows.items()])
    flags = ["followed", *follows]

    hours = parts.groupBy("visitor_id", "hour").agg(F.max("search").alias("last"))
    earlier = Window.partitionBy("visitor_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("last") > 0, F.struct("hour", "last")), ignorenulls=True).over(earlier)
    carried = parts.where("search = 0").join(hours.withColumn("to", latest), ["visitor_id", "hour"]).where("to IS NOT NULL")
    carried = carried.select("visitor_id", F.col("to.hour").alias("hour"), F.col("to.last").alias("search"), "term", *flags)
    searches = parts.where("search > 0").unionByName(carried).groupBy("visitor_id", "hour", "search").agg(
        F.max("term").alias("term"), *[F.max(f).alias(f) for f in flags])
    by_visitor = searches.groupBy("term", "visitor_id").agg(
        F.count(F.lit(1)).alias("searches"), *[F.sum(F.col(f).cast("long")).alias(f) for f in follows], F.sum((~F.col("followed")).cast("long")).alias("dead_ends"))
    return by_visitor.groupBy("term").agg(
        F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("visitors"), *[F.sum(f).alias(f) for f in (*follows, "dead_ends")])
