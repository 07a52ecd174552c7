"""Jobs over the shopper interaction log (``interactions``): exploration summaries,
samples, co-occurrence graph and the two recommenders with their metrics.

The log's order is (recorded ``timestamp``, ``_id``); rows with equal ``_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import utc_day
from basketry.operators import profile, recommend
from basketry.operators.pair_blocks import pair_lists
from basketry.operators.ranking import rank_rows_counted, round_half_even
from basketry.operators.ratings import category_at_level
from basketry.operators.sampling import attach_columns
from basketry.sources.tables import job_dir, read_table, write_dataset, write_json

ORDER = ["timestamp", "_id"]
K = 5
NAMESPACE = "_tenant"


def interaction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat interaction rows: _id, timestamp, itemId, userId, interactionType, event_time."""
    return read_table(spark, tables_dir, "interactions").select(
        "_id", "timestamp",
        F.col("_tenant.itemId").alias("itemId"), F.col("_tenant.userId").alias("userId"),
        F.col("_tenant.interactionType").alias("interactionType"), F.col("_tenant.timestamp").alias("event_time"),
    )


def top_items(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """The k most frequent items by event count, ranked 1..k."""
    return recommend.top_items(interaction_log(spark, tables_dir), "itemId", k).select("rank", "itemId", "rows")


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's items in event order, repeats kept, as an array, '#'-joined text and length."""
    h = recommend.user_history(interaction_log(spark, tables_dir), "userId", "itemId", ORDER)
    return h.select("userId", "items", F.array_join("items", "#").alias("history"), F.size("items").cast("int").alias("n"))


def user_last_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's last non-null item and that row's timestamp."""
    return recommend.last_item(interaction_log(spark, tables_dir), "userId", "itemId", ORDER, extra=["timestamp"])


def item_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: events with a user (not distinct) and distinct users."""
    log = interaction_log(spark, tables_dir).where(F.col("itemId").isNotNull())
    return log.groupBy("itemId").agg(
        F.count("userId").alias("events"), F.countDistinct("userId").alias("users")
    )


def interactions_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per interaction type as given (null its own group): rows, distinct users and items."""
    return interaction_log(spark, tables_dir).groupBy("interactionType").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("userId").alias("users"), F.countDistinct("itemId").alias("items")
    )


def interactions_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns: non-null count, distinct values, most frequent value and its count."""
    return profile.describe_text(interaction_log(spark, tables_dir), ["itemId", "userId", "interactionType"])


def interactions_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first n rows in (timestamp, _id) order."""
    return interaction_log(spark, tables_dir).orderBy(*ORDER).limit(n)


def interactions_sample_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = 1) -> DataFrame:
    """Exactly round(f·n) rows drawn by a seeded md5 order, with their rank in that order."""
    log = interaction_log(spark, tables_dir).drop("event_time")
    sample = recommend.hashed_sample(log, "_id", fraction, seed)
    return sample.select("rank", "_id", "timestamp", "itemId", "userId", "interactionType")


def interactions_sample_prefix(spark: SparkSession, tables_dir: str, fraction: float = 0.5) -> DataFrame:
    """The first fraction of the rows with an item, in log order, with their position."""
    log = interaction_log(spark, tables_dir).where(F.col("itemId").isNotNull()).select("_id", "timestamp", "itemId", "userId")
    return recommend.prefix_sample(log, ORDER, ["_id"], fraction).select("pos", "_id", "timestamp", "itemId", "userId")


def item_cooccurrence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted item graph: pair counts over all pairs of positions within each user's rows."""
    return recommend.cooccurrence(interaction_log(spark, tables_dir), "userId", "itemId")


def item_top_neighbours(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Each item's k most co-occurring items (by count, then id)."""
    pairs = recommend.cooccurrence(interaction_log(spark, tables_dir), "userId", "itemId", first=k)
    return recommend.top_neighbours(pairs, k, "count")


# Normalized interaction kinds of the shopping funnel, in funnel order.
FUNNEL_STEPS = ["view", "click", "addtocart", "purchase"]


def item_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: distinct users at each funnel step (types trimmed and lower-cased) and the
    share of viewers who purchased.

    (item, step, user) triples are made distinct first (a partial aggregate), then counted per
    item, so a very popular item is reduced before its rows are shuffled.
    """
    log = interaction_log(spark, tables_dir)
    step = F.lower(F.trim(F.col("interactionType")))
    triples = (log.where(F.col("itemId").isNotNull() & F.col("userId").isNotNull() & step.isin(FUNNEL_STEPS))
               .select("itemId", step.alias("step"), "userId").distinct())
    names = {"view": "viewers", "click": "clickers", "addtocart": "carters", "purchase": "purchasers"}
    counts = triples.groupBy("itemId").agg(
        *[F.sum((F.col("step") == s).cast("long")).alias(names[s]) for s in FUNNEL_STEPS]
    )
    return counts.withColumn("view_to_purchase", F.try_divide(F.col("purchasers").cast("double"), F.col("viewers")))


def category_demand(log: DataFrame, catalog: DataFrame, level: int = 2, spread: int = 16) -> DataFrame:
    """Events, users, purchases and their value for each UTC day and product category (null its own group).

    Items match products when their ids are equal without spaces around them and in lower case; of several such
    products the smallest id counts.  Rows with equal ``_id`` count once.  The log is reduced to one row for each day,
    item and user before it meets the catalog, and a frequent item is joined in ``spread`` tasks.
    """
    key = F.lower(F.trim("itemId")).alias("item")
    product = F.min_by(F.struct(category_at_level(F.col("taxonomy"), level).alias("category"), "price"), "product_id")
    products = catalog.groupBy(F.lower(F.trim("product_id")).alias("item")).agg(product.alias("product")).select("item", "product.*")
    bought = (F.lower(F.trim("interactionType")) == "purchase").cast("long")
    seen = log.where(F.col("itemId").isNotNull() & F.col("event_time").isNotNull()).dropDuplicates(["_id"])
    seen = seen.groupBy(utc_day("event_time").alias("day"), key, "userId").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum(bought), F.lit(0)).alias("purchases"))
    placed = attach_columns(seen, other=products, on=["item"], spread=spread)
    users = placed.groupBy("day", "category", "userId").agg(
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"), F.sum(F.col("price") * F.col("purchases")).alias("value"))
    return users.groupBy("day", "category").agg(
        F.sum("events").alias("events"), F.count("userId").alias("users"), F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))


def category_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily shopper demand by product category."""
    return category_demand(interaction_log(spark, tables_dir), read_table(spark, tables_dir, "catalog"))


# --- recommenders -----------------------------------------------------------------------

def _active_users(log: DataFrame) -> DataFrame:
    return log.where(F.col("userId").isNotNull() & F.col("itemId").isNotNull()).select("userId").distinct()


def popularity_lists(log: DataFrame, k: int = K, fraction: float = 0.5) -> DataFrame:
    """Top k items of the first half of the log (rows with an item), for every active user."""
    with_item = log.where(F.col("itemId").isNotNull()).select("_id", "timestamp", "itemId", "userId")
    first_part = recommend.prefix_sample(with_item, ORDER, ["_id"], fraction)
    top = recommend.top_list(first_part, "itemId", k)
    items = F.array(*[F.lit(x) for x in top]) if top else F.array().cast("array<string>")
    return _active_users(log).select("userId", items.alias("items"))


def cooccurrence_model(spark: SparkSession, log: DataFrame, work: str, k: int = K, fraction: float = 0.5, seed: int = 1,
                       rankings: tuple[str, ...] = ("item_desc",)):
    """Fit the co-occurrence model on a seeded sample of the log and store its tables.

    The sample, the pair counts (as ``pair_lists``), each item's first k partners in every one of ``rankings``, and the fallback list are
    written under ``work``, so every later step starts from stored tables instead of recomputing them.
    Returns (partners by ranking, fallback list).
    """
    sample = recommend.hashed_sample(log.drop("event_time"), "_id", fraction, seed).where(F.col("itemId").isNotNull())
    write_dataset(sample.select("_id", "userId", "itemId"), f"{work}/sample", mode="overwrite")
    sample = spark.read.parquet(f"{work}/sample")
    blocks = recommend.user_item_blocks(sample, "userId", "itemId")
    write_dataset(pair_lists(*blocks), f"{work}/model/pair_counts", mode="overwrite")
    partners = {}
    for rank_by in rankings:
        # Counting the pairs again takes less time than sorting the stored ones.
        pairs = recommend.cooccurrence(sample, "userId", "itemId", first=k, rank_by=rank_by, blocks=blocks)
        write_dataset(recommend.top_neighbours(pairs, k, rank_by), f"{work}/model/partners/{rank_by}", mode="overwrite")
        partners[rank_by] = spark.read.parquet(f"{work}/model/partners/{rank_by}")
    fallback = recommend.top_list(sample, "itemId", k)
    fb = spark.createDataFrame([(i + 1, x) for i, x in enumerate(fallback)], "rank int, itemId string")
    write_dataset(fb, f"{work}/model/fallback", mode="overwrite")
    return partners, fallback


def cooccurrence_lists(log: DataFrame, partners: DataFrame, fallback: list[str]) -> DataFrame:
    """Each active user's list: the first partners of their last item, else the fallback."""
    last = recommend.last_item(log, "userId", "itemId", ORDER)
    return recommend.recommend_from_last_item(last, recommend.neighbour_lists(partners), "userId", "itemId", fallback)


def _save_lists(spark: SparkSession, lists: DataFrame, log: DataFrame, out: str) -> DataFrame:
    """Store lists as namespace records (Parquet first; the JSON records and the metric rows
    are derived from the stored copy, so the lists are computed once); return the lists."""
    user = F.col(f"{NAMESPACE}.userId").alias("userId")
    records = lists.select(
        F.struct("userId", F.array_join("items", "#").alias("recommendations")).alias(NAMESPACE), "items"
    )
    write_dataset(records, f"{out}/stored", mode="overwrite")
    stored = spark.read.parquet(f"{out}/stored")
    write_json(stored.select(NAMESPACE), f"{out}/recommendations", mode="overwrite")
    metrics = recommend.hits_to_metrics(recommend.list_hits(stored.select(user, "items"), log, "userId", "itemId"))
    write_dataset(metrics, f"{out}/metrics", mode="overwrite")
    return stored.select(user, F.col(f"{NAMESPACE}.recommendations").alias("recommendations"))


def popularity_recommender(spark: SparkSession, tables_dir: str, k: int = K, fraction: float = 0.5) -> DataFrame:
    """Same top-k list for every user; lists and Recall/Precision rows are stored."""
    log = interaction_log(spark, tables_dir)
    out = job_dir(spark, "popularity_recommender", tables_dir, fresh=True)
    return _save_lists(spark, popularity_lists(log, k, fraction), log, out)


def _cooccurrence_job(spark, tables_dir, job, k, fraction, seed, rank_by):
    log = interaction_log(spark, tables_dir)
    out = job_dir(spark, job, tables_dir, fresh=True)
    partners, fallback = cooccurrence_model(spark, log, out, k, fraction, seed, (rank_by,))
    return _save_lists(spark, cooccurrence_lists(log, partners[rank_by], fallback), log, out)


def cooccurrence_recommender(spark: SparkSession, tables_dir: str, k: int = K, fraction: float = 0.5, seed: int = 1) -> DataFrame:
    """Partners of each user's last item from a seeded half sample, ordered by partner id
    descending (counts only decide membership), else the sample's popular list."""
    return _cooccurrence_job(spark, tables_dir, "cooccurrence_recommender", k, fraction, seed, "item_desc")


def cooccurrence_by_count_recommender(spark: SparkSession, tables_dir: str, k: int = K, fraction: float = 0.5, seed: int = 1) -> DataFrame:
    """As ``cooccurrence_recommender`` with partners ordered by co-occurrence count."""
    return _cooccurrence_job(spark, tables_dir, "cooccurrence_by_count_recommender", k, fraction, seed, "count")


def recommendation_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with a popularity list: listed items already in their history, hits, precision."""
    log = interaction_log(spark, tables_dir)
    return recommend.list_hits(popularity_lists(log), log, "userId", "itemId").select("userId", "overlap", "hits", "precision")


def recommender_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and Precision of the three recommenders against each user's whole history."""
    log = interaction_log(spark, tables_dir)
    work = job_dir(spark, "recommender_metrics", tables_dir, fresh=True)
    partners, fallback = cooccurrence_model(spark, log, work, rankings=("item_desc", "count"))
    models = {
        "popularity": popularity_lists(log),
        "cooccurrence": cooccurrence_lists(log, partners["item_desc"], fallback),
        "cooccurrence_count": cooccurrence_lists(log, partners["count"], fallback),
    }
    out = None
    for name, lists in models.items():
        m = recommend.hits_to_metrics(recommend.list_hits(lists, log, "userId", "itemId"))
        m = m.select(F.lit(name).alias("model"), "name", "value", "valueType")
        out = m if out is None else out.unionByName(m)
    return out


def recommender_job(spark: SparkSession, tables_dir: str, kind: str = "cooccurrence", k: int = K,
                    fraction: float = 0.5, seed: int = 1, rank_by: str = "item_desc"):
    """Fit, recommend and evaluate one recommender; returns (stored lists, metric rows).

    ``kind`` is ``popularity`` or ``cooccurrence``; the lists are written as namespace
    records and the Recall/Precision rows beside them.
    """
    log = interaction_log(spark, tables_dir)
    out = job_dir(spark, f"recommender_{kind}", tables_dir, fresh=True)
    if kind == "popularity":
        lists = popularity_lists(log, k, fraction)
    elif kind == "cooccurrence":
        partners, fallback = cooccurrence_model(spark, log, out, k, fraction, seed, (rank_by,))
        lists = cooccurrence_lists(log, partners[rank_by], fallback)
    else:
        raise ValueError(f"unknown recommender {kind!r}")
    stored = _save_lists(spark, lists, log, out)
    return stored, spark.read.parquet(f"{out}/metrics")


def evaluate_on_later_rows(spark: SparkSession, log: DataFrame, out: str, fraction: float = 0.5, k: int = K) -> DataFrame:
    """Learn both recommenders from the first ``fraction`` of the log and judge their lists by the rows after it.

    Rows without user or item, and repeats of an ``_id``, don't count.  Every user with a later row gets a list: the
    popular items, and the items most often seen with the last item of the user's own past (the popular ones if there
    is none).  The models, the lists and the metric rows are stored under ``out``.
    """
    rows = log.where(F.col("userId").isNotNull() & F.col("itemId").isNotNull()).dropDuplicates(["_id"])
    placed, n = rank_rows_counted(rows.select("_id", "timestamp", "userId", "itemId"), ORDER, "pos")
    past, later = placed.where(F.col("pos") <= round_half_even(fraction * n)), placed.where(F.col("pos") > round_half_even(fraction * n))

    write_dataset(recommend.top_items(past, "itemId", k), f"{out}/models/popularity", mode="overwrite")
    popular = [r.itemId for r in spark.read.parquet(f"{out}/models/popularity").orderBy("rank").collect()]
    write_dataset(recommend.top_neighbours(recommend.cooccurrence(past, "userId", "itemId", first=k), k), f"{out}/models/cooccurrence_count", mode="overwrite")
    neighbours = recommend.neighbour_lists(spark.read.parquet(f"{out}/models/cooccurrence_count"))

    users = later.select("userId").distinct()
    last = users.join(recommend.last_item(past, "userId", "itemId", ORDER), "userId", "left")
    lists = {
        "popularity": users.select("userId", F.lit(popular).cast("array<string>").alias("items")),
        "cooccurrence_count": recommend.recommend_from_last_item(last, neighbours, "userId", "itemId", popular),
    }
    for model, of_users in lists.items():
        write_dataset(of_users, f"{out}/lists/model={model}", mode="overwrite")
        hits = recommend.list_hits(spark.read.parquet(f"{out}/lists/model={model}"), later, "userId", "itemId")
        write_dataset(recommend.hits_to_metrics(hits), f"{out}/metrics/model={model}", mode="overwrite")
    return spark.read.parquet(f"{out}/metrics").select("model", "name", "value", "valueType")


def recommender_holdout_job(spark: SparkSession, tables_dir: str, fraction: float = 0.5, k: int = K) -> DataFrame:
    """Recall and precision of the recommenders on interactions later than those they have learned from."""
    return evaluate_on_later_rows(spark, interaction_log(spark, tables_dir), job_dir(spark, "recommender_holdout", tables_dir, fresh=True), fraction, k)
