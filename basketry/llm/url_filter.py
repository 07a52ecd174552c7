"""URL filtering by host and path rules and a character language-model ratio.

Rules decide the URLs that they fit.  Those URLs also train two character models, one for accepted and one
for rejected URLs: variable-order Markov models, smoothed from order to order.  Any other URL is judged by the
difference of its log-likelihoods, divided by its length, against a threshold.  The threshold is calibrated on a
fifth of the decided URLs with models that have not seen them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.tables import checkpoint, shared_root, write_dataset

ORDERS = 4
SMOOTHING = 4.0

#: (verdict, host and path): the longest fitting rule wins.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule for this host or a parent domain whose path starts the URL's, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = text.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _positions(urls: DataFrame) -> DataFrame:
    """One row for each character of ``judged``, with the sequence ``s`` of ORDERS characters that ends there."""
    padded = F.concat(F.lit("\u0002" * (ORDERS - 1)), F.col("judged"))
    rows = urls.where("judged <> ''").withColumns({"padded": padded, "at": F.explode(F.sequence(F.lit(1), F.length("judged")))})
    return rows.withColumn("s", F.substring("padded", F.col("at"), F.lit(ORDERS))).drop("padded", "judged", "at")


def _last(k: int) -> Column:
    """The last ``k`` characters of a sequence ``s`` of at least as many."""
    return F.substring("s", -k, k)


def _models(decided: DataFrame) -> list[DataFrame]:
    """For each order: sequence ``s`` and its probability under both models, smoothed with the order below.

    The longest sequences are counted once; their ends give the counts of all shorter ones.
    """
    verdicts = ("allow", "block")
    longest = checkpoint(_positions(decided).groupBy("s").agg(*[F.sum((F.col("verdict") == v).cast("long")).alias(f"n_{v}") for v in verdicts]))
    models: list[DataFrame] = []
    for k in range(1, ORDERS + 1):
        seen = longest.groupBy(_last(k).alias("s")).agg(*[F.sum(f"n_{v}").alias(f"n_{v}") for v in verdicts])
        context = Window.partitionBy(F.substring("s", 1, k - 1))
        seen = seen.withColumns({f"all_{v}": F.sum(f"n_{v}").over(context) for v in verdicts})
        if k > 1:
            below = models[-1].select(F.col("s").alias("end"), *[F.col(v).alias(f"p_{v}") for v in verdicts])
            seen = seen.withColumn("end", _last(k - 1)).join(below, "end")
        else:
            seen = seen.withColumns({f"p_{v}": F.lit(1 / 256) for v in verdicts})
        smooth = [((F.col(f"n_{v}") + SMOOTHING * F.col(f"p_{v}")) / (F.col(f"all_{v}") + SMOOTHING)).alias(v) for v in verdicts]
        models.append(checkpoint(seen.select("s", *smooth)))
    return models


def _scored(urls: DataFrame, models: list[DataFrame]) -> DataFrame:
    """(key, score): mean log-likelihood ratio, from the longest known sequence at each character."""
    rows = _positions(urls)
    ratios = rows.select("s").distinct()
    for k, model in enumerate(models, 1):
        ratio = model.select(F.col("s").alias("end"), F.log(F.col("allow") / F.col("block")).alias(f"r{k}"))
        ratios = ratios.withColumn("end", _last(k)).join(ratio, "end", "left").drop("end")
    known = F.coalesce(*[F.col(f"r{k}") for k in range(len(models), 0, -1)], F.lit(0.0))
    # Read from files, whose size tells Spark whether the ratios are small enough to send to every task.
    folder = f"{shared_root(urls.sparkSession)}/url_ratios/{uuid.uuid4().hex}"
    write_dataset(ratios.select("s", known.alias("ratio")), folder)
    rows = rows.join(urls.sparkSession.read.parquet(folder), "s")
    return rows.groupBy("key", *(["verdict"] if "verdict" in urls.columns else [])).agg(F.avg("ratio").alias("score"))


def _threshold(decided: DataFrame) -> float:
    """The middle between the median scores of accepted and rejected URLs, each held back from the models that score it.

    A verdict without a URL held back is measured on those that the models know.
    """
    held = F.pmod("key", F.lit(5)) == 0
    scored = _scored(decided, _models(decided.where(~held)))
    median = F.coalesce(*[F.percentile_approx(score, 0.5, 1000) for score in (F.when(held, F.col("score")), F.col("score"))])
    medians = [r["m"] for r in scored.groupBy("verdict").agg(median.alias("m")).collect()]
    return sum(medians) / 2 if len(medians) == 2 else float("-inf")


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (``allow`` or ``block``)
    and ``score``, the models' mean log-likelihood ratio a character (null if a rule decides).  A null or empty
    URL is blocked.  If the rules decide no URL for one of the verdicts, the models have nothing to tell apart
    and the others are allowed.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page_id"), F.coalesce(url_col, F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = parsed.withColumns({"rule": rule, "verdict": verdict, "judged": F.lower("url"), "key": F.xxhash64("url")})
    decided = ruled.where("verdict IS NOT NULL").select("key", "judged", "verdict")
    models = _models(decided)
    threshold = _threshold(decided)
    open_urls = ruled.where("verdict IS NULL AND judged <> ''").select("key", "judged").distinct()
    scores = _scored(open_urls, models)
    judged = ruled.join(scores, "key", "left")
    by_model = F.when(F.col("url") == "", "block").when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), F.when(F.col("verdict").isNull(), F.col("score")).alias("score")
    )
