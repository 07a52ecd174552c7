"""Table summaries: shape, numeric and text descriptions, grouped counts, exact quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import rank_rows


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (all rows) and ``columns`` (top-level columns; a struct counts once)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).withColumn("columns", F.lit(len(df.columns)).cast("int"))


def _clean(c: str):
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def long_values(df: DataFrame, fields: list[str]) -> DataFrame:
    """Unpivot numeric ``fields`` to (fidx, field, v) rows, dropping nulls and NaN."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("fidx"), F.lit(f).alias("field"), _clean(f).alias("v")) for i, f in enumerate(fields)
    ])).alias("s")).select("s.*")
    return stacked.where(F.col("v").isNotNull())


def exact_quantiles(values: DataFrame, n_groups: int, probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position p·(n - 1), per ``fidx`` group.

    ``values`` has (fidx int in 0..n_groups-1, v double).  Equal values are first collapsed
    to one row with a count (a partial aggregate, so a value repeated across a third of the
    rows is one row), the distinct values are numbered in (fidx, v) order with the weighted
    distributed ``rank_rows`` (each value covers positions start .. start + count - 1), and
    the two order statistics around each target position are found by testing each
    distinct value against the few target positions (groups × probabilities × 2), carried
    as a literal array.  Returns (fidx, p, q).
    """
    distinct = values.groupBy("fidx", "v").agg(F.count(F.lit(1)).alias("c"))
    ranked = rank_rows(distinct, ["fidx", "v"], "start", weight="c")
    counts = ranked.groupBy("fidx").agg(F.sum("c").alias("n"), F.min("start").alias("first")).collect()
    spark = values.sparkSession
    targets = []
    for r in counts:
        n, first = r["n"], r["first"]
        for p in probs:
            pos = p * (n - 1)
            lo = math.floor(pos)
            frac = pos - lo
            hi = min(lo + 1, n - 1)
            targets.append((r["fidx"], float(p), first + lo, 1.0 - frac))
            targets.append((r["fidx"], float(p), first + hi, frac))
    if not targets:
        return spark.createDataFrame([], "fidx int, p double, q double")
    wanted = F.array(*[
        F.struct(F.lit(g).alias("g"), F.lit(p).alias("p"), F.lit(pos).cast("long").alias("pos"), F.lit(w).alias("w"))
        for g, p, pos, w in targets
    ])
    end = F.col("start") + F.col("c") - 1
    covered = F.filter(wanted, lambda t: (t["g"] == F.col("fidx")) & (t["pos"] >= F.col("start")) & (t["pos"] <= end))
    picked = ranked.select("fidx", "v", F.explode(covered).alias("t"))
    return picked.groupBy("fidx", F.col("t.p").alias("p")).agg(F.sum(F.col("v") * F.col("t.w")).alias("q"))


def describe_numeric(df: DataFrame, fields: list[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per field: count, mean, sample std, min, exact interpolated quartiles, max.

    Nulls and NaN are ignored; std is null below two values; everything is null at count 0.
    """
    values = long_values(df, fields)
    stats = values.groupBy("fidx", "field").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    qs = exact_quantiles(values, len(fields), list(probs))
    names = {p: f"q{int(round(p * 100))}" for p in probs}
    wide = qs.groupBy("fidx").pivot("p", list(map(float, probs))).agg(F.first("q"))
    for p in probs:
        wide = wide.withColumnRenamed(str(float(p)), names[p])
    every = df.sparkSession.createDataFrame([(i, f) for i, f in enumerate(fields)], "fidx int, field string")
    out = every.join(stats.drop("field"), "fidx", "left").join(wide, "fidx", "left")
    return out.select(
        "field", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("mean").cast("double").alias("mean"),
        F.when(F.col("count") >= 2, F.col("std")).cast("double").alias("std"),
        F.col("min").cast("double").alias("min"),
        *[F.col(names[p]).cast("double").alias(names[p]) for p in probs],
        F.col("max").cast("double").alias("max"),
    )


def describe_text(df: DataFrame, fields: list[str]) -> DataFrame:
    """Per text field: non-null count, distinct values, most frequent value (ties by value) and its count."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields
    ])).alias("s")).select("s.*").where(F.col("value").isNotNull())
    per_value = stacked.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg"), F.col("value")))
    summary = per_value.groupBy("field").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("unique"), best.alias("b")
    )
    every = df.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    return every.join(summary, "field", "left").select(
        "field", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        F.col("b.value").alias("top"), F.col("b.n").cast("long").alias("freq"),
    )


def count_by(df: DataFrame, key: str, col: str, out: str = "events") -> DataFrame:
    """Non-null ``col`` values per non-null ``key`` (events, not distinct values)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(col).alias(out))
