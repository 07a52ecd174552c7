"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

All three are mergeable sketches that Spark aggregates on the map side, so each is one pass whose
shuffle does not depend on the number of rows:

- distinct users per item: HyperLogLog sketches (``hll_sketch_agg``), exact for small groups;
- quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose answers are actual
  values of the column;
- heavy hitters: frequent-item sketches (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, col: str, log2_registers: int = 14) -> DataFrame:
    """(group, est, rows): estimated distinct non-null ``col`` values per group and exact rows with one.

    The relative standard error is about 0.8 / sqrt(2 ** log2_registers): 0.6 % by default.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(col).isNotNull())
    est = F.hll_sketch_estimate(F.hll_sketch_agg(col, log2_registers))
    return rows.groupBy(group).agg(est.alias("est"), F.count(F.lit(1)).alias("rows"))


def quantiles_per_group(df: DataFrame, group: str, col: str, probs, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count ``n`` and approximate quantiles (rank error about n/accuracy)."""
    x = F.col(col)
    rows = df.where(F.col(group).isNotNull() & x.isNotNull() & ~F.isnan(x))
    q = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(x, list(probs), accuracy).alias("q"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return q.select(group, "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, k: int, max_tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent non-null values as (item, est), from a sketch of ``max_tracked`` counters.

    Counts are exact while there are fewer distinct values than three quarters of the counters.
    """
    top = df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k(`{col}`, {k}, {max_tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select("t.item", F.col("t.count").alias("est"))
