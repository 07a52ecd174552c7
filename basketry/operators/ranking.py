"""Global row numbers without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.  Instead:

1. range-partition the rows on all ordering columns and sort each partition;
2. store them once in the shared work folder, with each row's partition and place in it, so a lost
   executor or a second read of the plan cannot number them differently;
3. add up the partition sizes, and give each row its partition's start plus its place.

Partitions are cut between whole keys, so a value shared by many rows is spread over tasks as long as the
other ordering columns differ.  A ``weight`` column numbers collapsed copies: a row of weight w covers
positions ``rank .. rank + w - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.tables import checkpoint

PART = "__part"
PLACE = "__place"
_PLACE_BITS = 33  # monotonically_increasing_id holds the partition above these bits, the place below


def place_in_order(df: DataFrame, order_by: list[str], parts: int | None = None) -> DataFrame:
    """Stored rows with ``PART``, their range in ``order_by`` order, and ``PLACE``, their 0-based place in it.

    ``parts`` is the number of ranges; by default the session's number of shuffle partitions.
    """
    if not order_by:
        raise ValueError("order_by is required")
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    stored = checkpoint(ordered.withColumn(PLACE, F.monotonically_increasing_id()))
    return stored.withColumn(PART, F.shiftright(PLACE, _PLACE_BITS)).withColumn(
        PLACE, F.col(PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    )


def _numbered(placed: DataFrame, rank_col: str, weight: str | None) -> DataFrame:
    """``placed`` rows with their global position instead of range and place."""
    if weight:
        before = Window.partitionBy(PART).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
        place = F.coalesce(F.sum(weight).over(before), F.lit(0))
    else:
        place = F.col(PLACE)
    sizes = placed.groupBy(PART).agg(F.sum(weight or F.lit(1)).alias("__n"))
    # One row for each partition, whatever the number of rows: small enough for one window and a broadcast.
    starts = sizes.select(PART, (F.sum("__n").over(Window.orderBy(PART)) - F.col("__n")).alias("__start"))
    ranked = placed.withColumn(PLACE, place).join(F.broadcast(starts), PART)
    return ranked.withColumn(rank_col, (F.col("__start") + F.col(PLACE) + 1).cast("long")).drop(PART, PLACE, "__start")


def rank_rows(df: DataFrame, order_by: list[str], rank_col: str = "rank", weight: str | None = None, parts: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ascending ``order_by`` order (nulls first).

    ``order_by`` must be a total order on the rows (add a unique column to break ties), or
    tied rows must be interchangeable.  With ``weight``, each row stands for that many
    consecutive positions and ``rank_col`` is the first of them.
    """
    return _numbered(place_in_order(df, order_by, parts), rank_col, weight)


def rank_rows_counted(
    df: DataFrame, order_by: list[str], rank_col: str = "rank", weight: str | None = None, parts: int | None = None
) -> tuple[DataFrame, int]:
    """As ``rank_rows``, with the number of positions: (ranked rows, n)."""
    placed = place_in_order(df, order_by, parts)
    total = placed.agg(F.sum(weight or F.lit(1))).first()[0]
    return _numbered(placed, rank_col, weight), total or 0


def rank_collapsed(
    df: DataFrame, order_by: list[str], copy_key: list[str], rank_col: str = "rank", parts: int | None = None, limit=None
) -> DataFrame:
    """Number rows whose equal ``copy_key`` values mark identical copies.

    Copies are first collapsed to one row with a count (partial aggregation before the
    shuffle), numbered with weights, then expanded again; so a key with a huge number of
    copies never reaches a sort as many rows.  Copies get consecutive positions.
    ``limit``, a function of the total row count n, keeps only positions up to its value, and is
    applied before copies are expanded again.
    """
    cols = df.columns
    others = [c for c in cols if c not in copy_key]
    collapsed = df.groupBy(*copy_key).agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("__copies"))
    collapsed = collapsed.select(*cols, "__copies")
    if limit is None:
        ranked, kept = rank_rows(collapsed, order_by, rank_col, "__copies", parts), F.lit(True)
    else:
        ranked, total = rank_rows_counted(collapsed, order_by, rank_col, "__copies", parts)
        kept = F.col(rank_col) <= limit(total)
    expanded = ranked.where(kept).withColumn("__copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1)))
    return expanded.withColumn(rank_col, F.col(rank_col) + F.col("__copy")).drop("__copies", "__copy").where(kept)


def dense_ids(df: DataFrame, col: str, out: str = "id") -> DataFrame:
    """Distinct non-null values of ``col`` with a 0-based index in ascending order."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return rank_rows(values, [col], "__r").select(col, (F.col("__r") - 1).cast("int").alias(out))


def md5_order_key(seed, key: str) -> Column:
    """Lower-case md5 hex digest of ``"<seed>:" + key``: a seeded, repeatable shuffle order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def round_half_even(x: float) -> int:
    """Round half to even, as used for sample sizes."""
    return int(round(x))
