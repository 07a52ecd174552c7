"""The weekly store panel: one row per (store, week) and its window features.

Raw sales records repeat (exact copies, re-ingested copies, late corrections).  The panel
keeps, per store and parsed week date, the record with the latest ingestion ``timestamp``
(ties by the largest ``_id``).  Window features look along each store's own rows ordered by
date, so the only shuffle is by store, and Catalyst fuses the three offsets into one
``Window`` operator.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import day_start_micros, format_date, parse_date, week_number, year_number
from basketry.operators.ranking import rank_collapsed, rank_rows
from basketry.operators.rows import latest_per_key

NAMESPACE = "_tenant"
PAYLOAD = (
    "date", "store", "storeType", "weeklySales", "storeSize", "temperature",
    "regionalFuelPrice", "markdown", "cpi", "unemployment", "isHoliday",
)
NUMERIC_PAYLOAD = (
    "store", "weeklySales", "storeSize", "temperature", "regionalFuelPrice",
    "markdown", "cpi", "unemployment",
)
FEATURE_COLUMNS = (
    "store", "date", "storeType", "weeklySales", "storeSize", "temperature",
    "regionalFuelPrice", "markdown", "cpi", "unemployment", "isHoliday", "week", "year",
    "storeTypeIndex", "weeklySalesLag", "weeklySalesAhead", "weeklySalesScaled", "weeklySalesDiff",
)
LABEL = "weeklySalesAhead"
SCALING = "weeklySalesScaled"


def flat_records(store_weeks: DataFrame, ns: str = NAMESPACE) -> DataFrame:
    """Envelope records to flat rows: ``_id``, ``timestamp`` and the payload fields."""
    return store_weeks.select("_id", "timestamp", *[F.col(f"{ns}.{f}").alias(f) for f in PAYLOAD])


def panel_rows(store_weeks: DataFrame, ns: str = NAMESPACE) -> DataFrame:
    """One row per (store, parsed date): the latest record wins, ties by largest ``_id``.

    Unparseable dates are dropped.  ``date`` becomes a DateType column and the raw text is
    kept as ``date_text``.  Exact copies collapse automatically since they are equal in both
    ordering fields and in every value.
    """
    flat = flat_records(store_weeks, ns).withColumn("parsed", parse_date("date")).where(F.col("parsed").isNotNull())
    keep = ["date", "storeType", "weeklySales", "storeSize", "temperature", "regionalFuelPrice",
            "markdown", "cpi", "unemployment", "isHoliday", "timestamp", "_id"]
    latest = latest_per_key(flat, ["store", "parsed"], ["timestamp", "_id"], keep)
    return latest.withColumnRenamed("date", "date_text").withColumnRenamed("parsed", "date")


def fit_store_type_index(panel: DataFrame, col: str = "storeType") -> StringIndexerModel:
    """Category index: most frequent value 0.0, then 1.0, ...; equal counts by value ascending."""
    indexer = StringIndexer(inputCol=col, outputCol=f"{col}Index", stringOrderType="frequencyDesc", handleInvalid="keep")
    return indexer.fit(panel.where(F.col(col).isNotNull()).select(col))


def apply_store_type_index(model: StringIndexerModel, df: DataFrame, col: str = "storeType") -> DataFrame:
    """Index with a fitted vocabulary; a null or unseen value gets a null index."""
    out = f"{col}Index"
    labels = F.array(*[F.lit(x) for x in model.labels]) if model.labels else F.array().cast("array<string>")
    indexed = F.array_position(labels, F.col(col))
    return df.withColumn(out, F.when(indexed > 0, (indexed - 1).cast("double")))


def calendar_features(panel: DataFrame, convention: str = "iso") -> DataFrame:
    """Week and year under a week ``convention``, and the holiday flag as 0/1."""
    return panel.withColumns({
        "week": week_number("date", convention),
        "year": year_number("date", convention),
        "isHoliday": F.col("isHoliday").cast("int"),
    })


def _store_window(key: str = "store", time: str = "date"):
    return Window.partitionBy(key).orderBy(time)


def lag_feature(df: DataFrame, key: str, time: str, col: str, n: int = 1, out: str | None = None) -> DataFrame:
    """Value of the store's n-th previous row, whatever the gap in weeks."""
    return df.withColumn(out or f"{col}Lag", F.lag(col, n).over(_store_window(key, time)))


def lead_feature(df: DataFrame, key: str, time: str, col: str, n: int = 1, out: str | None = None) -> DataFrame:
    """Value of the store's n-th next row."""
    return df.withColumn(out or f"{col}Ahead", F.lead(col, n).over(_store_window(key, time)))


def relative_change(value, previous):
    """(value - previous) / previous; null when either is null or previous is 0."""
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(previous) if isinstance(previous, str) else previous
    return F.try_divide(v - p, p)


def _feature_projection(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("store"), format_date("date").alias("date"), "storeType", "weeklySales", "storeSize",
        "temperature", "regionalFuelPrice", "markdown", "cpi", "unemployment", "isHoliday",
        "week", "year", "storeTypeIndex", "weeklySalesLag", "weeklySalesAhead",
        "weeklySalesScaled", "weeklySalesDiff",
    )


def panel_features(
    panel: DataFrame, index_model: StringIndexerModel | None = None, trim: str = "single", convention: str = "iso"
) -> DataFrame:
    """Model-ready rows from panel rows.

    ``trim``: ``single`` computes lag 1, lead 1 and lead 2 in one window pass and then drops
    every row with a null or NaN; ``stepwise`` drops rows with a missing value after each
    window step, so later steps only see surviving rows; ``features`` keeps rows whose only
    gaps are the label and scaling columns (rows to score); ``none`` keeps every row.
    """
    index_model = index_model or fit_store_type_index(panel)
    base = calendar_features(apply_store_type_index(index_model, panel), convention)
    w = _store_window()
    if trim in ("single", "features", "none"):
        out = base.withColumns({
            "weeklySalesLag": F.lag("weeklySales", 1).over(w),
            "weeklySalesAhead": F.lead("weeklySales", 1).over(w),
            "weeklySalesScaled": F.lead("weeklySales", 2).over(w),
        })
    elif trim == "stepwise":
        out = base.withColumn("weeklySalesLag", F.lag("weeklySales", 1).over(w)).where(F.col("weeklySalesLag").isNotNull())
        out = out.withColumn("weeklySalesAhead", F.lead("weeklySales", 1).over(w)).where(F.col("weeklySalesAhead").isNotNull())
        out = out.withColumn("weeklySalesScaled", F.lead("weeklySalesAhead", 1).over(w)).where(F.col("weeklySalesScaled").isNotNull())
    else:
        raise ValueError(f"unknown trim {trim!r}")
    out = _feature_projection(out.withColumn("weeklySalesDiff", relative_change("weeklySales", "weeklySalesLag")))
    if trim == "none":
        return out
    if trim == "features":
        must = [c for c in FEATURE_COLUMNS if c not in (LABEL, SCALING)]
        return out.na.drop(how="any", subset=must)
    return out.na.drop(how="any")


def sales_change(panel: DataFrame) -> DataFrame:
    """Previous recorded week's sales, the gap in whole weeks and the relative change."""
    w = _store_window()
    prev_date = F.lag("date", 1).over(w)
    prev = F.lag("weeklySales", 1).over(w)
    return panel.select(
        "store", "date", "weeklySales",
        prev.alias("prev_sales"),
        F.floor(F.datediff(F.col("date"), prev_date) / 7).cast("int").alias("gap_weeks"),
    ).withColumn("change", relative_change("weeklySales", "prev_sales"))


def store_calendar(panel: DataFrame) -> DataFrame:
    """Every Friday from each store's first Friday on or after its first row to its last row.

    One row per store goes into ``sequence``, so the calendar is generated where the store's
    span is, without a shuffle of the panel itself.
    """
    span = panel.groupBy("store").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    # first Friday on or after the first date; dayofweek: Sunday = 1 .. Friday = 6
    first_friday = F.date_add("lo", ((F.lit(13) - F.dayofweek("lo")) % 7).cast("int"))
    span = span.where(first_friday <= F.col("hi"))  # a store may have no Friday at all
    return span.select("store", F.explode(F.sequence(first_friday, F.col("hi"), F.expr("INTERVAL 7 DAYS"))).alias("date"))


def fill_weeks(panel: DataFrame, cols: list[str]) -> DataFrame:
    """The full store × week grid between each store's first and last week, with the panel's
    ``cols`` where a row exists and nulls where the week is missing (``present`` says which)."""
    rows = panel.select("store", "date", *cols, F.lit(True).alias("present"))
    grid = store_calendar(panel).join(rows, ["store", "date"], "full")
    return grid.select("store", "date", *cols, F.coalesce("present", F.lit(False)).alias("present"))


def week_gaps(panel: DataFrame) -> DataFrame:
    """Fridays between each store's first and last row that have no panel row.

    The calendar per store is generated from its two end dates (one row per store goes into
    ``sequence``), then an anti-join on (store, date) keeps the missing weeks.
    """
    return store_calendar(panel).join(panel.select("store", "date"), ["store", "date"], "left_anti")


def positional_shift(panel: DataFrame, offset: int = 45, order_by=("date", "store"), col: str = "weeklySales") -> DataFrame:
    """Shift ``col`` by ``offset`` positions over the whole table in ``order_by`` order.

    Rows are numbered with the distributed ``rank_rows`` and the shifted values are found by
    equi-joins on ``rn +/- offset`` instead of a single-partition window.
    """
    numbered = rank_rows(panel.select("store", "date", col), list(order_by), "rn")
    other = numbered.select(F.col("rn").alias("_rn"), F.col(col).alias("_v"))
    back = other.select((F.col("_rn") + offset).alias("rn"), F.col("_v").alias("shifted_back"))
    ahead = other.select((F.col("_rn") - offset).alias("rn"), F.col("_v").alias("shifted_ahead"))
    return (
        numbered.join(back, "rn", "left").join(ahead, "rn", "left")
        .select("rn", "store", "date", col, "shifted_back", "shifted_ahead")
    )


def _join_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` where null equals null; the columns come from the left side."""
    right = right.withColumnsRenamed({c: f"__{c}" for c in cols})
    same = reduce(and_, [left[c].eqNullSafe(right[f"__{c}"]) for c in cols])
    return left.join(right, same).drop(*[f"__{c}" for c in cols])


def number_duplicates(df: DataFrame, cols: list[str], order_by: list[str], seq: str = "seq", size: str = "group_size",
                      copy_key: list[str] | None = None) -> DataFrame:
    """Rows that share ``cols`` with another row, numbered 1..n in ``order_by`` order.

    Group sizes come from a partial aggregate first, so only rows of repeated groups are
    numbered.  Numbering uses the distributed ranking over (cols, order_by): a hot group is
    spread over tasks by its ordering columns, and each row's number is its
    global position minus its group's first position.  ``copy_key`` names columns whose equal
    values mark identical copies; those are collapsed to one weighted row before ranking and
    get consecutive numbers, so even a record copied a huge number of times is one row there.
    """
    sizes = df.groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias(size)).where(F.col(size) > 1)
    repeated = _join_null_safe(df, sizes, cols)
    order = list(cols) + list(order_by)
    if copy_key:
        ranked = rank_collapsed(repeated, order, list(copy_key), "__pos")
    else:
        ranked = rank_rows(repeated, order, "__pos")
    starts = ranked.groupBy(*cols).agg(F.min("__pos").alias("__start"))
    return (_join_null_safe(ranked, starts, cols).withColumn(seq, (F.col("__pos") - F.col("__start") + 1).cast("int"))
            .drop("__pos", "__start"))


def late_arrivals(store_weeks: DataFrame, ns: str = NAMESPACE, late_days: int = 7) -> DataFrame:
    """Per parsed week date: records, late records, restated and changed (store, date) pairs."""
    flat = flat_records(store_weeks, ns).dropDuplicates(["_id"]).withColumn("parsed", parse_date("date"))
    flat = flat.where(F.col("parsed").isNotNull())
    late = F.unix_micros("timestamp") > day_start_micros("parsed") + F.lit(late_days * 86_400_000_000)
    ws = F.col("weeklySales")
    pairs = flat.groupBy("store", "parsed").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(late.cast("long")).alias("late"),
        F.count(ws).alias("n_sales"),
        F.min(ws).alias("lo"),
        F.max(ws).alias("hi"),
    )
    changed = ((F.col("n_sales") > 0) & (F.col("n_sales") < F.col("n"))) | (F.col("lo") != F.col("hi"))
    return pairs.groupBy(F.col("parsed").alias("date")).agg(
        F.sum("n").cast("long").alias("records"),
        F.sum("late").cast("long").alias("late"),
        F.sum((F.col("n") > 1).cast("long")).alias("restated"),
        F.sum(changed.cast("long")).alias("changed"),
    )
