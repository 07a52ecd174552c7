"""Category encoders: frequency dictionary and one 0/1 column per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_dictionary(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with their row count and a frequency index.

    ``idx`` is 0.0 for the most frequent value, then 1.0, ...; equal counts are ordered by
    the value ascending.  The counting is a partial aggregate; the ranking window runs on
    one row per category only.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col(col).asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("double"))


def one_hot(df: DataFrame, col: str, categories: list[str], prefix: str | None = None, keep_source: bool = True) -> DataFrame:
    """One int column per category (``<col>_<category>``), 1 on an exact match, else 0.

    No category is dropped; a null or unknown value gives 0 everywhere.  This is a single
    projection: no pivot and no shuffle.
    """
    prefix = prefix if prefix is not None else f"{col}_"
    c = F.col(col)
    dummies = [F.coalesce((c == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}{v}") for v in categories]
    base = [F.col(x) for x in df.columns if keep_source or x != col]
    return df.select(*base, *dummies)


def index_category(df: DataFrame, col: str, out: str | None = None):
    """Fit a frequency-ordered vocabulary (most frequent 0.0, ties by value) and apply it.

    Returns (indexed rows, fitted ``StringIndexerModel``); null or unseen values get a null
    index.  Save the model with the estimator that uses the index, so scoring reuses it.
    """
    from pyspark.ml.feature import StringIndexer

    out = out or f"{col}Index"
    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="keep").fit(
        df.where(F.col(col).isNotNull()).select(col)
    )
    labels = F.array(*[F.lit(x) for x in model.labels]) if model.labels else F.array().cast("array<string>")
    pos = F.array_position(labels, F.col(col))
    return df.withColumn(out, F.when(pos > 0, (pos - 1).cast("double"))), model
