"""Row filters, de-duplication and keyed winners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import day_start_micros
from basketry.sources.tables import utc_timestamp


def filter_trailing(df: DataFrame, col: str, minutes: int | None, now: str, bounds: str = "lower") -> DataFrame:
    """Keep rows whose date or timestamp ``col`` lies in the last ``minutes`` before ``now``.

    ``bounds``: ``lower`` keeps ``col >= now - N`` with no upper bound; ``open`` keeps
    ``now - N < col < now``; ``closed`` keeps ``now - N <= col <= now``.  Dates count as
    midnight UTC.  ``minutes`` of None means no filter.
    """
    if minutes is None:
        return df
    from pyspark.sql import types as T

    dtype = df.schema[col].dataType
    at = day_start_micros(F.col(col)) if isinstance(dtype, T.DateType) else F.unix_micros(F.col(col))
    now_us = F.unix_micros(utc_timestamp(now))
    lo = now_us - F.lit(int(minutes) * 60_000_000)
    if bounds == "lower":
        cond = at >= lo
    elif bounds == "open":
        cond = (at > lo) & (at < now_us)
    elif bounds == "closed":
        cond = (at >= lo) & (at <= now_us)
    else:
        raise ValueError(f"unknown bounds {bounds!r}")
    return df.where(cond)


def filter_date_range(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Inclusive range on a date column, open on a side given as None."""
    c = F.col(col)
    if start is not None:
        df = df.where(c >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(c <= F.lit(end).cast("date"))
    return df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, anywhere; infinity stays."""
    return df.na.drop(how="any")


def drop_missing(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``subset``."""
    return df.na.drop(how="any", subset=subset)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication (nested fields included; NaN equals NaN, null equals null)."""
    return df.distinct()


def latest_per_key(df: DataFrame, key: list[str], order: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row that is largest in ``order`` (a lexicographic struct).

    ``max_by`` is a partial aggregate, so even a very hot key is reduced before the shuffle.
    """
    keep = keep or [c for c in df.columns if c not in key]
    winner = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*key).agg(winner.alias("__w")).select(*key, *[F.col(f"__w.{c}").alias(c) for c in keep])
