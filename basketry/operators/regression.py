"""Least-squares line fits as single aggregates, and their scoring."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_linear(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, slope, intercept, r (Pearson) and rmse of y = intercept + slope·x.

    Everything comes from one pass of partial aggregates; the residual sum of squares is
    Syy - slope·Sxy, so no second pass over the data is needed.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xx, yy = F.col(x).cast("double"), F.col(y).cast("double")
    one = rows.agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(yy, xx).alias("slope"), F.regr_intercept(yy, xx).alias("intercept"),
        F.corr(xx, yy).alias("r"), F.regr_syy(yy, xx).alias("syy"), F.regr_sxy(yy, xx).alias("sxy"),
    )
    sse = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return one.select(F.col("n").cast("long"), "slope", "intercept", "r", F.sqrt(F.try_divide(sse, F.col("n"))).alias("rmse"))


def score_linear(df: DataFrame, slope: float, intercept: float, x: str, out: str = "fitted") -> DataFrame:
    """Append intercept + slope·x; the two coefficients travel as literals in the plan."""
    return df.withColumn(out, F.lit(intercept) + F.lit(slope) * F.col(x).cast("double"))


#: Drivers count as dependent when their correlations have an eigenvalue below this.
LEAST_EIGENVALUE = 1e-10


def fit_linear_terms(df: DataFrame, label: str, drivers: list[str]) -> DataFrame:
    """Least-squares fit of ``label`` on several numeric columns: (``term``, ``coefficient``, ``std_error``, ``n``).

    Rows with a null, NaN or infinite value don't count.  One aggregate gives means and covariances, which don't lose
    digits to large values as sums of squares do; the small system of equations is solved in units of each driver's
    deviation.  Coefficients and errors are null when the solution isn't unique or leaves no error: too few rows, a
    constant driver, or one that is a linear combination of others.
    """
    columns = [label, *drivers]
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    for c in columns:
        values = values.where(F.abs(c) < float("inf"))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    one = values.agg(
        F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).first()
    n, terms = one[0], ["intercept", *drivers]
    rows = [(t, None, None, n) for t in terms]
    if n > len(terms):
        means, together = np.array(one[1 : len(columns) + 1]), np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, one[len(columns) + 1 :]):
            together[i, j] = together[j, i] = value
        scale = np.sqrt(together.diagonal()[1:])
        if (scale > 1e-12 * np.abs(means[1:])).all():
            related = together[1:, 1:] / np.outer(scale, scale)
            if np.linalg.eigvalsh(related)[0] > LEAST_EIGENVALUE:
                inverse = np.linalg.inv(related) / np.outer(scale, scale)
                slopes = inverse @ together[0, 1:]
                variance = max(0.0, n * (together[0, 0] - slopes @ together[0, 1:])) / (n - len(terms))
                errors = np.sqrt(variance * np.array([1 + means[1:] @ inverse @ means[1:], *inverse.diagonal()]) / n)
                rows = [(t, float(c), float(e), n) for t, c, e in zip(terms, [means[0] - slopes @ means[1:], *slopes], errors)]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, n long")
