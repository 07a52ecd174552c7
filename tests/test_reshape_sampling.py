"""Reshaping round trips and split properties."""

import datetime as dt

from pyspark.sql import functions as F


def test_category_at_level_normalizes_levels(spark):
    from basketry.operators.ratings import category_at_level

    rows = ["Home > Decor > Lighting", " home>decor ", ">Home >  > Decor>", "Outdoor", None, "A > B > C > D"]
    df = spark.createDataFrame([(t,) for t in rows], "t string")
    got = [r[0] for r in df.select(category_at_level(F.col("t"), 2)).collect()]
    assert got == ["home > decor", "home > decor", "home > decor", None, None, "a > b"]
