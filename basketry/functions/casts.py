"""Type conversions used when preparing model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast columns to the given types (booleans to 0/1 with ``int``); ``try_cast`` unless strict."""
    out = {}
    for name, dtype in types.items():
        c = F.col(name)
        out[name] = c.cast(dtype) if strict else c.try_cast(dtype)
    return df.withColumns(out)
