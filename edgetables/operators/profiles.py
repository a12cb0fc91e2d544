"""Helpers for one-row profiles built from several separate aggregates."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(parts: Sequence[DataFrame], columns: Sequence[str], cast: str = "bigint") -> DataFrame:
    """Combine one-row aggregates into a single row with ``columns`` in order.

    Each part is turned into ``name, value`` rows and all of them go through
    one final aggregate, so the parts are combined without any join.
    """
    longs = []
    for part in parts:
        names = part.columns
        stack = "stack({}, {}) as (name, value)".format(
            len(names), ", ".join(f"'{n}', CAST(`{n}` AS {cast})" for n in names))
        longs.append(part.selectExpr(stack))
    merged = reduce(DataFrame.unionByName, longs)
    return merged.agg(*[F.max(F.when(F.col("name") == c, F.col("value"))).alias(c) for c in columns])
