"""Evaluating an expensive per-row expression exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, computed once per row.

    The value is produced by a generator over a one-element array. Filters on columns derived
    from it cannot be pushed below a generator, so the optimizer never substitutes the
    expression back into each derived field and predicate (which would evaluate, for
    example, a line pattern once per field).
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
