"""Labeled points ``label,f1,...,fd`` as a label and a dense feature array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.evaluation import with_once
from tessera.functions.text import strip_ascii_space

FINITE_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


_WS = r"[ \t\r\n\x0B\f]"
_DEC = FINITE_DECIMAL[1:-1]


def parse_point_lines(raw: DataFrame, dim: int = 12, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``label`` and ``features``; valid lines have exactly ``dim + 1`` finite
    decimal fields after trimming (``nan``, empty fields and blank lines are rejected).

    One anchored pattern validates the line and one array cast converts it.
    """
    text = strip_ascii_space(F.col(line_col))
    field = rf"{_WS}*{_DEC}{_WS}*"
    shape = rf"^{field}(,{field}){{{dim}}}$"
    values = F.split(text, rf"{_WS}*,{_WS}*", -1).cast("array<double>")
    out = with_once(raw, F.when(text.rlike(shape), values), "_v")
    ok_values = (F.col("_v").isNotNull() & (F.array_max("_v") < float("inf"))
                 & (F.array_min("_v") > float("-inf")))
    return (out.withColumn("status", F.when(ok_values, "valid").otherwise("rejected"))
               .withColumn("label", F.when(ok_values, F.get(F.col("_v"), 0)))
               .withColumn("features", F.when(ok_values, F.slice(F.col("_v"), 2, dim)))
               .drop("_v"))
