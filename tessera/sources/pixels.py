"""Pixel time series lines ``x y v1 ... vn`` (white-space separated)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.evaluation import with_once
from tessera.functions.text import strip_ascii_space

SERIES_LENGTH = 240

_WS = r"[ \t\r\n\x0B\f]"
_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def parse_pixel_lines(raw: DataFrame, length: int = SERIES_LENGTH, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``x``, ``y`` and ``series``; valid lines have exactly ``length + 2``
    white-space separated fields: two integers and ``length`` finite decimals.

    One anchored pattern validates the whole line, and the values are converted with a single
    array cast, instead of one test and one conversion per field.
    """
    text = strip_ascii_space(F.col(line_col))
    shape = rf"^{_INT}{_WS}+{_INT}({_WS}+{_DEC}){{{length}}}$"
    out = with_once(raw, F.when(text.rlike(shape), F.split(text, _WS + "+", -1)), "_f")
    f = F.col("_f")
    series = F.slice(f, 3, length).cast("array<double>")
    out = out.select(*[c for c in raw.columns],
                     F.get(f, 0).try_cast("int").alias("x"), F.get(f, 1).try_cast("int").alias("y"),
                     series.alias("series"))
    good = (F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("series").isNotNull()
            & (F.array_max("series") < float("inf")) & (F.array_min("series") > float("-inf")))
    return out.withColumn("status", F.when(good, "valid").otherwise("rejected"))
