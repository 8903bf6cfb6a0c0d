"""Click rows: a 0/1 label followed by categorical fields, tab- or comma-separated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.evaluation import with_once

FEATURE_TYPE = "array<struct<feature_id:int,value:string>>"


def parse_click_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``label`` and ``features`` (0-based ``(feature_id, value)`` pairs).

    Tabs become commas and the line is split on commas, keeping empty fields: an empty field
    is the category "". Valid lines have the label "0" or "1" and at least one more field.
    """
    raw = with_once(raw, F.split(F.translate(F.col(line_col), "\t", ","), ",", -1), "_f")
    fields = F.col("_f")
    head = F.get(fields, 0)
    ok = head.isin("0", "1") & (F.size(fields) >= 2)
    feats = F.transform(F.slice(fields, 2, F.size(fields) - 1),
                        lambda v, i: F.struct(i.cast("int").alias("feature_id"), v.alias("value")))
    return raw.select(*[c for c in raw.columns if c != "_f"],
                      F.when(ok, "valid").otherwise("rejected").alias("status"),
                      F.when(ok, head.cast("double")).alias("label"),
                      F.when(ok, feats).cast(FEATURE_TYPE).alias("features"))
