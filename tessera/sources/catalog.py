"""Product catalogs and known matches between them.

Catalog lines look like ``"id","title","description","manufacturer","price"``. They are
matched by a greedy pattern (not a CSV parser): only the id loses its quotes, title,
description and manufacturer are joined by single spaces, and the price is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.evaluation import with_once
from tessera.functions.text import strip_ascii_space

# Record pattern with greedy groups (not a CSV parser); ``(?d)`` makes '.' stop only at
# line feeds, as in Python.
CATALOG_PATTERN = r'(?d)^(.+),"(.+)",(.*),(.*),(.*)'
CATALOG_HEADER_ID = '"id"'

PRICE_PATTERN = r"^([0-9]+(?:\.[0-9]+)?)(?:[ \t\r\n\x0B\f]+([A-Za-z]+))?$"

MATCH_PATTERN = r"(?d)^(.+),(.+)"
MATCH_HEADER_ID = '"idLeft"'

_SEP = "\n"


def _groups(line: Column, pattern: str, n: int) -> Column:
    """All ``n`` groups of ``pattern`` in one rewrite (groups never hold a line feed)."""
    joined = F.regexp_replace(line, pattern + r"(?s).*$", _SEP.join(f"${i}" for i in range(1, n + 1)))
    return F.when(F.coalesce(line.rlike(pattern), F.lit(False)), F.split(joined, _SEP, n))


def parse_product_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` ('valid', 'header', 'rejected'), ``id`` and ``text`` to catalog lines."""
    out = with_once(raw, _groups(F.col(line_col), CATALOG_PATTERN, 5), "_g")
    first = F.get(F.col("_g"), 0)
    status = (F.when(F.col("_g").isNull(), F.lit("rejected"))
               .when(first == CATALOG_HEADER_ID, F.lit("header"))
               .otherwise(F.lit("valid")))
    return (out.withColumn("status", status)
               .withColumn("id", F.when(F.col("status") == "valid", F.translate(first, '"', "")))
               .withColumn("text", F.when(F.col("status") == "valid",
                                          F.concat_ws(" ", F.get(F.col("_g"), 1), F.get(F.col("_g"), 2),
                                                      F.get(F.col("_g"), 3))))
               .drop("_g"))


def catalog_title(line: Column) -> Column:
    """The title in a valid catalog line, as written there."""
    return F.regexp_extract(line, CATALOG_PATTERN, 2)


def catalog_prices(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """``catalog, id, amount, currency`` of every record, from the line that the record is taken from. A price
    reads like 12, 12.50 or 12.50 gbp; both columns are null for any other, the currency also where none is given."""
    price = strip_ascii_space(F.translate(F.regexp_extract(line_col, CATALOG_PATTERN, 5), '"', ""))
    first = parsed.where(F.col("status") == "valid").groupBy("catalog", "id").agg(F.min(F.struct("line_id", price.alias("price"))).alias("_b"))
    part = lambda i: F.nullif(F.regexp_extract("_b.price", PRICE_PATTERN, i), F.lit(""))
    return first.select("catalog", "id", part(1).cast("double").alias("amount"), part(2).alias("currency"))


def catalog_records(parsed: DataFrame) -> DataFrame:
    """One record per ``(catalog, id)``: the valid line with the smallest ``line_id`` wins."""
    best = (parsed.where(F.col("status") == "valid")
                  .groupBy("catalog", "id")
                  .agg(F.min(F.struct("line_id", "text")).alias("_b")))
    return best.select("catalog", "id", F.col("_b.text").alias("text"), F.col("_b.line_id").alias("line_id"))


def parse_match_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``left_id`` and ``right_id`` to known-match lines."""
    out = with_once(raw, _groups(F.col(line_col), MATCH_PATTERN, 2), "_g")
    first = F.get(F.col("_g"), 0)
    status = (F.when(F.col("_g").isNull(), F.lit("rejected"))
               .when(first == MATCH_HEADER_ID, F.lit("header"))
               .otherwise(F.lit("valid")))
    valid = F.col("status") == "valid"
    return (out.withColumn("status", status)
               .withColumn("left_id", F.when(valid, F.translate(first, '"', "")))
               .withColumn("right_id", F.when(valid, F.translate(F.get(F.col("_g"), 1), '"', "")))
               .drop("_g"))


def match_pairs(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "valid").select("left_id", "right_id").distinct()
