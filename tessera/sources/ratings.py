"""Rating lines ``user::item::rating::unix_seconds`` and item lines ``item::title::genres``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.evaluation import with_once
from tessera.functions.text import strip_ascii_space

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
MIN_RATING, MAX_RATING = 0.5, 5.0


def _int(text: Column) -> Column:
    return F.when(text.rlike(INTEGER), text.try_cast("int"))


def epoch_seconds_ntz(seconds: Column) -> Column:
    """Whole Unix seconds as a UTC wall-clock ``timestamp_ntz``, independent of the session zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def parse_rating_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``user_id``, ``item_id``, ``rating`` and ``rated_at``.

    Valid lines have exactly four fields after trimming: two integers, a decimal rating in
    [0.5, 5] and whole Unix seconds.
    """
    raw = with_once(raw, F.split(strip_ascii_space(F.col(line_col)), "::", -1), "_f")
    f = F.col("_f")
    rating_text = F.get(f, 2)
    rating = F.when(rating_text.rlike(DECIMAL), rating_text.try_cast("double"))
    secs_text = F.get(f, 3)
    secs = F.when(secs_text.rlike(r"^[0-9]+$"), secs_text.try_cast("bigint"))
    out = raw.select(
        *[c for c in raw.columns if c != "_f"],
        _int(F.get(f, 0)).alias("user_id"), _int(F.get(f, 1)).alias("item_id"),
        F.when((rating >= MIN_RATING) & (rating <= MAX_RATING), rating).alias("rating"),
        F.when(secs.isNotNull(), epoch_seconds_ntz(secs)).alias("rated_at"),
        (F.size(f) == 4).alias("_four"))
    ok = (F.col("_four") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
          & F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    return out.withColumn("status", F.when(ok, "valid").otherwise("rejected")).drop("_four")


def parse_item_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``item_id`` and ``title`` (second field exactly; genres dropped)."""
    f = F.split(F.col(line_col), "::", -1)
    out = raw.select(*raw.columns, _int(F.get(f, 0)).alias("item_id"), F.get(f, 1).alias("title"))
    ok = (F.size(f) >= 2) & F.col("item_id").isNotNull()
    return (out.withColumn("status", F.when(ok, "valid").otherwise("rejected"))
               .withColumn("title", F.when(ok, F.col("title"))))


def item_titles(parsed: DataFrame) -> DataFrame:
    """One title per item id; the line with the smallest ``line_id`` wins."""
    best = (parsed.where(F.col("status") == "valid").groupBy("item_id")
                  .agg(F.min(F.struct("line_id", "title")).alias("_b")))
    return best.select("item_id", F.col("_b.title").alias("title"))
