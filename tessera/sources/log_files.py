"""Access logs delivered as text files, plain or gzip, in a folder of any depth.

A gzip file can't be split: one task unpacks it. Its lines are then dealt to all tasks, so that parsing
doesn't wait for the largest file.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.quarantine import write_by_status
from tessera.sources.tables import spread
from tessera.sources.weblog import LENIENT_LOG_PATTERN, REQUEST_COLUMNS, parse_access_log

GZIP_END = ".gz"


def _name_in(folder: str, path: Column) -> Column:
    """Path of a file below ``folder``. Spark reports paths in URI form, with signs escaped."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    start = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    return F.substring(plain, F.locate(start, plain) + len(start), F.length(plain))


def _unpacked_name(name: Column) -> Column:
    return F.regexp_replace(name, r"\.gz$", "")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, compressed`` of every file below ``folder``, empty ones included. The names come from the list that
    Spark's driver makes of any folder it reads; no content is read."""
    found = spark.read.option("recursiveFileLookup", True).text(folder).inputFiles()
    name = _name_in(folder, F.col("path"))
    return spark.createDataFrame([(f,) for f in found], "path string").select(_unpacked_name(name).alias("file_name"), name.endswith(GZIP_END).alias("compressed"))


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line`` of every line below ``folder``. Only a line feed ends a line, and empty lines count."""
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    name = _unpacked_name(_name_in(folder, F.col("_metadata.file_path")))
    return spread(lines.select(name.alias("file_name"), F.col("value").alias("line")))


@dataclass
class FileLoad:
    """What one load wrote and found; ``report`` has one row per file."""
    requests: DataFrame
    quarantine: DataFrame
    report: DataFrame


def load_log_files(spark: SparkSession, folder: str, path: str, pattern: str = LENIENT_LOG_PATTERN) -> FileLoad:
    """Parse all log files below ``folder`` once and write requests and rejected lines to ``path``.

    Equal lines at different places all count. The report, ``file_name, compressed, lines, requests, rejected``,
    is counted from the written table's names and statuses; files without lines are in it with zeros.
    """
    parsed = parse_access_log(read_log_lines(spark, folder), pattern)
    fields = [c for c in REQUEST_COLUMNS if c != "line_no"]  # text files don't number their lines
    rejected = F.when(F.col("status") == "rejected", F.col("line")).alias("line")
    written = write_by_status(parsed.select(*fields, rejected, "status"), path)
    counts = written.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if(F.col("status") == "valid").alias("requests"),
        F.count_if(F.col("status") == "rejected").alias("rejected"))
    report = log_files(spark, folder).join(counts, "file_name", "left").fillna(0, ["lines", "requests", "rejected"])
    return FileLoad(written.where("status = 'valid'").select(*fields),
                    written.where("status = 'rejected'").select("file_name", "line"), report)
