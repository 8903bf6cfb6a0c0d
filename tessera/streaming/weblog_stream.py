"""Continuous access-log ingest and hourly 404 counts with Structured Streaming.

Both jobs read new Parquet files of raw log rows as they land. Re-delivered rows are
dropped with ``dropDuplicates`` on ``(file_name, line_no)``, whose state lives in the
checkpoint, so a copy is recognized however late it comes and also after a restart. Each
micro-batch is written to its own ``batch=<id>`` folder with overwrite: if the job stops
after writing but before committing, the replayed batch rewrites the same folder, so every
row lands exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.weblogs import PARSED_LOG_SQL
from tessera.session import work_path
from tessera.sources.weblog import KEY, LENIENT_LOG_PATTERN, REQUEST_COLUMNS, parse_access_log

# Rows of the table that the ingest writes.
INGESTED = ("file_name string, line_no bigint, host string, client_identd string, user_id string, date_time timestamp_ntz, "
            "method string, endpoint string, protocol string, response_code int, content_size bigint, "
            "received_at timestamp_ntz, line string, batch bigint, status string")



@dataclass
class StreamPaths:
    """Where one streaming job keeps its output table and its checkpoint."""
    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(f"{root}/table", f"{root}/checkpoint")


def table_source(data_dir: str, name: str) -> str:
    """A streaming source path for the Parquet files of table ``name`` in ``data_dir``.

    The file source watches a folder, so a single-file table is named by a glob, which here
    matches exactly its own name; a folder-per-table layout is watched as it is.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _source(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer, available_now: bool, timeout: float | None):
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query


def start_ingest(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None,
                 available_now: bool = True, timeout: float | None = None,
                 pattern: str = LENIENT_LOG_PATTERN):
    """Start (or resume from ``paths.checkpoint``) the ingest of raw log files at ``source``.

    Valid requests go to ``status=valid`` and rejected lines (with ``file_name``, ``line_no``
    and the raw line) to ``status=rejected`` under each batch folder of ``paths.output``.
    With ``available_now`` it processes what has arrived and stops.
    """
    parsed = parse_access_log(_source(spark, source, max_files).dropDuplicates([*KEY]), pattern)
    rows = parsed.select(*REQUEST_COLUMNS, "received_at",
                         F.when(F.col("status") == "rejected", F.col("line")).alias("line"), "status")

    def write_batch(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").partitionBy("status").parquet(f"{paths.output}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint)
    return _run(writer, available_now, timeout)


def _stored(spark: SparkSession, paths: StreamPaths, schema: str) -> DataFrame:
    """The output table, which has no folder until the first batch with rows."""
    try:
        return spark.read.schema(schema).parquet(paths.output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # a damaged table is no empty one
            raise
        return spark.createDataFrame([], schema)


def ingested_requests(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _stored(spark, paths, INGESTED).where(F.col("status") == "valid").select(*REQUEST_COLUMNS)


def quarantined_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return (_stored(spark, paths, INGESTED).where(F.col("status") == "rejected")
                 .select("file_name", "line_no", "received_at", "line"))


def start_not_found_by_hour(spark: SparkSession, source: str, paths: StreamPaths, code: int = 404,
                            max_files: int | None = None, available_now: bool = True,
                            timeout: float | None = None):
    """Start (or resume) hourly counts of ``code`` responses by logged time.

    No watermark is set, so a row is counted in its hour however late it arrives; the window
    state holds one small row per hour. Update mode emits only the changed hours per batch.
    """
    # Copies are identical, so the state for removing them needs the counted rows only.
    parsed = parse_access_log(_source(spark, source, max_files))
    counts = (parsed.where((F.col("status") == "valid") & (F.col("response_code") == code))
                    .dropDuplicates([*KEY])
                    .groupBy(F.window("date_time", "1 hour").alias("w"))
                    .agg(F.count(F.lit(1)).alias("not_found"))
                    .select(F.col("w.start").alias("window_start"), "not_found"))

    def write_batch(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
                    .option("checkpointLocation", paths.checkpoint))
    return _run(writer, available_now, timeout)


def hourly_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current count of every hour: its value from the latest batch that updated it."""
    stored = _stored(spark, paths, "window_start timestamp_ntz, not_found bigint, batch bigint")
    return (stored.groupBy("window_start")
                  .agg(F.max_by("not_found", "batch").cast("bigint").alias("not_found")))


def weblog_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``access_log`` into a request table (to completion of what has arrived)."""
    paths = StreamPaths.under(work_path(spark, "weblog_stream_ingest"))
    start_ingest(spark, table_source(data_dir, "access_log"), paths)
    return ingested_requests(spark, paths)


def weblog_stream_not_found_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths.under(work_path(spark, "weblog_stream_not_found"))
    start_not_found_by_hour(spark, table_source(data_dir, "access_log"), paths)
    return hourly_counts(spark, paths)


# DuckDB statement of the final hourly counts: a batch count over the parsed log.
STREAM_NOT_FOUND_BY_HOUR_SQL = (
    f"WITH requests AS ({PARSED_LOG_SQL}) SELECT CAST(date_trunc('hour', date_time) AS TIMESTAMP) "
    "AS window_start, count(*) AS not_found FROM requests WHERE response_code = 404 GROUP BY 1")
