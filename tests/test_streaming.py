from pyspark.sql import functions as F

from tessera.sources.weblog import parse_access_log, parsed_requests
from tessera.streaming.weblog_stream import (StreamPaths, hourly_counts, ingested_requests, quarantined_lines,
                                             start_ingest, start_not_found_by_hour)


def _stage(spark, raw, folder, parts):
    """Land the raw rows in ``parts`` files in received_at order, copies in later files too."""
    ordered = raw.orderBy("received_at", "file_name", "line_no").collect()
    chunk = max(1, len(ordered) // parts)
    files = []
    for k in range(parts):
        rows = ordered[k * chunk:(k + 1) * chunk] if k < parts - 1 else ordered[k * chunk:]
        if k > 0:
            rows = rows + ordered[:5]  # re-delivered rows, identical in every column
        path = f"{folder}/part-{k:03d}.parquet"
        spark.createDataFrame(rows, raw.schema).coalesce(1).write.parquet(path)
        files.append(path)
    return files


def test_stream_resumes_without_loss_or_duplicates(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/access_log.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    # the stream watches ``landing``; files arrive there in two rounds with a stop between
    staged = tmp_path / "staged"
    files = _stage(spark, raw, str(staged), 4)
    paths = StreamPaths.under(str(tmp_path / "ingest"))
    hourly = StreamPaths.under(str(tmp_path / "hourly"))
    import shutil
    for f in files[:2]:
        shutil.copytree(f, landing / f.split("/")[-1])
    start_ingest(spark, str(landing) + "/*", paths, max_files=1)
    start_not_found_by_hour(spark, str(landing) + "/*", hourly, max_files=1)
    for f in files[2:]:
        shutil.copytree(f, landing / f.split("/")[-1])
    start_ingest(spark, str(landing) + "/*", paths, max_files=1)
    start_not_found_by_hour(spark, str(landing) + "/*", hourly, max_files=1)
    start_ingest(spark, str(landing) + "/*", paths, max_files=1)

    want = sorted(tuple(r) for r in parsed_requests(raw).collect())
    got = sorted(tuple(r) for r in ingested_requests(spark, paths).collect())
    assert got == want
    rejected = parse_access_log(raw).where("status = 'rejected'").select("file_name", "line_no").distinct().count()
    assert quarantined_lines(spark, paths).count() == rejected

    batch = (parsed_requests(raw).where(F.col("response_code") == 404)
             .groupBy(F.date_trunc("hour", "date_time").cast("timestamp_ntz").alias("w")).count().collect())
    assert sorted((r[0], r[1]) for r in hourly_counts(spark, hourly).collect()) == sorted((r[0], r[1]) for r in batch)
