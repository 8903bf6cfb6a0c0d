"""Compare replicas of web archives without comparing all their records.

Every record is hashed. The records that begin in one range of offsets give a leaf, sixteen ranges
in a row give the node above, up to one root for each archive. Replicas with equal roots are equal.
Where roots differ, only the branches that differ are followed, down to the records at fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint

RANGE_BITS = 18  # a leaf covers 256 KB of an archive
FAN_BITS = 4


def pack_records(pages: DataFrame, pages_per_archive: int = 2000) -> DataFrame:
    """Lay ``pages`` (``page_id, url, html``) out as WARC response records: ``archive, offset,
    length, record``. Archives hold about ``pages_per_archive`` pages each. Null urls and pages are
    empty; repeated rows give repeated records at their own offsets."""
    archives = max(1, -(-pages.count() // pages_per_archive))
    body = F.coalesce("html", F.lit(""))
    record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                      F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    rows = pages.select(F.format_string("part-%08d.warc", F.pmod(F.xxhash64("page_id", "url"), F.lit(archives))).alias("archive"),
                        "page_id", record.alias("record")).withColumn("length", F.octet_length("record").cast("bigint"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive, offset, length, hash`` of every record; a null record hashes as an empty one."""
    return records.select("archive", "offset", "length", F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("hash"))


def hash_tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes ``archive, node, hash`` from the leaves to the roots. What stands below a node is
    bounded by its range and the fan, whatever the archive's size."""
    entry = F.format_string("%d:%d:%s", "offset", "length", "hash")
    nodes = [hashes.groupBy("archive", F.shiftright("offset", RANGE_BITS).alias("node"))
             .agg(F.sha2(F.array_join(F.sort_array(F.collect_list(entry)), "\n"), 256).alias("hash"))]
    for _ in range(levels):
        nodes[-1] = checkpoint(nodes[-1], "nodes")
        nodes.append(nodes[-1].groupBy("archive", F.shiftright("node", FAN_BITS).alias("node")).agg(
            F.sha2(F.array_join(F.sort_array(F.collect_list(F.format_string("%020d:%s", "node", "hash"))), "\n"), 256).alias("hash")))
    return nodes


def _different(first: DataFrame, second: DataFrame, on: list[str]) -> DataFrame:
    joined = first.withColumnRenamed("hash", "h1").join(second.withColumnRenamed("hash", "h2"), on, "full")
    return joined.where(~F.col("h1").eqNullSafe(F.col("h2")))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records (``archive, offset, length, record``) that differ between two replicas:
    ``archive, offset, fault, original_hash, replica_hash``.

    ``fault`` is ``altered``, ``missing`` (not in the replica) or ``extra`` (only there). A whole
    archive that one side lacks is reported record by record. Rows without archive or offset can't
    be placed and take no part; identical repeated rows count as one record. Equal or empty tables
    give no rows.
    """
    sides = [checkpoint(record_hashes(r.where("archive is not null and offset is not null")).distinct(), "record-hashes")
             for r in (original, replica)]
    end = max((s.agg(F.max("offset")).collect()[0][0] or 0) for s in sides)
    levels = 0
    while end >> (RANGE_BITS + FAN_BITS * levels):
        levels += 1
    trees = [hash_tree(s, levels) for s in sides]
    wrong = _different(trees[0][-1], trees[1][-1], ["archive", "node"]).select("archive", "node")
    for level in reversed(range(levels)):
        below = [t[level].withColumn("parent", F.shiftright("node", FAN_BITS))
                 .join(wrong.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi").drop("parent") for t in trees]
        wrong = checkpoint(_different(*below, ["archive", "node"]).select("archive", "node"), "wrong-nodes")
    records = [s.withColumn("node", F.shiftright("offset", RANGE_BITS)).join(wrong, ["archive", "node"], "left_semi")
               .groupBy("archive", "offset").agg(F.array_join(F.sort_array(F.collect_set("hash")), "+").alias("hash")) for s in sides]
    fault = F.when(F.col("h2").isNull(), "missing").when(F.col("h1").isNull(), "extra").otherwise("altered")
    return _different(*records, ["archive", "offset"]).select(
        "archive", "offset", fault.alias("fault"), F.col("h1").alias("original_hash"), F.col("h2").alias("replica_hash"))
