"""An index of live document digests for exact duplicate removal, with insertion and deletion.

Digests are dealt to shards. Each shard has a cuckoo filter over its live digests and, beside it,
the stored content that a hit is verified against: the full SHA-256 of every live text with the
document that stays for it. A digest that the filter doesn't know is new without any look at the
content. A filter that overflows is built again with twice the buckets from the shard's stored keys.

The index is a folder of versions. A change writes new tables and, as its last step, names them as the next
version; earlier ones stay as they are. A task or a whole job that is lost can therefore simply run again.
"""

from __future__ import annotations

import uuid
from array import array

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import table, texts
from tessera.operators.grouping import join_groups
from tessera.session import checkpoint, work_path

SLOTS = 4  # fingerprints in a bucket
MOST_MOVES = 500  # fingerprints moved for one insertion before the filter counts as full
SHARD_ROWS = 20_000
FEWEST_SHARDS = 64

FILTERS = "shard int, prints binary, keys binary"
CONTENT = "shard int, digest binary, keep_id bigint, copies bigint"
VERSIONS = "version int, folder string, shards int"


class CuckooFilter:
    """16-bit fingerprints of 64-bit keys; each key has two possible buckets. A power of two of
    ``buckets``; 0 stands for a free slot."""

    def __init__(self, buckets: int = 64, prints: bytes | None = None):
        self.prints = array("H", prints if prints is not None else bytes(2 * SLOTS * buckets))
        self.mask = len(self.prints) // SLOTS - 1

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x9E3779B1 >> 8) & self.mask)

    def _places(self, key: int) -> tuple[int, int, int]:
        mark, bucket = (key & 0xFFFF) or 1, (key >> 16) & self.mask
        return mark, bucket, self._other(bucket, mark)

    def _slot(self, bucket: int, mark: int) -> int:
        """Where ``mark`` stands in ``bucket``, or -1."""
        for at in range(SLOTS * bucket, SLOTS * bucket + SLOTS):
            if self.prints[at] == mark:
                return at
        return -1

    def __contains__(self, key: int) -> bool:
        mark, one, two = self._places(key)
        return self._slot(one, mark) >= 0 or self._slot(two, mark) >= 0

    def insert(self, key: int) -> bool:
        """Add a key that isn't there; False if no place was found. A fingerprint has then been
        pushed out, and the filter must be built again."""
        mark, one, two = self._places(key)
        for bucket in (one, two):
            free = self._slot(bucket, 0)
            if free >= 0:
                self.prints[free] = mark
                return True
        bucket = two
        for move in range(MOST_MOVES):
            at = SLOTS * bucket + (mark + move) % SLOTS
            mark, self.prints[at] = self.prints[at], mark
            bucket = self._other(bucket, mark)
            free = self._slot(bucket, 0)
            if free >= 0:
                self.prints[free] = mark
                return True
        return False

    def delete(self, key: int) -> None:
        """Remove a key that was inserted."""
        mark, one, two = self._places(key)
        at = max(self._slot(one, mark), self._slot(two, mark))
        if at >= 0:
            self.prints[at] = 0


class Shard:
    """The filter of one shard and the keys that it holds."""

    def __init__(self, stored: pa.Table, buckets: int = 64):
        known = stored.num_rows > 0
        self.filter = CuckooFilter(buckets, stored.column("prints")[0].as_py() if known else None)
        self.keys = array("Q", stored.column("keys")[0].as_py() if known else b"")

    def insert(self, key: int) -> None:
        self.keys.append(key)
        if not self.filter.insert(key):
            self.resize()

    def resize(self) -> None:
        """Double the buckets until all stored keys find a place."""
        buckets = self.filter.mask + 1
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if all(map(self.filter.insert, self.keys)):
                return

    def row(self, number: int) -> dict:
        return {"shard": number, "prints": self.filter.prints.tobytes(), "keys": self.keys.tobytes()}


def filter_key(digest: bytes) -> int:
    """The part of a digest that filters work with; the shard is chosen by another part."""
    return int.from_bytes(digest[8:16], "big")


def _combined(batches):
    """One row per digest and batch, so that a text repeated everywhere reaches its shard a few times only."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(["shard", "digest"]).aggregate(
            [("keep_id", "max"), ("copies", "sum")]).rename_columns(["shard", "digest", "keep_id", "copies"])
        yield from rows.combine_chunks().to_batches()


def _insert(new: pa.Table, stored: pa.Table) -> pa.Table:
    """Insert the digests of one shard. Rows with ``old`` are known to be stored already."""
    number = (new if new.num_rows else stored).column("shard")[0].as_py()
    shard = Shard(stored)
    content: dict[bytes, list[int]] = {}
    ids = [-(1 << 63) if i is None else i for i in new.column("keep_id").to_pylist()]
    for digest, keep_id, copies, old in zip(new.column("digest").to_pylist(), ids, new.column("copies").to_pylist(), new.column("old").to_pylist()):
        key = filter_key(digest)
        entry = content.get(digest) if old or key in shard.filter else None
        if entry is None:
            content[digest] = [keep_id, copies]
            if not old:
                shard.insert(key)
        else:
            entry[0], entry[1] = max(entry[0], keep_id), entry[1] + copies
    rows = [{"shard": number, "digest": d, "keep_id": None if i == -(1 << 63) else i, "copies": n} for d, (i, n) in content.items()]
    return pa.Table.from_pylist([shard.row(number), *rows], _arrow_schema())


def _arrow_schema() -> pa.Schema:
    return pa.schema([("shard", pa.int32()), ("prints", pa.binary()), ("keys", pa.binary()),
                      ("digest", pa.binary()), ("keep_id", pa.int64()), ("copies", pa.int64())])


def _probe(asked: pa.Table, stored: pa.Table) -> pa.Table:
    """The digests of one shard that its filter may hold."""
    held = Shard(stored).filter
    found = [d for d in asked.column("digest").to_pylist() if filter_key(d) in held]
    return pa.table({"digest": pa.array(found, pa.binary())})


def _delete(gone: pa.Table, stored: pa.Table) -> pa.Table:
    number = (gone if gone.num_rows else stored).column("shard")[0].as_py()
    shard = Shard(stored)
    keys = [filter_key(d) for d in gone.column("digest").to_pylist()]
    for key in keys:
        shard.filter.delete(key)
    ended = set(keys)
    shard.keys = array("Q", [key for key in shard.keys if key not in ended])
    return pa.Table.from_pylist([shard.row(number)], pa.schema(list(_arrow_schema())[:3]))


class DigestIndex:
    """Live documents by the digest of their text, kept under ``path``.

    Two texts are equal when they are identical; a null text is empty. Of equal texts the document
    with the largest id stays. The number of shards is fixed by the first insertion, at about
    ``shard_rows`` documents each; later growth makes their filters larger.
    """

    def __init__(self, spark: SparkSession, path: str, shard_rows: int = SHARD_ROWS):
        self.spark, self.path, self.shard_rows = spark, path, shard_rows
        try:
            last = spark.read.schema(VERSIONS).parquet(f"{path}/versions").orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        self.version, self.folder, self.shards = last or (0, "", 0)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{self.folder}/{name}")

    def filters(self) -> DataFrame:
        return self._read("filters") if self.version else self.spark.createDataFrame([], FILTERS)

    def content(self) -> DataFrame:
        """``digest, keep_id, copies`` of every live text, with its ``shard``."""
        return self._read("content") if self.version else self.spark.createDataFrame([], CONTENT)

    def members(self) -> DataFrame:
        """``doc_id, digest, shard`` of every live document."""
        return self._read("members") if self.version else self.spark.createDataFrame([], "doc_id bigint, digest binary, shard int")

    def _place(self, rows: DataFrame) -> DataFrame:
        part = F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("bigint")
        return rows.withColumn("shard", (part % self.shards).cast("int"))

    def _next(self, members: DataFrame, content: DataFrame, filters: DataFrame) -> None:
        folder = uuid.uuid4().hex
        for name, rows in (("members", members), ("content", content), ("filters", filters)):
            rows.write.parquet(f"{self.path}/{folder}/{name}")
        row = (self.version + 1, folder, self.shards)
        self.spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        self.version, self.folder, _ = row

    def stored(self, rows: DataFrame) -> DataFrame:
        """The digests of ``rows`` (``digest, shard``) that are live: the filters rule out most others, and
        what they let through is verified against the content."""
        maybe = (rows.select("digest", "shard").groupBy("shard").cogroup(self.filters().groupBy("shard"))
                 .applyInArrow(_probe, "digest binary").distinct())
        return maybe.join(self.content().select("digest"), "digest", "left_semi")

    def insert(self, docs: DataFrame) -> None:
        """Add the rows of ``docs`` (``doc_id, text``)."""
        digests = checkpoint(texts(docs).select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
        if not self.shards:
            self.shards = max(FEWEST_SHARDS, -(-digests.count() // self.shard_rows))
        rows = self._place(digests)
        few = rows.select("shard", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("copies")).mapInArrow(_combined, CONTENT)
        if self.version:
            few = checkpoint(few, "arriving")
            old = self.stored(few).withColumn("old", F.lit(True))
            few = few.join(old, "digest", "left").select("shard", "digest", "keep_id", "copies", F.coalesce("old", F.lit(False)).alias("old"))
        else:
            few = few.withColumn("old", F.lit(False))
        state = checkpoint(few.groupBy("shard").cogroup(self.filters().groupBy("shard")).applyInArrow(
            _insert, "shard int, prints binary, keys binary, digest binary, keep_id bigint, copies bigint"), "shards")
        content = state.where("digest is not null").select("shard", "digest", "keep_id", "copies")
        if self.version:
            content = (self.content().unionByName(content).groupBy("shard", "digest")
                       .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("copies")))
        self._next(self.members().unionByName(rows), content, state.where("digest is null").select("shard", "prints", "keys"))

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove the live documents with these ``doc_id``. A digest leaves its filter with its last
        document; if the one that stayed goes, the next largest takes its place."""
        if not self.version:
            return
        gone = doc_ids.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
        left = checkpoint(self.members().join(gone, "doc_id", "left_anti"), "members")
        touched = self.members().join(gone, "doc_id", "left_semi").select("shard", "digest").distinct()
        renewed = (left.join(touched.select("digest"), "digest", "left_semi").groupBy("shard", "digest")
                   .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")))
        content = self.content().join(touched.select("digest"), "digest", "left_anti").unionByName(renewed)
        ended = touched.join(left.select("digest"), "digest", "left_anti")
        filters = ended.groupBy("shard").cogroup(self.filters().groupBy("shard")).applyInArrow(_delete, FILTERS)
        self._next(left, content, filters)

    def groups(self) -> DataFrame:
        """``doc_id, keep_id, group_size, kept, digest`` of every live document."""
        repeated = self.content().where("copies > 1").select("digest", "keep_id", "copies")
        found = join_groups(self.members().select("doc_id", "digest"), repeated, "digest", "copies")
        keep_id, size = F.coalesce("keep_id", "doc_id"), F.coalesce("copies", F.lit(1))
        return found.select("doc_id", keep_id.alias("keep_id"), size.cast("bigint").alias("group_size"),
                            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "digest")


def exact_groups(docs: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``).

    Texts are equal when identical; null is the empty text. The row with the largest ``doc_id`` stays.
    Rows that repeat both id and text are all marked as kept; rows without id stay only if no equal
    text has one. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    index = DigestIndex(spark, work_path(spark, "digest-index"), shard_rows)
    index.insert(docs)
    return index.groups().select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of identical texts of every document, and whether the document stays."""
    return exact_groups(table(spark, data_dir, "documents"))
