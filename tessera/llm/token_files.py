"""Write token ids to compact files and read them back.

Ids are coded in blocks that know nothing of each other: each starts with fresh models and carries a
checksum, so a damaged block harms no other. Within a block three models look at the ids so far:
order zero counts them, orders one and two guess the next from the last one or two. An arithmetic
coder works with the mixture of their probabilities, whose shares follow what each model was worth
in like cases. All blocks of a segment take each step together, as arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.bpe import encoder_factory
from tessera.llm.hashing import text_slices
from tessera.llm.tables import table, texts
from tessera.session import work_path

BLOCK_IDS = 4096
SEGMENT_IDS = 1 << 22  # ids coded together; sets the memory of a task
MAX_ID_BITS = 20  # the model of order zero counts every id of the vocabulary
_COUNTS = 1 << 26  # about as many counts are held at a time

_WORD = np.uint64(32)
_LOW_WORD = np.uint64(0xFFFFFFFF)
_SLOTS_1, _SLOTS_2 = 1 << 11, 1 << 12
_SHARES = 1 << 10  # the shares of the three models add up to this
_SEEN = 128  # what one occurrence of an id adds to its count; the start values add up to about 1300 times that
_RATE = 1 / 24  # how fast shares follow what the models were worth


class _Coder:
    """Range coders of many blocks side by side, for the first ``n`` of which each call works.

    An interval is moved out by a word of 32 bits once it is narrower than that. If it then lies
    across a word's edge, only the larger side of it is used on.
    """

    def __init__(self, data: np.ndarray, reading: bool):
        lanes = len(data)
        self.low, self.span = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
        self.data, self.reading, self.at = data, reading, np.zeros(lanes, np.int64)
        if reading:
            self.code = (data[:, 0].astype(np.uint64) << _WORD) | data[:, 1]
            self.at += 2

    def position(self, n: int, total: int) -> np.ndarray:
        """For reading: where in 0..total-1 the code stands."""
        width = self.span[:n] // np.uint64(total)
        return np.minimum((self.code[:n] - self.low[:n]) // width, np.uint64(total - 1)).astype(np.int32)

    def narrow(self, n: int, start: np.ndarray, size: np.ndarray, total: int) -> None:
        """Keep the part ``start, size`` of ``total`` of each interval."""
        low, span = self.low[:n], self.span[:n]
        width = span // np.uint64(total)
        low += start.astype(np.uint64) * width
        np.multiply(size.astype(np.uint64), width, out=span)
        move = np.flatnonzero(span <= _LOW_WORD)
        if len(move):
            l, s = low[move], span[move]
            beyond = np.where((l >> _WORD) != ((l + s - np.uint64(1)) >> _WORD), (l + s) & _LOW_WORD, np.uint64(0))
            upper = beyond > s - beyond
            l, s = np.where(upper, l + s - beyond, l), np.where(upper, beyond, s - beyond)
            at = self.at[move]
            if self.reading:
                self.code[move] = (self.code[move] << _WORD) | self.data[move, at]
            else:
                self.data[move, at] = l >> _WORD
            self.at[move] = at + 1
            low[move], span[move] = l << _WORD, s << _WORD

    def finish(self) -> list[bytes]:
        """One more word names a point of each interval; zeros follow when it is read."""
        self.data[np.arange(len(self.at)), self.at] = (self.low + _LOW_WORD) >> _WORD
        return [row[:end + 1].tobytes() for row, end in zip(self.data, self.at)]


class _Counts:
    """How often each block had each id so far, in a tree with 16 branches a node. Before any is seen,
    small ids count more: vocabularies tend to list frequent ones first."""

    def __init__(self, lanes: int, id_bits: int):
        depth = -(-id_bits // 4)
        self.lanes, self.depth = lanes, depth
        self.first = np.array([(16 ** d - 1) // 15 for d in range(depth + 1)], np.int32)[:, None]  # node of each level
        self.shift = np.arange(4 * depth - 4, -1, -4, dtype=np.int32)[:, None]
        self.start = (1 + (1 << 14) // (np.arange(16 ** depth) + 64)).astype(np.int32)
        self.start_below = np.cumsum(self.start, dtype=np.int32) - self.start
        self.total = int(self.start.sum())
        level, levels = self.start, []
        for _ in range(depth):
            levels.insert(0, level.reshape(-1, 16))
            level = levels[0].sum(axis=1, dtype=np.int32)
        self.start_nodes = np.concatenate(levels)
        # the same node of all blocks side by side: common ids are common in all of them
        self.seen = np.zeros((len(self.start_nodes) * lanes, 16), np.uint16)

    def _places(self, ids: np.ndarray, lane: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        branch = ids >> self.shift
        return (self.first[:-1] + (branch >> 4)) * self.lanes + lane, branch & 15

    def of(self, ids: np.ndarray, lane: np.ndarray) -> np.ndarray:
        leaf = ((self.first[-2, 0] + (ids >> 4)) * self.lanes + lane) * 16 + (ids & 15)
        return self.start.take(ids) + _SEEN * self.seen.reshape(-1).take(leaf).astype(np.int32)

    def below(self, ids: np.ndarray, lane: np.ndarray) -> np.ndarray:
        """Counts of all smaller ids."""
        node, branch = self._places(ids, lane)
        smaller = (np.arange(16) < branch[:, :, None]).astype(np.uint16)
        return self.start_below.take(ids) + _SEEN * np.einsum("dnb,dnb->n", self.seen.take(node, axis=0), smaller).astype(np.int32)

    def find(self, place: np.ndarray, lane: np.ndarray, without: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The id in whose counts ``place`` lies, when all stand in ascending order, and the counts of
        all smaller ids. The ids ``without``, given with their counts, are left out."""
        ids, row, rest = np.zeros(len(place), np.int32), np.arange(len(place)), place
        ends = np.zeros((len(place), 17), np.int32)
        for first, shift in zip(self.first[:-1, 0], self.shift[:, 0]):
            node = first + ids
            branches = self.start_nodes.take(node, axis=0) + _SEEN * self.seen.take(node * self.lanes + lane, axis=0).astype(np.int32)
            for other, count in without:
                branch = other >> shift
                branches[row, branch & 15] -= count * (branch >> 4 == ids)
            np.cumsum(branches, axis=1, out=ends[:, 1:])
            branch = (ends[:, 1:16] <= rest[:, None]).sum(axis=1, dtype=np.int32)
            rest = rest - ends[row, branch]
            ids = ids * 16 + branch
        return ids, place - rest

    def add(self, ids: np.ndarray, lane: np.ndarray) -> None:
        node, branch = self._places(ids, lane)
        self.seen.reshape(-1)[(node * 16 + branch).ravel().astype(np.intp)] += 1


def _guess(table: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id that last followed a context, and how often in a row it did: 1 to 3. Before
    anything followed, -1 and 0."""
    entry = table[slot]
    return entry >> 2, entry & 3


def _run(ids: np.ndarray, lengths: np.ndarray, coder: _Coder, id_bits: int) -> None:
    """Code (or, when reading, fill in) ``ids[block, step]`` for all blocks at once; only the last
    block may be shorter.

    An id's part of the interval is the sum over the models of share times probability. The parts of
    the guessed ids come first; those of all others follow in ascending order.
    """
    lanes = len(lengths)
    counts = _Counts(lanes, id_bits)
    one, two = np.full(lanes * _SLOTS_1, -4, np.int32), np.full(lanes * _SLOTS_2, -4, np.int32)
    worth = np.full((2, lanes * 32), 0.3)  # of both guesses, by how often they held and whether they agree
    last, before = np.zeros(lanes, np.uint32), np.zeros(lanes, np.uint32)
    for step in range(int(lengths[0])):
        n = lanes if lengths[-1] > step else lanes - 1
        lane = np.arange(n, dtype=np.int32)
        a, b = last[:n], before[:n]
        slot1 = lane * _SLOTS_1 + (a * np.uint32(0x9E3779B1) >> np.uint32(21))
        slot2 = lane * _SLOTS_2 + (((a * np.uint32(0x85EBCA6B)) ^ (b * np.uint32(0xC2B2AE35))) * np.uint32(0x9E3779B1) >> np.uint32(20))
        (guess1, held1), (guess2, held2) = _guess(one, slot1), _guess(two, slot2)
        same = guess1 == guess2
        context = lane * 32 + held2 * 8 + held1 * 2 + same
        worth1, worth2 = worth[0, context], worth[1, context]
        share1 = np.where(held1 > 0, (worth1 * 1000).astype(np.int32) + 1, 0)
        share2 = np.where(held2 > 0, (worth2 * 1000).astype(np.int32) + 1, 0)
        share0 = _SHARES - share1 - share2
        counted = counts.total + _SEEN * step
        total = counted * _SHARES
        mass1, mass2 = share1 * counted, share2 * counted
        count1 = np.where((held1 > 0) & ~same, counts.of(guess1, lane), 0)
        count2 = np.where(held2 > 0, counts.of(guess2, lane), 0)
        part2 = mass2 + share0 * count2 + mass1 * same
        guessed = mass1 + mass2 + share0 * (count1 + count2)

        if coder.reading:
            position = coder.position(n, total)
            value = np.where(position < part2, guess2, guess1)
            other = np.flatnonzero(position >= guessed).astype(np.int32)
            left_out = [(guess1[other], count1[other]), (guess2[other], count2[other])]
            value[other], smaller = counts.find((position[other] - guessed[other]) // share0[other], other, left_out)
            ids[:n, step] = value
        else:
            value = ids[:n, step].astype(np.int32)
            other = np.flatnonzero((value != guess1) & (value != guess2)).astype(np.int32)
            v = value[other]
            smaller = counts.below(v, other) - count1[other] * (guess1[other] < v) - count2[other] * (guess2[other] < v)

        hit1, hit2 = value == guess1, value == guess2
        start, size = np.where(hit2, 0, part2), np.where(hit2, part2, guessed - part2)
        start[other] = guessed[other] + share0[other] * smaller
        size[other] = share0[other] * counts.of(value[other], other)
        coder.narrow(n, start, size, total)

        counts.add(value, lane)
        worth[0, context] = worth1 + (mass1 * hit1 / size - worth1) * _RATE
        worth[1, context] = worth2 + (mass2 * hit2 / size - worth2) * _RATE
        one[slot1] = value << 2 | np.where(hit1, np.minimum(held1 + 1, 3), 1)
        two[slot2] = value << 2 | np.where(hit2, np.minimum(held2 + 1, 3), 1)
        before[:n] = a
        last[:n] = value


def _groups(blocks: int, id_bits: int) -> list[range]:
    """Blocks to be coded side by side, so that their counts take some hundred megabytes at most."""
    if not 1 <= id_bits <= MAX_ID_BITS:
        raise ValueError(f"ids must be below 2^{MAX_ID_BITS}")
    groups = max(1, round(blocks * 16 ** -(-id_bits // 4) / _COUNTS))
    cuts = [blocks * i // groups for i in range(groups + 1)]
    return [range(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def _lengths(group: range, count: int) -> np.ndarray:
    return np.minimum(BLOCK_IDS, count - np.arange(group.start, group.stop) * BLOCK_IDS)


def encode_blocks(ids: np.ndarray, id_bits: int = 16) -> list[bytes]:
    """Code ids below 2^id_bits in blocks of ``BLOCK_IDS``; the last may be shorter."""
    grid = np.zeros((-(-len(ids) // BLOCK_IDS), BLOCK_IDS), np.uint32)
    grid.reshape(-1)[:len(ids)] = ids
    blocks = []
    for group in _groups(len(grid), id_bits):
        lengths = _lengths(group, len(ids))
        coder = _Coder(np.zeros((len(group), int(lengths[0]) + 4), "<u4"), reading=False)  # one word a step at most
        _run(grid[group.start:group.stop], lengths, coder, id_bits)
        blocks += coder.finish()
    return blocks


def decode_blocks(blocks: list[bytes], count: int, id_bits: int = 16) -> np.ndarray:
    """The ``count`` ids that ``encode_blocks`` coded with the same ``id_bits``."""
    grid = np.zeros((len(blocks), BLOCK_IDS), np.uint32)
    for group in _groups(len(blocks), id_bits):
        data = np.zeros((len(group), max(len(blocks[i]) for i in group) // 4 + 4), "<u4")
        for row, i in zip(data, group):
            row[:len(blocks[i]) // 4] = np.frombuffer(blocks[i], "<u4")
        _run(grid[group.start:group.stop], _lengths(group, count), _Coder(data, reading=True), id_bits)
    return grid.reshape(-1)[:count]


_SEGMENT = "first_id bigint, segment int, n_ids bigint, id_bits int, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>, checksums array<bigint>"


def write_tokens(docs: DataFrame, path: str, vocabulary_file: str | None = None, end_id: int = 0) -> None:
    """Write the ids of every row of ``docs`` (``doc_id, text``) to the new Parquet dataset ``path``,
    in ascending order of ``doc_id`` (nulls first), ``end_id`` after each text.

    A row of the dataset is a segment: the documents in it, their lengths, and the coded blocks with
    the CRC-32 of each. A null text has the end id only; repeated rows are written each time.
    """
    rows = texts(docs)
    build = encoder_factory(rows, vocabulary_file)

    def segment(number: int, doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        flat = np.concatenate(ids)
        id_bits = max(1, int(flat.max()).bit_length())
        blocks = encode_blocks(flat, id_bits)
        one = lambda value, kind: pa.array([value], kind)
        return pa.record_batch({
            "first_id": one(doc_ids[0], pa.int64()), "segment": one(number, pa.int32()), "n_ids": one(len(flat), pa.int64()),
            "id_bits": one(id_bits, pa.int32()),
            "doc_ids": one(doc_ids, pa.list_(pa.int64())), "lengths": one(list(map(len, ids)), pa.list_(pa.int64())),
            "blocks": one(blocks, pa.list_(pa.binary())), "checksums": one(list(map(zlib.crc32, blocks)), pa.list_(pa.int64()))})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = build(), np.array([end_id], np.uint32)
        number, doc_ids, ids, held = 0, [], [], 0
        for batch in batches:
            for part, _, _ in text_slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    doc_ids.append(doc_id)
                    ids.append(np.concatenate([encoder.encode(text), end]))
                    held += len(ids[-1])
                    if held >= SEGMENT_IDS:
                        yield segment(number, doc_ids, ids)
                        number, doc_ids, ids, held = number + 1, [], [], 0
        if ids:
            yield segment(number, doc_ids, ids)

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(work, _SEGMENT).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``path``: ``start`` counts the ids of
    all documents before it, ``ids`` holds them as little-endian unsigned 32-bit integers. A block
    that doesn't match its checksum stops the read with its place."""
    stored = spark.read.parquet(path)
    # One small row per segment of some million ids.
    starts = (stored.select("first_id", "segment", "n_ids")
              .withColumn("start", F.sum("n_ids").over(Window.orderBy(F.asc_nulls_first("first_id"), "segment")) - F.col("n_ids"))
              .select(F.struct("first_id", "segment").alias("place"), "start"))
    placed = stored.withColumn("here", F.struct("first_id", "segment")).join(F.broadcast(starts), F.col("here").eqNullSafe(F.col("place")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for at, (block, checksum) in enumerate(zip(row["blocks"], row["checksums"])):
                    if zlib.crc32(block) != checksum:
                        raise ValueError(f"damaged block {at} of the segment that begins with document {row['first_id']}")
                ids = decode_blocks(row["blocks"], row["n_ids"], row["id_bits"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                for low in range(0, len(ends), 2000):  # keep the batches sent back small
                    high = low + 2000
                    yield pa.record_batch({
                        "doc_id": pa.array(row["doc_ids"][low:high], pa.int64()), "start": starts[low:high] + row["start"],
                        "n_tokens": pa.array(row["lengths"][low:high], pa.int64()),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts[low:high], ends[low:high])], pa.binary())})

    return placed.drop("here", "place").mapInArrow(work, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, and return place, length and checksum from the files."""
    path = work_path(spark, "tokens")
    write_tokens(table(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
