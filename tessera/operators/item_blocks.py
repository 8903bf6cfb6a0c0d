"""The most similar items of each item, by the ratings of their users.

Items are cut into blocks, and users into chunks. A task adds up the products of the ratings of two blocks of items,
chunk by chunk, and keeps the best few of each item. Each rating is shuffled once; pairs of items are not.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Functions of this module run inside Python tasks; ship them by value so that executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEMS_PER_BLOCK = 2_000
RATINGS_PER_CHUNK = 500_000
STEP = 1_000_000  # products that a task forms at once


def _unpacked(packed: pa.Scalar) -> dict[str, np.ndarray]:
    rows = pa.ipc.open_stream(packed.as_buffer()).read_all()
    return {name: rows.column(name).to_numpy() for name in rows.column_names}


class _Products:
    """Sums of the products of ratings for two blocks of items."""

    def __init__(self, sizes: tuple[int, int]):
        self.dots, self.met = np.zeros(sizes), np.zeros(sizes, bool)
        self.ids, self.lengths = ([np.zeros(n, kind) for n in sizes] for kind in (np.int64, float))

    def add(self, one: dict[str, np.ndarray], two: dict[str, np.ndarray]) -> None:
        for side, rows in enumerate((one, two)):
            self.ids[side][rows["place"]], self.lengths[side][rows["place"]] = rows["item_id"], rows["length"]
        order = np.argsort(two["user_id"], kind="stable")
        users, places, ratings = (two[name][order] for name in ("user_id", "place", "rating"))
        first = np.searchsorted(users, one["user_id"])
        count = np.searchsorted(users, one["user_id"], "right") - first
        runs = np.cumsum(count) // STEP
        edges = [0, *(np.flatnonzero(np.diff(runs)) + 1), len(count)]
        for a, b in zip(edges[:-1], edges[1:]):
            n = count[a:b]
            mine = np.repeat(np.arange(a, b), n)
            theirs = np.arange(len(mine)) + np.repeat(first[a:b] - np.cumsum(n) + n, n)
            cells = one["place"][mine].astype(np.int64) * self.dots.shape[1] + places[theirs]
            np.add.at(self.dots.reshape(-1), cells, one["rating"][mine] * ratings[theirs])
            self.met.reshape(-1)[cells] = True

    def best(self, k: int, same: bool) -> Iterator[pa.RecordBatch]:
        """The ``k`` best of the other block for each item; an item isn't compared with itself."""
        if same:
            np.fill_diagonal(self.met, False)
        with np.errstate(all="ignore"):
            scores = np.where(self.met, self.dots / np.outer(*self.lengths), -np.inf)
        yield _best_of_rows(scores, *self.ids, k)
        if not same:
            yield _best_of_rows(scores.T, *self.ids[::-1], k)


def _best_of_rows(scores: np.ndarray, ids: np.ndarray, others: np.ndarray, k: int) -> pa.RecordBatch:
    """By score at 9 decimals, then the smaller id; ``others`` rise."""
    rounded = np.round(scores, 9)
    keep = rounded > -np.inf
    if scores.shape[1] > k:
        keep &= rounded >= np.partition(rounded, -k, axis=1)[:, -k, None]
    row, col = np.nonzero(keep)
    order = np.lexsort((col, -rounded[row, col], row))
    row, col = row[order], col[order]
    chosen = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, col = row[chosen], col[chosen]
    return pa.record_batch({"item_id": pa.array(ids[row], pa.int32()), "similar_item_id": pa.array(others[col], pa.int32()),
                            "similarity": pa.array(scores[row, col], pa.float64())})


def nearest_items(ratings: DataFrame, items: DataFrame, k: int, per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """``item_id, similar_item_id, similarity``: for each of ``items`` (``item_id, length``) the ``k`` with the largest
    cosine in each block of items, among them the ``k`` nearest of all. Items that share no user are not similar."""
    count = items.count()
    blocks = max(1, -(-count // per_block), min(5, count // 100))
    chunks = max(1, ratings.count() // (blocks * RATINGS_PER_CHUNK))
    block = Window.partitionBy("part")
    placed = (items.select("item_id", "length", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("part"))
              .withColumn("place", F.row_number().over(block.orderBy("item_id")) - 1).withColumn("size", F.count("*").over(block).cast("int")))
    rows = ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")).where("user_id IS NOT NULL").join(placed, "item_id")
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("user_id"), F.lit(chunks)).cast("int"))

    def pack(group: pa.Table) -> pa.Table:
        own = group.select(["user_id", "item_id", "place", "rating", "length"]).sort_by("place").combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, own.schema) as writer:
            writer.write_table(own)
        return group.select(["part", "chunk", "size"])[:1].append_column("packed", pa.array([sink.getvalue().to_pybytes()], pa.binary()))

    packed = (rows.groupBy("part", "chunk").applyInArrow(pack, "part int, chunk int, size int, packed binary")
              .repartitionById(blocks, F.col("part")))
    one, two = (packed.select(*(F.col(c).alias(f"{c}_{side}") for c in packed.columns)) for side in ("one", "two"))
    # The hint lets each task read its two blocks where they were written.
    met = one.join(two.hint("shuffle_replicate_nl"), (F.col("chunk_one") == F.col("chunk_two")) & (F.col("part_one") <= F.col("part_two")))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], _Products] = {}  # of one pair of blocks, as each block has a partition of its own
        for batch in batches:
            for row in range(batch.num_rows):
                at = lambda name: batch.column(name)[row]
                pair = (at("part_one").as_py(), at("part_two").as_py())
                if pair not in sums:
                    sums[pair] = _Products((at("size_one").as_py(), at("size_two").as_py()))
                sums[pair].add(_unpacked(at("packed_one")), _unpacked(at("packed_two")))
        for (a, b), products in sums.items():
            yield from products.best(k, a == b)

    return met.mapInArrow(nearest, "item_id int, similar_item_id int, similarity double")
