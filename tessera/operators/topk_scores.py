"""Top-k items per user from factor vectors, scored block by block.

Users and items are cut into blocks of bounded size. One task multiplies one block of users with one
block of items, masks the rated ones and keeps the k best of each user; these few rows are then
merged per user.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group

# Functions of this module run inside Python tasks; ship them by value so that executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("factors").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _best_of_block(k: int):
    def best(users: pa.Table, items: pa.Table) -> pa.Table:
        user_ids = users.column("user_id").to_numpy()
        item_ids = items.column("item_id").to_numpy()
        if not len(user_ids) or not len(item_ids):
            scores = np.zeros((len(user_ids), 0))
        else:
            items = items.take(pa.array(np.argsort(item_ids)))
            item_ids = np.sort(item_ids)
            scores = _matrix(users) @ _matrix(items).T
            rated = users.column("rated").combine_chunks()
            owners = np.repeat(np.arange(len(user_ids)), rated.value_lengths().fill_null(0).to_numpy())
            scores[owners, np.searchsorted(item_ids, rated.flatten().to_numpy(zero_copy_only=False))] = -np.inf
        keep = np.isfinite(scores)
        if scores.shape[1] > k:
            keep &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        row, col = np.nonzero(keep)
        return pa.table({"user_id": pa.array(user_ids[row], pa.int32()), "item_id": pa.array(item_ids[col], pa.int32()),
                         "prediction": pa.array(scores[row, col], pa.float64())})
    return best


def top_k_unrated(users: DataFrame, items: DataFrame, rated: DataFrame, k: int, block: int = 2048) -> DataFrame:
    """``user_id, item_id, prediction, rank``: the ``k`` best items of each user that it hasn't rated,
    by the product of their factors, ties to the smaller item id.

    ``users`` has ``user_id, factors``, ``items`` has ``item_id, factors`` and ``rated`` the pairs to
    leave out. ``block`` is the number of users, and of items, that one task scores together.
    """
    user_blocks, item_blocks = (max(1, -(-df.count() // block)) for df in (users, items))
    place = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = items.select("item_id", "factors", place("item_id", item_blocks).alias("ib"))
    masks = (rated.select("user_id", "item_id").join(placed.select("item_id", "ib"), "item_id")
                  .groupBy("user_id", "ib").agg(F.collect_set("item_id").alias("rated")))
    left = (users.select("user_id", "factors", place("user_id", user_blocks).alias("ub"), every(item_blocks).alias("ib"))
                 .join(masks, ["user_id", "ib"], "left"))
    right = placed.withColumn("ub", every(user_blocks))
    best = (left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib"))
                .applyInArrow(_best_of_block(k), "user_id int, item_id int, prediction double"))
    return top_k_per_group(best, k, ["user_id"], [F.col("prediction").desc(), F.col("item_id").asc()])
