"""Nearest neighbours by inner product through a tree of cluster centres.

K-means splits a sample of the vectors into a few clusters, each of these again, and so on; every
vector then belongs to the leaf it falls into. A query walks the tree best bin first: a priority
queue holds all branches seen and the most promising one is opened next. How many leaves it has to
visit is not guessed: some queries are answered exactly over all vectors, and visits widen until
these would have been found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import table
from tessera.session import checkpoint

SAMPLE = 50_000  # vectors that shape the tree; all vectors are then put into it
BRANCHES = 8
LEAF_SHARE = 1 / 48  # of the sample; parts below it aren't split
CALIBRATION_QUERIES = 200
TOGETHER = 8192  # vectors, and queries, that one task compares


class Tree:
    """Node i has the nodes ``children[i]`` with the centres ``centres[i]``; leaves have none."""

    def __init__(self, children: list[np.ndarray], centres: list[np.ndarray]):
        self.children, self.centres = children, centres
        self.leaves = sum(not len(kids) for kids in children)

    @classmethod
    def fit(cls, vectors: np.ndarray, leaf_size: int) -> Tree:
        """Split ``vectors`` again and again until parts have at most ``leaf_size``."""
        children, centres, random = [], [], np.random.default_rng(3)
        waiting = [vectors]
        while len(children) < len(waiting):
            own = waiting[len(children)]
            parts = _clusters(own, random) if len(own) > leaf_size else []
            children.append(np.arange(len(parts)) + len(waiting))
            centres.append(np.array([part.mean(axis=0) for part in parts]))
            waiting += parts
        return cls(children, centres)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            here = np.flatnonzero(at == node)
            if len(self.children[node]) and len(here):
                at[here] = self.children[node][_nearest(vectors[here], self.centres[node])]
                open_nodes += self.children[node].tolist()
        return at

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if len(self.children[node]):
                for score, child in zip((-self.centres[node] @ query).tolist(), self.children[node].tolist()):
                    heapq.heappush(queue, (score, child))
            else:
                found.append(node)
        return found


def _clusters(vectors: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
    """K-means parts of the vectors, or none if they can't be told apart."""
    centres = vectors[random.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)]
    for _ in range(10):
        near = _nearest(vectors, centres)
        centres = np.array([vectors[near == c].mean(axis=0) for c in np.unique(near)])
    near = _nearest(vectors, centres)
    parts = [vectors[near == c] for c in np.unique(near)]
    return parts if len(parts) > 1 else []


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, dims)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can be compared: neither null nor zero, all parts
    finite, and of the commonest length."""
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(F.expr("""
        vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""))
    length = rows.agg(F.mode(F.size("embedding"))).collect()[0][0]
    return rows.where(F.size("embedding") == F.lit(length))


def _best(scored: DataFrame, group: str, most: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _leaves_to_visit(vectors: DataFrame, queries: np.ndarray, tree: Tree, k: int, recall: float) -> int:
    """Visits after which the given share of the true neighbours is found, from an exact search of
    the calibration queries over all vectors."""
    if not len(queries):
        return 1
    dims = queries.shape[1]

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = queries @ _matrix(batch.column("embedding"), dims).T
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
            query = np.repeat(np.arange(len(queries)), best.shape[1])
            yield pa.record_batch({"query": query, "vec_id": np.asarray(batch.column("leaf"))[best.ravel()],
                                   "score": np.take_along_axis(scores, best, 1).ravel()})

    true = _best(vectors.mapInArrow(exact, "query bigint, vec_id bigint, score double"), "query", k + 1)
    wanted: dict[int, list[int]] = {}
    for r in true.select("query", "vec_id").collect():  # (k + 1) leaves for each calibration query
        wanted.setdefault(r["query"], []).append(r["vec_id"])
    places = []
    for query, leaves in wanted.items():
        order = {leaf: i + 1 for i, leaf in enumerate(tree.visits(queries[query], tree.leaves))}
        places += [order[leaf] for leaf in leaves]
    return sorted(places)[min(math.ceil(recall * len(places)), len(places)) - 1]


def nearest_neighbours(embeddings: DataFrame, is_query: F.Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest rows of each query row: ``query_id, rank, vec_id, score``.

    ``embeddings`` holds ``vec_id, embedding``; ``is_query`` picks the query rows. Nearness is the
    inner product in double precision; ties go to the smaller ``vec_id``; a row isn't its own
    neighbour. Null, zero and non-finite vectors and those of another length take no part. Equal
    vectors are searched once, and of many equal ones only the k + 1 smallest ids can be among the
    nearest. With fewer rows than ``k`` all are returned; an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    rows = usable_vectors(embeddings).withColumn("key", F.xxhash64("embedding"))
    place = F.dense_rank().over(Window.partitionBy("key", "embedding").orderBy("vec_id"))
    distinct = checkpoint(rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("key", "embedding")
                          .agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    sample = distinct.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("embedding").toArrow().column(0).combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dims = len(sample[0])
    shapes = _matrix(sample, dims)
    tree = Tree.fit(shapes, max(8, int(LEAF_SHARE * len(shapes))))
    sent = spark.sparkContext.broadcast((tree.children, tree.centres))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Tree(*sent.value)
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(known.leaf_of(_matrix(batch.column("embedding"), dims))))

    placed = checkpoint(distinct.mapInArrow(assign, T.StructType([*distinct.schema, T.StructField("leaf", T.LongType())])), "leaves")
    asked = rows.where(is_query).select("vec_id", "key", "embedding").distinct()
    queries = asked.select("key", "embedding").distinct()
    tried = queries.orderBy(F.xxhash64("key", F.lit("try")), "key").limit(CALIBRATION_QUERIES).select("embedding").toArrow().column(0).combine_chunks()
    visits = _leaves_to_visit(placed, _matrix(tried, dims), tree, k, recall)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Tree(*sent.value)
        for batch in batches:
            if batch.num_rows:
                leaves = [known.visits(q, visits) for q in _matrix(batch.column("embedding"), dims)]
                yield batch.append_column("leaf", pa.array(leaves, pa.list_(pa.int64())))

    walked = checkpoint(queries.mapInArrow(walk, T.StructType([*queries.schema, T.StructField("leaf", T.ArrayType(T.LongType()))]))
                        .withColumn("leaf", F.explode("leaf")), "visits")
    # A leaf with many vectors or visitors is compared in several squares.
    parts = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / TOGETHER).alias(name))
    squares = checkpoint(parts(placed, "vparts").join(parts(walked, "qparts"), "leaf"), "squares")
    spread = lambda df, own, other: (df.join(squares, "leaf").withColumn(own, F.pmod("key", F.col(own + "parts")))
                                     .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "parts") - 1)))
                                     .drop("vparts", "qparts"))
    left, right = spread(walked, "q", "v"), spread(placed, "v", "q")

    def compare(asking: pa.Table, vectors: pa.Table) -> pa.Table:
        schema = pa.schema([("key", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not asking.num_rows or not vectors.num_rows:
            return schema.empty_table()
        q = _matrix(asking.column("embedding").combine_chunks(), dims)
        v = _matrix(vectors.column("embedding").combine_chunks(), dims)
        ids = vectors.column("ids").to_pylist()
        keys, found, scores = [], [], []
        rows = (row for at in range(0, len(q), 256) for row in q[at:at + 256] @ v.T)
        for key, row in zip(asking.column("key").to_pylist(), rows):
            if len(row) > k + 1:
                least = np.partition(row, len(row) - k - 1)[len(row) - k - 1]
                best = np.flatnonzero(row >= least)
            else:
                best = np.arange(len(row))
            pairs = sorted((-row[i], vec_id) for i in best.tolist() for vec_id in ids[i])[:k + 1]
            keys += [key] * len(pairs)
            found += [p[1] for p in pairs]
            scores += [-p[0] for p in pairs]
        return pa.table([keys, found, scores], schema=schema)

    group = ["leaf", "q", "v"]
    scored = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(compare, "key bigint, vec_id bigint, score double")
    best = _best(scored, "key", k + 1).drop("rank")
    named = asked.select(F.col("vec_id").alias("query_id"), "key").join(best, "key").where("query_id != vec_id")
    return _best(named, "query_id", k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
