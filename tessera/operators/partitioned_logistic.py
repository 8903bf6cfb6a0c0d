"""Logistic regression whose weights are a table partitioned by feature.

Rows are packed in chunks, and each chunk lists the features that it holds. In every iteration the weights
travel to the chunks that need them, the chunks send back one gradient for each of their features, and the
gradients are added by feature. No task and no driver ever holds all weights. A feature that nearly every row
has is asked for once by each chunk, not once by each row.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint

# Functions of this module run inside Python tasks; ship them by value so that executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERCEPT = -1  # the feature that every row has with value 1
ROWS_PER_CHUNK = 100_000
WEIGHTS = "feature bigint, weight double"


def pack_chunks(df: DataFrame, columns: Sequence[str], indices_col: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """``chunk, rows, features``: the named columns of up to ``rows_per_chunk`` rows in Arrow's own format, and their
    distinct features in order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number = 0

        def chunk() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as writer:
                writer.write_table(rows)
            listed = [np.asarray(part.flatten(), np.int64) for part in rows.column(indices_col).chunks]
            features = np.unique(np.concatenate([[INTERCEPT], *listed]).astype(np.int64))
            return pa.record_batch({"chunk": [f"{TaskContext.get().partitionId()}-{number}"], "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                                    "features": pa.array([features], pa.list_(pa.int64()))})

        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_chunk):
                held.append(batch.slice(start, rows_per_chunk))
                if sum(b.num_rows for b in held) >= rows_per_chunk:
                    yield chunk()
                    held, number = [], number + 1
        if held:
            yield chunk()

    wanted = list(dict.fromkeys([*columns, indices_col]))
    # The names of chunks hold only for this one computation, so it is written down.
    return checkpoint(df.select(*wanted).mapInArrow(pack, "chunk string, rows binary, features array<bigint>"), "chunks")


def _with_weights(chunks: DataFrame, weights: DataFrame):
    """The chunks, each together with the weights of its features."""
    needed = chunks.select(F.col("chunk").alias("asked_by"), F.explode("features").alias("feature")).join(weights, "feature")
    return chunks.select("chunk", "rows").groupBy("chunk").cogroup(needed.groupBy("asked_by"))


def _unpack(packed: pa.Table, needed: pa.Table, indices_col: str, values_col: str | None):
    """Rows of a chunk, sorted features with their weights, and for each entry its row, its feature's place and its value."""
    rows = pa.ipc.open_stream(packed.column("rows")[0].as_py()).read_all().combine_chunks()
    features, weights = (needed.column(c).to_numpy() for c in ("feature", "weight"))
    order = np.argsort(features)
    features, weights = features[order], weights[order]
    lists = rows.column(indices_col).combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    indices = np.asarray(lists.flatten(), np.int64)
    place = np.minimum(np.searchsorted(features, indices), len(features) - 1)
    values = np.ones(len(indices))
    if values_col:
        own = rows.column(values_col).combine_chunks()
        values = np.asarray((own.chunk(0) if isinstance(own, pa.ChunkedArray) else own).flatten(), float)
    values = np.where(features[place] == indices, values, 0.0)  # features that the model doesn't know
    return rows, features, weights, owner, place, values


def _margins(count: int, features, weights, owner, place, values) -> np.ndarray:
    intercept = weights[features == INTERCEPT].sum()
    return np.bincount(owner, weights=weights[place] * values, minlength=count) + intercept


def fit_partitioned(df: DataFrame, step: float, reg: float, iterations: int, label_col: str = "label", indices_col: str = "indices",
                    values_col: str | None = None, initial_intercept: float = 1.0, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """``feature, weight`` of every feature in ``df``, with the intercept as feature -1.

    The iterations are those of ``tessera.operators.logistic.fit_logistic``. Each writes its weights, so that a lost
    executor costs one iteration at most. Without rows there are no weights but the initial intercept.
    """
    chunks = pack_chunks(df, [label_col, *([values_col] if values_col else [])], indices_col, rows_per_chunk)
    rows = df.count()
    first = F.when(F.col("feature") == INTERCEPT, F.lit(float(initial_intercept))).otherwise(F.lit(0.0))
    weights = checkpoint(chunks.select(F.explode("features").alias("feature")).distinct().withColumn("weight", first), "weights")
    if not rows:
        return df.sparkSession.createDataFrame([(INTERCEPT, float(initial_intercept))], WEIGHTS)

    def gradients(packed: pa.Table, needed: pa.Table) -> pa.Table:
        table, features, own, owner, place, values = _unpack(packed, needed, indices_col, values_col)
        labels = table.column(label_col).to_numpy().astype(float)
        with np.errstate(over="ignore"):
            excess = 1.0 / (1.0 + np.exp(-_margins(len(labels), features, own, owner, place, values))) - labels
        sums = np.bincount(place, weights=excess[owner] * values, minlength=len(features))
        sums[features == INTERCEPT] += excess.sum()
        return pa.table({"feature": features, "weight": own, "gradient": sums})

    for t in range(1, iterations + 1):
        rate = step / math.sqrt(t)
        parts = _with_weights(chunks, weights).applyInArrow(gradients, WEIGHTS + ", gradient double")
        updated = F.any_value("weight") * (1.0 - rate * reg) - rate * F.sum("gradient") / rows
        weights = checkpoint(parts.groupBy("feature").agg(updated.alias("weight")), "weights")
    return weights


def score_partitioned(df: DataFrame, weights: DataFrame, keep: Sequence[str], indices_col: str = "indices", values_col: str | None = None,
                      bound: float = 20.0, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """The columns ``keep`` of every row and its ``probability``; margins are clamped to ``bound`` first. Features without a
    weight count as 0."""
    chunks = pack_chunks(df, [*keep, *([values_col] if values_col else [])], indices_col, rows_per_chunk)

    def score(packed: pa.Table, needed: pa.Table) -> pa.Table:
        table, *rest = _unpack(packed, needed, indices_col, values_col)
        margins = np.clip(_margins(table.num_rows, *rest), -bound, bound)
        return table.select(list(keep)).append_column("probability", pa.array(1.0 / (1.0 + np.exp(-margins))))

    return _with_weights(chunks, weights).applyInArrow(score, df.select(*keep).schema.add("probability", "double"))
