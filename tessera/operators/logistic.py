"""Full-batch logistic regression by gradient descent over sparse rows.

Rows are ``(label, indices, values)``. Each iteration is one Spark job: every task computes
the gradient of all requested models at once over its packed rows (NumPy ``bincount``), the
per-task gradients are added in a tree, and the driver applies the update. Only weight
vectors of the model dimension travel, as broadcasts out and partial gradients back.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Functions of this module run inside Python tasks; ship them by value so that executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIRECT_SUMS = 4_000_000  # numbers of all tasks' gradients that the driver adds itself, 32 MB


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float
    step: float
    reg: float


def _flat(batch: pa.RecordBatch, name: str):
    arr = batch.column(name)
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    lengths = arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return flat, lengths


def _margins(batch, label_col, idx_col, val_col, W, B):
    n = batch.num_rows
    idx, lengths = _flat(batch, idx_col)
    idx = idx.astype(np.int64)
    vals = (np.ones(idx.shape[0]) if val_col is None
            else _flat(batch, val_col)[0].astype(np.float64))
    rows = np.repeat(np.arange(n), lengths)
    M = np.empty((W.shape[0], n))
    for k in range(W.shape[0]):
        M[k] = np.bincount(rows, weights=W[k, idx] * vals, minlength=n) + B[k]
    y = np.asarray(batch.column(label_col).to_numpy(zero_copy_only=False), dtype=np.float64)
    return M, y, idx, vals, rows


PACKED_SCHEMA = "labels binary, features binary, entries binary, widths binary, odd binary, odd_rows binary, odd_values binary"


def _pack_fn(label_col, idx_col, val_col):
    """Turn Arrow batches of rows into one packed chunk per batch: flat NumPy buffers.

    Rows are ordered by falling length, and entries by their place in the row: the first entries of all rows, then
    the second ones of the first ``widths[1]`` rows, and so on. An entry is a place in ``features``, the chunk's
    distinct indices, in 2 bytes if that holds them. Only values other than 1 are listed (``odd``).
    """
    def pack(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            idx, lengths = _flat(batch, idx_col)
            y = np.asarray(batch.column(label_col).to_numpy(zero_copy_only=False), dtype=np.float64)
            order = np.argsort(-lengths, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            rows = np.repeat(rank, lengths)
            place = np.arange(len(idx)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            by_place = np.lexsort((rows, place))
            features, entries = np.unique(idx[by_place].astype(np.int64), return_inverse=True)
            odd, values = np.zeros(0, np.int64), np.zeros(0)
            if val_col is not None:
                values = _flat(batch, val_col)[0].astype(np.float64)[by_place]
                odd = np.flatnonzero(values != 1.0)
                values = values[odd]
            parts = {"labels": y[order], "features": features,
                     "entries": entries.astype(np.uint16 if len(features) <= 2 ** 16 else np.uint32),
                     "widths": np.bincount(place).astype(np.int64), "odd": odd, "odd_rows": rows[by_place][odd], "odd_values": values}
            yield pa.RecordBatch.from_pydict({name: pa.array([part.tobytes()], pa.binary()) for name, part in parts.items()})
    return pack


def _add_gradient(W, B, chunk, total):
    """Add the log-loss gradients of every model over one packed chunk of rows to ``total``; returns the number of rows.

    ``W`` has a row for each index and a column for each model; the last column of ``total`` is the intercept's.
    """
    y, features = np.frombuffer(chunk[0]), np.frombuffer(chunk[1], np.int64)
    entries = np.frombuffer(chunk[2], np.uint16 if len(features) <= 2 ** 16 else np.uint32).astype(np.int64)
    widths, odd, odd_rows = (np.frombuffer(part, np.int64) for part in chunk[3:6])
    odd_values = np.frombuffer(chunk[6])
    own = W[features]
    M = np.tile(B, (len(y), 1))
    start = 0
    for width in widths:
        M[:width] += own.take(entries[start:start + width], axis=0)
        start += width
    for k in range(len(B) if len(odd) else 0):
        M[:, k] += np.bincount(odd_rows, own[entries[odd], k] * (odd_values - 1.0), len(y))
    with np.errstate(over="ignore"):
        R = np.ascontiguousarray((1.0 / (1.0 + np.exp(-M)) - y[:, None]).T)
    excess = np.empty(len(entries))
    for k in range(len(B) if len(entries) else 0):
        np.concatenate([R[k, :width] for width in widths], out=excess)
        excess[odd] *= odd_values
        total[k, features] += np.bincount(entries, excess, len(features))
    total[:, -1] += R.sum(axis=1)
    return len(y)


def _seq(bc):
    def add(acc, chunk):
        W, B = bc.value
        total = np.zeros((len(B), len(W) + 1)) if acc[1] is None else acc[1]
        return acc[0] + _add_gradient(W, B, chunk, total), total
    return add


def _comb(a, b):
    if a[1] is None:
        return b
    if b[1] is None:
        return a
    a[1][...] += b[1]
    return (a[0] + b[0], a[1])


def fit_logistic(df: DataFrame, dim: int, cells: Sequence[tuple[float, float]],
                 iterations: int, label_col: str = "label", indices_col: str = "indices",
                 values_col: str | None = None, initial_intercept: float = 1.0,
                 depth: int = 2, rows_per_task: int = 25_000) -> list[LogisticModel]:
    """Fit one model per ``(step, reg)`` cell; all cells advance in the same data pass.

    Model: margin ``w.x + b``, probability ``1 / (1 + exp(-margin))``. Start ``w = 0`` and
    ``b = initial_intercept``. For t = 1..iterations: ``e = step / sqrt(t)``, ``g`` the mean
    gradient of the log loss over ``(x, 1)``, and ``(w, b) <- (w, b)(1 - e reg) - e g``.

    The rows are packed once (a DataFrame ``mapInArrow``) into flat NumPy buffers per chunk
    and cached; each iteration is then one ``treeAggregate`` over the cached chunks, which adds
    the per-task gradients in a tree of the given ``depth`` before they reach the driver, the
    way full-batch trainers aggregate; few and small ones go there directly. At most one task per
    ``rows_per_task`` rows and per core is used, since every iteration is a job and tiny tasks
    cost more in scheduling than in arithmetic.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    cols = [label_col, indices_col] + ([values_col] if values_col else [])
    packed = df.select(*cols).mapInArrow(_pack_fn(label_col, indices_col, values_col), PACKED_SCHEMA)
    chunks = packed.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
    K = len(cells)
    steps = np.array([c[0] for c in cells], float)
    regs = np.array([c[1] for c in cells], float)
    W = np.zeros((K, dim))
    B = np.full(K, float(initial_intercept))
    try:
        n_rows = chunks.map(lambda c: len(c[0]) // 8).sum()
        wanted = max(1, min(-(-int(n_rows) // rows_per_task), sc.defaultParallelism))
        data = chunks.coalesce(wanted) if wanted < chunks.getNumPartitions() else chunks
        if data.getNumPartitions() * K * dim <= DIRECT_SUMS:
            depth = 1
        for t in range(1, iterations + 1):
            bc = sc.broadcast((np.ascontiguousarray(W.T), B))
            n, G = data.treeAggregate((0, None), _seq(bc), _comb, depth=depth)
            bc.unpersist()
            if n == 0 or G is None:
                break
            g = G / n
            e = steps / math.sqrt(t)
            with np.errstate(all="ignore"):
                shrink = 1.0 - e * regs
                W = W * shrink[:, None] - e[:, None] * g[:, :dim]
                B = B * shrink - e * g[:, dim]
    finally:
        chunks.unpersist()
    return [LogisticModel(W[k].copy(), float(B[k]), float(steps[k]), float(regs[k]))
            for k in range(K)]


def _score_fn(bc, label_col, idx_col, val_col, bound, passthrough):
    def score(batches):
        W, B = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            M, _, _, _, _ = _margins(batch, label_col, idx_col, val_col, W, B)
            if bound is not None:
                M = np.clip(M, -bound, bound)
            P = 1.0 / (1.0 + np.exp(-M))
            out = {c: batch.column(c) for c in passthrough}
            out["probabilities"] = pa.array(P.T.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict(out)
    return score


def score_logistic(df: DataFrame, models: Sequence[LogisticModel], label_col: str = "label",
                   indices_col: str = "indices", values_col: str | None = None,
                   keep: Sequence[str] = (), bound: float | None = 20.0) -> DataFrame:
    """Per-row click probabilities under every model, as ``probabilities[k]``.

    The margin is clamped to ``[-bound, bound]`` before the sigmoid.
    """
    sc = df.sparkSession.sparkContext
    W = np.vstack([m.weights for m in models])
    B = np.array([m.intercept for m in models])
    bc = sc.broadcast((W, B))
    passthrough = list(dict.fromkeys([*keep, label_col]))
    cols = list(dict.fromkeys([*passthrough, indices_col] + ([values_col] if values_col else [])))
    schema_fields = [f"{c} {df.schema[c].dataType.simpleString()}" for c in passthrough]
    schema = ", ".join(schema_fields + ["probabilities array<double>"])
    return df.select(*cols).mapInArrow(
        _score_fn(bc, label_col, indices_col, values_col, bound, passthrough), schema)
