"""Pairs of records from two catalogs that share tokens, for catalogs in which most pairs do.

Each catalog is cut into blocks of records. Every block of one meets every block of the other in a
task, which finishes their pairs: what is shuffled are packed copies of the blocks, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS_PER_BLOCK = 6_000
STEP = 1_000_000  # pairs and shared tokens that a task holds at once
MAX_TASKS = 4_000


def _rows(lists: pa.ListArray) -> np.ndarray:
    """The row of every value in ``lists``."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))


def _shared_tokens(left: pa.ListArray, right: pa.ListArray) -> tuple[pa.Array, Iterator[tuple]]:
    """The tokens in binary order, and for each run of left records ``first, end`` the places of all
    tokens shared: ``cell`` (left record in the run x right record), ``code`` of the token, and its
    posting on either side."""
    names = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    order = pc.sort_indices(names.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    codes = rank[names.indices.to_numpy()]
    l_row, r_row = _rows(left), _rows(right)
    l_code, r_code = codes[:len(l_row)], codes[len(l_row):]
    by_token = np.argsort(r_code, kind="stable")
    count = np.bincount(r_code, minlength=len(order))
    start = np.cumsum(count) - count
    effort = np.bincount(l_row, count[l_code], len(left)) + len(right)
    runs = (np.cumsum(effort) // STEP).astype(np.int64)
    edges = np.append(np.flatnonzero(np.append(True, runs[1:] != runs[:-1])), len(left)) if len(left) else [0]

    def each():
        for first, end in zip(edges[:-1], edges[1:]):
            a, b = np.searchsorted(l_row, [first, end])
            n = count[l_code[a:b]]
            mine = np.repeat(np.arange(a, b), n)
            theirs = by_token[np.arange(len(mine)) + np.repeat(start[l_code[a:b]] - np.cumsum(n) + n, n)]
            yield first, end, (l_row[mine] - first) * len(right) + r_row[theirs], l_code[mine], mine, theirs

    return names.dictionary.take(pa.array(order)), each()


def _pairs(left: pa.Table, right: pa.Table, first: int, cells: np.ndarray, name: str, values: pa.Array) -> pa.RecordBatch:
    row, other = np.divmod(cells, right.num_rows)
    return pa.record_batch({"left_id": left.column("id").combine_chunks().take(pa.array(row + first)),
                            "right_id": right.column("id").combine_chunks().take(pa.array(other)), name: values})


def _meet(records: DataFrame, per_block: int, compare: Callable, column: str) -> DataFrame:
    """Apply ``compare`` to every block of left and block of right ``records`` (``catalog, id, tokens``, ...)."""
    counts = {r["catalog"]: r["count"] for r in records.groupBy("catalog").count().collect()}
    sizes = {name: counts.get(name, 0) for name in ("left", "right")}
    # Catalogs of a few blocks are cut finer, to keep more than a few tasks busy.
    blocks = {name: max(1, -(-n // per_block), min(6, n // 300)) for name, n in sizes.items()}

    def packed(name: str, other: str) -> DataFrame:
        """Each block of a catalog, compressed in Arrow's own format, once for every block of the other one."""

        def pack(rows: pa.Table) -> pa.Table:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(rows)
            return pa.table({f"_{name}": rows.column(f"_{name}")[:1], name: pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        placed = records.where(F.col("catalog") == name).withColumn(f"_{name}", F.pmod(F.xxhash64("id"), F.lit(blocks[name])).cast("int"))
        return (placed.groupBy(f"_{name}").applyInArrow(pack, f"_{name} int, {name} binary")
                .withColumn(f"_{other}", F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))))
                .repartition(min(2 * blocks["left"] * blocks["right"], MAX_TASKS), "_left", "_right"))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                yield from compare(*(pa.ipc.open_stream(side.as_buffer()).read_all().combine_chunks() for side in (left, right)))

    kind = records.schema["id"].dataType.simpleString()
    # Few bytes make much work here, so the number of tasks follows the blocks.
    return (packed("left", "right").join(packed("right", "left"), ["_left", "_right"]).select("left", "right")
            .mapInArrow(both, f"left_id {kind}, right_id {kind}, {column}"))


def dot_products(records: DataFrame, per_block: int = RECORDS_PER_BLOCK, every_pair: bool = False) -> DataFrame:
    """``left_id, right_id, similarity``: sum over shared tokens of the product of both weights, for
    ``records`` with ``catalog, id, tokens, weights``. Pairs that share none are listed, with 0, only
    for ``every_pair``. If left records list the ids of right ones in ``matches``, the column ``known``
    tells whether a pair is among these."""
    marked = "matches" in records.columns

    def compare(left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
        tokens, weights = ([side.column(c).combine_chunks() for side in (left, right)] for c in ("tokens", "weights"))
        u, v = (w.flatten().to_numpy() for w in weights)
        if marked:
            matches = left.column("matches").combine_chunks()
            other = pc.index_in(matches.flatten(), right.column("id"), skip_nulls=True).fill_null(-1).to_numpy()
            known = (_rows(matches) * right.num_rows + other)[other >= 0]
        for first, end, cell, _, mine, theirs in _shared_tokens(*tokens)[1]:
            size = (end - first) * right.num_rows
            score = np.bincount(cell, u[mine] * v[theirs], size)
            met = np.full(size, every_pair)
            met[cell] = True
            cells = np.flatnonzero(met)
            pairs = _pairs(left, right, first, cells, "similarity", pa.array(score[cells], pa.float64()))
            if marked:
                here = known - first * right.num_rows
                flags = np.zeros(size, bool)
                flags[here[(here >= 0) & (here < size)]] = True
                pairs = pairs.append_column("known", pa.array(flags[cells]))
            yield pairs

    return _meet(records, per_block, compare, "similarity double" + ", known boolean" * marked)


def shared_tokens(records: DataFrame, per_block: int = RECORDS_PER_BLOCK) -> DataFrame:
    """``left_id, right_id, tokens``: the sorted tokens that both records hold, for pairs that share any."""

    def compare(left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
        names, runs = _shared_tokens(*(side.column("tokens").combine_chunks() for side in (left, right)))
        for first, _, cell, code, _, _ in runs:
            order = np.argsort(cell * len(names) + code)
            cell = cell[order]
            starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(cell)), pa.int32()), names.take(pa.array(code[order])))
            yield _pairs(left, right, first, cell[starts], "tokens", lists)

    return _meet(records, per_block, compare, "tokens array<string>")
