"""Dense projections ``M v`` of vector columns, batched through Arrow into NumPy.

Multiplying every row by a small k x d matrix is one BLAS call per Arrow batch; the same
product as higher-order column functions would be interpreted element by element.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Functions of this module run inside Python tasks; ship them by value so that executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _project_fn(vec_col: str, out_col: str, keep: Sequence[str], matrix: np.ndarray):
    dim = matrix.shape[1]

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            lists = batch.column(vec_col)
            x = np.asarray(lists.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            x = x.reshape(batch.num_rows, dim)
            y = x @ matrix.T
            offsets = pa.array(np.arange(0, y.size + 1, y.shape[1], dtype=np.int32))
            out = {c: batch.column(c) for c in keep}
            out[out_col] = pa.ListArray.from_arrays(offsets, pa.array(y.ravel(), pa.float64()))
            yield pa.RecordBatch.from_pydict(out)
    return run


def project(df: DataFrame, vec_col: str, matrix, out_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """``out_col = matrix @ vec_col`` per row, keeping the ``keep`` columns.

    Rows must hold exactly ``matrix.shape[1]`` non-null values.
    """
    m = np.asarray(matrix, dtype=np.float64)
    fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep]
    schema = ", ".join(fields + [f"`{out_col}` array<double>"])
    return df.select(*keep, vec_col).mapInArrow(_project_fn(vec_col, out_col, list(keep), m), schema)
