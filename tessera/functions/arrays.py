"""Vector arithmetic on ``array<double>`` columns with higher-order functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def literal_matrix(rows: Sequence[Sequence[float]]) -> Column:
    return F.array(*[literal_vector(r) for r in rows])


def array_sum(col: Column) -> Column:
    return F.aggregate(col, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def dot(a: Column, b: Column) -> Column:
    """Sum of element-wise products; extra elements of the longer array are ignored."""
    return array_sum(F.filter(F.zip_with(a, b, lambda x, y: x * y), lambda v: v.isNotNull()))


def mat_vec(matrix: Column, vec: Column) -> Column:
    """Multiply each row of ``matrix`` (array of arrays) with ``vec``."""
    return F.transform(matrix, lambda row: dot(row, vec))


def outer_flat(x: Column) -> Column:
    """All ordered products ``x_i * x_j``, outer index first: [2, 3] gives [4, 6, 6, 9]."""
    return F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))


def with_scalar(col: Column, scalar: Column, f) -> Column:
    """Element-wise ``f(v, s)`` with one per-row scalar ``s``.

    The scalar is passed as a repeated array instead of being referenced inside a lambda, so
    it is evaluated once per row even when the optimizer inlines it (an aggregate over the
    same array inside the lambda would make the work quadratic in the array length).
    """
    return F.zip_with(col, F.array_repeat(scalar, F.size(col)), f)


def series_mean(col: Column) -> Column:
    return array_sum(col) / F.size(col)


def sum_by_phase(col: Column, period: int) -> Column:
    """``out[j] = sum of v[i] for i mod period == j``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(period - 1)),
        lambda j: array_sum(F.filter(col, lambda v, i: F.pmod(i, F.lit(period)) == j)))


def sum_by_block(col: Column, block: int) -> Column:
    """Sums of consecutive blocks of ``block`` values; a short last block is summed too."""
    n_blocks = F.ceil(F.size(col) / F.lit(block)).cast("int")
    return F.when(F.size(col) == 0, F.array().cast("array<double>")).otherwise(
        F.transform(F.sequence(F.lit(0), n_blocks - 1),
                    lambda b: array_sum(F.slice(col, b * block + 1, block))))
