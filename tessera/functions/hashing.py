"""Deterministic hashing expressions: seeded unit fractions and MD5 bucket numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_unit(*parts) -> Column:
    """First 8 hex digits of the MD5 of ``parts`` joined by ':' as a fraction in [0, 1).

    The value depends only on the row's key text, never on partitioning or row order,
    so a split built on it is reproducible everywhere (also in SQL engines with ``md5``).
    """
    text = F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(float(2 ** 32))


def md5_mod(text: Column, buckets: int) -> Column:
    """Full 128-bit MD5 of ``text`` (UTF-8) read big-endian, modulo ``buckets``.

    The digest is folded in four 32-bit chunks, ``acc = (acc * 2^32 + chunk) mod m``,
    which is exact for any ``m < 2^31`` and stays within 64-bit integers. When ``m`` divides 2^32,
    only the last chunk counts.
    """
    if not 0 < buckets < 2 ** 31:
        raise ValueError("buckets must lie in [1, 2^31)")
    digest = F.md5(text)
    m = F.lit(buckets).cast("bigint")
    acc = F.lit(0).cast("bigint")
    for k in range(3 if 2 ** 32 % buckets == 0 else 0, 4):
        chunk = F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint")
        acc = F.pmod(F.pmod(acc * F.lit(2 ** 32).cast("bigint"), m) + F.pmod(chunk, m), m)
    return acc.cast("int")
