"""Hash the words of whole columns of text at once, with NumPy inside Spark tasks.

A batch of texts is one run of bytes. Word starts and ends come from byte classes, and a word's
hash from differences of one running sum, so the work per byte is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # bytes hashed at once; longer texts are cut between words

GAP, LETTER, SIGN = 0, 1, 2
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def space_classes() -> np.ndarray:
    """Words are whatever stands between spaces and the controls tab to carriage return."""
    kinds = np.full(256, LETTER, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = GAP
    return kinds


def word_sign_classes() -> np.ndarray:
    """Runs of letters, digits and non-ASCII bytes, and runs of other signs, are separate words."""
    kinds = np.full(256, SIGN, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = GAP
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        kinds[low:high] = LETTER
    return kinds


def byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and of its inverse."""
    if len(_powers[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        for i, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """Hashes of all words of a group of texts; text i has ``counts[i]`` of them, in order.
    ``starts`` are places in the data, ``first_bytes`` first bytes and ``lengths`` byte counts."""

    counts: np.ndarray
    hashes: np.ndarray
    first_bytes: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, values: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]`` (bytes of UTF-8)."""
    first, last = int(offsets[0]), int(offsets[-1])
    parts: list[tuple[np.ndarray, ...]] = []
    at = first
    while at < last:
        end = min(at + SLICE_BYTES, last)
        if end < last:  # cut at a gap, or else at the end of the word that fills the slice
            gaps = np.flatnonzero(kinds[data[at:end]] == GAP)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < last and kinds[data[end]] != GAP:
                    end += 1
        piece = data[at:end]
        kind = kinds[piece]
        inner = offsets[np.searchsorted(offsets, at, "left"):np.searchsorted(offsets, end, "left")] - at
        change = np.empty(len(kind) + 1, bool)
        change[0] = change[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        change[inner] = True
        edges = np.flatnonzero(change)
        word = kind[edges[:-1]] != GAP
        starts, ends = edges[:-1][word], edges[1:][word]
        up, down = _power_tables(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * up[:len(piece)], out=total[1:])
        parts.append((starts + at, mix((total[ends] - total[starts]) * down[starts]), piece[starts], ends - starts))
        at = end
    if not parts:
        none = np.zeros(0, np.uint64)
        return Words(np.zeros(len(offsets) - 1, np.int64), none, none.astype(np.uint8), none.astype(np.int64), none.astype(np.int64))
    starts, hashes, first_bytes, lengths = (np.concatenate(x) for x in zip(*parts))
    return Words(np.diff(np.searchsorted(starts, offsets)), hashes, first_bytes, lengths, starts)


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``most`` bytes of text, each with its bytes and
    offsets; a longer text stands alone. Nulls are empty texts. What is computed from a run takes up to
    thirty times its bytes, in every task at once, so runs are short."""
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    kind, width = (np.int64, 8) if pa.types.is_large_string(texts.type) else (np.int32, 4)
    _, edges, data = texts.buffers()
    offsets = np.frombuffer(edges, kind, len(texts) + 1, texts.offset * width).astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield batch.slice(row, end - row), everything, offsets[row:end + 1]
        row = end
