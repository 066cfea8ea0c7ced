"""Text columns as numpy arrays: Arrow batches in bounded blocks, words and their hashes.

Operators that look at every word of every document work on whole Arrow
buffers instead of Python strings.  A word is a run of bytes outside a
separator table and never crosses a document's end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_KEPT_POWERS = 1 << 23

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything below 0x80 that is neither a digit nor a letter.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[128:] = False
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)):
    NOT_ALPHANUMERIC[_first : _last + 1] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its values; a null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def blocks(
    batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES, rows: int = 4096
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of at most ``rows`` rows and ``limit`` text bytes (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, at = buffers(batch.column(batch.schema.get_field_index(text)))
        row = 0
        while row < batch.num_rows:
            end = min(row + rows, max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1))
            yield batch.slice(row, end - row), data[at[row] : at[end]], at[row : end + 1] - at[row]
            row = end


def word_spans(data: np.ndarray, at: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each document's first word (n + 1 values)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cuts = at[at < len(data)]
    starts_here = inside & ~before
    starts_here[cuts] = inside[cuts]
    ends_here = before & ~inside
    ends_here[at] = before[at]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return starts, ends, np.searchsorted(starts, at)


@lru_cache(2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        out = np.full(length, base % 2**64, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up(_BASE), up(pow(_BASE, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes have equal hashes wherever they stand."""
    size = 1 << max(16, int(len(data)).bit_length())
    # The tables of very long texts don't stay in memory.
    up, down = _powers(size) if size <= _KEPT_POWERS else _powers.__wrapped__(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each document, and the document of each.

    A document of fewer words, but not none, has its whole word sequence as
    its only shingle.
    """
    count = np.diff(first)
    factor = [np.uint64(pow(_BASE, 2 * k + 3, 2**64)) for k in range(width)]
    full = max(0, len(words) - width + 1)
    joined = np.zeros(full, np.uint64)
    for k in range(width):
        joined += words[k : k + full] * factor[k]
    doc = np.repeat(np.arange(len(count)), count)
    keep = doc[:full] == doc[width - 1 :][:full] if full else np.zeros(0, bool)
    hashes, owner = joined[keep], doc[:full][keep]
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        whole = np.array(
            [sum(int(w) * int(f) for w, f in zip(words[first[d] : first[d + 1]], factor)) % 2**64 + 0 for d in short],
            np.uint64,
        ) + count[short].astype(np.uint64)
        hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return mixed(hashes), owner


def binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values[bounds[0] : bounds[-1]])
    offsets = ((bounds - bounds[0]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def list_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list column whose row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    values = values[bounds[0] : bounds[-1]]
    return pa.ListArray.from_arrays(pa.array((bounds - bounds[0]).astype(np.int32)), pa.array(values))
