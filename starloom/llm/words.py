"""Words and word hashes of whole Arrow text columns, computed on byte arrays without a Python loop.

A text column arrives in a task as one UTF-8 buffer with offsets. :func:`find_words` marks the words
of all its documents at once; :func:`hash_words` gives every word a 64-bit hash from running sums
over the bytes, so the cost does not depend on how the bytes are split into words. Null texts count
as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the control characters tab to carriage return.
WHITESPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes or words hashed at once; keeps the working arrays in the processor's cache.
SPAN = 1 << 16

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit (a bijection)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWER = powers(_BASE, SPAN)
_INVERSE = powers(pow(_BASE, -1, 2**64), SPAN)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset at which each text starts (and the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``limit`` bytes together; a longer document stands alone."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, to
        at = to


def find_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the position of each document's first word (and the end)."""
    gap = separators[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.concatenate(([True], gap[:-1]))
    before[inner] = True
    after = np.concatenate((gap[1:], [True]))
    after[inner - 1] = True
    starts = np.flatnonzero(~gap & before[: len(gap)])
    ends = np.flatnonzero(~gap & after[-len(gap) or len(after) :]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every word; equal words have equal hashes wherever they stand."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + SPAN - 1, side="right")))
        out[at:to] = _hash_span(data[first : ends[to - 1]], starts[at:to] - first, ends[at:to] - first)
        at = to
    return out


def _hash_span(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = (ends - starts).astype(np.uint64)
    if len(data) >= SPAN:  # one very long word, hashed piece by piece
        value = np.uint64(0)
        for piece in range(0, len(data), SPAN - 1):
            part = data[piece : piece + SPAN - 1]
            total = np.sum(_BYTE_CODE[part] * _POWER[: len(part)], dtype=np.uint64)
            value = mix(np.array([value ^ total]))[0]
        return mix(np.array([value]) + lengths)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * _POWER[: len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSE[starts] + lengths * np.uint64(_BASE))


def hash_runs(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive words, given the hashes of the words."""
    out = np.empty(max(0, len(words) - k + 1), dtype=np.uint64)
    step = SPAN - k
    for at in range(0, len(out), step):
        part = words[at : at + step + k - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _POWER[: len(part)], dtype=np.uint64, out=sums[1:])
        n = len(part) - k + 1
        out[at : at + n] = (sums[k:] - sums[:-k]) * _INVERSE[:n]
    return mix(out)
