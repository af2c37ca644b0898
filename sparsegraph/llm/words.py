"""Words and shingles of Arrow text columns as 64-bit hashes, without one Python object per word.

Words are runs of anything but ASCII white space (space and ``\\t`` to ``\\r``), with
A-Z lowered, so every function here sees the same tokens as splitting the UTF-8
bytes of a text. A column's texts lie one after the other in Arrow's own buffer;
hashes of all their words come from one running polynomial sum over that buffer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; temporary arrays take about 40 times as much.
BLOCK_BYTES = 500_000

#: Kinds of bytes; a token is a run of one kind, and kind 0 separates.
WORD_KINDS = np.ones(256, np.int8)
WORD_KINDS[[9, 10, 11, 12, 13, 32]] = 0
#: The same with ASCII punctuation as tokens of its own.
TOKEN_KINDS = np.where((np.arange(256) > 32) & (np.arange(256) < 128), 2, WORD_KINDS).astype(np.int8)
TOKEN_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWERED = _BYTE_VALUE.copy()
_LOWERED[65:91] = _LOWERED[97:123]
_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n at least."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its n + 1 row bounds; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(batch: pa.RecordBatch, text: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes of text each (a longer text stands alone)."""
    _, bounds = utf8(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Words of several texts in order: hash, first byte, byte after the last, and per text its first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def running_hash(data: np.ndarray, lower: bool = True, scramble: bool = True):
    """A function that hashes the pieces ``data[starts:ends]``, equal for equal bytes.

    Without ``scramble`` only the upper bits of a hash depend on all bytes."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWERED if lower else _BYTE_VALUE)[data] * _power_table(_BASE, n)[:n], out=sums[1:])
    # Dividing by base ** start makes a piece's sum independent of its place.
    back = _power_table(pow(_BASE, -1, 1 << 64), n + 1)
    last = mix if scramble else np.asarray
    return lambda starts, ends: last((sums[ends] - sums[starts]) * back[starts])


def words(data: np.ndarray, bounds: np.ndarray, lower: bool = True, hashed=None, kinds: np.ndarray = WORD_KINDS) -> Words:
    """All words of the texts that ``utf8`` returned; ``lower`` lowers A-Z in hashes."""
    n = len(data)
    kind = np.zeros(n + 2, np.int8)
    kind[1:-1] = kinds[data]
    inside, change = kind[1:-1] > 0, kind[1:] != kind[:-1]
    change[bounds] = True
    starts, ends = np.flatnonzero(inside & change[:-1]), np.flatnonzero(inside & change[1:]) + 1
    return Words((hashed or running_hash(data, lower))(starts, ends), starts, ends, np.searchsorted(starts, bounds))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, and the index of each run's first word."""
    n = len(w.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + w.hashes[k : k + n]
    left = np.repeat(w.bounds[1:], np.diff(w.bounds))[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at


def shingle_sets(w: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and the n + 1 bounds of the texts in them.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none. Shingles are ordered by hash in a text.
    """
    runs, _ = windows(w, size)
    counts = np.diff(w.bounds)
    short = (counts > 0) & (counts < size)
    made = np.where(short, 1, np.maximum(counts - size + 1, 0))
    bounds = np.r_[0, np.cumsum(made)]
    found = np.zeros(bounds[-1], np.uint64)
    if short.any():
        at = np.zeros(len(found), bool)
        at[bounds[:-1][short]] = True
        found[~at] = runs
        whole = counts[short].astype(np.uint64)
        for k in range(size - 1):
            there = counts[short] > k
            whole[there] = whole[there] * np.uint64(_BASE) + w.hashes[w.bounds[:-1][short][there] + k]
        found[at] = mix(whole)
    else:
        found[:] = runs
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[start:stop].sort()
    keep = np.ones(len(found), bool)
    keep[1:] = found[1:] != found[:-1]
    keep[bounds[:-1][made > 0]] = True
    return found[keep], np.r_[0, np.cumsum(keep)][bounds]
