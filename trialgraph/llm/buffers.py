"""Vectorised work on the raw bytes of a column of texts.

An Arrow string column is one byte buffer plus offsets.  The helpers here
read it as NumPy arrays, so that hashing, word splitting and window scans
touch every byte without a Python object per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers that spread bits (64-bit golden ratio and two mixing constants).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)

#: Letters A-Z to lower case; every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: White space: blank, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Digits, letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = True
ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x41:0x5B] = True
ALPHANUMERIC[0x80:] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and ``len(column) + 1`` offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive runs of whole texts of about ``most`` bytes (a longer text is a run alone)."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def eight_bytes(raw: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from it on as one number (zeros past the end)."""
    n = raw.size
    padded = np.zeros(n + 16, np.uint8)
    padded[:n] = raw
    out = np.empty(n, np.uint64)
    for i in range(min(8, n)):
        part = out[i::8]
        part[:] = padded[i:i + 8 * part.size].view(np.uint64)
    return out


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * MIX_A
    h = (h ^ (h >> np.uint64(27))) * MIX_B
    return h ^ (h >> np.uint64(31))


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if _POWERS.get("up", np.zeros(0)).size < n:
        size = max(n, 1 << 20)
        for name, base in (("up", int(GOLDEN)), ("down", pow(int(GOLDEN), -1, 1 << 64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def words(raw: np.ndarray, offsets: np.ndarray, inside: np.ndarray, lower: bool = True
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's 64-bit hash, its start, and the word count before each text.

    ``inside`` tells which bytes belong to words; words never cross texts.
    A word's hash is a polynomial of its bytes, taken from one running sum.
    """
    n = raw.size
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    low = LOWER[raw] if lower else raw
    isw = inside[raw]
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = isw[:-1]
    cuts = offsets[:-1][offsets[:-1] < n]
    before[cuts] = False
    starts = np.flatnonzero(isw & ~before)
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = isw[1:]
    ends_at = offsets[1:][offsets[1:] > 0] - 1
    after[ends_at] = False
    ends = np.flatnonzero(isw & ~after) + 1
    up, down = _powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
    h = (total[ends] - total[starts]) * down[starts]
    h = mixed(h ^ ((ends - starts).astype(np.uint64) * MIX_B))
    return h, starts, np.searchsorted(starts, offsets)


def ragged(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. within each run, for runs of the given lengths laid end to end."""
    total = int(counts.sum())
    first = np.cumsum(counts) - counts
    return np.arange(total) - np.repeat(first, counts)
