"""Word hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

A word's hash is a polynomial over its bytes modulo 2**64, taken from running
sums, so the work per byte is a few array operations whatever the words are.
Runs of n words are hashed the same way from the word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 18
SLICE = 1 << 20

#: White space as bytes: space and the five control characters tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Letters, digits and every byte of a character beyond ASCII.
PLAIN = np.zeros(256, bool)
PLAIN[ord("0"):ord("9") + 1] = PLAIN[ord("A"):ord("Z") + 1] = PLAIN[ord("a"):ord("z") + 1] = PLAIN[128:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
UP, DOWN = _powers(BASE, BLOCK), _powers(INVERSE, BLOCK)


class Texts:
    """Several texts as one byte array with the bounds, hashes and text numbers of their words."""

    def __init__(self, texts: Sequence[bytes], inside: np.ndarray = SPACED, lower: bool = True):
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        self.data = LOWER[data] if lower else data
        at = np.flatnonzero(np.diff(inside[self.data], prepend=False))
        self.starts, self.stops = at[0::2], at[1::2]
        ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        self.text = np.searchsorted(ends, self.starts, side="right")
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        out, i, n = np.empty(len(self.starts), np.uint64), 0, len(self.starts)
        while i < n:
            low = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.stops, low + BLOCK, side="right")))
            size = int(self.stops[j - 1] - low)
            up, down = (UP, DOWN) if size <= BLOCK else (_powers(BASE, size), _powers(INVERSE, size))
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(BYTES[self.data[low:low + size]] * up[:size], out=sums[1:])
            a, b = self.starts[i:j] - low, self.stops[i:j] - low
            out[i:j] = mixed((sums[b] - sums[a]) * down[a])
            i = j
        return out

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``n`` consecutive words of one text, and the word each begins at."""
        if len(self.hashes) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        done, width = None, 0
        part, size, left = self.hashes, 1, n
        while left:
            if left & 1:
                done = part if done is None else _joined(done, part, size, width)
                width += size
            left >>= 1
            if left:
                part, size = _joined(part, part, size, size), size * 2
        whole = np.flatnonzero(self.text[:len(self.text) - n + 1] == self.text[n - 1:])
        return mixed(done[whole]), whole


def _joined(a: np.ndarray, b: np.ndarray, b_size: int, a_size: int) -> np.ndarray:
    """Hashes of the runs of ``a`` followed by the run of ``b`` that begins ``a_size`` words later."""
    n = len(b) - a_size
    return a[:n] * np.uint64(pow(BASE, b_size, 1 << 64)) + b[a_size:]


def slices(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of an Arrow column (null as empty) in lists of about ``SLICE`` bytes, with the first row's number."""
    out, size, first = [], 0, 0
    for i, text in enumerate(column.cast(pa.large_binary())):
        value = text.as_py() or b""
        if out and size + len(value) > SLICE:
            yield first, out
            out, size, first = [], 0, i
        out.append(value)
        size += len(value)
    if out:
        yield first, out


def covered(starts: np.ndarray, n: int, words: int) -> np.ndarray:
    """Which of ``words`` words lie in a run of ``n`` words from any of ``starts``."""
    edge = np.bincount(starts, minlength=words + 1).astype(np.int64)
    edge[n:] -= np.bincount(starts + n, minlength=words + 1)[n:words + 1] if len(starts) else 0
    return np.cumsum(edge)[:words] > 0
