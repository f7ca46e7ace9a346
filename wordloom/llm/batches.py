"""Helpers for work on batches of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE = 2_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: A 64-bit value for each byte (steps of the golden ratio, mixed).
BYTE_VALUES = np.array([(b + 1) * BASE * (b + 3) * (b + 7) % (1 << 64) for b in range(256)], dtype="u8")


def slices(texts: list, size: int = SLICE) -> Iterator[list]:
    """Consecutive parts of ``texts`` of about ``size`` characters in all, so
    that memory follows the longest text and not the batch."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that all their bits depend on all bits before."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(29))


class Names:
    """64-bit names of the substrings of some bytes: equal substrings have
    equal names wherever they start. Any name costs one subtraction of prefix
    sums, however long the substring is."""

    def __init__(self, raw: np.ndarray) -> None:
        n = len(raw)
        powers = np.full(n + 1, BASE, dtype="u8")
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.back = np.full(n + 1, INVERSE, dtype="u8")
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(n + 1, dtype="u8")
        np.cumsum(BYTE_VALUES[raw] * powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def every(self, length: int) -> np.ndarray:
        """Names of all substrings of this length, by their start."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.zeros(0, "u8")
