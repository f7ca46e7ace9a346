"""Exact integer matrix products with float32 arithmetic.

A product of integer matrices is taken modulo several small primes. All sums
then stay below 2^24, so float32 products are exact and run at full speed. The
remainders determine the signed result (Chinese remainder theorem).
"""

from __future__ import annotations

from itertools import takewhile

import numpy as np

EXACT = 1 << 24  # float32 holds all integers up to here
DEPTH = 4096  # components multiplied at once


def near_zero(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders of whole numbers (below 2^24 in float32) around zero."""
    return values - prime * np.rint(values / values.dtype.type(prime))


class ResidueProduct:
    """Products of matrices with ``width`` columns whose results are at most
    ``bound`` in size."""

    def __init__(self, width: int, bound: int) -> None:
        if bound >= 1 << 55:
            raise ValueError("inner products must stay below 2^55")
        most = min(4093, 2 * int((EXACT / max(1, min(width, DEPTH))) ** 0.5) - 1)
        known: list[int] = []
        for n in range(3, most + 1, 2):
            if all(n % p for p in takewhile(lambda p: p * p <= n, known)):
                known.append(n)
        self.primes, product = [], 1
        while product <= 4 * bound + 4:  # the last digit then stays far from where it could be rounded either way
            self.primes.append(known.pop())
            product *= self.primes[-1]
        self.kind = "f4" if bound < EXACT // 2 else "i8"

    def split(self, rows: np.ndarray) -> list[np.ndarray]:
        """Component matrices of integer ``rows``, one for each prime."""
        return [near_zero(np.fmod(rows, p).astype("f4"), p) for p in self.primes]

    def multiply(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """Inner products of all rows of ``a`` with all rows of ``b``, both split."""
        digits: list[np.ndarray] = []
        for p, left, right in zip(self.primes, a, b):
            rest = np.zeros((len(left), len(right)), dtype="f4")
            for i in range(0, left.shape[1], DEPTH):
                rest = near_zero(rest + near_zero(left[:, i : i + DEPTH] @ right[:, i : i + DEPTH].T, p), p)
            for q, digit in zip(self.primes, digits):
                inverse = pow(q, -1, p)
                rest = near_zero((rest - digit) * np.float32(inverse if inverse <= p // 2 else inverse - p), p)
            digits.append(rest)
        out = digits.pop().astype(self.kind)
        for p, digit in zip(self.primes[len(digits) - 1 :: -1] if digits else [], digits[::-1]):
            out = out * p + digit.astype(self.kind)
        return out
