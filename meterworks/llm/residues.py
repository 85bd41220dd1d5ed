"""Exact integer matrix products from single-precision ones, by residues of small primes.

Products of single-precision matrices are fast, but exact only up to 24 bits. Modulo a small
prime all sums stay below that. The product is therefore taken modulo several primes, and
each entry is put together from its remainders by the Chinese remainder theorem.
"""

from __future__ import annotations

import math

import numpy as np

#: Sums of products stay below this, so that they are exact in single precision.
EXACT = 1 << 23
#: No prime is larger, so that a remainder times a prime is exact as well.
LARGEST = 2047


def _primes_down(top: int):
    for n in range(top - 1 + top % 2, 2, -2):
        if all(n % k for k in range(3, math.isqrt(n) + 1, 2)):
            yield n


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """What remains of whole numbers after division by ``p``, within about half of it."""
    return x - x.dtype.type(p) * np.rint(x * x.dtype.type(1 / p))


class ResidueSystem:
    """Matrix products of vectors with ``size`` whole entries, none beyond ``bound`` either side."""

    def __init__(self, size: int, bound: float):
        self.primes, reach = [], 1
        for p in _primes_down(min(LARGEST, 2 * math.isqrt(EXACT // max(size, 1)) + 1)):
            if reach > 4 * bound:
                break
            self.primes.append(p)
            reach *= p
        if reach <= 4 * bound or bound >= 1 << 62:
            raise ValueError("products of these vectors don't fit 64 bits")

    def split(self, x: np.ndarray) -> list[np.ndarray]:
        """The remainders of whole numbers by each prime, in single precision."""
        parts = []
        for p in self.primes:
            rest = np.fmod(x, p)
            rest -= p * np.sign(rest) * (np.abs(rest) > p // 2)
            parts.append(rest.astype(np.float32))
        return parts

    def product(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """``a @ b.T`` as 64-bit integers, from what :meth:`split` returned for both.

        The digits of each entry in the mixed base of the primes are found one by one."""
        digits: list[np.ndarray] = []
        for p, x, y in zip(self.primes, a, b):
            digit = _centred(x @ y.T, p)
            if digits:
                lower = self._value(digits, lambda v: _centred(v, p))
                digit = _centred(_centred(digit - lower, p) * np.float32(pow(math.prod(self.primes[:len(digits)]), -1, p)), p)
            digits.append(digit)
        return self._value([d.astype(np.int64) for d in digits], lambda v: v)

    def _value(self, digits: list[np.ndarray], reduced) -> np.ndarray:
        value = reduced(digits[-1])
        for p, digit in zip(self.primes[len(digits) - 2::-1] if len(digits) > 1 else (), digits[-2::-1]):
            value = reduced(value * value.dtype.type(p) + digit)
        return value
