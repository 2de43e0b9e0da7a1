"""Exact convolution of small integers: number-theoretic transforms on numpy arrays.

All values are integers modulo ``MODULUS``.  Transforms of up to 64 points are
one matrix product in doubles, which stays exact because every sum is below
2**53; longer ones are split into steps of 64 points.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: A prime below 2**31 with roots of unity for transforms of up to 2**27 points.
MODULUS = 15 * 2**27 + 1
GENERATOR = 31
STEP = 64


def reduce(x: np.ndarray) -> np.ndarray:
    """``x`` modulo ``MODULUS``, in place; division by a constant is faster than ``%``."""
    multiples = x // MODULUS
    multiples *= MODULUS
    x -= multiples
    return x


def root_powers(n: int, exponents: np.ndarray) -> np.ndarray:
    """Powers of the ``n``-th root of unity for an array of exponents from 0 to ``n - 1``."""
    powers, base, bits = np.ones(exponents.shape, np.int64), pow(GENERATOR, (MODULUS - 1) // n, MODULUS), exponents.copy()
    while bits.any():
        powers = np.where(bits & 1, powers * base % MODULUS, powers)
        base, bits = base * base % MODULUS, bits >> 1
    return powers


@lru_cache(maxsize=64)
def _matrix(n: int, sign: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transform matrix as doubles: whole, and its high and low 16 bits."""
    k = np.arange(n)
    matrix = root_powers(n, sign * np.outer(k, k) % n)
    return tuple(part.astype(np.float64) for part in (matrix, matrix >> 16, matrix & 0xFFFF))


@lru_cache(maxsize=64)
def _twiddles(n: int, sign: int) -> np.ndarray:
    return root_powers(n, sign * np.outer(np.arange(STEP), np.arange(n // STEP)) % n)


def transform(x: np.ndarray, sign: int = 1, row_sum: int = MODULUS * STEP) -> np.ndarray:
    """The transform of each row of ``x``, whose length is a power of two.

    ``sign=-1`` gives the inverse without its division by the length.  Rows whose
    values add up to ``row_sum`` at most may need only one product.
    """
    rows, n = x.shape
    if n <= STEP:
        whole, high, low = _matrix(n, sign)
        x = x.astype(np.float64)
        if row_sum * MODULUS < 2**53:
            return reduce((x @ whole).astype(np.int64))
        return reduce((reduce((x @ high).astype(np.int64)) << 16) + (x @ low).astype(np.int64))
    rest = n // STEP
    columns = x.reshape(rows, STEP, rest).transpose(0, 2, 1).reshape(-1, STEP)
    inner = transform(columns, sign).reshape(rows, rest, STEP).transpose(0, 2, 1)
    inner = reduce(inner * _twiddles(n, sign)).reshape(-1, rest)
    return transform(inner, sign).reshape(rows, STEP, rest).transpose(0, 2, 1).reshape(rows, n)
