"""Vectorised 64-bit hashes of spans in an array of characters or bytes."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Hashes spans that depend on their content alone, not on their place in the array."""

    def __init__(self) -> None:
        self.factors, self.inverses = _powers(_FACTOR, 1 << 16), _powers(_INVERSE, 1 << 16)

    def __call__(self, symbols: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        n = len(symbols) + 1
        factors, inverses = self.factors, self.inverses
        if n > len(factors):
            factors, inverses = _powers(_FACTOR, n), _powers(_INVERSE, n)
            if n < 1 << 22:
                self.factors, self.inverses = factors, inverses
        terms = (symbols.astype(np.uint64) + np.uint64(0x632BE59B)) * np.uint64(0xD6E8FEB86659FD93)
        terms ^= terms >> np.uint64(32)
        terms *= factors[:n - 1]
        total = np.zeros(n, np.uint64)
        np.cumsum(terms, out=total[1:])
        return mix((total[begins + sizes] - total[begins]) * inverses[begins] + sizes.astype(np.uint64))
