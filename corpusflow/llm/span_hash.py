"""64-bit hashes of many spans of one byte string at once."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BYTES = np.random.default_rng(20120108).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    """``base ** i`` for ``i`` below ``size``, kept by the worker for the next call."""
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(1 << max(16, size.bit_length()), base, np.uint64)
        steps[0] = 1
        table = _powers[name] = np.multiply.accumulate(steps)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes of spans of ``data``; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTES[codes] * _power_table("up", _ODD, len(codes)), out=self.sums[1:])
        self.down = _power_table("down", _ODD_INVERSE, len(codes) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position that has as many."""
        n = len(self.sums) - length  # as many places as there are spans
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])
