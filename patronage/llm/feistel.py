"""Keyed permutations of arbitrary integer ranges, using a Feistel network with cycle-walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib
from collections.abc import Iterable

ROUNDS = 10


class Permutation:
    """A permutation of 0 .. size - 1 determined by a key and a tweak, computed without a lookup table."""

    def __init__(self, key: bytes, size: int, tweak: str = ""):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}:{size:x}:".encode()
        )

    def forward(self, value: int) -> int:
        """Apply the permutation to `value`."""
        return self._walk(value, range(ROUNDS))

    def backward(self, value: int) -> int:
        """Apply the inverse permutation to `value`."""
        return self._walk(value, range(ROUNDS)[::-1])

    def _walk(self, value: int, rounds: Iterable[int]) -> int:
        """Reapply the Feistel network until the result is in range. Takes at most four passes on average."""
        if not 0 <= value < self.size:
            raise ValueError(f"{value} is outside a permutation of {self.size} numbers")
        mask = (1 << self._half_bits) - 1
        half_bytes = (self._half_bits + 7) // 8
        while True:
            left = value >> self._half_bits
            right = value & mask
            for round_index in rounds:
                hasher = self._keyed.copy()
                hasher.update(
                    (right << 8 | round_index).to_bytes(half_bytes + 1, "little")
                )
                left, right = right, left ^ (
                    int.from_bytes(hasher.digest(half_bytes), "little") & mask
                )
            value = right << self._half_bits | left
            if value < self.size:
                return value
