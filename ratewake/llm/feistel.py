"""A keyed permutation over an arbitrary integer range (Black and Rogaway, 2002)."""

import hmac
from collections.abc import Callable
from dataclasses import dataclass

_PASSES = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A balanced Feistel network keyed by ``key``. Set ``inverse`` to decrypt."""

    key: bytes
    inverse: bool = False

    def permute(
        self,
        value: int,
        size: int,
        domain: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Map ``value`` through a per-``domain`` permutation of the valid integers below ``size``.

        The network permutes a range whose size is a power of four, so cycle walking reapplies it
        until the result is in range and valid. At worst, this ends when the cycle returns to ``value``.
        """
        half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:
            value = self._network(value, half_bits, f"{domain}/{size}")
            if value < size and is_valid(value):
                return value

    def _network(self, value: int, half_bits: int, tweak: str) -> int:
        def round_function(round_index: int, half: int) -> int:
            digest = hmac.digest(
                self.key, f"{tweak}/{round_index}/{half}".encode(), "sha512"
            )
            return int.from_bytes(digest) % (1 << half_bits)

        left, right = divmod(value, 1 << half_bits)
        if self.inverse:
            for round_index in reversed(range(_PASSES)):
                left, right = right ^ round_function(round_index, left), left
        else:
            for round_index in range(_PASSES):
                left, right = right, left ^ round_function(round_index, right)
        return left << half_bits | right
