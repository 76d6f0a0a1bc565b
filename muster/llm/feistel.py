"""A keyed permutation over an arbitrary integer range (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher that maps values one-to-one, with no fixed points.

    A Feistel network defines a secret cyclic order of the values. Each value encrypts to the one
    ``shift`` positions ahead, so negating the shift decrypts it.
    """

    key: bytes = field(repr=False)
    shift: int = 1

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Encrypt ``value`` in ``range(domain_size)``. Each ``tweak`` has its own permutation."""
        context = f"{domain_size}:{len(tweak)}:{tweak}".encode()
        seed = hashlib.sha256(self.key).digest() + hashlib.sha256(context).digest()
        rank = _cycle_walk(value, domain_size, seed, backwards=False)
        return _cycle_walk(
            (rank + self.shift) % domain_size, domain_size, seed, backwards=True
        )

    def choices(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Encrypt ``symbols``, one from each of ``alphabets``, as a single mixed-radix number."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        encrypted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            encrypted.append(alphabet[index])
        return encrypted[::-1]


def _cycle_walk(value: int, domain_size: int, seed: bytes, backwards: bool) -> int:
    """Apply the Feistel network repeatedly until the result is below ``domain_size``.

    The network operates on ``domain_size`` rounded up to a perfect square.
    """
    modulus = math.isqrt(domain_size - 1) + 1

    def round_function(round_index: int, half: int) -> int:
        stream = hashlib.shake_256(seed + f"{round_index}:{half}".encode())
        return int.from_bytes(stream.digest(modulus.bit_length() // 8 + 16), "big")

    while True:
        left, right = divmod(value, modulus)
        if backwards:
            for round_index in reversed(range(_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        value = left * modulus + right
        if value < domain_size:
            return value
