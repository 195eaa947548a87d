"""Keyed, format-preserving permutations of integer ranges and fixed-format strings.

Implements a balanced Feistel network with keyed BLAKE2b as the round function. The network permutes integers
of an even bit length. An output outside the target domain is permuted again until it falls inside (cycle
walking; Black and Rogaway, 2002), which yields a permutation of exactly that domain.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from hashlib import blake2b

_ROUNDS = 10


class FeistelCipher:
    """Format-preserving cipher. `inverse` decrypts with the same key; each `tweak` selects an independent permutation."""

    def __init__(self, key: bytes, inverse: bool = False) -> None:
        if not key:
            raise ValueError("the key is empty")
        self._key = blake2b(key).digest()
        self._inverse = inverse

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer within [0, `domain_size`). Supports domains of up to 1024 bits."""
        if not 0 <= value < domain_size <= 2**1024:
            raise ValueError("the value is outside its range")
        half_bits = max(4, ((domain_size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        base_hasher = blake2b(f"{tweak}/{domain_size}/".encode(), key=self._key)
        while True:
            halves = [value >> half_bits, value & mask]
            for round_index in (
                reversed(range(_ROUNDS)) if self._inverse else range(_ROUNDS)
            ):
                hasher = base_hasher.copy()
                hasher.update(b"%d/%x" % (round_index, halves[1 - round_index % 2]))
                halves[round_index % 2] ^= int.from_bytes(hasher.digest()) & mask
            if (value := halves[0] << half_bits | halves[1]) < domain_size:
                return value

    def symbols(
        self,
        values: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        is_valid: Callable[[list], bool] | None = None,
    ) -> list:
        """Permute within the sequences accepted by `is_valid`, with one alphabet per position. `values` must be valid."""
        domain_size = math.prod(map(len, alphabets))
        rank = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(value)
        while True:
            rank = quotient = self.number(rank, domain_size, tweak)
            permuted = []
            for alphabet in reversed(alphabets):
                quotient, symbol_index = divmod(quotient, len(alphabet))
                permuted.insert(0, alphabet[symbol_index])
            if is_valid is None or is_valid(permuted):
                return permuted
