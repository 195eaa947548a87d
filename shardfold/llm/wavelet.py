"""Wavelet matrix: a self-indexed sequence of ids.

Each id is encoded as its index in the sorted alphabet. Plane 0 holds the most significant bit of every code.
The codes are then stably partitioned, zeros first, and plane 1 holds their next bit, and so on. Queries
map a position down through the planes with rank, or back up with select, in one step per plane.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shardfold.llm.arrays import sizes_to_offsets

BLOCK_BITS = 512

_WORD_STARTS = np.arange(0, BLOCK_BITS, 64)
_LOW_BITS = np.array([2**count - 1 for count in range(65)], np.uint64)
_POSITION_BATCH_SIZE = 2**16


class BitPlane:
    """A packed bit vector with rank and select. The rank directory has one count per block and is built lazily."""

    def __init__(self, packed: bytes, length: int) -> None:
        self.packed, self.length = packed, length
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, len(_WORD_STARTS))

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        padded_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(padded_bytes, b"\0"),
            len(bits),
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        masked_words = (
            self._blocks[block]
            & _LOW_BITS[np.clip(bit_offset[:, None] - _WORD_STARTS, 0, 64)]
        )
        return self._ones_before[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * BLOCK_BITS - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        word_index, ranks = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block]
        )
        target_words = words[np.arange(len(words)), word_index]
        bit_offset, _ = _locate_ranks(
            np.unpackbits(target_words.view(np.uint8), bitorder="little").reshape(
                -1, 64
            ),
            ranks,
        )
        return block * BLOCK_BITS + word_index * 64 + bit_offset


@dataclass(frozen=True)
class WaveletMatrix:
    alphabet: np.ndarray
    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        is_present = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_present).astype(np.uint32)
        codes = (
            (np.cumsum(is_present) - 1)
            .astype(np.min_scalar_type(len(alphabet)))
            .take(ids)
        )
        planes = []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            if shift:
                codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, tuple(planes))

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each plane's permutation. This is much faster than accessing every position."""
        codes = self.planes[-1].unpack().astype(np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes[:-1]), 1):
            bits = plane.unpack()
            reordered = codes
            codes = np.empty_like(codes)
            zero_positions = np.flatnonzero(~bits)
            codes[zero_positions] = reordered[: len(zero_positions)]
            codes[np.flatnonzero(bits)] = reordered[len(zero_positions) :] | (
                1 << shift
            )
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ranks = plane.rank(positions)
            codes = 2 * codes + bits
            positions = np.where(bits, plane.zeros + ranks, positions - ranks)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of `token` in the range [start, stop)."""
        return len(self._descend(token, start, len(self) if stop is None else stop))

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of `token` in ascending order."""
        leaf_range = self._descend(token, 0, len(self))
        all_positions = np.arange(leaf_range.start, leaf_range.stop)
        for start in range(0, len(all_positions), _POSITION_BATCH_SIZE):
            positions = all_positions[start : start + _POSITION_BATCH_SIZE]
            for plane, bit in reversed(self._path(token)):
                positions[:] = plane.select(bit, positions - bit * plane.zeros)
        return all_positions

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = int(np.searchsorted(self.alphabet, token))
        return list(zip(self.planes, map(int, f"{code:0{len(self.planes)}b}")))

    def _descend(self, token: int, start: int, stop: int) -> range:
        """Map the occurrences of `token` in [start, stop) to their contiguous range after the last plane."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.array([start, stop])
        for plane, bit in self._path(token):
            bounds = (
                plane.zeros + plane.rank(bounds) if bit else bounds - plane.rank(bounds)
            )
        return range(*bounds)


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `counts`, return the column containing the given rank and the rank within that column."""
    is_before_target = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before_target.sum(axis=1), ranks - (counts * is_before_target).sum(
        axis=1, dtype=np.int64
    )
