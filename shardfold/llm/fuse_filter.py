"""A 3-wise binary fuse filter (Graf and Lemire, 2022) for a static set of 64-bit keys.

Each key maps to one cell in each of three consecutive segments, and the cells are assigned so that those
three XOR to the key's fingerprint. There are no false negatives, and the false positive rate is 1/256.
A large filter uses about nine bits per key.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass
from itertools import count

import numpy as np

from shardfold.llm.arrays import mix64

_HEADER = struct.Struct("<QQ")


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Use the paper's segment length and size factor, so construction succeeds for nearly every seed.
        segment_length = min(2 ** int(math.log(size, 3.33) + 2.25), 2**18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(3, math.ceil(capacity / segment_length))
        attempts = (
            cls(seed, segment_length, np.zeros(num_segments * segment_length, np.uint8))
            for seed in count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices]) == fingerprints

    def to_bytes(self) -> bytes:
        return _HEADER.pack(self.seed, self.segment_length) + self.cells.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        return cls(
            *_HEADER.unpack_from(data),
            np.frombuffer(data, np.uint8, offset=_HEADER.size),
        )

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell indices, with shape (3, len(keys)), and their fingerprints."""
        hashes = mix64(keys.astype(np.uint64) + np.uint64(self.seed))
        secondary_hashes = mix64(hashes)
        length = self.segment_length
        first = ((hashes >> 32) * (len(self.cells) - 2 * length)) >> 32
        second = (first + length) ^ (secondary_hashes & (length - 1))
        third = (first + 2 * length) ^ ((secondary_hashes >> 32) & (length - 1))
        return np.stack([first, second, third]).astype(np.int64), hashes.astype(
            np.uint8
        )

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells in rounds, then assign those cells in reverse order. Return False on failure."""
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        # When a cell has one key left, this sum is that key's index.
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(
            key_index_sums, cell_indices.ravel(), np.tile(np.arange(len(keys)), 3)
        )
        rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            rounds.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_cells in reversed(rounds):
            self.cells[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[cell_indices[:, peeled]]
            )
        return True
