"""Vectorized word tokenization that avoids creating a Python object per word.

A word is a lowercased run of letters, digits and combining marks. Each Chinese or Japanese character is a
separate word. Runs longer than `MAX_WORD_LENGTH` bytes are split into several words rather than truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardfold.llm.arrays import get_string_buffers, mix64, ragged_indices

MAX_WORD_LENGTH = 32

_CJK_CHAR_OR_SEPARATOR = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"
_IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word `w` is the `lengths[w]` bytes starting at `data[starts[w]]`. Text `t` spans words `bounds[t]:bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts.cast(pa.string())), _CJK_CHAR_OR_SEPARATOR, r" \1 "
        )
        content, text_offsets = get_string_buffers(
            pc.binary_join_element_wise(normalized, "", " ")
        )
        # The padding lets `hashes` read eight bytes at any position.
        data = content.tobytes() + bytes(8)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(_IS_WORD_BYTE), bool), prepend=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        if lengths.max(initial=0) > MAX_WORD_LENGTH:
            run_index, chunk_index = ragged_indices(-(-lengths // MAX_WORD_LENGTH))
            offsets = chunk_index * MAX_WORD_LENGTH
            starts = starts[run_index] + offsets
            lengths = np.minimum(lengths[run_index] - offsets, MAX_WORD_LENGTH)
        return cls(data, starts, lengths, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 8)]
        )
        for offset in range(8, MAX_WORD_LENGTH, 8):
            active = np.flatnonzero(self.lengths > offset)
            chunks = (
                uint64_view[self.starts[active] + offset]
                & _LOW_BYTES[np.minimum(self.lengths[active] - offset, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunks)
        return hashes

    def phrases(
        self, start_indices: np.ndarray, ngram_size: int
    ) -> set[tuple[bytes, ...]]:
        """Return the distinct word n-grams starting at the given word indices, as tuples of bytes."""
        return set(
            zip(*(self._spell(start_indices + offset) for offset in range(ngram_size)))
        )

    def _spell(self, word_indices: np.ndarray) -> list[bytes]:
        spans = zip(
            self.starts[word_indices].tolist(), self.lengths[word_indices].tolist()
        )
        return [self.data[start : start + length] for start, length in spans]
