"""Tokenise text with a `tokenizers` file, caching results so that each distinct word is encoded only once.

A byte-level BPE never merges across a boundary where whitespace follows a non-whitespace character. Texts
are split at these boundaries into chunks, usually a space and a word, and each worker caches the token ids
per chunk. This gives the same result as encoding each full text and is several times faster. Texts are
encoded unsplit if splitting is not known to be safe for the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from shardfold.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
    text_batch_slices,
)

# Token id columns are stored as binary, with four bytes per id.
ID_TYPE = np.dtype("<u4")

_TEXT_BATCH_BYTES = 4 * 2**20
_TOKENIZER_BATCH_BYTES = 2**14
_CHUNKS_JOINED = 32
_REMEMBERED_BYTES = 64 * 2**20
_ID_LIST_ARROW_TYPE = pa.list_(pa.uint32())
# Every non-ASCII whitespace character has one of these as its second-to-last byte in UTF-8.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xA0, 0xC2))


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class EncodedDocuments:
    """A tokenised batch. Document `doc_ids[i]` has tokens `ids[bounds[i]:bounds[i + 1]]`, including the end token."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def split(self, count: int) -> tuple[EncodedDocuments, EncodedDocuments]:
        """Split the batch into the first `count` documents and the remainder."""
        split_offset = self.bounds[count]
        head = EncodedDocuments(
            self.doc_ids[:count], self.ids[:split_offset], self.bounds[: count + 1]
        )
        return head, EncodedDocuments(
            self.doc_ids[count:],
            self.ids[split_offset:],
            self.bounds[count:] - split_offset,
        )


def encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int
) -> Iterator[EncodedDocuments]:
    """Encode a task's batches of `doc_id` and `text` in order. `tokenizer_file` must be readable on every executor."""
    encoder = _get_encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)
    for batch in batches:
        for batch_slice in text_batch_slices(batch["text"], _TEXT_BATCH_BYTES):
            # Copy the doc ids so that a reference to them doesn't keep the batch's texts in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][batch_slice]])
            yield EncodedDocuments(
                doc_ids, *encoder.encode(batch["text"][batch_slice], end_id)
            )
        # Workers are reused across jobs, and Arrow's pool would otherwise retain the freed hash tables' memory.
        pa.default_memory_pool().release_unused()


class ChunkEncoder:
    """Caching encoder that applies no special tokens, truncation or padding. The cache is cleared when full."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._may_cut = _is_plain_byte_level_bpe(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        data, text_offsets = get_string_buffers(texts)
        is_boundary = (
            _whitespace_start_mask(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        id_lists, list_indices = self._look_up(chunks.dictionary)

        text_chunk_offsets = np.searchsorted(chunk_offsets, text_offsets)
        list_indices = np.insert(
            list_indices[chunks.indices.to_numpy()],
            text_chunk_offsets[1:],
            len(id_lists),
        )
        encoded = pa.concat_arrays(
            [id_lists, pa.array([[end_id]], _ID_LIST_ARROW_TYPE)]
        ).take(list_indices)
        token_offsets = encoded.offsets.to_numpy()[
            text_chunk_offsets + np.arange(len(text_chunk_offsets))
        ]
        return encoded.values.to_numpy().astype(
            ID_TYPE, copy=False
        ), token_offsets.astype(np.int64)

    def _look_up(self, chunks: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return token id lists for distinct chunks and each chunk's index into them, encoding any cache misses."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Build the hash table from the current chunks and probe it with the much larger cache.
        match_indices = pc.index_in(self._known["chunk"], value_set=chunks)
        cache_hits = match_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(chunks)), cache_hits)
        new_entries = pa.table(
            {
                "chunk": chunks.take(cache_misses),
                "ids": self._encode_new(chunks.take(cache_misses)),
            }
        )
        id_lists = pa.concat_arrays(
            [
                *self._known["ids"].filter(match_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if self._may_cut and new_entries.num_rows:
            self._known = pa.concat_tables([self._known, new_entries])
        list_indices = np.empty(len(chunks), np.int32)
        list_indices[np.concatenate([cache_hits, cache_misses])] = np.arange(
            len(chunks)
        )
        return id_lists, list_indices

    def _encode_new(self, chunks: pa.Array) -> pa.ListArray:
        """Encode uncached chunks, concatenating them at safe split points to amortise the per-text overhead."""
        if not self._may_cut:
            return self._ask_library(chunks)
        data, byte_offsets = get_string_buffers(chunks)
        keep_boundary = ~_whitespace_start_mask(data)[byte_offsets]
        keep_boundary[::_CHUNKS_JOINED] = True
        ids = self._ask_library(
            to_binary_array(data, byte_offsets[keep_boundary])
        ).flatten()
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids.to_numpy()]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], _ID_LIST_ARROW_TYPE)]
        for batch_slice in text_batch_slices(texts, _TOKENIZER_BATCH_BYTES):
            strings = (
                texts[batch_slice]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_ARROW_TYPE)
            )
        return pa.concat_arrays(id_batches)

    def _forget(self) -> None:
        self._known = pa.schema(
            {"chunk": pa.binary(), "ids": _ID_LIST_ARROW_TYPE}
        ).empty_table()


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str, modified: int) -> ChunkEncoder:
    """Return the worker's cached encoder for this file and modification time.

    Tokenizer parallelism is disabled by default because Spark already runs a task on every core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkEncoder(Tokenizer.from_file(tokenizer_file))


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose tokens represent exactly the input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(symbol) is not None
            for symbol in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or any(map(str.isspace, token.content))
            for token in added_tokens
        )
    )


def _whitespace_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces and line feeds that follow a visible character."""
    mask = np.zeros(len(data) + 1, bool)
    mask[2:-1] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(mask[2:-1] & (data[1:-1] > 0x7F))
    mask[after_multibyte[_IS_UNICODE_SPACE_BYTE[data[after_multibyte]]] + 2] = False
    return mask
