"""Input embeddings for the network: a word embedding concatenated with a subword embedding.

The subword embedding is the sum of hashed embeddings for every prefix and byte 4-gram of the word. It lets
the network recognise out-of-vocabulary inflections and misspellings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardfold.llm.gru import PADDING
from shardfold.llm.words import Words

_GRAM_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Lexicon:
    """Texts dictionary-encoded as word indices, so that each distinct word is embedded only once.

    Text `t` is `sequence[bounds[t]:bounds[t + 1]]`. The other fields describe the distinct words.
    """

    sequence: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lexicon:
        words = Words.of(texts)
        encoded = pa.array(words.hashes()).dictionary_encode()
        sequence = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        occurrence_indices = np.empty(len(hashes), np.int32)
        occurrence_indices[sequence] = np.arange(len(sequence), dtype=np.int32)
        data = np.frombuffer(words.data, np.uint8)
        lengths = words.lengths[occurrence_indices].astype(np.int8)
        return cls(
            sequence,
            words.bounds,
            hashes,
            data,
            words.starts[occurrence_indices],
            lengths,
        )

    def word_counts(self, labels: np.ndarray) -> np.ndarray:
        """Return the document frequency of each distinct word, with one row for label 0 and one for label 1."""
        counts = np.zeros((2, len(self.hashes)), np.int64)
        for label, (start, stop) in zip(labels, pairwise(self.bounds)):
            counts[label, np.unique(self.sequence[start:stop])] += 1
        return counts

    def gram_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Sum the word counts by n-gram bucket."""
        word_indices = self.longest_first(np.arange(len(self.hashes)))
        counts = np.zeros((2, 2**_GRAM_BITS), np.int64)
        for buckets in self.grams(word_indices):
            for label in (0, 1):
                np.add.at(
                    counts[label],
                    buckets,
                    word_counts[label, word_indices[: len(buckets)]],
                )
        return counts

    def longest_first(self, word_indices: np.ndarray) -> np.ndarray:
        return word_indices[np.argsort(-self.lengths[word_indices], kind="stable")]

    def grams(self, sorted_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the prefix buckets and the 4-gram buckets for each byte position.

        `sorted_indices` must be in descending word length. Each array covers the words that reach that position.
        """
        starts = self.starts[sorted_indices]
        lengths = self.lengths[sorted_indices]
        prefix_hash = np.ones(len(starts), np.uint32)
        four_gram = np.zeros(len(starts), np.uint32)
        for position, count in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            byte = self.data[position:].take(starts[:count])
            prefix_hash = (prefix_hash[:count] ^ byte) * _HASH_MULTIPLIER
            four_gram = (four_gram[:count] << 8) | byte
            yield prefix_hash >> (32 - _GRAM_BITS)
            yield (~four_gram * _HASH_MULTIPLIER) >> (32 - _GRAM_BITS)


@dataclass(frozen=True)
class WordVectors:
    """Embedding tables. `of_words` has one row per hash in `vocabulary`, plus a final out-of-vocabulary row."""

    vocabulary: np.ndarray
    of_words: np.ndarray
    of_grams: np.ndarray

    @classmethod
    def initial(cls, vocabulary: np.ndarray, embedding_dim: int) -> WordVectors:
        """Initialize all embeddings to zero, so that features unseen in training don't affect scores."""
        tables = (
            np.zeros((num_rows, embedding_dim), np.float32)
            for num_rows in (len(vocabulary) + 1, 2**_GRAM_BITS)
        )
        return cls(vocabulary, *tables)

    def __reduce__(self) -> tuple:
        """Pickle only trained n-gram embeddings. Most are untrained, so this saves megabytes per result and broadcast."""
        is_trained = self.of_grams.any(axis=1)
        return _from_trained, (
            self.vocabulary,
            self.of_words,
            np.packbits(is_trained),
            self.of_grams[is_trained],
        )

    def word_rows(self, hashes: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(hashes, value_set=pa.array(self.vocabulary))
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )

    def look_up(
        self, word_rows: np.ndarray, ngram_buckets: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Return the padding vector followed by the embeddings of the given words."""
        subword_vectors = np.zeros((len(word_rows), self.of_grams.shape[1]), np.float32)
        for buckets in ngram_buckets:
            subword_vectors[: len(buckets)] += self.of_grams.take(buckets, axis=0)
        return np.insert(
            np.hstack([self.of_words.take(word_rows, axis=0), subword_vectors]),
            PADDING,
            0,
            axis=0,
        )


def _from_trained(
    vocabulary: np.ndarray, of_words: np.ndarray, marks: np.ndarray, trained: np.ndarray
) -> WordVectors:
    """Rebuild pickled `WordVectors`. `marks` is a bitmask of the n-gram buckets whose embeddings are in `trained`."""
    ngram_vectors = np.zeros((2**_GRAM_BITS, trained.shape[1]), trained.dtype)
    ngram_vectors[np.unpackbits(marks).view(bool)] = trained
    return WordVectors(vocabulary, of_words, ngram_vectors)


def log_likelihood_ratio(counts: np.ndarray) -> np.ndarray:
    """Compute Dunning's log-likelihood ratio per column, measuring how significantly the two rows' counts differ."""
    expected = (
        counts.sum(axis=0) * counts.sum(axis=1, keepdims=True) / max(counts.sum(), 1)
    )
    ratio = np.divide(counts, expected, out=np.ones(counts.shape), where=counts > 0)
    return 2 * (counts * np.log(ratio)).sum(axis=0)
