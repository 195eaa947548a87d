"""Tests for word vector serialization between processes."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from shardfold.llm.word_vectors import WordVectors


@pytest.mark.parametrize("trained", [0, 1000, 2**18])
def test_pickle_omits_untrained_ngram_vectors_and_round_trips(trained):
    rng = np.random.default_rng(trained)
    vectors = WordVectors.initial(np.arange(5, dtype=np.uint64), 8)
    vectors.of_words[:] = rng.normal(size=vectors.of_words.shape)
    buckets = rng.choice(len(vectors.of_grams), trained, replace=False)
    vectors.of_grams[buckets, buckets % 8] = rng.normal(size=trained)

    serialized = pickle.dumps(vectors)
    assert len(serialized) < 2000 + 33 * trained + len(vectors.of_grams) // 8
    deserialized = pickle.loads(serialized)
    for name, expected in vars(vectors).items():
        np.testing.assert_array_equal(
            getattr(deserialized, name), expected, strict=True
        )
