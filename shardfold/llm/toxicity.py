"""Toxicity scoring using a bidirectional GRU with attention pooling over word and character embeddings.

Each text is split into overlapping word windows and takes the maximum window score, so a single abusive
passage is detected in a document of any length. Labels are only available per document, so training samples
windows at random in the first epoch and then favours the highest-scoring windows of each text.

The network is trained with NumPy in a single task on a bounded sample. The model, whose size is bounded by
its vocabulary, is then broadcast. Scoring is a single scan without a shuffle.

Texts that are null, empty or have no words score 0. Each row gets one score, identical texts score the same, and
empty input produces an empty result. Unless both classes are labelled, every text with words scores 0.5 and none
is filtered out. Scores depend only on `text`, and other columns may have any name.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.llm.arrays import sigmoid, ragged_indices, text_batch_slices
from shardfold.llm.corpus import sanitize_text
from shardfold.llm.gru import PADDING, Adam, AttentiveGru, SparseAdagrad
from shardfold.llm.training import labelled_sample
from shardfold.llm.word_vectors import Lexicon, WordVectors, log_likelihood_ratio
from shardfold.llm.workers import ship_package
from shardfold.runtime import literal_table
from shardfold.sources.workspace import materialize

THRESHOLD = 0.7
WINDOW_WORDS = 48
WINDOW_STRIDE = 36

_MAX_BATCH_TEXT_BYTES = 2 * 2**20
_WINDOW_BATCH_SIZE = 384
_SAMPLE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "label": pa.int32(), "text": pa.string()}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for the toxicity model.

    Each class is capped at `per_class` untruncated texts and `bytes_per_class` bytes.

    Only words and character n-grams whose association with the label is at least `least_association` get an
    embedding. Training revisits the sample many times, so the network would otherwise overfit to benign words.
    """

    per_class: int = 2000
    bytes_per_class: int = 12 * 2**20
    vocabulary: int = 50_000
    least_association: float = 15.0
    vector_size: int = 8
    state_size: int = 12
    passes: int = 4
    steps_per_pass: int = 100
    batch_windows: int = 96
    network_rate: float = 0.01
    word_rate: float = 0.1
    gram_rate: float = 0.03
    word_dropout: float = 0.2
    seed: int = 1


@dataclass(frozen=True)
class ToxicityModel:
    vectors: WordVectors
    network: AttentiveGru

    def score(self, texts: pa.Array) -> np.ndarray:
        windows = _Windows(Lexicon.of(texts))
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            windows.texts,
            sigmoid(self.window_log_odds(windows).astype(np.float64)),
        )
        return scores

    def window_log_odds(self, windows: _Windows) -> np.ndarray:
        lexicon = windows.lexicon
        log_odds = np.empty(len(windows.texts), np.float32)
        word_ids = lexicon.longest_first(np.arange(len(lexicon.hashes)))
        embeddings = self.vectors.look_up(
            self.vectors.word_rows(lexicon.hashes[word_ids]), lexicon.grams(word_ids)
        )
        row_indices = _word_row_indices(word_ids, lexicon)
        for start in range(0, len(log_odds), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            log_odds[batch_slice] = self.network.log_odds(
                embeddings, row_indices[windows.words(batch_slice)]
            )
        return log_odds


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a bounded sample of labelled documents, excluding the holdout set and deduplicating by text."""
    ship_package(docs.sparkSession)
    labelled_df = labelled_sample(docs, labels, label, training.per_class)
    deduplicated_df = labelled_df.groupBy("text").agg(
        F.max("label").alias("label"), F.min("doc_id").alias("doc_id")
    )
    sample_df = materialize(deduplicated_df, "sample")
    remaining_bytes = dict.fromkeys((0, 1), training.bytes_per_class)
    selected_ids = []
    sizes_df = sample_df.select(
        F.xxhash64("doc_id"), "doc_id", "label", F.octet_length("text")
    )
    for _, doc_id, class_label, num_bytes in sorted(sizes_df.collect()):
        if num_bytes <= remaining_bytes[class_label]:
            remaining_bytes[class_label] -= num_bytes
            selected_ids.append((doc_id,))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(
            (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
        ).sort_by("doc_id")
        model = fit_toxicity(
            table["text"].combine_chunks(), table["label"].to_numpy(), training
        )
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    train_df = sample_df.join(
        F.broadcast(literal_table(docs.sparkSession, selected_ids, "doc_id bigint")),
        "doc_id",
    )
    model_rows = (
        train_df.select(*_SAMPLE_SCHEMA.names)
        .coalesce(1)
        .mapInArrow(fit_partition, "model binary")
        .collect()
    )
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit_toxicity(pa.array([], pa.string()), np.zeros(0, int))
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a column expression that scores the toxicity of `text` from 0 to 1."""
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for batch_slice in text_batch_slices(texts, _MAX_BATCH_TEXT_BYTES):
            scores[batch_slice] = broadcast_model.value.score(texts[batch_slice])
        return pa.array(scores)

    return toxicity(sanitize_text())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    windows = _Windows(Lexicon.of(texts))
    trainer = _Trainer(windows, labels, training)
    if len(np.unique(labels[windows.texts])) < 2:
        trainer.model.network.heads[:] = 0
        return trainer.model
    for epoch in range(training.passes):
        log_odds = (
            trainer.model.window_log_odds(windows)
            if epoch
            else np.zeros(len(windows.texts))
        )
        trainer.run_pass(log_odds, pace=1 - epoch / training.passes)
    return trainer.model


class _Windows:
    """Sliding windows over texts. The last window is aligned to the end of its text, so only short texts are padded."""

    def __init__(self, lexicon: Lexicon) -> None:
        text_lengths = np.diff(lexicon.bounds)
        max_starts = np.maximum(text_lengths - WINDOW_WORDS, 0)
        self.lexicon = lexicon
        self.texts, window_indices = ragged_indices(
            -(-max_starts // WINDOW_STRIDE) + (text_lengths > 0)
        )
        self._starts = lexicon.bounds[self.texts] + np.minimum(
            window_indices * WINDOW_STRIDE, max_starts[self.texts]
        )
        self._sizes = text_lengths[self.texts]

    def words(self, window_indices: slice | np.ndarray) -> np.ndarray:
        """Return the word id at each position of the selected windows, or -1 past the end of the text."""
        positions = np.arange(WINDOW_WORDS)[:, None]
        word_ids = self.lexicon.sequence.take(
            self._starts[window_indices] + positions, mode="clip"
        )
        return np.where(positions < self._sizes[window_indices], word_ids, -1)


class _Trainer:
    def __init__(
        self, windows: _Windows, labels: np.ndarray, training: TrainingConfig
    ) -> None:
        self._windows = windows
        self._labels = labels[windows.texts].astype(np.int8)
        self._training = training
        self._random = np.random.default_rng(training.seed)
        lexicon = windows.lexicon
        word_counts = windows.lexicon.word_counts(labels)
        llr_scores = log_likelihood_ratio(word_counts)
        top_word_ids = np.argsort(-llr_scores, kind="stable")[: training.vocabulary]
        vocabulary = lexicon.hashes[
            top_word_ids[llr_scores[top_word_ids] >= training.least_association]
        ]
        self._is_telling_gram = (
            log_likelihood_ratio(lexicon.gram_counts(word_counts))
            >= training.least_association
        )
        vectors = WordVectors.initial(vocabulary, training.vector_size)
        network = AttentiveGru.initial(
            2 * training.vector_size, training.state_size, self._random
        )
        self.model = ToxicityModel(vectors, network)
        self._word_rows = vectors.word_rows(lexicon.hashes)
        self._network_optimiser = Adam(vars(network))
        self._word_optimiser = SparseAdagrad(vectors.of_words, training.word_rate)
        self._gram_optimiser = SparseAdagrad(vectors.of_grams, training.gram_rate)

    def run_pass(self, log_odds: np.ndarray, pace: float) -> None:
        """Train one epoch with balanced classes, sampling texts uniformly and their windows in proportion to odds."""
        text_indices = self._windows.texts
        training = self._training
        sample_probs = np.exp(log_odds.astype(np.float64))
        sample_probs /= np.bincount(text_indices, sample_probs)[text_indices]
        sample_probs /= 2 * np.bincount(self._labels, sample_probs)[self._labels]
        for batch in self._random.choice(
            len(sample_probs),
            (training.steps_per_pass, training.batch_windows),
            p=sample_probs,
        ):
            self._step(batch, pace)

    def _step(self, batch: np.ndarray, pace: float) -> None:
        lexicon = self._windows.lexicon
        vectors = self.model.vectors
        network = self.model.network
        window_word_ids = self._windows.words(batch)
        word_ids = lexicon.longest_first(
            np.unique(window_word_ids[window_word_ids >= 0])
        )
        # Word dropout forces the network to also learn from the character n-grams of in-vocabulary words.
        is_dropped = self._random.random(len(word_ids)) < self._training.word_dropout
        word_rows = np.where(
            is_dropped, len(vectors.vocabulary), self._word_rows[word_ids]
        )
        ngrams = list(lexicon.grams(word_ids))
        inputs = vectors.look_up(word_rows, ngrams)
        row_indices = _word_row_indices(word_ids, lexicon)[window_word_ids]

        d_network, d_inputs = network.gradients(
            inputs, row_indices, self._labels[batch]
        )
        d_words, d_ngrams = np.hsplit(np.delete(d_inputs, PADDING, axis=0), 2)
        self._network_optimiser.step(d_network, pace * self._training.network_rate)
        self._word_optimiser.step(word_rows, d_words)
        buckets = np.concatenate(ngrams)
        word_indices = np.concatenate([np.arange(len(ngram)) for ngram in ngrams])
        is_informative = self._is_telling_gram[buckets]
        self._gram_optimiser.step(
            buckets[is_informative], d_ngrams[word_indices[is_informative]]
        )


def _word_row_indices(word_ids: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Map each of the distinct `word_ids` to its embedding row, and -1 to the padding row."""
    row_indices = np.full(len(lexicon.hashes) + 1, PADDING, np.int32)
    row_indices[word_ids] = np.arange(1, len(word_ids) + 1)
    return row_indices
