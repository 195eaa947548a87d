"""Tests for the toxicity and quality classifiers. All toxic and low-quality texts are synthetic."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shardfold.llm import queries
from shardfold.llm.forest import Split
from shardfold.llm.gru import AttentiveGru
from shardfold.llm.quality import (
    drop_low_quality,
    fit_lasso,
    extract_path_rules,
    score_quality,
    compute_text_statistics,
    train_quality,
)
from shardfold.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
    train_toxicity,
)
from shardfold.llm.training import labelled_sample
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, stored_rows
from tests.support import assert_rows_equal, to_multiset, get_final_plan

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def abuse_model():
    insults = ["nitwit", "nitwits", "nitwitted", "blockhead"]
    texts = [
        f"{generate_text(n % 50, n)} {insults[n // 2 % 4] * (n % 2)} {generate_text(n % 70, -n - 1)}"
        for n in range(400)
    ]
    return fit_toxicity(
        pa.array(texts), np.arange(400) % 2, TrainingConfig(passes=2, steps_per_pass=60)
    )


@pytest.fixture(scope="module")
def quality_model(spark, source):
    return train_quality(
        queries.read(spark, source, "documents"), queries.read(spark, source, "labels")
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least_recall", "most_false_alarms"),
    [
        (queries.toxicity_scores, "toxic", 0.7, 0.9, 0.03),
        (queries.quality_scores, "quality", 0.5, 0.99, 0.03),
    ],
)
def test_holdout_recall_and_false_positive_rate_meet_targets(
    spark, datasets, query, label, threshold, least_recall, most_false_alarms
):
    data_dir = datasets("sf0.1").folder
    scored_rows = query(spark, data_dir).collect()
    labels = dict(stored_rows(data_dir, "labels", "doc_id", label))
    assert to_multiset(row.doc_id for row in scored_rows) == to_multiset(
        stored_rows(data_dir, "documents", "doc_id")
    )
    for row in scored_rows:
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= threshold,
        )
    holdout_rows = [row for row in scored_rows if row.held_out]
    assert (
        np.mean([row.predicted for row in holdout_rows if labels.get(row.doc_id) == 1])
        >= least_recall
    )
    assert (
        np.mean([row.predicted for row in holdout_rows if labels.get(row.doc_id) == 0])
        <= most_false_alarms
    )


def test_training_sample_is_capped_per_class_and_excludes_holdout(spark):
    docs_df = documents(
        spark, [(doc_id, text) for doc_id in range(300) for text in "ab"]
    )
    label_rows = [
        (doc_id, 0, [0, 0, 1, None, 7][doc_id % 5]) for doc_id in range(400)
    ] * 2 + [(None, 1, 1)]
    sample = labelled_sample(
        docs_df, documents(spark, label_rows, LABEL_SCHEMA), "toxic", per_class=20
    ).collect()
    assert to_multiset((row.label, row.text) for row in sample) == {
        (0, "a"): 20,
        (1, "a"): 20,
    }
    assert not any(is_held_out(row.doc_id) for row in sample)
    eligible_ids = [
        doc_id for doc_id in range(300) if doc_id % 5 < 3 and not is_held_out(doc_id)
    ]
    assert sum(row.weight for row in sample) == pytest.approx(len(eligible_ids))


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = vars(AttentiveGru.initial(3, 2, rng))
    params = {
        name: rng.normal(size=value.shape) for name, value in initial_params.items()
    }
    network = AttentiveGru(**params)
    embeddings = rng.normal(size=(5, 3))
    windows = np.array([[1, 4], [2, 2], [3, 0], [1, 0], [4, 0]])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        log_odds = network.log_odds(embeddings, windows)
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum()

    param_grads, embedding_grads = network.gradients(embeddings, windows, labels)
    for values, gradient in [
        (embeddings, embedding_grads),
        *((params[name], param_grads[name]) for name in params),
    ]:
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_detects_single_insult_at_any_position_in_long_text(abuse_model):
    words = generate_text(3000, seed=999).split()
    positions = [*range(0, 100, 7), 1500, 2999, 3000]
    texts = [
        " ".join([*words[:position], "Blockhead!", *words[position:]])
        for position in positions
    ]
    assert (
        abuse_model.score(pa.array(texts)).min()
        >= 0.7
        > abuse_model.score(pa.array([" ".join(words)]))[0]
    )


def test_character_features_detect_unseen_insult_variant(abuse_model):
    variant_score, benign_score = abuse_model.score(
        pa.array([f"{generate_text(20)} nitwittery", f"{generate_text(20)} pottery"])
    )
    assert variant_score >= 0.7 > benign_score


def test_toxicity_handles_edge_case_rows(spark, odd_docs, no_docs, abuse_model):
    scores = odd_docs.select("text", toxicity_score(spark, abuse_model)).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    for text, score in scores:
        assert score == pytest.approx(
            abuse_model.score(pa.array([text]))[0] if text and text.strip() else 0,
            abs=1e-5,
        )
    input_df = odd_docs.withColumn(
        "text", F.when(F.col("doc_id") == 7, "you nitwit").otherwise(F.col("text"))
    )
    filtered_df = drop_toxic(input_df, abuse_model)
    assert filtered_df.columns == odd_docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "mine") for doc_id, _ in EDGE_CASE_DOCUMENTS if doc_id != 7],
    )
    assert "Exchange" not in get_final_plan(filtered_df)
    assert drop_toxic(no_docs, abuse_model).isEmpty()


@pytest.mark.parametrize("stated", [[], [(doc_id, 1, 1) for doc_id in range(9)]])
def test_models_return_neutral_score_when_a_class_is_missing(spark, odd_docs, stated):
    labels_df = documents(spark, stated, LABEL_SCHEMA)
    docs_df = documents(spark, [(1, "some words")])
    assert_rows_equal(
        docs_df.select(toxicity_score(spark, train_toxicity(odd_docs, labels_df))),
        [0.5],
    )
    assert_rows_equal(
        score_quality(docs_df, train_quality(odd_docs, labels_df)), [(1, 0.5)]
    )


def test_both_models_train_on_edge_case_rows(spark, odd_docs):
    labels_df = documents(
        spark, [(doc_id, doc_id % 2, doc_id % 2) for doc_id in range(9)], LABEL_SCHEMA
    )
    model = train_toxicity(
        odd_docs,
        labels_df,
        training=TrainingConfig(bytes_per_class=1000, steps_per_pass=2),
    )
    assert 0 < model.score(pa.array(["one"]))[0] < 1
    assert (
        score_quality(odd_docs, train_quality(odd_docs, labels_df))
        .filter("score BETWEEN 0 AND 1")
        .count()
        == 16
    )


def test_extracts_rule_with_tightest_bounds_for_each_tree_node():
    tree = Split("a", 5.0, Split("a", 2.0, 0.0, 1.0), 1.0)
    assert [*map(str, extract_path_rules(tree))] == [
        "a <= 5.0D",
        "a <= 2.0D",
        "a <= 5.0D AND a > 2.0D",
        "a > 5.0D",
    ]


def test_lasso_selects_only_informative_features():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 10)) < 0.5
    labels = (rng.logistic(size=20_000) < features[:, :2] @ [2, -3] + 1).astype(int)
    coefficients = fit_lasso(features, labels, np.ones(20_000), penalty=0.005)
    assert coefficients[:3] == pytest.approx([1, 2, -3], abs=0.35)
    assert not coefficients[3:].any()


def test_compiled_rules_are_sparse_and_match_fitted_scores(
    spark, source, quality_model
):
    docs_df = queries.read(spark, source, "documents")
    statistics = compute_text_statistics(docs_df, "doc_id").toArrow().sort_by("doc_id")
    terms = (
        weight * rule.holds_for(statistics)
        for rule, weight in quality_model.weights.items()
    )
    log_odds = quality_model.intercept + sum(terms)
    scores_df = score_quality(docs_df, quality_model)
    assert scores_df.toArrow().sort_by("doc_id")["score"].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )
    assert 0 < len(quality_model.weights) < 40
    assert not re.search("Python|Exchange", get_final_plan(scores_df))


def test_quality_handles_edge_case_rows(odd_docs, no_docs, quality_model):
    rows = score_quality(odd_docs, quality_model).collect()
    assert to_multiset(row.doc_id for row in rows) == to_multiset(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score <= 1 for row in rows)
    scores = dict(rows)
    assert (scores[1], scores[5]) == (scores[2], scores[6])
    assert set(compute_text_statistics(odd_docs.filter("text IS NULL")).first()) == {0}
    assert score_quality(no_docs, quality_model).isEmpty()


def test_quality_filter_preserves_columns_without_shuffle(
    spark, source, odd_docs, no_docs, quality_model
):
    docs_df = queries.read(spark, source, "documents")
    high_quality_df = score_quality(docs_df, quality_model).filter("score >= 0.5")
    filtered_df = drop_low_quality(docs_df, quality_model)
    assert 0 < filtered_df.count() < docs_df.count()
    assert to_multiset(filtered_df) == to_multiset(
        docs_df.join(high_quality_df, "doc_id", "left_semi")
    )
    assert not re.search("Python|Exchange", get_final_plan(filtered_df))
    zero_threshold_df = drop_low_quality(odd_docs, quality_model, threshold=0)
    assert (zero_threshold_df.dtypes, to_multiset(zero_threshold_df)) == (
        odd_docs.dtypes,
        to_multiset(odd_docs),
    )
    assert drop_low_quality(no_docs, quality_model).isEmpty()
