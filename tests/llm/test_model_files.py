"""Tests for saving and loading models. All texts, rules and trees are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shardfold.llm.forest import Split
from shardfold.llm.model_files import load_model, save_model
from shardfold.llm.quality import Rule, RuleEnsemble
from shardfold.llm.secret_scan import SecretModel
from shardfold.llm.toxicity import TrainingConfig, fit_toxicity
from tests.llm.corpora import generate_text

SHORT = Rule((("words", "<=", 1 / 3),))
MIDDLING = Rule((("words", ">", 9.5), ("words", "<=", 1e9)))
MODELS = [
    RuleEnsemble(0.0, {}),
    RuleEnsemble(-0.1, {MIDDLING: 2 / 3, SHORT: -1e-9}),
    SecretModel(
        ("token", "clé"),
        (0.5, Split("length", 7.5, 0.0, Split("repeats", 0.1, 1.0, 1 / 7))),
    ),
]


@pytest.mark.parametrize("model", MODELS)
def test_rules_and_trees_round_trip_exactly_and_in_order(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path / "a model.npz"))
    assert repr(load_model(spark, str(tmp_path / "a model.npz"))) == repr(model)


def test_reloaded_toxicity_model_returns_identical_scores(spark, tmp_path):
    texts = pa.array(
        [f"{generate_text(9, n)} {'nitwit' * (n % 2)}" for n in range(100)]
    )
    model = fit_toxicity(
        texts, np.arange(100) % 2, TrainingConfig(passes=1, steps_per_pass=20)
    )
    save_model(spark, model, str(tmp_path / "toxicity.npz"))
    scores = load_model(spark, str(tmp_path / "toxicity.npz")).score(texts)
    assert np.array_equal(scores, model.score(texts))
    assert scores[1::2].mean() > scores[::2].mean()


def test_save_model_does_not_overwrite_existing_file(spark, tmp_path):
    save_model(spark, MODELS[0], str(tmp_path / "quality.npz"))
    with pytest.raises(FileExistsError):
        save_model(spark, MODELS[1], str(tmp_path / "quality.npz"))
    assert load_model(spark, str(tmp_path / "quality.npz")) == MODELS[0]
