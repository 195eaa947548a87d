"""Tests for secret scanning. All credentials are fake, and most are randomly generated."""

from __future__ import annotations

import random
import re
import string

import pytest

from shardfold.llm.secret_scan import (
    COMMON_WORDS,
    find_candidates,
    find_secrets,
    train_secret_model,
)
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, get_final_plan

FILE_SCHEMA = "doc_id bigint, path string, text string"
TOKEN = "q7Zr2LmX9vKp4TbW8nYc3HdJ"


def generate_labeled_files(count: int, seed: int) -> list[tuple]:
    """Generate (doc_id, path, text, label) rows. Some negatives differ from a leak only by path or an adjacent word."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        alnum_token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        hex_token = f"{rng.getrandbits(160):040x}"
        path, line, label = rng.choice(
            [
                ("src/app.py", f'password = "{alnum_token}"', 1),
                ("src/app.py", f"use {hex_token}", 1),
                ("tests/fixtures/app.py", f'password = "{alnum_token}"', 0),
                ("src/app.py", f"commit {hex_token}", 0),
                ("src/app.py", alnum_token[0] * len(alnum_token), 0),
                (
                    "src/app.py",
                    f'password = "{"".join(rng.choices(COMMON_WORDS, k=5))}"',
                    0,
                ),
            ]
        )
        rows.append(
            (
                doc_id,
                path,
                f"{generate_text(20, rng.random())} {line} {generate_text(20, rng.random())}",
                label,
            )
        )
    return rows


@pytest.fixture(scope="module")
def findings(spark):
    files_df = documents(
        spark, generate_labeled_files(1500, seed=1), f"{FILE_SCHEMA}, label int"
    )
    return find_candidates(files_df).join(files_df.select("doc_id", "label"), "doc_id")


@pytest.fixture(scope="module")
def model(findings):
    return train_secret_model(findings)


def test_candidates_have_correct_offsets_and_context(spark):
    values = [
        "hunter22",
        TOKEN,
        "p4ss!",
        "abc123",
        "c2VjcmV0IHZhbHVlIGhlcmU+Lw==",
        TOKEN,
    ]
    template = "😀 PWD: {} é\n{} ftp://jo:{}@host 'MY_VERY_LONG_SERVICE_API_KEY'='{}' {} A_LONG_ENOUGH_NAME={} pwd=short"
    text = template.format(*values)
    candidates = (
        find_candidates(documents(spark, [(1, None, text)], FILE_SCHEMA))
        .orderBy("start")
        .collect()
    )
    assert [row.candidate for row in candidates] == values
    for row in candidates:
        assert text[: row.start].endswith(row.before)
        assert text[row.start :].startswith(row.candidate + row.after)


def test_forest_filters_false_positives_in_unseen_files_without_python_udfs(
    spark, model
):
    rows = generate_labeled_files(600, seed=2)
    secrets_df = find_secrets(
        documents(spark, rows, f"{FILE_SCHEMA}, label int"), model
    )
    misclassified_ids = {row.doc_id for row in secrets_df.collect()} ^ {
        doc_id for doc_id, _, _, label in rows if label
    }
    assert len(misclassified_ids) <= 6
    assert not re.search("Python|Pandas|Arrow", get_final_plan(secrets_df))


def test_keeps_all_candidates_when_a_class_is_missing(spark, findings):
    files_df = documents(spark, [(1, "", "password=changeme")], FILE_SCHEMA)
    for training_df in (findings.limit(0), findings.where("label = 0")):
        assert_rows_equal(
            find_secrets(files_df, train_secret_model(training_df)),
            [(1, 9, 8, "c…", 0.5)],
        )


def test_handles_edge_case_rows(spark, model):
    leak = f'password = "{TOKEN}"'
    long_prefix = f"{generate_text(150_000)} {'x' * 200_000} "
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, None, leak),
        *[(3, "a", f"{leak} {leak}")] * 2,
        (4, "a", long_prefix + leak),
    ]
    files_df = with_conflicting_columns(documents(spark, rows, FILE_SCHEMA))
    expected = [(None, 12), (3, 12), (3, 13 + len(leak)), (4, 12 + len(long_prefix))]
    assert_rows_equal(
        find_secrets(files_df, model).drop("score"),
        [(*location, len(TOKEN), "q7Zr…") for location in expected],
    )
    assert find_secrets(files_df.limit(0), model).isEmpty()
