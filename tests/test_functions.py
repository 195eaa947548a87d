"""Tests for column expressions. The malformed JSON and mojibake inputs are synthetic."""

from __future__ import annotations

import json
import random
import unicodedata

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shardfold.functions.collation import Collation
from shardfold.functions.encoding import repair_mojibake
from shardfold.functions.json_text import (
    concat_json_arrays,
    parse_integer_records,
    json_array_error,
)
from shardfold.functions.numbers import shift_key, truncate_toward_zero
from shardfold.functions.text import numeric_sort_keys, collapse_repeated_suffix
from tests import brute_force
from tests.fleets import JSON_TEXTS, TEXTS, make_mojibake
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def damaged_json() -> list[str]:
    """Return valid and invalid JSON inputs: None, JSON_TEXTS and fuzzed variants with one or two edits."""
    rng, texts = random.Random(1), set(JSON_TEXTS)
    for _ in range(6000):
        text = rng.choice(JSON_TEXTS)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *'[]{},:"\\ \n-+.019eu/云'])
                + text[position + rng.randint(0, 1) :]
            )
        texts.add(text)
    return [None, *sorted(texts)]


def test_loose_collation_strips_accents_lowercases_and_trims(table):
    def normalize(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return (
            "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
            .lower()
            .rstrip(" ")
        )

    texts = [
        "Nôvix",
        "NOVIX",
        "novix  ",
        " novix",
        "a\t",
        "ΟΔΟΣ",
        "a \u0301",
        "",
        *"ồİßŁ한がＡﬁ\u212b",
    ]
    keys_df = table("text string", None, *texts).select(
        "text", Collation.LOOSE.key(F.col("text"))
    )
    assert_rows_equal(
        keys_df, [(None, None), *((text, normalize(text)) for text in texts)]
    )


def test_loose_collation_key_works_in_group_by(table):
    counts_df = (
        table("text string", None, "É", "e ")
        .groupBy(Collation.LOOSE.key("text"))
        .count()
    )
    assert_rows_equal(counts_df, [(None, 1), ("e", 2)])


def test_string_ids_sort_by_numeric_prefix(table):
    expected = [
        "",
        "abc",
        "2",
        "9",
        "10",
        "0012",
        "12",
        "12a",
        "9" * 50,
        "1" + "0" * 50,
    ]
    sorted_df = table("text string", *reversed(expected)).orderBy(
        *numeric_sort_keys("text")
    )
    assert [row.text for row in sorted_df.collect()] == expected


def test_collapses_only_consecutive_identical_suffixes(table):
    collapsed = {
        "A_1_1_1": "A_1",
        "A_4_3_3": "A_4_3",
        "_3_3": "_3",
        "😀_13_13": "😀_13",
        "A" + "_1" * 200_000: "A_1",
    }
    unchanged = {
        text: text
        for text in ("A_13_3", "A_3_03", "A_3_3 ", "A_3_3\n", "3_3", "A_٣_٣", "", None)
    }
    cases = collapsed | unchanged
    assert_rows_equal(
        table("text string", *cases).select(
            "text", collapse_repeated_suffix(F.col("text"))
        ),
        cases.items(),
    )


def test_truncates_amounts_toward_zero(table):
    amounts_df = table(
        "amount double", 5.9, -5.9, -0.4, 1e300, None, float("nan"), float("-inf")
    )
    assert_rows_equal(
        amounts_df.select(truncate_toward_zero(F.col("amount"))),
        [5.0, -5.0, 0.0, 1e300, 0.0, 0.0, 0.0],
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
@pytest.mark.parametrize(
    ("key", "key_type"), [(2_140_000_000, "int"), (2**63 - 5, "bigint")]
)
def test_shift_key_raises_on_overflow(request, session, key, key_type):
    df = (
        request.getfixturevalue(session)
        .range(1)
        .select((F.col("id") + key).cast(key_type).alias("key"))
    )
    with pytest.raises(PySparkException, match="overflows"):
        df.select(shift_key(F.col("key"), F.lit(20_000_000), key_type)).collect()


def test_concat_json_arrays_preserves_elements_verbatim(table):
    cases = [
        (
            '[{"b":1,"a":"\\u4e91"}]',
            ' [ {"uid":[1,2]} ] ',
            '[{"b":1,"a":"\\u4e91"}, {"uid":[1,2]}]',
        ),
        ("[]", '["(u)"]', '["(u)"]'),
        ("[1]", None, "[1]"),
        ("[1", "{}", "[]"),
    ]
    df = table("a string, b string", *(case[:2] for case in cases))
    assert_rows_equal(df.select("*", concat_json_arrays(F.col("a"), F.col("b"))), cases)


def test_json_validation_matches_strict_parser(table, damaged_json):
    errors_df = table("text string", *damaged_json).select(
        "text", json_array_error(F.col("text"))
    )
    assert_rows_equal(
        errors_df,
        [(text, brute_force.classify_json_error(text)) for text in damaged_json],
    )


def test_json_validation_rejects_fragments_and_accepts_large_inputs(table):
    fragments = [
        '[1],"k":[2]',
        '1],"k":[2',
        "[1]}",
        '{"k":[1]',
        '"open',
        '[1],"digest":"0"}',
    ]
    large_inputs = ["[" * 5000 + "]" * 5000, f"[{'9' * 5000}]"]
    errors_df = table("text string", *fragments, *large_inputs).select(
        json_array_error(F.col("text"))
    )
    assert_rows_equal(
        errors_df, ["malformed"] * len(fragments) + [None] * len(large_inputs)
    )


def test_parse_integer_records_matches_strict_parser(table, damaged_json):
    large_array = json.dumps(
        [{"am": 1, "spId": 2, "note": '"\\' * 20_000}]
        + [{"am": n, "spId": 3} for n in range(5000)]
    )
    df = table("text string", large_array, *damaged_json)
    for text, items in df.select(
        "text", parse_integer_records(F.col("text"), ["am", "spId"])
    ).collect():
        assert [
            tuple(item) for item in items or []
        ] == brute_force.parse_attached_items(text), text


def test_repair_mojibake_reverses_all_layers_without_over_decoding(table):
    rng = random.Random(2)
    alphabet = "a\x80\xa9\xbf\xc2\xc3\xe0\xed\xf0\xf4\x90"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    texts = [None, make_mojibake("é", 14), *TEXTS, *random_texts]
    repaired_df = table("input string", *texts).select(
        "input", F.inline(F.array(repair_mojibake(F.col("input"))))
    )
    assert_rows_equal(
        repaired_df, [(text, *brute_force.ungarbled(text)) for text in texts]
    )
