"""Tests for PII pseudonymisation. All numbers, addresses and keys are synthetic or published examples."""

from __future__ import annotations

import random
import re
from datetime import date
from ipaddress import ip_address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardfold.llm import queries
from shardfold.llm.feistel import FeistelCipher
from shardfold.llm.pseudonyms import (
    pseudonymise,
    replace_personal_data,
    with_pseudonyms,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan

KEY = b"made up for the test"
PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "4111\u00a01111\u00a01111\u202f1111": "card",
    "3782-822463-10005": "card",
    "6205 5000 0000 0000 004": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "ssn",
    "+1 (017) 555-0142": "phone",
    "202-555-0142": "phone",
    "202\u2011555\u20110142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "192.0.2.17-192.0.2.99": "ip",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "29/02/2024": "date",
    "3/7/1985": "date",
    "7 March 1985": "date",
    "Sep. 17, 1985": "date",
    "Sept. 17, 1985": "date",
    "17 march 1985": "date",
    "07-MAR-1985": "date",
    "22nd of March 1985": "date",
    "March 3rd, 1985": "date",
    "7\u00a0March\u00a01985": "date",
    "1985年3月17日": "date",
    "2001:db8::8a2e:370:7334": "ip",
    "2001:0DB8:0000:0000:0000:0000:0000:0017": "ip",
    "Jo.Doe+83@mail8.example.com": "email",
    "José.Núñez@bücher.example": "email",
    "Łukasz.Weiß@example.com": "email",
    "ΝΙΚΟΣ.Иван@пример.example": "email",
}


def replaced(text: str, key: bytes = KEY) -> str:
    return replace_personal_data(text, FeistelCipher(key))[0]


def shape(text: str) -> str:
    text = re.sub(
        r"[^\x00-\x7F]", lambda match: "É" if match[0].isupper() else "é", text
    )
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


@pytest.mark.parametrize("size", [1, 2, 255, 256, 257, 1000])
def test_cipher_is_invertible_permutation(size):
    ciphertexts = [FeistelCipher(KEY).number(value, size, "t") for value in range(size)]
    assert (
        sorted(ciphertexts)
        == [
            FeistelCipher(KEY, inverse=True).number(ciphertext, size, "t")
            for ciphertext in ciphertexts
        ]
        == [*range(size)]
    )


@pytest.mark.parametrize("value", PII_TYPE_BY_VALUE)
def test_pseudonym_is_valid_format_preserving_and_reversible(value):
    text = f"é {value}, or ({value})."
    pseudonymised, findings = replace_personal_data(text, FeistelCipher(KEY))
    assert findings == [
        (PII_TYPE_BY_VALUE[value], 2, len(value)),
        (PII_TYPE_BY_VALUE[value], 8 + len(value), len(value)),
    ]
    assert pseudonymised == text.replace(value, replaced(value)) != text
    assert shape(pseudonymised) == shape(text)
    assert replace_personal_data(pseudonymised, FeistelCipher(KEY, inverse=True)) == (
        text,
        findings,
    )
    assert replaced(value, b"another key") != replaced(value)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*PII_TYPE_BY_VALUE, "and", "7", "\n"]), max_size=6),
    st.binary(min_size=1, max_size=4),
)
def test_adjacent_values_are_replaced_independently(values, key):
    assert replaced("; ".join(values), key) == "; ".join(
        replaced(value, key) for value in values
    )


def test_phone_match_does_not_consume_next_value():
    values = ["+1 (202) 555-0142", "192.0.2.17", "4111111111111111"]
    assert replaced(" ".join(values)) == " ".join(map(replaced, values))


@pytest.mark.parametrize(
    ("label", "value", "unambiguous"),
    [
        ("SSN: ", "078 05 1120", "078-05-1120"),
        ("my social security number is ", "078051120", "078-05-1120"),
        ('{"phone": "', "020 7946 0958", "+44 20 7946 0958"),
        ("Tél. : ", "01 99 00 12 34", "+33 1 99 00 12 34"),
        ("Telefon ", "030/23125123", "+49 30 23125123"),
        ("联系电话：", "010-55550142", "+86 10 55550142"),
    ],
)
def test_ambiguous_format_matches_only_after_label(label, value, unambiguous):
    pseudonymised = replaced(label + value)
    assert pseudonymised != label + value
    assert (
        re.sub(r"\D", "", pseudonymised)[-9:]
        == re.sub(r"\D", "", replaced(unambiguous))[-9:]
    )
    assert (
        replace_personal_data(pseudonymised, FeistelCipher(KEY, inverse=True))[0]
        == label + value
    )
    assert replaced(f"hotel {value}") == f"hotel {value}"


@pytest.mark.parametrize(
    "layout",
    [
        "4### #### #### #### ###",
        "Tel. 0#-##-#### #",
        "Tel. 0##-##-####",
        "1# Sept 19##",
    ],
)
def test_digits_matching_multiple_formats_round_trip(layout):
    rng = random.Random(0)
    for _ in range(500):
        text = re.sub("#", lambda _: rng.choice("0012345678"), layout)
        assert (
            replace_personal_data(replaced(text), FeistelCipher(KEY, inverse=True))[0]
            == text
        )


def test_non_pii_near_matches_are_unchanged():
    text = "4111111111111112 GB83WEST12345698765432 000-05-1120 2023-02-29 192.0.2.256 1.2.3.4.5"
    text += " v2.0 +12 a@b 1234567890 2024:01:31 2001::db8::1 rows[2000::2], 30-FEB-1985, 2th March 1985"
    assert replace_personal_data(text, FeistelCipher(KEY)) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert replaced("4111 1111 1111 1111").replace(" ", "") == replaced(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", replaced("+1 (202) 555-0142")) == "1" + re.sub(
        r"\D", "", replaced("202-555-0142")
    )
    assert f"{date.fromisoformat(replaced('2024-02-29')):%d.%m.%Y}" == replaced(
        "29.02.2024"
    )
    assert f"{date.fromisoformat(replaced('2024-02-29')):%Y年%m月%d日}" == replaced(
        "2024年02月29日"
    )
    assert replaced("+1\u00a0202\u2011555-0142") == "{}\u00a0{}\u2011{}-{}".format(
        *re.split("[ -]", replaced("+1 202-555-0142"))
    )
    assert replaced("JO@EXAMPLE.COM").lower() == replaced("jo@example.com")
    assert replaced("jo@mail.example.com").endswith(
        replaced("jo@example.com").partition("@")[2]
    )
    assert ip_address(replaced("2001:db8::17")) == ip_address(
        replaced("2001:0DB8:0:0:0:0:0:0017")
    )
    assert replaced("202-555-0142x12") == replaced("202-555-0142") + "x12"


def test_email_match_includes_accents_and_excludes_surrounding_chinese_text():
    assert not re.search("jos|núñ|cher", replaced("josé.núñez@bücher.example"))
    assert (
        replaced("请联系jo@example.com谢谢")
        == f"请联系{replaced('jo@example.com')}谢谢"
    )


def test_email_with_non_ascii_characters_round_trips():
    for char in map(chr, range(0x80, 0x500)):
        text = f"{char}jo{char}@{char * 63}.example"
        assert (
            replace_personal_data(replaced(text), FeistelCipher(KEY, inverse=True))[0]
            == text
        )


def test_query_pseudonymises_all_contact_data_and_preserves_other_text(spark, source):
    original_texts = dict(stored_rows(source, "documents", "doc_id", "text"))
    result_df = queries.pseudonymised_texts(spark, source)
    pii_count = 0
    for row in result_df.collect():
        pii_values = re.findall(
            r"\S+@\S+\.com|\+1 \(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+",
            original_texts[row.doc_id],
        )
        assert not any(value in row.text for value in pii_values)
        assert (row.text == original_texts[row.doc_id]) == (row.replacements == 0)
        pii_count += len(pii_values)
    assert pii_count > 50
    assert "Exchange" not in get_final_plan(result_df)
    assert_rows_equal(
        pseudonymise(result_df, queries.TRIAL_KEY.encode(), restore=True).drop(
            "findings"
        ),
        original_texts.items(),
    )


def test_preserves_other_columns_with_null_or_duplicate_ids(spark):
    def build_docs(address: str):
        rows = [
            (None, address, "a"),
            (1, address, "b"),
            (1, address, "b"),
            (1, None, "c"),
            (2, "", None),
        ]
        return with_conflicting_columns(
            documents(spark, rows, "doc_id bigint, text string, source string")
        )

    pseudonymised_df = with_pseudonyms(build_docs("192.0.2.17"), KEY)
    expected_df = build_docs(replaced("192.0.2.17"))
    assert pseudonymised_df.dtypes == expected_df.dtypes
    assert_rows_equal(pseudonymised_df, expected_df)
    assert_rows_equal(
        with_pseudonyms(pseudonymised_df, KEY, restore=True), build_docs("192.0.2.17")
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    assert_rows_equal(pseudonymise(odd_docs, KEY).drop("findings"), EDGE_CASE_DOCUMENTS)
    assert pseudonymise(no_docs, KEY).isEmpty()
    prefix = f"{'1' * 100_000} {'a@' * 50_000} {generate_text(100_000)} "
    [row] = pseudonymise(documents(spark, [(1, f"{prefix}192.0.2.17")]), KEY).collect()
    assert row.text == prefix + replaced("192.0.2.17")
