"""Tests that pseudonymization is format-preserving, consistent and reversible."""

import re

import pytest

from limnostar.llm.feistel import FeistelCipher
from limnostar.llm.pseudonyms import pseudonymize
from tests.llm.corpora import create_text_df

# All keys and PII in this file are synthetic test data.
KEY = b"0123456789abcdef"
OTHER_KEY = b"fedcba9876543210"
VALID_PII = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "219-09-9999": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.41": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Ana.perez_78@mail.example.com": "email",
}
INVALID_PII = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 01x",
    "666-09-9999",
    "256.0.2.41",
    "1.192.0.2.41",
    "2023-02-29",
    "1850-01-01",
    "a4111111111111111",
    "0.4111111111111111",
    "version 3.2, page 1024",
]


def pseudonymize_texts(spark, texts, key=KEY, **options):
    rows = pseudonymize(
        create_text_df(spark, enumerate(texts)), key, **options
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def get_format_pattern(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 17, 256, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    permuted = [
        FeistelCipher(KEY).permute(value, size, "test") for value in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelCipher(KEY, True).permute(value, size, "test") for value in permuted
    ] == [*range(size)]


def test_pseudonymization_preserves_format_and_round_trips(spark):
    texts = [f"señal: {value}, and more." for value in VALID_PII]
    rows = pseudonymize_texts(spark, texts)
    for row, text, (value, pii_type) in zip(rows, texts, VALID_PII.items()):
        assert value not in row.text and get_format_pattern(
            row.text
        ) == get_format_pattern(text)
        assert row.pseudonyms == [(pii_type, 7, 7 + len(value))]
    restored = pseudonymize_texts(spark, [row.text for row in rows], restore=True)
    assert [row.text for row in restored] == texts
    assert all(
        a.text != b.text
        for a, b in zip(rows, pseudonymize_texts(spark, texts, OTHER_KEY))
    )


def test_pseudonyms_are_consistent_across_formats(spark):
    texts = [*VALID_PII, "February 29, 2024", "2024-02-29T10:00"]
    pseudonyms = {
        text: row.text for text, row in zip(texts, pseudonymize_texts(spark, texts))
    }
    year, month, day = pseudonyms["2024-02-29"].split("-")
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202.555.0143"
    ].replace(".", "")
    assert pseudonyms["29.02.2024"] == f"{day}.{month}.{year}"
    assert pseudonyms["02/29/2024"] == f"{month}/{day}/{year}"
    assert pseudonyms["February 29, 2024"].endswith(f" {int(day)}, {year}")
    assert pseudonyms["2024-02-29T10:00"] == f"{year}-{month}-{day}T10:00"


def test_invalid_pii_and_edge_case_texts_are_unchanged(spark):
    texts = [*INVALID_PII, None, "", "1" * 100_000, "a." * 50_000 + "@"]
    assert [(row.text, row.pseudonyms) for row in pseudonymize_texts(spark, texts)] == [
        (t, []) for t in texts
    ]


def test_replaces_only_selected_pii_types_in_duplicate_rows_with_null_ids(spark):
    documents_df = create_text_df(
        spark, [(None, "word " * 50_000 + "192.0.2.41 on 2024-02-29")] * 2
    )
    pseudonymized_df = pseudonymize(documents_df, KEY, kinds=["ipv4"])
    first, second = pseudonymized_df.collect()
    assert pseudonymized_df.columns == [*documents_df.columns, "pseudonyms"]
    assert (
        first == second
        and "192.0.2.41" not in first.text
        and "2024-02-29" in first.text
    )


def test_handles_empty_input_and_rejects_short_key(spark):
    assert pseudonymize_texts(spark, []) == []
    with pytest.raises(ValueError):
        pseudonymize_texts(spark, [], key=b"short")
